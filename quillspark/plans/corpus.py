"""Bulk scoring jobs over the passage table and the essay folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.backends.base import Backend
from quillspark.functions import text, vectors
from quillspark.functions.text import is_safe_id
from quillspark.operators import prepare
from quillspark.operators.inference import encoded, pooled
from quillspark.operators.scoring import (
    essay_context, ensemble_columns, fold_zero_columns, joined_input, long_fold_columns, score_passages,
)
from quillspark.plans.common import default_model, output_dir, write_parquet, write_sorted
from quillspark.plans.passages import ESSAYS_SQL, REBUILT_ESSAYS_SQL
from quillspark.schemas import RESULT_CLASSES
from quillspark.sources import tables
from quillspark.sources.essays import essays_from_files
from quillspark.sources.results import write_csv_by_key

RESULT_ORDER = ["essay_id", "seq", "discourse_id"]
TASK_ESSAYS = 2000


def load_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    passages = tables.passages(spark, tables_dir)
    essays = essays_from_files(tables.essay_files(spark, tables_dir))
    return passages, essays


def score_corpus(spark: SparkSession, tables_dir: str, out: str | None = None,
                 model: Backend | None = None) -> DataFrame:
    """Score every stored passage against its stored essay with fold 0.

    Writes ``results`` (ordered by essay id, then passage order) and ``rejects`` (rows that
    cannot be scored, with the first failing reason) below ``out``; returns the results.
    """
    model = default_model(model)
    out = output_dir(spark, "score_corpus", out)
    passages, essays = load_inputs(spark, tables_dir)
    write_parquet(prepare.passage_rejects(passages, essays), f"{out}/rejects")
    scored = fold_zero_columns(score_passages(passages, essays, model, folds=(0,)))
    return write_sorted(scored, f"{out}/results", RESULT_ORDER)


def score_ensemble(spark: SparkSession, tables_dir: str, out: str | None = None,
                   model: Backend | None = None) -> DataFrame:
    """Score every passage with all folds and keep the mean of the per-fold probabilities."""
    model = default_model(model)
    out = output_dir(spark, "score_ensemble", out)
    passages, essays = load_inputs(spark, tables_dir)
    write_parquet(prepare.passage_rejects(passages, essays), f"{out}/rejects")
    scored = ensemble_columns(score_passages(passages, essays, model, folds=model.folds))
    return write_sorted(scored, f"{out}/results", RESULT_ORDER)


def _pairs(spark: SparkSession, tables_dir: str, model: Backend) -> DataFrame:
    """Scorable rows with the context their essay gives the model."""
    passages, essays = load_inputs(spark, tables_dir)
    rows = prepare.scorable(passages).select(*prepare.ROW_ID, "discourse_text")
    return rows.join(essay_context(essays, model).hint("merge"), "essay_id", "inner")


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single model input string of every scorable row: passage, ' [SEP] ', essay."""
    passages, essays = load_inputs(spark, tables_dir)
    pairs = prepare.attach_essays(prepare.scorable(passages), essays)
    return pairs.select(*prepare.ROW_ID, text.model_input(F.col("discourse_text"), F.col("essay_text")).alias("model_input"))


def tokenize(spark: SparkSession, tables_dir: str, model: Backend | None = None) -> DataFrame:
    """Fixed-length token ids and attention mask of every model input, cut on the right."""
    model = default_model(model)
    pairs = joined_input(_pairs(spark, tables_dir, model), model)
    enc = pairs.select(*prepare.ROW_ID, encoded(pairs, model).alias("_enc"))
    return enc.select(*prepare.ROW_ID, "_enc.ids", "_enc.mask", "_enc.n_tokens")


def embed(spark: SparkSession, tables_dir: str, fold: int = 0, model: Backend | None = None) -> DataFrame:
    """The encoder's pooled output per row for one fold; padding is masked out."""
    model = default_model(model)
    tokens = tokenize(spark, tables_dir, model)
    return tokens.select(*prepare.ROW_ID, pooled(tokens, model, fold).alias("pooled"))


def linear_head(spark: SparkSession, tables_dir: str, fold: int = 0, model: Backend | None = None) -> DataFrame:
    """Logits in model class order from the fold's linear head."""
    model = default_model(model)
    weights, bias = model.head(fold)
    emb = embed(spark, tables_dir, fold, model)
    return emb.select(*prepare.ROW_ID, vectors.linear_head(F.col("pooled"), weights.tolist(), bias.tolist()).alias("logits"))


def softmax(spark: SparkSession, tables_dir: str, fold: int = 0, model: Backend | None = None) -> DataFrame:
    """Class probabilities in model order."""
    logits = linear_head(spark, tables_dir, fold, model)
    return logits.select(*prepare.ROW_ID, vectors.softmax(F.col("logits")).alias("probs"))


def label_probabilities(spark: SparkSession, tables_dir: str, fold: int = 0, model: Backend | None = None) -> DataFrame:
    """The probability vector spread into Ineffective, Adequate, Effective."""
    probs = softmax(spark, tables_dir, fold, model)
    return probs.select(*prepare.ROW_ID, *vectors.label_columns(F.col("probs")))


def predict_folds(spark: SparkSession, tables_dir: str, model: Backend | None = None) -> DataFrame:
    """Every scorable row scored by each fold, in long form (one tokenisation for all folds)."""
    model = default_model(model)
    passages, essays = load_inputs(spark, tables_dir)
    return long_fold_columns(score_passages(passages, essays, model, model.folds), model.folds)


def score_corpus_terminated_essays(spark: SparkSession, tables_dir: str, out: str | None = None,
                                   model: Backend | None = None) -> DataFrame:
    """Score passages against essays rebuilt from the passage table (each passage + newline).

    Only what the model can read of an essay is rebuilt, unless its tokens depend on the passage before them.
    """
    model = default_model(model)
    out = output_dir(spark, "score_corpus_terminated_essays", out)
    passages = tables.passages(spark, tables_dir)
    if model.separable and not model.by_words:
        rebuilt = prepare.essay_heads(passages, model.max_length - 2)
    else:
        rebuilt = write_parquet(prepare.rebuild_essays(passages, terminate=True), f"{out}/essays")
    scored = fold_zero_columns(score_passages(passages, rebuilt, model, (0,)))
    return write_sorted(scored, f"{out}/results", RESULT_ORDER)


def export_essay_chunks(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Split the passage table by essay: one chunk and one unscored template per essay.

    Rows are range-partitioned on (essay id, seq), so an essay with very many rows is spread
    over several tasks while each chunk folder stays in passage order.  Rows without an
    essay id, and ids unsafe as file names, go to ``rejects``.  Returns the manifest.
    """
    out = output_dir(spark, "export_essay_chunks", out)
    passages = tables.passages(spark, tables_dir)
    reason = (F.when(F.col("essay_id").isNull(), F.lit("null_essay_id"))
              .when(~is_safe_id(F.col("essay_id")), F.lit("unsafe_essay_id")))
    write_parquet(passages.where(reason.isNotNull()).select(*prepare.ROW_ID, reason.alias("reason")), f"{out}/rejects")
    safe = passages.where(is_safe_id(F.col("essay_id"))).withColumn("chunk", F.col("essay_id"))
    # The work lies in creating files, not in bytes, so the number of tasks follows the number of essays.
    essays = safe.select(F.approx_count_distinct("chunk")).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, essays // TASK_ESSAYS)
    ordered = safe.repartitionByRange(tasks, "chunk", "seq").sortWithinPartitions("chunk", "seq")
    templates = ordered.withColumns({c: F.lit(None).cast("double") for c in RESULT_CLASSES})
    write_csv_by_key(templates, "chunk", {f"{out}/chunks": passages.columns, f"{out}/templates": ["discourse_id", *RESULT_CLASSES]})
    manifest = prepare.essay_manifest(passages)
    return write_parquet(manifest, f"{out}/manifest")


# Reference SQL (DuckDB) over views named after the tables.  The stand-in model is written
# out from its definition (quillspark.backends.standin); ``standin_sql`` builds the query
# for any set of folds from that definition's parameters.

STANDIN_IDS_SQL = (
    "[1] || list_transform(list_slice(regexp_extract_all({0}, '[^ \\t\\n\\r]+'), 1, 510), "
    "lambda t: CASE WHEN t = '[SEP]' THEN 2 ELSE 3 + (('0x' || substr(md5(t), 1, 8))::BIGINT % 1021) END) || [2]")


def _pooled_sql(fold: int, j: int) -> str:
    return f"list_sum(list_transform(ids, lambda i: ((i * {2 * j + 3} + {j + 5 * fold}) % 17 - 8) / 8.0::DOUBLE)) / len(ids)"


def _logit_sql(fold: int, c: int) -> str:
    terms = [f"({((7 * c + 3 * j + 5 * fold) % 11) - 5} / 2.0::DOUBLE) * p{fold}_{j}" for j in range(4)]
    return f"({c - fold} / 8.0::DOUBLE) + " + " + ".join(terms)


def standin_sql(pairs: str, folds: tuple[int, ...] = (0,), keep: str = "discourse_id, essay_id, seq",
                mode: str = "first") -> str:
    """Stand-in probabilities for the rows of ``pairs`` (a CTE chain ending in ``src(…, inp)``).

    mode 'first' gives fold ``folds[0]``; 'mean' the mean over ``folds``; 'long' one row per fold.
    """
    pooled = ", ".join(f"{_pooled_sql(f, j)} AS p{f}_{j}" for f in folds for j in range(4))
    logits = ", ".join(f"{_logit_sql(f, c)} AS l{f}_{c}" for f in folds for c in range(3))
    probs = []
    for f in folds:
        top = f"greatest(l{f}_0, l{f}_1, l{f}_2)"
        total = " + ".join(f"exp(l{f}_{c} - {top})" for c in range(3))
        probs += [f"exp(l{f}_{c} - {top}) / ({total}) AS q{f}_{c}" for c in range(3)]
    body = f"""
    WITH {pairs},
    enc AS (SELECT {keep}, {STANDIN_IDS_SQL.format('inp')} AS ids FROM src),
    pool AS (SELECT {keep}, {pooled} FROM enc),
    head AS (SELECT {keep}, {logits} FROM pool),
    prob AS (SELECT {keep}, {", ".join(probs)} FROM head)"""
    names = {"Adequate": 0, "Effective": 1, "Ineffective": 2}
    order = ["Ineffective", "Adequate", "Effective"]
    if mode == "first":
        f = folds[0]
        cols = ", ".join(f"q{f}_{names[n]} AS {n}" for n in order)
        return f"{body} SELECT {keep}, {cols} FROM prob"
    if mode == "mean":
        cols = ", ".join("(" + " + ".join(f"q{f}_{names[n]}" for f in folds) + f") / {len(folds)} AS {n}" for n in order)
        return f"{body} SELECT {keep}, {cols} FROM prob"
    parts = [f"SELECT {keep}, {f} AS fold, " + ", ".join(f"q{f}_{names[n]} AS {n}" for n in order) + " FROM prob"
             for f in folds]
    return body + " " + " UNION ALL ".join(parts)


STORED_PAIRS_SQL = f"""{ESSAYS_SQL},
    src AS (SELECT p.discourse_id, p.essay_id, p.seq, p.discourse_text || ' [SEP] ' || e.essay_text AS inp
            FROM passages p JOIN essays e ON p.essay_id = e.essay_id WHERE p.discourse_text IS NOT NULL)"""
REBUILT_PAIRS_SQL = f"""{REBUILT_ESSAYS_SQL},
    src AS (SELECT p.discourse_id, p.essay_id, p.seq, p.discourse_text || ' [SEP] ' || e.essay_text AS inp
            FROM passages p JOIN rebuilt e ON p.essay_id = e.essay_id WHERE p.discourse_text IS NOT NULL)"""

SCORE_CORPUS_SQL = standin_sql(STORED_PAIRS_SQL)
SCORE_ENSEMBLE_SQL = standin_sql(STORED_PAIRS_SQL, (0, 1, 2), mode="mean")
PREDICT_FOLDS_SQL = standin_sql(STORED_PAIRS_SQL, (0, 1, 2), mode="long")
SCORE_CORPUS_TERMINATED_ESSAYS_SQL = standin_sql(REBUILT_PAIRS_SQL)
MODEL_INPUT_SQL = f"WITH {STORED_PAIRS_SQL} SELECT discourse_id, essay_id, seq, inp AS model_input FROM src"
TOKENIZE_SQL = f"""
WITH {STORED_PAIRS_SQL}, enc AS (SELECT discourse_id, essay_id, seq, {STANDIN_IDS_SQL.format('inp')} AS ids FROM src)
SELECT discourse_id, essay_id, seq, ids || list_transform(range(512 - len(ids)), lambda x: 0) AS ids,
       list_transform(ids, lambda x: 1) || list_transform(range(512 - len(ids)), lambda x: 0) AS mask,
       CAST(len(ids) - 2 AS INTEGER) AS n_tokens
FROM enc
"""
EMBED_SQL = f"""
WITH {STORED_PAIRS_SQL}, enc AS (SELECT discourse_id, essay_id, seq, {STANDIN_IDS_SQL.format('inp')} AS ids FROM src)
SELECT discourse_id, essay_id, seq, [{", ".join(_pooled_sql(0, j) for j in range(4))}] AS pooled FROM enc
"""
