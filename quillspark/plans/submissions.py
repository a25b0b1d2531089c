"""Jobs over typed-essay requests: parsing, ids, rejects, rebuilt essays and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.backends.base import Backend
from quillspark.functions.ids import passage_id
from quillspark.functions.text import is_safe_id
from quillspark.functions.vectors import label_columns
from quillspark.operators.scoring import essay_context, score_pairs
from quillspark.plans.common import default_model, output_dir, write_parquet
from quillspark.session import ship_package
from quillspark.sources import submissions as S
from quillspark.sources import tables

RESULT_COLUMNS = ["request_id", "essay_id", "seq", "discourse_id", "discourse_text", "discourse_type",
                  "Ineffective", "Adequate", "Effective"]


def parsed_requests(log: DataFrame) -> DataFrame:
    """The earliest line of every request id, parsed and judged."""
    return S.parse_bodies(S.first_lines(log))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_requests(tables.submission_log(spark, tables_dir))


def read_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.entry_rows(_parsed(spark, tables_dir).where(F.col("reason").isNull()))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_submissions(spark, tables_dir)
    return rows.select("request_id", "seq",
                       passage_id(F.col("request_id"), F.col("seq"), F.col("client_discourse_id")).alias("discourse_id"))


def submission_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


def submission_essays(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each valid request's essay (entries joined by newlines), stored keyed by essay id."""
    out = output_dir(spark, "submission_essays", out)
    valid = _parsed(spark, tables_dir).where(F.col("reason").isNull())
    essays = valid.select("request_id", "essay_id", F.size("entries").cast("int").alias("n_entries"),
                          S.joined_essay(F.col("entries")).alias("essay_text"))
    stored = write_parquet(essays, f"{out}/all")
    write_parquet(stored.where(is_safe_id(F.col("essay_id"))), f"{out}/essays")
    write_parquet(stored.where(~is_safe_id(F.col("essay_id"))), f"{out}/rejected")
    return stored


def score_requests(parsed: DataFrame, model: Backend) -> DataFrame:
    """Score the entries of valid parsed requests against their own joined essay.

    The essay is built and tokenized per request before the entries are exploded, so the plan
    has no join and no shuffle: it serves batch and streaming input alike.
    """
    ship_package(parsed.sparkSession)
    valid = parsed.where(F.col("reason").isNull())
    request = ["request_id", "essay_id", "entries"]
    with_essay = essay_context(valid.select(*request, S.joined_essay(F.col("entries")).alias("essay_text")), model, request, spread=False)
    context = with_essay.columns[-1]
    rows = with_essay.select("request_id", "essay_id", context, F.posexplode("entries").alias("seq", "e")).select(
        "request_id", "essay_id", context, F.col("seq").cast("int").alias("seq"),
        F.col("e.discourse_id").alias("client_discourse_id"), F.col("e.discourse").alias("discourse_text"),
        F.col("e.type").alias("discourse_type"))
    scored = score_pairs(rows, model, (0,), ["request_id", "essay_id", "seq", "client_discourse_id", "discourse_text",
                                             "discourse_type"])
    return scored.select(
        "request_id", "essay_id", "seq",
        passage_id(F.col("request_id"), F.col("seq"), F.col("client_discourse_id")).alias("discourse_id"),
        "discourse_text", "discourse_type", *label_columns(F.col("probs")[0]))


def score_submissions(spark: SparkSession, tables_dir: str, out: str | None = None,
                      model: Backend | None = None) -> DataFrame:
    """Score typed essays; writes rejects, the joined essays and results (text second)."""
    model = default_model(model)
    out = output_dir(spark, "score_submissions", out)
    parsed = write_parquet(_parsed(spark, tables_dir), f"{out}/parsed")
    write_parquet(parsed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason"),
                  f"{out}/rejects")
    essays = parsed.where(F.col("reason").isNull()).select(
        "request_id", "essay_id", S.joined_essay(F.col("entries")).alias("essay_text"))
    write_parquet(essays, f"{out}/essays")
    results = write_parquet(score_requests(parsed, model), f"{out}/results")
    write_parquet(results.select("discourse_id", "discourse_text", "Ineffective", "Adequate", "Effective"),
                  f"{out}/predictions")
    return results.select(*RESULT_COLUMNS)
