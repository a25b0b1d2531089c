"""Incremental scoring: keep valid stored results, score only what is pending, append.

New results go to a results store, one part per run (``run_id=<id>``).  A part
counts only once it is committed, so a run stopped
part-way leaves nothing that a later run could mistake for finished work: those rows are
simply pending again.  Rows are never rescored once a usable result with the same model,
fold, row key and input hash exists.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark import schemas
from quillspark.backends.base import Backend
from quillspark.functions.vectors import label_columns
from quillspark.operators import predictions as P
from quillspark.operators.prepare import ROW_ID
from quillspark.operators.scoring import essay_context, score_pairs
from quillspark.plans.common import default_model, output_dir, write_parquet
from quillspark.schemas import RESULT_CLASSES
from quillspark.session import shared_dir
from quillspark.sources import tables
from quillspark.sources.essays import essays_from_files
from quillspark.sources.parts import PartStore

KEY = [*ROW_ID, "input_sha"]


def result_store(spark: SparkSession, tables_dir: str, model_id: str, fold: int) -> PartStore:
    """Where the results of some tables, model and fold last by default: a fixed place in the shared folder."""
    tables_key = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return PartStore(spark, f"{shared_dir(spark).rstrip('/')}/scored-{model_id}-{fold}-{tables_key}", schemas.FOLD_PREDICTIONS)


def resume_scoring(spark: SparkSession, tables_dir: str, store: str | None = None, out: str | None = None,
                   model_id: str = "efx-v1", fold: int = 0, model: Backend | None = None) -> DataFrame:
    """The complete current result table of one model and fold, scoring only pending rows.

    One row per distinct scorable (row key, input hash): 'stored' with the latest usable
    stored probabilities, or 'new' with fresh scores, which are appended to ``store``, a folder. Without one, runs over the same
    tables share a store in the shared folder, so a second run scores nothing.
    """
    model = default_model(model)
    out = output_dir(spark, "resume_scoring", out)
    results = PartStore(spark, store, schemas.FOLD_PREDICTIONS) if store else result_store(spark, tables_dir, model_id, fold)
    passages = tables.passages(spark, tables_dir)
    essays = essays_from_files(tables.essay_files(spark, tables_dir))
    current = P.current_inputs(passages, essays).select(*KEY, "discourse_text").distinct()

    stored = tables.fold_predictions(spark, tables_dir).unionByName(results.rows())
    mine = stored.where((F.col("model_id") == model_id) & (F.col("fold") == fold))
    done = P.latest_usable(mine, KEY).select(*KEY, *RESULT_CLASSES)
    matched = write_parquet(current.join(done, KEY, "left"), f"{out}/current")
    is_done = F.col(RESULT_CLASSES[0]).isNotNull()
    kept = matched.where(is_done).select(*KEY, F.lit("stored").alias("source"), *RESULT_CLASSES)

    pending = matched.where(~is_done).select(*KEY, "discourse_text")
    pairs = pending.join(essay_context(essays, model).hint("merge"), "essay_id", "inner")
    fresh = score_pairs(pairs, model, (fold,), KEY).select(*KEY, *label_columns(F.col("probs")[0]))
    run_id = f"resume-{uuid.uuid4().hex[:12]}"
    new_rows = fresh.select(
        F.lit(run_id).alias("run_id"), F.lit(model_id).alias("model_id"), F.lit(fold).alias("fold"),
        "discourse_id", "essay_id", "seq", "input_sha", *RESULT_CLASSES,
        F.current_timestamp().alias("scored_at"))
    written = results.write(new_rows, f"run_id={run_id}")
    fresh_out = written.select(*KEY, F.lit("new").alias("source"), *RESULT_CLASSES)
    complete = write_parquet(kept.unionByName(fresh_out), f"{out}/results")
    results.merge(lambda rows: P.latest_usable(rows, ["model_id", "fold", *KEY]))
    return complete
