"""Bulk scoring straight from files: discourse CSVs and a folder of essays in, one result CSV out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quillspark.backends.base import Backend
from quillspark.operators import prepare
from quillspark.operators.scoring import essay_context, fold_zero_columns, score_pairs
from quillspark.plans.common import default_model, output_dir, write_parquet
from quillspark.schemas import RESULT_CLASSES
from quillspark.sources.discourses import read_discourses
from quillspark.sources.essays import essays_from_files, read_essay_folder
from quillspark.sources.results import read_results_csv, write_ordered_csv


def score_files(spark: SparkSession, discourse_files: Sequence[str], essay_folder: str, out: str | None = None,
                model: Backend | None = None) -> DataFrame:
    """Score every passage of some CSV files against the essays of a folder, with fold 0.

    Writes ``results.csv``, one file ordered by essay id and then as the passages stand in their files, and ``rejects`` (rows that
    cannot be scored, with the first failing reason) below ``out``; returns the results as read from that file.
    """
    model = default_model(model)
    out = output_dir(spark, "score_files", out)
    passages = write_parquet(read_discourses(spark, *discourse_files), f"{out}/passages")
    essays = write_parquet(essays_from_files(read_essay_folder(spark, essay_folder)), f"{out}/essays")
    write_parquet(prepare.passage_rejects(passages, essays), f"{out}/rejects")
    keep = ["file_name", *prepare.ROW_ID]
    pairs = prepare.join_essays(prepare.scorable(passages).select(*keep, "discourse_text"), essay_context(essays, model))
    scored = fold_zero_columns(score_pairs(pairs, model, (0,), keep), keep)
    write_ordered_csv(scored, f"{out}/results.csv", ["discourse_id", *RESULT_CLASSES], ["essay_id", "file_name", "seq"])
    return read_results_csv(spark, f"{out}/results.csv", ["discourse_id"], RESULT_CLASSES)
