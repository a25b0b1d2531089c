"""Jobs over uploaded CSV files: parsing, validation, positions, stacking and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.backends.base import Backend
from quillspark.functions.text import is_safe_id
from quillspark.operators import validate as V
from quillspark.operators.prepare import rebuild_essays
from quillspark.operators.scoring import essay_context, score_pairs
from quillspark.functions.vectors import label_columns
from quillspark.plans.common import default_model, output_dir, write_parquet, write_sorted
from quillspark.sources import tables
from quillspark.sources.uploads import malformed_upload_rows as _malformed
from quillspark.sources.uploads import parse_uploads, upload_rows


def parsed_uploads(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Uploads split into header and records once, stored so later steps do not re-parse."""
    out = output_dir(spark, "parsed_uploads", out)
    return write_parquet(parse_uploads(tables.upload_files(spark, tables_dir)), f"{out}/parsed")


def _well_formed_rows(parsed: DataFrame, facts: DataFrame) -> DataFrame:
    ok = facts.where(~F.col("is_empty") & (F.col("n_bad") == 0)).select("upload_id")
    return upload_rows(parsed.join(ok, "upload_id", "left_semi"))


def validate_uploads(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Judge every upload against the four gates; write the report and the accepted rows."""
    out = output_dir(spark, "validate_uploads", out)
    parsed = parsed_uploads(spark, tables_dir, out)
    facts = write_parquet(V.upload_facts(parsed), f"{out}/facts")
    report = write_parquet(V.judge(facts), f"{out}/report")
    accepted = report.where(F.col("status") == "accepted").select("upload_id")
    write_parquet(upload_rows(parsed.join(accepted, "upload_id", "left_semi")), f"{out}/accepted_rows")
    return report.select("upload_id", "status", "rule", "detail")


def upload_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_uploads(spark, tables_dir)
    return V.validation_summary(V.validation_report(parsed))


def malformed_upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _malformed(parsed_uploads(spark, tables_dir))


def upload_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.upload_missing_columns(V.upload_facts(parsed_uploads(spark, tables_dir)))


def invalid_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.invalid_types(V.upload_facts(parsed_uploads(spark, tables_dir)))


def essay_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.essay_limit(V.upload_facts(parsed_uploads(spark, tables_dir)))


def read_upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of every upload that is neither empty nor malformed, columns by header name."""
    parsed = parsed_uploads(spark, tables_dir)
    return _well_formed_rows(parsed, V.upload_facts(parsed))


def sequence_discourses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's position among its upload's records with the same essay id, from file order."""
    parsed = parsed_uploads(spark, tables_dir)
    facts = V.upload_facts(parsed).where(F.array_contains(F.col("header"), F.lit("essay_id")))
    rows = _well_formed_rows(parsed, facts)
    return V.sequence_rows(rows).select("upload_id", "row_no", "essay_id", "seq")


def combine_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped passage table stacked with every parsed upload row, by column name."""
    passages = tables.passages(spark, tables_dir).drop("split").withColumn("source", F.lit("passages"))
    uploads = read_upload_rows(spark, tables_dir).withColumnRenamed("upload_id", "source")
    stacked = passages.unionByName(uploads, allowMissingColumns=True)
    return stacked.select("source", "row_no", "discourse_id", "essay_id", "seq", "discourse_text",
                          "discourse_type", "discourse_effectiveness")


def score_uploads(spark: SparkSession, tables_dir: str, out: str | None = None,
                  model: Backend | None = None) -> DataFrame:
    """Score every passage of each accepted upload against essays rebuilt from its own rows.

    Writes the validation report, the accepted rows, rejected rows, the rebuilt essays keyed by
    upload and essay (with a flag telling whether the id is safe as a file name), and the
    results as one table ordered by upload, essay id and seq.
    """
    model = default_model(model)
    out = output_dir(spark, "score_uploads", out)
    parsed = parsed_uploads(spark, tables_dir, out)
    report = write_parquet(V.validation_report(parsed), f"{out}/report")
    accepted = report.where(F.col("status") == "accepted").select("upload_id")
    accepted_rows = write_parquet(upload_rows(parsed.join(accepted, "upload_id", "left_semi")), f"{out}/accepted_rows")
    rows = V.sequence_rows(accepted_rows)
    rejects = (accepted_rows.where(F.col("essay_id").isNull())
               .select("upload_id", "row_no", F.lit("null_essay_id").alias("reason"))
               .unionByName(rows.where(F.col("discourse_text").isNull())
                            .select("upload_id", "row_no", F.lit("null_text").alias("reason"))))
    write_parquet(rejects, f"{out}/rejects")
    key = ("upload_id", "essay_id")
    rebuilt = rebuild_essays(rows, terminate=True, key=key, distinct_rows=False)
    essays = write_parquet(rebuilt.withColumn("safe_id", is_safe_id(F.col("essay_id"))), f"{out}/essays")
    context = essay_context(essays, model, key)
    pairs = rows.where(F.col("discourse_text").isNotNull()).join(context.hint("merge"), list(key), "inner")
    keep = ["upload_id", "discourse_id", "essay_id", "seq"]
    scored = score_pairs(pairs, model, (0,), keep).select(*keep, *label_columns(F.col("probs")[0]))
    return write_sorted(scored, f"{out}/results", ["upload_id", "essay_id", "seq"])



