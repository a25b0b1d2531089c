"""Upload validation: four gates in order, judged for many uploads in one aggregation.

Gates (first failure wins): 'empty' (no header record), 'malformed' (a record with more or
fewer fields than the header, or an unclosed quote), 'missing_columns', 'invalid_types',
'too_many_essays'.  Every gate is computed per upload from its own records only, so the
verdict does not depend on which other uploads share the run or the stream batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillspark.schemas import ESSAY_LIMIT, VALID_TYPES
from quillspark.sources.uploads import missing_columns

NULL_LABEL = "<null>"


def _records(parsed: DataFrame) -> DataFrame:
    """Every data record with its problem and the four columns by header name."""
    rec = parsed.where(F.col("header").isNotNull()).select(
        "upload_id", "header", F.posexplode("records").alias("row_no", "r"))
    n_fields = F.size("r.fields")
    n_expected = F.size("header")
    problem = (F.when(F.col("r.unclosed"), F.lit("unclosed_quote"))
               .when(n_fields > n_expected, F.lit("too_many_fields"))
               .when(n_fields < n_expected, F.lit("too_few_fields")))

    def by_name(name: str) -> F.Column:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("r.fields"), pos)).alias(name)

    return rec.select("upload_id", F.col("row_no").cast("int").alias("row_no"), problem.alias("problem"),
                      by_name("essay_id"), by_name("discourse_type"))


def is_valid_type(col: F.Column) -> F.Column:
    return F.coalesce(col.isin(list(VALID_TYPES)), F.lit(False))


def upload_facts(parsed: DataFrame) -> DataFrame:
    """Per upload: header facts, record counts, essay counts and invalid types in first-seen order."""
    rec = _records(parsed)
    counts = rec.groupBy("upload_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("problem").isNotNull()).alias("n_bad"),
        F.countDistinct("essay_id").alias("n_essays"),
        F.count_if(F.col("essay_id").isNull()).alias("n_null_essay"))
    first_seen = (rec.where(~is_valid_type(F.col("discourse_type")))
                  .groupBy("upload_id", "discourse_type").agg(F.min("row_no").alias("_first")))
    bad = first_seen.groupBy("upload_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_first"),
                                             F.coalesce(F.col("discourse_type"), F.lit(NULL_LABEL)).alias("t")))).alias("_bad"))
    facts = (parsed.select("upload_id", "uploaded_at", "header")
             .join(counts, "upload_id", "left").join(bad, "upload_id", "left"))
    return facts.select(
        "upload_id", "uploaded_at", "header",
        F.col("header").isNull().alias("is_empty"),
        F.coalesce(F.col("n_records"), F.lit(0)).alias("n_records"),
        F.coalesce(F.col("n_bad"), F.lit(0)).alias("n_bad"),
        F.coalesce(F.col("n_essays"), F.lit(0)).alias("n_essays"),
        F.coalesce(F.col("n_null_essay"), F.lit(0)).alias("n_null_essay"),
        F.when(F.col("header").isNotNull(), missing_columns(F.col("header"))).alias("missing"),
        F.coalesce(F.transform("_bad", lambda s: s["t"]), F.array().cast("array<string>")).alias("bad_types"))


def judge(facts: DataFrame, limit: int = ESSAY_LIMIT) -> DataFrame:
    """The verdict per upload: status, first failed rule and its detail."""
    rule = (F.when(F.col("is_empty"), F.lit("empty"))
            .when(F.col("n_bad") > 0, F.lit("malformed"))
            .when(F.size("missing") > 0, F.lit("missing_columns"))
            .when(F.size("bad_types") > 0, F.lit("invalid_types"))
            .when(F.col("n_essays") > limit, F.lit("too_many_essays")))
    detail = (F.when(rule == "missing_columns", F.array_join("missing", ", "))
              .when(rule == "invalid_types", F.array_join("bad_types", ", "))
              .when(rule == "too_many_essays", F.col("n_essays").cast("string")))
    return facts.select(
        "upload_id", "uploaded_at",
        F.when(rule.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        rule.alias("rule"), detail.alias("detail"), "n_records")


def validation_report(parsed: DataFrame, limit: int = ESSAY_LIMIT) -> DataFrame:
    return judge(upload_facts(parsed), limit)


def invalid_types(facts: DataFrame) -> DataFrame:
    """Per well-formed upload with all required columns: its invalid types and the message."""
    ok = (~F.col("is_empty")) & (F.col("n_bad") == 0) & (F.size("missing") == 0) & (F.size("bad_types") > 0)
    return facts.where(ok).select("upload_id", "bad_types", F.array_join("bad_types", ", ").alias("message"))


def essay_limit(facts: DataFrame, limit: int = ESSAY_LIMIT) -> DataFrame:
    """Per well-formed upload whose header has essay_id: distinct essays, null ids, pass flag."""
    has_id = F.array_contains(F.col("header"), F.lit("essay_id"))
    ok = (~F.col("is_empty")) & (F.col("n_bad") == 0) & F.coalesce(has_id, F.lit(False))
    return facts.where(ok).select("upload_id", F.col("n_essays").cast("bigint").alias("n_essays"),
                                  F.col("n_null_essay").cast("bigint").alias("n_null_essay"),
                                  (F.col("n_essays") <= limit).alias("passes"))


def upload_missing_columns(facts: DataFrame) -> DataFrame:
    return facts.where(~F.col("is_empty") & (F.size("missing") > 0)).select("upload_id", "missing")


def utc_day(moment: Column) -> Column:
    """The date in UTC, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def validation_summary(report: DataFrame) -> DataFrame:
    """Daily counts of uploads by outcome ('accepted' or the failed rule) and their data records."""
    outcome = F.coalesce(F.col("rule"), F.lit("accepted"))
    n_rows = F.when(F.col("rule").isin("empty", "malformed"), F.lit(0)).otherwise(F.col("n_records"))
    return (report.select(utc_day(F.col("uploaded_at")).alias("day"), outcome.alias("outcome"), n_rows.alias("_rows"))
            .groupBy("day", "outcome")
            .agg(F.count("*").alias("n_uploads"), F.sum("_rows").cast("bigint").alias("n_rows")))


def sequence_rows(rows: DataFrame) -> DataFrame:
    """seq = number of earlier records of the same upload with the same essay id.

    The window is partitioned by upload and essay, and one upload is one bounded file.
    """
    w = Window.partitionBy("upload_id", "essay_id").orderBy("row_no")
    return rows.where(F.col("essay_id").isNotNull()).withColumn("seq", (F.row_number().over(w) - 1).cast("int"))
