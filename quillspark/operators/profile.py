"""Profiling of the passage table and model inputs: sizes, skew, labels, duplicates, lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.functions.text import normalize_newlines, strip_edges, token_count
from quillspark.operators.prepare import ROW_ID, join_essays, scorable
from quillspark.schemas import MAX_LENGTH, VALID_TYPES


def invalid_type_rows(passages: DataFrame) -> DataFrame:
    """Rows whose type is null or not exactly one of the seven valid types."""
    valid = F.coalesce(F.col("discourse_type").isin(list(VALID_TYPES)), F.lit(False))
    return passages.where(~valid).select(*ROW_ID, "discourse_type")


def duplicate_discourse_ids(passages: DataFrame) -> DataFrame:
    """Discourse ids carried by two or more distinct rows, with essays and extra exact copies."""
    counted = passages.groupBy(*passages.columns).agg(F.count("*").alias("_mult"))
    return (counted.groupBy("discourse_id")
            .agg(F.count("*").alias("n_rows"), F.countDistinct("essay_id").alias("n_essays"),
                 (F.sum("_mult") - F.count("*")).alias("exact_copies"))
            .where(F.col("n_rows") >= 2))


def label_distribution_by_type(passages: DataFrame) -> DataFrame:
    """Training-label counts per discourse type, and their share of that type's rows."""
    rows = passages.distinct().where((F.col("split") == "train") & F.col("discourse_effectiveness").isNotNull())
    counts = rows.groupBy("discourse_type", F.col("discourse_effectiveness").alias("label")).agg(F.count("*").alias("n"))
    # The window runs over the few aggregated (type, label) rows only.
    per_type = Window.partitionBy("discourse_type")
    return counts.select("discourse_type", "label", "n", (F.col("n") / F.sum("n").over(per_type)).alias("share"))


def essay_passage_stats(passages: DataFrame) -> DataFrame:
    """Per essay: distinct rows, words, distinct types, the first type and the largest seq."""
    rows = passages.distinct().where(F.col("essay_id").isNotNull())
    first = F.min_by(F.col("discourse_type"), F.struct("seq", "discourse_id", "discourse_type"))
    return (rows.groupBy("essay_id")
            .agg(F.count("*").alias("n_passages"),
                 F.coalesce(F.sum(token_count(F.col("discourse_text"))), F.lit(0)).cast("bigint").alias("n_words"),
                 F.countDistinct("discourse_type").alias("n_types"),
                 first.alias("first_type"),
                 F.max("seq").alias("max_seq")))


def passages_per_essay(passages: DataFrame) -> DataFrame:
    rows = passages.distinct().where(F.col("essay_id").isNotNull())
    return rows.groupBy("essay_id").agg(F.count("*").alias("n_passages"))


def top_essays_by_passages(passages: DataFrame, k: int = 10) -> DataFrame:
    """The k essays with the most distinct rows (ties by essay id), ranked 1..k.

    ``orderBy().limit()`` plans a per-partition top-k and a final merge, so only k rows per
    partition move; the rank is numbered over those k rows.
    """
    top = passages_per_essay(passages).orderBy(F.desc("n_passages"), F.asc("essay_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_passages"), F.asc("essay_id")))
    return top.select(rank.cast("int").alias("rank"), "essay_id", "n_passages")


def approx_distinct_essays(passages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per split: HyperLogLog++ estimate of distinct essay ids and the exact row count."""
    return (passages.groupBy("split")
            .agg(F.approx_count_distinct("essay_id", rsd).cast("double").alias("approx_essays"),
                 F.count("*").alias("exact_rows")))


def input_token_counts(passages: DataFrame, essays: DataFrame) -> DataFrame:
    """Token counts of each scorable row's model input, before truncation.

    Tokens never span the separator, so the input's count is the passage's count, one for
    the separator, and the essay's count, which is computed once per essay.
    """
    essay_tokens = essays.select("essay_id", token_count(F.col("essay_text")).alias("_essay_tokens"))
    rows = scorable(passages).select(*ROW_ID, token_count(F.col("discourse_text")).alias("passage_tokens"))
    return (join_essays(rows, essay_tokens)
            .select(*ROW_ID, "passage_tokens",
                    (F.col("passage_tokens") + 1 + F.col("_essay_tokens")).alias("total_tokens")))


def truncated_inputs(passages: DataFrame, essays: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Inputs longer than the model takes, how much essay survives, and whether [SEP] is cut."""
    room = max_length - 2
    counts = input_token_counts(passages, essays).where(F.col("total_tokens") > room)
    return counts.select(
        "discourse_id", "essay_id", "seq",
        F.col("total_tokens").cast("int").alias("total_tokens"),
        F.col("passage_tokens").cast("int").alias("passage_tokens"),
        F.greatest(F.lit(0), F.lit(room) - F.col("passage_tokens") - 1).cast("int").alias("kept_essay_tokens"),
        (F.col("passage_tokens") >= room).alias("separator_lost"))


def input_length_quantiles(passages: DataFrame, essays: DataFrame, max_length: int = MAX_LENGTH,
                           accuracy: int = 10000) -> DataFrame:
    """n, approximate p50/p90/p99, exact max and the share of inputs the limit truncates."""
    counts = input_token_counts(passages, essays)
    q = F.percentile_approx("total_tokens", [0.5, 0.9, 0.99], accuracy)
    return (counts.agg(F.count("*").alias("n"), q.alias("_q"), F.max("total_tokens").alias("max"),
                       F.avg((F.col("total_tokens") > max_length - 2).cast("double")).alias("share_truncated"))
            .select("n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99"), F.col("max").cast("int").alias("max"),
                    "share_truncated"))


def passage_not_in_essay(passages: DataFrame, essays: DataFrame) -> DataFrame:
    """Scorable rows whose edge-trimmed, LF-normalised text is not a substring of the essay."""
    rows = scorable(passages).select(*ROW_ID, strip_edges(normalize_newlines(F.col("discourse_text"))).alias("_t"))
    joined = join_essays(rows, essays.select("essay_id", "essay_text"))
    found = (F.col("_t") == "") | F.col("essay_text").contains(F.col("_t"))
    return joined.where(~found).select(*ROW_ID, F.length("_t").alias("text_chars"))
