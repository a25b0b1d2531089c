"""Preparation operators: scorable rows, rejects, the essay lookup, rebuilt essays, templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark import schemas
from quillspark.functions.text import TOKEN_PATTERN, first_words, normalize_newlines

ROW_ID = ["discourse_id", "essay_id", "seq"]


def join_essays(rows: DataFrame, essay_side: DataFrame, on="essay_id", how: str = "inner") -> DataFrame:
    """Join passage rows to per-essay data as a shuffle (sort-merge) join on the essay key.

    The passage side is the large one and one essay may hold a large share of its rows;
    broadcasting it would copy that table to every task, and a hash table with thousands of
    rows under one key is slow to probe.  A sort-merge join lets AQE split the partition of
    a hot essay instead.
    """
    return rows.join(essay_side.hint("merge"), on, how)


def scorable(passages: DataFrame) -> DataFrame:
    """Rows that can be scored once their essay is found: essay id and text both present."""
    return passages.where(F.col("essay_id").isNotNull() & F.col("discourse_text").isNotNull())


def passage_rejects(passages: DataFrame, essays: DataFrame) -> DataFrame:
    """Rows that cannot be scored, with the first reason that applies.

    Reasons, in order: 'null_essay_id', 'null_text', 'missing_essay'.  Only essay ids are
    joined, so the lookup stays narrow whatever the size of the essays.
    """
    known = essays.select("essay_id", F.lit(True).alias("_has_essay"))
    reason = (F.when(F.col("essay_id").isNull(), F.lit("null_essay_id"))
              .when(F.col("discourse_text").isNull(), F.lit("null_text"))
              .when(F.col("_has_essay").isNull(), F.lit("missing_essay")))
    return (passages.select(*ROW_ID, "discourse_text")
            .join(known, "essay_id", "left")
            .select(*ROW_ID, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def attach_essays(passages: DataFrame, essays: DataFrame, strict: bool = False) -> DataFrame:
    """Pair each passage row that has an essay id with its stored essay text (exact match).

    In strict mode a row whose essay is missing fails the job, naming missing ids; the check
    is an anti join, so it cannot be pruned away by a later projection.
    """
    with_id = passages.where(F.col("essay_id").isNotNull())
    if strict:
        missing = (with_id.select("essay_id").join(essays.select("essay_id"), "essay_id", "left_anti")
                   .distinct().limit(5).collect())
        if missing:
            names = ", ".join(sorted(r["essay_id"] for r in missing))
            raise ValueError(f"passages refer to missing essays: {names}")
    return (join_essays(with_id.select(*ROW_ID, "discourse_text"), essays.select("essay_id", "essay_text"))
            .select(*ROW_ID, "discourse_text", "essay_text"))


def orphan_passages(passages: DataFrame, essays: DataFrame) -> DataFrame:
    """Distinct passage rows with no essay id ('null_essay_id') or no stored essay ('missing_essay')."""
    known = essays.select("essay_id", F.lit(True).alias("_has_essay"))
    reason = (F.when(F.col("essay_id").isNull(), F.lit("null_essay_id"))
              .when(F.col("_has_essay").isNull(), F.lit("missing_essay")))
    return (passages.distinct()
            .join(known, "essay_id", "left")
            .select(*ROW_ID, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unreferenced_essays(essays: DataFrame, passages: DataFrame) -> DataFrame:
    """Essays no passage row refers to, with their length in code points."""
    used = passages.select("essay_id").where(F.col("essay_id").isNotNull()).distinct()
    return (essays.join(used, "essay_id", "left_anti")
            .select("essay_id", F.length("essay_text").alias("n_chars")))


def _ordered_text(parts: str, separator: str, terminate: bool) -> F.Column:
    """Join sorted (seq, ..., text) structs, with the separator between or after each piece."""
    texts = F.transform(F.col(parts), lambda s: s["text"])
    if terminate:
        return F.array_join(F.transform(texts, lambda t: F.concat(t, F.lit(separator))), "")
    return F.array_join(texts, separator)


# Passages per first-level block when rebuilding an essay.
BLOCK_ROWS = 1024


def rebuild_essays(passages: DataFrame, terminate: bool, key: tuple[str, ...] = ("essay_id",),
                   distinct_rows: bool = True, normalize: bool | None = None) -> DataFrame:
    """Rebuild each essay from its passage rows in seq order.

    ``terminate`` False joins texts with '\\n' between them; True puts '\\n' after each.
    With ``distinct_rows`` exact repeated rows count once.  Ties in seq are broken by
    discourse id and text, so the result never depends on row order or partitioning.
    Rows with null text are left out and flag their essay in ``has_gaps``.

    The concatenation runs in two levels (blocks of consecutive seq, then the blocks), so an
    essay with very many passages is never gathered into one list of rows.

    Output: key columns, n_passages, has_gaps, essay_text.
    """
    if normalize is None:
        normalize = terminate
    rows = passages.distinct() if distinct_rows else passages
    rows = rows.where(F.col("essay_id").isNotNull())
    text = F.col("discourse_text")
    piece = F.when(text.isNotNull(), F.struct(F.col("seq"), F.col("discourse_id"), text.alias("text")))
    block = F.floor(F.col("seq") / F.lit(BLOCK_ROWS)).alias("_block")
    sep = "\n"
    blocks = (rows.groupBy(*key, block)
              .agg(F.array_sort(F.collect_list(piece)).alias("_parts"),
                   F.count(text).alias("_n"),
                   F.max(text.isNull().cast("int")).alias("_gaps"))
              .select(*key, "_block", "_n", "_gaps", _ordered_text("_parts", sep, terminate).alias("_text")))
    block_text = F.when(F.col("_n") > 0, F.struct(F.col("_block"), F.col("_text").alias("text")))
    whole = (blocks.groupBy(*key)
             .agg(F.array_sort(F.collect_list(block_text)).alias("_parts"),
                  F.sum("_n").alias("n_passages"),
                  (F.max("_gaps") > 0).alias("has_gaps"))
             .where(F.col("n_passages") > 0))
    essay = F.array_join(F.transform(F.col("_parts"), lambda s: s["text"]), "" if terminate else sep)
    if normalize:
        essay = normalize_newlines(essay)
    return whole.select(*key, "n_passages", "has_gaps", essay.alias("essay_text"))


def essay_heads(passages: DataFrame, words: int) -> DataFrame:
    """The beginnings of all essays, rebuilt as by ``rebuild_essays`` with ``terminate``: the same first ``words`` words.

    Every passage that isn't blank holds a word, so an essay's first ``words`` of those are enough. Tasks drop
    the others before any shuffle, and no essay is gathered, however many passages it has. Blank passages, which add no words, come last.
    """
    rows = scorable(passages).select(*ROW_ID, "discourse_text").distinct()
    blank = ~F.col("discourse_text").rlike(TOKEN_PATTERN)
    place = F.row_number().over(Window.partitionBy("essay_id").orderBy(blank, "seq", "discourse_id", "discourse_text"))
    first = rows.withColumn("_place", place).where(F.col("_place") <= words)
    parts = first.groupBy("essay_id").agg(F.array_sort(F.collect_list(F.struct("_place", first_words(F.col("discourse_text"), words).alias("text")))).alias("_parts"))
    return parts.select("essay_id", normalize_newlines(_ordered_text("_parts", "\n", True)).alias("essay_text"))


def essay_manifest(passages: DataFrame) -> DataFrame:
    """Per non-null essay id: its row count (repeats included) and discourse ids in seq order.

    Ids are gathered in two levels (blocks of consecutive seq, then the blocks), so an essay
    with very many rows is never collected as one list of rows by one task.
    """
    rows = passages.where(F.col("essay_id").isNotNull()).select("essay_id", "seq", "discourse_id")
    block = F.floor(F.col("seq") / F.lit(BLOCK_ROWS)).alias("_block")
    blocks = (rows.groupBy("essay_id", block)
              .agg(F.array_sort(F.collect_list(F.struct("seq", "discourse_id"))).alias("_ids"), F.count("*").alias("_n"))
              .select("essay_id", "_block", "_n", F.transform("_ids", lambda s: s["discourse_id"]).alias("_ids")))
    whole = blocks.groupBy("essay_id").agg(
        F.sum("_n").alias("n_rows"), F.array_sort(F.collect_list(F.struct("_block", "_ids"))).alias("_parts"))
    return whole.select("essay_id", "n_rows", F.flatten(F.transform("_parts", lambda s: s["_ids"])).alias("discourse_ids"))


def prediction_template(passages: DataFrame, with_text: bool = False) -> DataFrame:
    """One unscored row per input row: discourse_id (and its text, second), null scores."""
    cols = [F.col("discourse_id")]
    if with_text:
        cols.append(F.col("discourse_text"))
    cols += [F.lit(None).cast("double").alias(c) for c in schemas.RESULT_CLASSES]
    return passages.select(*cols)


def zero_submission(passages: DataFrame) -> DataFrame:
    """One row per input row with integer zero scores."""
    return passages.select("discourse_id", *[F.lit(0).cast("int").alias(c) for c in schemas.RESULT_CLASSES])


def drop_label(labelled: DataFrame, label: str = "discourse_effectiveness") -> DataFrame:
    """Remove the training label, failing when the input has no such column."""
    if label not in labelled.columns:
        raise ValueError(f"input has no column named {label}")
    return labelled.drop(label)
