"""Scoring operators: passages against essays, with one fold or several."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.backends.base import Backend
from quillspark.functions.text import model_input
from quillspark.functions.vectors import fold_mean, label_columns
from quillspark.operators.inference import fold_probabilities, kept_text, with_essay_token_ids
from quillspark.operators.prepare import ROW_ID, join_essays, scorable


def essay_context(essays: DataFrame, model: Backend, key: Sequence[str] = ("essay_id",), spread: bool = True) -> DataFrame:
    """What each passage needs of its essay: its first token ids, its first words, or its whole text.

    Subword tokenizers take far longer than reading does. So essays are dealt to all tasks first, however few files hold them, unless ``spread`` is off.
    """
    texts = essays.select(*key, kept_text("essay_text", model).alias("essay_text"))
    if not model.separable:
        return texts
    if spread and model.by_words:
        texts = texts.repartition(F.xxhash64(*key))
    return with_essay_token_ids(texts, model).select(*key, "essay_ids")


def joined_input(pairs: DataFrame, model: Backend) -> DataFrame:
    """Add ``model_input`` to rows with a passage and its essay's context, if the model reads them as one text."""
    if model.separable:
        return pairs
    return pairs.withColumn("model_input", model_input(kept_text("discourse_text", model), F.col("essay_text")))


def score_pairs(pairs: DataFrame, model: Backend, folds: Sequence[int], keep: Sequence[str]) -> DataFrame:
    """Add ``probs`` (folds x classes, model order) to rows that carry text and essay context."""
    return joined_input(pairs, model).select(*keep, fold_probabilities(pairs, model, folds).alias("probs"))


def score_passages(passages: DataFrame, essays: DataFrame, model: Backend,
                   folds: Sequence[int] = (0,)) -> DataFrame:
    """Score every scorable passage row against its stored essay.

    One row per scorable input row (repeats kept): the row key and ``probs``.  The join is a
    shuffle (sort-merge) join on essay id: scoring then runs in the join's tasks, whose
    number follows ``spark.sql.shuffle.partitions`` rather than the layout of the input
    files, and AQE splits the partition of an essay that holds a large share of all rows.
    The essay side carries at most ``max_length - 2`` token ids per essay, not its text.
    """
    rows = scorable(passages).select(*ROW_ID, "discourse_text")
    pairs = join_essays(rows, essay_context(essays, model))
    return score_pairs(pairs, model, folds, ROW_ID)


def fold_zero_columns(scored: DataFrame, keep: Sequence[str] = ROW_ID) -> DataFrame:
    """Result columns of the first scored fold."""
    return scored.select(*keep, *label_columns(F.col("probs")[0]))


def ensemble_columns(scored: DataFrame, keep: Sequence[str] = ROW_ID) -> DataFrame:
    """Result columns of the unweighted mean of per-fold probabilities (never of logits)."""
    return scored.select(*keep, *label_columns(fold_mean(F.col("probs"))))


def long_fold_columns(scored: DataFrame, folds: Sequence[int], keep: Sequence[str] = ROW_ID) -> DataFrame:
    """One row per input row and fold, in long form."""
    fold_ids = F.array(*[F.lit(int(f)) for f in folds])
    exploded = scored.select(*keep, F.explode(F.arrays_zip(fold_ids.alias("fold"), F.col("probs").alias("p"))).alias("_f"))
    return exploded.select(*keep, F.col("_f.fold").alias("fold"), *label_columns(F.col("_f.p")))
