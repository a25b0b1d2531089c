"""Analytics over stored per-fold results: latest usable rows, ensembles, drift and coverage.

A stored row is *usable* when its three probabilities are all present and not NaN.  Where
several usable rows exist for one model, fold and passage row, the one with the latest
``scored_at`` wins, ties going to the highest ``run_id``.  Every selection is one
aggregation with ``max_by`` over a composite ordering, so it combines map-side and needs
a single shuffle on the row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.functions.text import input_sha
from quillspark.operators.prepare import ROW_ID, join_essays, scorable
from quillspark.schemas import LABELS, RESULT_CLASSES

PRED_KEY = ["essay_id", "seq", "discourse_id"]
STORED_COLUMNS = ["model_id", "fold", "essay_id", "seq", "discourse_id", "run_id", "input_sha",
                  *RESULT_CLASSES, "scored_at"]


def is_usable(prefix: str = "") -> Column:
    cond = F.lit(True)
    for c in RESULT_CLASSES:
        col = F.col(prefix + c)
        cond = cond & col.isNotNull() & ~F.isnan(col)
    return cond


def latest_usable(stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per ``key``, the usable stored row with the latest scored_at (ties: highest run_id)."""
    value_cols = [c for c in STORED_COLUMNS if c not in key]
    order = F.struct(F.col("scored_at"), F.col("run_id"), F.col("input_sha"), *[F.col(c) for c in RESULT_CLASSES])
    best = (stored.where(is_usable())
            .groupBy(*key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_best")))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def latest_fold_predictions(stored: DataFrame) -> DataFrame:
    """The latest usable row per model, fold and passage row."""
    key = ["model_id", "fold", *PRED_KEY]
    return latest_usable(stored, key).select(*STORED_COLUMNS)


def model_fold_latest(stored: DataFrame, model_id: str, fold: int | None = None) -> DataFrame:
    """Latest usable rows of one model (and one fold, if given), keyed by fold and row."""
    rows = stored.where(F.col("model_id") == model_id)
    if fold is not None:
        rows = rows.where(F.col("fold") == fold)
    return latest_usable(rows, ["fold", *PRED_KEY])


def ensemble_mean(stored: DataFrame, model_id: str) -> DataFrame:
    """Unweighted mean over the folds found of each class probability, per passage row."""
    per_fold = model_fold_latest(stored, model_id)
    return (per_fold.groupBy(*PRED_KEY)
            .agg(F.count("*").cast("int").alias("n_folds"), *[F.avg(c).alias(c) for c in RESULT_CLASSES])
            .select("discourse_id", "essay_id", "seq", "n_folds", *RESULT_CLASSES))


def fold_disagreement(stored: DataFrame, model_id: str, folds: Sequence[int] = (0, 1, 2)) -> DataFrame:
    """Per row scored by every fold: max minus min of each class, and the largest spread."""
    per_fold = model_fold_latest(stored, model_id).where(F.col("fold").isin(list(folds)))
    spreads = [(F.max(c) - F.min(c)).alias(f"spread_{c.lower()}") for c in RESULT_CLASSES]
    out = (per_fold.groupBy(*PRED_KEY)
           .agg(F.count("*").alias("_n"), *spreads)
           .where(F.col("_n") == len(folds)))
    names = [f"spread_{c.lower()}" for c in RESULT_CLASSES]
    return out.select("discourse_id", "essay_id", "seq", *names,
                      F.greatest(*[F.col(n) for n in names]).alias("max_spread"))


def model_agreement(stored: DataFrame, model_a: str, model_b: str, fold: int = 0) -> DataFrame:
    """Per row both models scored: model_a minus model_b for each class, and the largest gap."""
    a = model_fold_latest(stored, model_a, fold).select(*PRED_KEY, *[F.col(c).alias(f"a_{c}") for c in RESULT_CLASSES])
    b = model_fold_latest(stored, model_b, fold).select(*PRED_KEY, *[F.col(c).alias(f"b_{c}") for c in RESULT_CLASSES])
    diffs = [(F.col(f"a_{c}") - F.col(f"b_{c}")).alias(f"diff_{c.lower()}") for c in RESULT_CLASSES]
    joined = a.join(b, PRED_KEY, "inner").select(*PRED_KEY, *diffs)
    names = [f"diff_{c.lower()}" for c in RESULT_CLASSES]
    return joined.select("discourse_id", "essay_id", "seq", *names,
                         F.greatest(*[F.abs(F.col(n)) for n in names]).alias("max_abs_diff"))


def labelled_predictions(stored: DataFrame, passages: DataFrame, fold: int = 0) -> DataFrame:
    """Each model's latest usable results of one fold that have a training label, with that ``label``."""
    labels = (passages.distinct()
              .where((F.col("split") == "train") & F.col("discourse_effectiveness").isin(list(LABELS)))
              .select(*PRED_KEY, F.col("discourse_effectiveness").alias("label")))
    preds = latest_usable(stored.where(F.col("fold") == fold), ["model_id", *PRED_KEY])
    return preds.join(labels, PRED_KEY, "inner")


def log_loss_by_model(stored: DataFrame, passages: DataFrame, fold: int = 0) -> DataFrame:
    """Mean multi-class log loss of each model's latest usable fold results on training labels."""
    total = F.col("Ineffective") + F.col("Adequate") + F.col("Effective")
    p_true = (F.when(F.col("label") == "Ineffective", F.col("Ineffective"))
              .when(F.col("label") == "Adequate", F.col("Adequate"))
              .otherwise(F.col("Effective")))
    loss = -F.log(F.greatest(p_true / total, F.lit(1e-15)))
    return (labelled_predictions(stored, passages, fold)
            .groupBy("model_id")
            .agg(F.count("*").alias("n"), F.avg(loss).alias("log_loss")))


def calibration_by_model(stored: DataFrame, passages: DataFrame, fold: int = 0) -> DataFrame:
    """Mean predicted probability against the observed share of each class, in ten bands of probability.

    Bands are set by comparing with their lower bounds, as multiplying by ten can round a probability up into
    the next band. Values below 0 count in the first band, 1 and more in the last.
    """
    per_class = F.explode(F.array(*[F.struct(F.lit(c).alias("class"), F.col(c).alias("p")) for c in RESULT_CLASSES]))
    rated = labelled_predictions(stored, passages, fold).select("model_id", "label", per_class.alias("rated")).select(
        "model_id", "label", "rated.*")
    band = sum((F.col("p") >= b / 10).cast("int") for b in range(1, 10))
    return (rated.groupBy("model_id", "class", band.alias("band"))
            .agg(F.count("*").alias("n"), F.avg("p").alias("mean_probability"),
                 F.avg((F.col("label") == F.col("class")).cast("int")).alias("observed_share")))


def run_summary(stored: DataFrame) -> DataFrame:
    """Per run and model: rows written, distinct rows, unscored (NaN or null) rows, essays, folds, time span.

    Exact repeats are collapsed first with their multiplicity, so both the raw and the
    distinct counts come from one pass.
    """
    any_nan = F.lit(False)
    any_null = F.lit(False)
    for c in RESULT_CLASSES:
        any_nan = any_nan | F.coalesce(F.isnan(F.col(c)), F.lit(False))
        any_null = any_null | F.col(c).isNull()
    grouped = stored.groupBy(*stored.columns).agg(F.count("*").alias("_mult"))
    return (grouped.groupBy("run_id", "model_id")
            .agg(F.sum("_mult").alias("n_rows"),
                 F.count("*").alias("n_distinct"),
                 F.sum(F.when(any_nan, F.col("_mult")).otherwise(0)).alias("n_nan"),
                 F.sum(F.when(any_null, F.col("_mult")).otherwise(0)).alias("n_null"),
                 F.countDistinct("essay_id").alias("n_essays"),
                 F.array_sort(F.collect_set("fold")).alias("folds"),
                 F.min("scored_at").alias("first_scored"),
                 F.max("scored_at").alias("last_scored")))


def essay_effectiveness_summary(stored: DataFrame, passages: DataFrame, model_id: str, fold: int = 0) -> DataFrame:
    """Per essay with predictions: passages, predictions and mean probabilities."""
    preds = model_fold_latest(stored, model_id, fold)
    scored = (preds.groupBy("essay_id")
              .agg(F.count("*").alias("n_scored"), *[F.avg(c).alias(c) for c in RESULT_CLASSES]))
    counts = (passages.distinct().where(F.col("essay_id").isNotNull())
              .groupBy("essay_id").agg(F.count("*").alias("n_passages")))
    return (scored.join(counts, "essay_id", "left")
            .select("essay_id", F.coalesce(F.col("n_passages"), F.lit(0)).cast("bigint").alias("n_passages"),
                    "n_scored", *RESULT_CLASSES))


def current_inputs(passages: DataFrame, essays: DataFrame) -> DataFrame:
    """Distinct scorable rows with the hash of their current model input.

    The hash covers the whole input string (passage, separator and essay), so editing one
    passage of a rebuilt essay, or the essay file itself, makes the row pending again.
    """
    rows = scorable(passages).select(*ROW_ID, "discourse_text")
    return (join_essays(rows, essays.select("essay_id", "essay_text"))
            .select(*ROW_ID, "discourse_text", "essay_text",
                    input_sha(F.col("discourse_text"), F.col("essay_text")).alias("input_sha")))


def done_keys(stored: DataFrame, model_id: str, fold: int) -> DataFrame:
    return (stored.where((F.col("model_id") == model_id) & (F.col("fold") == fold) & is_usable())
            .select(*ROW_ID, "input_sha").distinct())


def pending_discourses(current: DataFrame, stored: DataFrame, model_id: str, fold: int = 0) -> DataFrame:
    """Distinct scorable (row, input hash) pairs with no usable stored result of the model and fold."""
    keys = current.select(*ROW_ID, "input_sha").distinct()
    return keys.join(done_keys(stored, model_id, fold), [*ROW_ID, "input_sha"], "left_anti")


def stale_predictions(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows of scorable passages whose input hash matches no current input of that row."""
    keys = current.select(*ROW_ID, "input_sha").distinct()
    newest = keys.groupBy(*ROW_ID).agg(F.min("input_sha").alias("current_sha"))
    written = stored.select("model_id", "fold", *ROW_ID, "input_sha").distinct()
    return (written.join(newest, ROW_ID, "inner")
            .join(keys, [*ROW_ID, "input_sha"], "left_anti")
            .select("model_id", "fold", "discourse_id", "essay_id", "seq", "input_sha", "current_sha"))


def prediction_coverage(current: DataFrame, stored: DataFrame, models: DataFrame, fold: int = 0) -> DataFrame:
    """Per model: scorable rows with a current result, a stale one, or none.

    Counts come from two inner joins on the row key; no row is paired with every model.
    The number of scorable rows is one scalar, computed first.
    """
    keys = current.select(*ROW_ID, "input_sha").distinct()
    usable = stored.where((F.col("fold") == fold) & is_usable())
    exact = usable.select("model_id", *ROW_ID, "input_sha").distinct()
    by_row = usable.select("model_id", *ROW_ID).distinct()
    n_current = exact.join(keys, [*ROW_ID, "input_sha"], "inner").groupBy("model_id").agg(F.count("*").alias("n_current"))
    n_any = by_row.join(keys, ROW_ID, "inner").groupBy("model_id").agg(F.count("*").alias("n_any"))
    total = F.lit(keys.count()).cast("bigint")
    model_ids = models.select("model_id").distinct()
    out = model_ids.join(n_current, "model_id", "left").join(n_any, "model_id", "left")
    cur = F.coalesce(F.col("n_current"), F.lit(0))
    stale = F.coalesce(F.col("n_any"), F.lit(0)) - cur
    return out.select("model_id", total.alias("n_scorable"),
                      cur.cast("bigint").alias("n_current"), stale.cast("bigint").alias("n_stale"),
                      (total - cur - stale).cast("bigint").alias("n_missing"))


def fill_template(template: DataFrame, predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill template rows with predictions matched by (discourse_id, essay_id, seq).

    Returns (filled, unmatched): every template row once with its scores or nulls (never
    matched by position), and the predictions that match no template row.
    """
    preds = predictions.select(*ROW_ID, *RESULT_CLASSES)
    filled = template.select(*ROW_ID).join(preds, ROW_ID, "left").select(*ROW_ID, *RESULT_CLASSES)
    unmatched = preds.join(template.select(*ROW_ID).distinct(), ROW_ID, "left_anti")
    return filled, unmatched


def type_effectiveness_summary(stored: DataFrame, passages: DataFrame, model_id: str, fold: int = 0) -> DataFrame:
    """Per discourse type: scored passage rows and their mean stored probabilities.

    Predictions are the latest usable fold results of the model; each distinct passage row
    contributes its type (null types form their own group).
    """
    preds = model_fold_latest(stored, model_id, fold)
    types = passages.distinct().select(*PRED_KEY, "discourse_type")
    return (preds.join(types, PRED_KEY, "inner")
            .groupBy("discourse_type")
            .agg(F.count("*").alias("n_scored"), *[F.avg(c).alias(c) for c in RESULT_CLASSES]))
