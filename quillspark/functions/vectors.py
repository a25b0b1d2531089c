"""Vector arithmetic as Column expressions: pooling, linear head, softmax, class columns.

These run inside the JVM on array columns, so small per-row vectors never leave Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillspark.schemas import MODEL_CLASSES, RESULT_CLASSES


def masked_mean_pool(hidden: Column, mask: Column) -> Column:
    """Per dimension, sum(h * mask) / max(sum(mask), 1e-9) over the token positions.

    ``hidden`` is array<array<double>> (tokens x dims), ``mask`` array<int>.  Padding
    positions (mask 0) do not count; special tokens do.
    """
    weight = F.greatest(F.aggregate(mask, F.lit(0.0), lambda acc, m: acc + m.cast("double")), F.lit(1e-9))
    dims = F.sequence(F.lit(0), F.size(F.element_at(hidden, 1)) - 1)
    return F.transform(
        dims,
        lambda j: F.aggregate(F.arrays_zip(hidden.alias("h"), mask.alias("m")), F.lit(0.0),
                              lambda acc, t: acc + t["h"][j] * t["m"].cast("double")) / weight)


def linear_head(x: Column, weights: Sequence[Sequence[float]], bias: Sequence[float]) -> Column:
    """logits[c] = bias[c] + sum_j weights[c][j] * x[j], as one codegen-friendly expression."""
    logits = []
    for row, b in zip(weights, bias):
        term = F.lit(float(b))
        for j, w in enumerate(row):
            term = term + F.lit(float(w)) * x[j]
        logits.append(term)
    return F.array(*logits)


def softmax(logits: Column) -> Column:
    """exp(z - max z) / sum exp(z - max z): finite for any finite logits."""
    top = F.array_max(logits)
    exps = F.transform(logits, lambda v: F.exp(v - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(exps, lambda v: v / total)


def fold_mean(per_fold: Column) -> Column:
    """Unweighted mean over folds of array<array<double>> (folds x classes) probabilities."""
    def class_sum(k: int) -> Column:
        return F.aggregate(per_fold, F.lit(0.0), lambda acc, p: acc + p[k])

    return F.array(*[class_sum(k) / F.size(per_fold) for k in range(len(MODEL_CLASSES))])


def label_columns(probs: Column) -> list[Column]:
    """Spread a model-order probability vector into the result columns, in file order."""
    index = {name: i for i, name in enumerate(MODEL_CLASSES)}
    return [probs[index[name]].alias(name) for name in RESULT_CLASSES]
