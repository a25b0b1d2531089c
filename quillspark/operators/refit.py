"""Fit new linear heads to labelled vectors, with every row scored by a head that never saw its group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from quillspark.backends.base import softmax
from quillspark.session import ship_package

MOST_STEPS = 60


def _design(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as a matrix with a last column of ones for the bias."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.column_stack([x, np.ones(len(x))])


def _sums(heads: np.ndarray) -> Callable:
    """For each head, the loss over the rows of other folds, with its gradient and second derivatives, as one flat list."""
    folds, classes, size = heads.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((folds, 1 + classes * size + (classes * size) ** 2))
        for batch in batches:
            x, label, fold = _design(batch["x"], size - 1), batch["label"].to_numpy(), batch["fold"].to_numpy()
            for k, head in enumerate(heads):
                mine, y = x[fold != k], label[fold != k]
                p = softmax(mine @ head.T)
                second = np.empty((classes, size, classes, size))
                for c in range(classes):
                    for d in range(classes):
                        second[c, :, d] = (mine * (p[:, c] * ((c == d) - p[:, d]))[:, None]).T @ mine
                total[k] += np.concatenate([[-np.log(p[np.arange(len(y)), y]).sum()], ((p - np.eye(classes)[y]).T @ mine).ravel(), second.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "value"])

    return add


def fit_heads(rows: DataFrame, folds: int, classes: int, width: int) -> np.ndarray:
    """The head of each fold: weights and, last, a bias for each class, fitted to the rows of all other folds.

    ``rows`` has ``x`` (``width`` numbers), ``label`` (a class index) and ``fold``. A head minimises the sum of -ln(p) over its rows, p
    being the probability of the row's label, plus half the sum of its squared weights and biases. That minimum is unique; without rows it is zero.

    Newton's method: each step is one pass over the rows, in which tasks add up derivatives for all heads. Only sums whose size
    depends on the head's reach the driver. A step that does not lower a head's loss is halved.
    """
    heads = np.zeros((folds, classes, width + 1))
    step, loss = np.zeros_like(heads), np.full(folds, np.inf)
    for _ in range(MOST_STEPS):
        tried = heads + step
        found = rows.select("x", "label", "fold").mapInArrow(_sums(tried), "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros(len(found))
        total[found["place"].to_numpy()] = found["value"].to_numpy()
        moved, largest = False, 0.0
        for k, sums in enumerate(total.reshape(folds, -1) if len(total) else np.zeros((folds, 1 + step[0].size * (1 + step[0].size)))):
            now = sums[0] + (tried[k] ** 2).sum() / 2
            if now > loss[k] * (1 + 1e-12):
                step[k] /= 2
                moved = True
                continue
            heads[k], loss[k] = tried[k], now
            slope = sums[1 : 1 + step[k].size] + tried[k].ravel()
            second = sums[1 + step[k].size :].reshape(step[k].size, -1) + np.eye(step[k].size)
            step[k] = -np.linalg.solve(second, slope).reshape(step[k].shape)
            largest = max(largest, np.abs(step[k]).max())
        if not moved and largest < 1e-10:
            break
    return heads


def held_out_probabilities(rows: DataFrame, heads: np.ndarray) -> DataFrame:
    """Add ``probs``, the class probabilities by the head of each row's own fold."""
    ship_package(rows.sparkSession)

    @arrow_udf(T.ArrayType(T.DoubleType()))
    def score(x: pa.Array, fold: pa.Array) -> pa.Array:
        own = heads[fold.to_numpy()]
        return pa.array(softmax(np.einsum("nw,ncw->nc", _design(x, heads.shape[2] - 1), own)).tolist(), pa.list_(pa.float64()))

    return rows.withColumn("probs", score("x", "fold"))
