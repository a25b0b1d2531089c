"""Model inference over tables: tokenize, embed, predict, predict per fold.

The network runs in Arrow-batched Python UDFs (one Arrow hop per stage, NumPy inside);
everything around it stays in Spark.  For a separable tokenizer each essay is tokenized
once and only its first ``max_length - 2`` token ids travel with its passages, instead of
the whole essay text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from quillspark.backends.base import Backend, frame_ids, frame_text_ids
from quillspark.functions.text import first_words
from quillspark.session import by_slices, ship_package

IDS = T.ArrayType(T.IntegerType())
PROBS = T.ArrayType(T.DoubleType())
FOLD_PROBS = T.ArrayType(PROBS)
ENCODED = T.StructType([
    T.StructField("ids", IDS), T.StructField("mask", IDS), T.StructField("n_tokens", T.IntegerType()),
])


def _ragged(rows: list) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter((len(r) for r in rows), dtype=np.int64, count=len(rows))
    offsets = np.zeros(len(rows) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    if not rows:
        return np.zeros(0, dtype=np.int64), offsets
    return np.concatenate([np.asarray(r, dtype=np.int64) for r in rows]), offsets


def _list_rows(arr: pa.Array) -> list:
    offsets = arr.offsets.to_numpy()
    values = arr.values.to_numpy(zero_copy_only=False)
    return [values[offsets[i]:offsets[i + 1]] for i in range(len(arr))]


def token_ids_udf(model: Backend, limit: int | None):
    """Arrow UDF: text -> the model's token ids (no special tokens), at most ``limit``."""

    @arrow_udf(IDS)
    def token_ids(texts: pa.Array) -> pa.Array:
        return by_slices(lambda some: pa.array(model.token_ids(some.to_pylist(), limit), type=pa.list_(pa.int32())), texts)

    return token_ids


def kept_text(column: str, model: Backend) -> Column:
    """As much of a text as can reach the model."""
    return first_words(F.col(column), model.max_length - 2) if model.by_words else F.col(column)


def with_essay_token_ids(essays: DataFrame, model: Backend, text_col: str = "essay_text",
                         out_col: str = "essay_ids") -> DataFrame:
    """Add the first ``max_length - 2`` token ids of each essay (one tokenisation per essay)."""
    if not model.separable:
        raise ValueError(f"backend {model.name} cannot tokenize essays apart from their passages")
    ship_package(essays.sparkSession)
    return essays.withColumn(out_col, token_ids_udf(model, model.max_length - 2)(F.col(text_col)))


def _full_ids(model: Backend, passages: pa.Array, essay_ids: pa.Array | None) -> list[list[int]]:
    limit = model.max_length - 2
    texts = passages.to_pylist()
    if essay_ids is None:
        return [frame_text_ids(ids, model.max_length) for ids in model.token_ids(texts, limit)]
    p_ids = model.token_ids(texts, limit)
    e_rows = _list_rows(essay_ids)
    return [frame_ids(p, e.tolist(), model.max_length) for p, e in zip(p_ids, e_rows)]


def encode_udf(model: Backend, separable_input: bool):
    """Arrow UDF giving struct<ids, mask, n_tokens>, padded to ``max_length``."""
    width = model.max_length

    def encode(passages: pa.Array, essay_ids: pa.Array | None = None) -> pa.Array:
        rows = _full_ids(model, passages, essay_ids)
        ids = [r + [0] * (width - len(r)) for r in rows]
        mask = [[1] * len(r) + [0] * (width - len(r)) for r in rows]
        n_tokens = [len(r) - 2 for r in rows]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.list_(pa.int32())), pa.array(mask, pa.list_(pa.int32())),
             pa.array(n_tokens, pa.int32())], names=["ids", "mask", "n_tokens"])

    if separable_input:
        @arrow_udf(ENCODED)
        def encode_pair(passages: pa.Array, essay_ids: pa.Array) -> pa.Array:
            return by_slices(encode, passages, essay_ids)
        return encode_pair

    @arrow_udf(ENCODED)
    def encode_text(texts: pa.Array) -> pa.Array:
        return by_slices(encode, texts)
    return encode_text


def embed_udf(model: Backend, fold: int):
    """Arrow UDF: (ids, mask) -> pooled encoder output for one fold, ignoring padding."""

    def pool(ids: pa.Array, mask: pa.Array) -> pa.Array:
        id_rows, mask_rows = _list_rows(ids), _list_rows(mask)
        kept = [i[m.astype(bool)] for i, m in zip(id_rows, mask_rows)]
        values, offsets = _ragged([k.tolist() for k in kept])
        return pa.array(model.pooled(values, offsets, fold).tolist(), type=pa.list_(pa.float64()))

    @arrow_udf(PROBS)
    def embed(ids: pa.Array, mask: pa.Array) -> pa.Array:
        return by_slices(pool, ids, mask)

    return embed


def score_udf(model: Backend, folds: Sequence[int], separable_input: bool):
    """Arrow UDF returning array<array<double>>: per fold, probabilities in model order.

    The input is tokenized once and every fold runs on the same ids.
    """
    folds = tuple(folds)

    def score(passages: pa.Array, essay_ids: pa.Array | None = None) -> pa.Array:
        values, offsets = _ragged(_full_ids(model, passages, essay_ids))
        per_fold = np.stack([model.probabilities(values, offsets, f) for f in folds], axis=1)
        return pa.array(per_fold.tolist(), type=pa.list_(pa.list_(pa.float64())))

    if separable_input:
        @arrow_udf(FOLD_PROBS)
        def score_pair(passages: pa.Array, essay_ids: pa.Array) -> pa.Array:
            return by_slices(score, passages, essay_ids)
        return score_pair

    @arrow_udf(FOLD_PROBS)
    def score_text(texts: pa.Array) -> pa.Array:
        return by_slices(score, texts)
    return score_text


def fold_probabilities(df: DataFrame, model: Backend, folds: Sequence[int] = (0,),
                       passage_col: str = "discourse_text", essay_ids_col: str | None = "essay_ids",
                       text_col: str = "model_input") -> Column:
    """Column of per-fold probabilities for the rows of ``df``.

    With a separable backend the input is ``passage_col`` plus the pre-tokenized essay in
    ``essay_ids_col``; otherwise the joined ``text_col`` string is tokenized whole.
    """
    ship_package(df.sparkSession)
    if model.separable and essay_ids_col is not None:
        return score_udf(model, folds, True)(kept_text(passage_col, model), F.col(essay_ids_col))
    return score_udf(model, folds, False)(F.col(text_col))


def encoded(df: DataFrame, model: Backend, passage_col: str = "discourse_text",
            essay_ids_col: str | None = "essay_ids", text_col: str = "model_input") -> Column:
    """Column struct<ids, mask, n_tokens> of the encoded model input."""
    ship_package(df.sparkSession)
    if model.separable and essay_ids_col is not None:
        return encode_udf(model, True)(kept_text(passage_col, model), F.col(essay_ids_col))
    return encode_udf(model, False)(F.col(text_col))


def pooled(df: DataFrame, model: Backend, fold: int, ids_col: str = "ids", mask_col: str = "mask") -> Column:
    ship_package(df.sparkSession)
    return embed_udf(model, fold)(F.col(ids_col), F.col(mask_col))
