"""The stand-in model against hand-computed values, in NumPy and through Spark."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillspark.backends import StandinModel, masked_mean_pool, softmax, standin
from quillspark.backends.base import frame_ids
from quillspark.functions import vectors
from quillspark.operators.scoring import ensemble_columns, fold_zero_columns, long_fold_columns, score_passages

ESSAY = "Cars pollute.\nWe should walk."
EXPECTED = {  # (Ineffective, Adequate, Effective) per fold and the fold mean
    "d1": [(0.677109, 0.190391, 0.132500), (0.269448, 0.425228, 0.305324),
           (0.048731, 0.734231, 0.217038), (0.331763, 0.449950, 0.218287)],
    "d2": [(0.509946, 0.246419, 0.243635), (0.315267, 0.553310, 0.131423),
           (0.152790, 0.724789, 0.122422), (0.326001, 0.508173, 0.165826)],
}


def _ids(text, essay, max_length=512):
    model = StandinModel(max_length=max_length)
    p = model.token_ids([text], max_length - 2)[0]
    e = model.token_ids([essay], max_length - 2)[0]
    return frame_ids(p, e, max_length)


def test_token_ids_match_hand_values():
    assert _ids("Cars pollute.", ESSAY) == [1, 650, 907, 2, 650, 907, 434, 814, 607, 2]
    assert _ids("We should walk.", ESSAY) == [1, 434, 814, 607, 2, 650, 907, 434, 814, 607, 2]


def test_truncation_to_six():
    assert _ids("Cars pollute.", ESSAY, 6) == [1, 650, 907, 2, 650, 2]
    assert _ids("We should walk.", ESSAY, 6) == [1, 434, 814, 607, 2, 2]


def test_pool_head_softmax_by_hand():
    pooled = masked_mean_pool(np.array([[[1, 2], [3, 6], [9, 9]]], float), np.array([[1, 1, 0]]))
    assert pooled.tolist() == [[2.0, 4.0]]
    assert masked_mean_pool(np.ones((1, 2, 2)), np.zeros((1, 2))).tolist() == [[0.0, 0.0]]
    probs = softmax(np.array([[0.0, math.log(2), math.log(5)], [1000.0, 1000.0, 1000.0]]))
    assert np.allclose(probs[0], [0.125, 0.25, 0.625]) and np.allclose(probs[1], [1 / 3] * 3)


def test_vector_columns_by_hand(spark):
    row = spark.createDataFrame(
        [([[1.0, 2.0], [3.0, 6.0], [9.0, 9.0]], [1, 1, 0], [2.0, 4.0], [0.0, math.log(2), math.log(5)],
          [1000.0, 1000.0, 1000.0])], "h array<array<double>>, m array<int>, x array<double>, z array<double>, big array<double>")
    out = row.select(
        vectors.masked_mean_pool(F.col("h"), F.col("m")).alias("pooled"),
        vectors.linear_head(F.col("x"), [[1, 0], [0, 1], [1, -1]], [0, 1, 0]).alias("logits"),
        vectors.softmax(F.col("z")).alias("p"), vectors.softmax(F.col("big")).alias("thirds"),
        *vectors.label_columns(F.array(F.lit(0.125), F.lit(0.25), F.lit(0.625))),
    ).first()
    assert out.pooled == [2.0, 4.0]
    assert out.logits == [2.0, 5.0, -2.0]
    assert out.p == pytest.approx([0.125, 0.25, 0.625])
    assert out.thirds == pytest.approx([1 / 3] * 3)
    assert (out.Ineffective, out.Adequate, out.Effective) == (0.625, 0.125, 0.25)


@pytest.fixture()
def essay1(spark):
    passages = spark.createDataFrame(
        [("d1", "ESSAY1", 0, "Cars pollute.", "Claim"), ("d2", "ESSAY1", 1, "We should walk.", "Position")],
        "discourse_id string, essay_id string, seq int, discourse_text string, discourse_type string")
    essays = spark.createDataFrame([("ESSAY1", ESSAY)], "essay_id string, essay_text string")
    return passages, essays


def test_fused_scores_match_hand_values(essay1):
    passages, essays = essay1
    scored = score_passages(passages, essays, StandinModel(), folds=(0, 1, 2))
    fold0 = {r.discourse_id: r for r in fold_zero_columns(scored).collect()}
    mean = {r.discourse_id: r for r in ensemble_columns(scored).collect()}
    longs = {(r.discourse_id, r.fold): r for r in long_fold_columns(scored, (0, 1, 2)).collect()}
    for d, values in EXPECTED.items():
        for fold in range(3):
            r = longs[(d, fold)]
            assert (r.Ineffective, r.Adequate, r.Effective) == pytest.approx(values[fold], abs=1e-6)
        assert (fold0[d].Ineffective, fold0[d].Adequate, fold0[d].Effective) == pytest.approx(values[0], abs=1e-6)
        assert (mean[d].Ineffective, mean[d].Adequate, mean[d].Effective) == pytest.approx(values[3], abs=1e-6)


def test_remembered_token_ids_stay_few():
    words = [f"w{i}" for i in range(150_000)]
    assert StandinModel().token_ids([" ".join(words)], None) == [[standin.token_id(w) for w in words]]
    assert len(standin._TOKEN_CACHE) <= 100_000
