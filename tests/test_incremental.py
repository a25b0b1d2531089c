"""Incremental scoring resumes by row, input hash and model."""

import os

import pytest
from pyspark.sql import functions as F

from quillspark import schemas
from quillspark.plans import incremental, predictions
from quillspark.sources.parts import PartStore
from tests.helpers import T0, passage, write_tables
from tests.reference_model import probs


def test_second_run_scores_nothing_and_matches(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    first = incremental.resume_scoring(spark, sf001, store=store, out=str(tmp_path / "a"))
    pending = predictions.pending_discourses(spark, sf001)
    assert first.where(F.col("source") == "new").count() == pending.count()
    second = incremental.resume_scoring(spark, sf001, store=store, out=str(tmp_path / "b"))
    assert second.where(F.col("source") == "new").count() == 0
    key = ["discourse_id", "essay_id", "seq", "input_sha"]
    a = {tuple(r[k] for k in key): (r.Ineffective, r.Adequate, r.Effective) for r in first.collect()}
    b = {tuple(r[k] for k in key): (r.Ineffective, r.Adequate, r.Effective) for r in second.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k])
    assert len(PartStore(spark, store, schemas.FOLD_PREDICTIONS).committed()) == 2


def test_default_store_lasts_over_many_runs(spark, workdir):
    essay = "Cars pollute. We walk."
    rows = [passage(f"d{i}", "E", i, f"text {i}") for i in range(3)]
    scores = lambda rows: {r["discourse_id"]: (r["source"], r["Ineffective"], r["Adequate"], r["Effective"]) for r in rows.collect()}
    for run in range(3):
        write_tables(spark, workdir, passages=rows[: run + 1], essay_files=[("E.txt", essay, T0)], fold_predictions=[])
        got = scores(incremental.resume_scoring(spark, workdir))
        assert {k: v[0] for k, v in got.items()} == {f"d{i}": "new" if i == run else "stored" for i in range(run + 1)}
        assert all(v[1:] == pytest.approx(probs(f"text {k[1:]} [SEP] {essay}")) for k, v in got.items())
    assert {v[0] for v in scores(incremental.resume_scoring(spark, workdir)).values()} == {"stored"}


def test_a_store_stays_small_and_complete(spark, workdir):
    schema = spark.createDataFrame([], "k int, v int").schema
    newest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    for start in range(0, 24, 8):  # a new object each time, as after a restart
        store = PartStore(spark, f"{workdir}/store", schema, most=3)
        assert {r["k"]: r["v"] for r in newest(store.rows()).collect()} == ({k: start - 4 + k for k in range(4)} if start else {})
        for v in range(start, start + 8):
            store.write(spark.createDataFrame([(v % 4, v)], schema), f"part={v}")
            store.merge(newest)
            assert len(store.live()) <= 4
    assert len(store.committed()) < 24
    spark.createDataFrame([(0, 99)], schema).write.parquet(f"{workdir}/store/part=stopped")
    os.remove(f"{workdir}/store/part=stopped/_SUCCESS")  # as if the write had been stopped
    assert {r["k"]: r["v"] for r in newest(store.rows()).collect()} == {k: 20 + k for k in range(4)}
