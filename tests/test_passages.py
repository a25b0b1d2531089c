"""Passage-table jobs without reference SQL: chunks, strict pairing, labels, sketches, stacking."""

import math
import os

import pytest
from pyspark.sql import functions as F

from quillspark.operators.prepare import rebuild_essays
from quillspark.plans import corpus, passages, uploads
from tests.helpers import passage, write_tables


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    rows = [passage("d1", "ESSAY1", 0, "Cars pollute."), passage("d2", "ESSAY1", 1, "We should walk.", "Position"),
            passage("d2", "ESSAY1", 1, "We should walk.", "Position"), passage("d3", "B", 1, "b2"),
            passage("d4", "A", 0, "a1"), passage("d5", "B", 0, "b1"), passage("d6", "A", 1, "a2"),
            passage("d7", None, 0, "no essay"), passage("d8", "GONE", 0, "lost"), passage("d9", "A", 2, None),
            passage("d10", "A", 3, "", split="test")]
    files = [("ESSAY1.txt", "Cars pollute.\r\nWe should walk.", None), ("A.txt", "a1 a2", None),
             ("B.txt", "b1\rb2", None), ("notes.md", "x", None), ("EMPTY.txt", "", None)]
    return write_tables(spark, str(tmp_path_factory.mktemp("small")), passages=rows, essay_files=files)


def test_rebuilt_essays(spark, small):
    joined = {r.essay_id: r.essay_text for r in passages.assemble_essays_joined(spark, small).collect()}
    assert joined["ESSAY1"] == "Cars pollute.\nWe should walk."
    assert joined["A"] == "a1\na2\n"  # the empty passage adds an empty piece
    rebuilt = {r.essay_id: (r.essay_text, r.has_gaps) for r in passages.write_rebuilt_essays(spark, small).collect()}
    assert rebuilt["ESSAY1"] == ("Cars pollute.\nWe should walk.\n", False)
    assert rebuilt["A"] == ("a1\na2\n\n", True)
    assert rebuilt["B"] == ("b1\nb2\n", False)


def test_rebuild_ignores_partitioning(spark, small):
    p = spark.read.parquet(os.path.join(small, "passages.parquet"))
    one = sorted(map(tuple, rebuild_essays(p.coalesce(1), terminate=False).collect()))
    many = sorted(map(tuple, rebuild_essays(p.repartition(7, "discourse_id"), terminate=False).collect()))
    assert one == many


def test_read_essays_and_skips(spark, small):
    essays = {r.essay_id: r.essay_text for r in passages.read_essays(spark, small).collect()}
    assert essays == {"ESSAY1": "Cars pollute.\nWe should walk.", "A": "a1 a2", "B": "b1\nb2", "EMPTY": ""}
    skipped = {r.file_name: r.reason for r in passages.skipped_essay_files(spark, small).collect()}
    assert skipped == {"notes.md": "not_txt", "EMPTY.txt": "empty"}


def test_strict_pairing_names_missing_essay(spark, small):
    assert passages.attach_essays(spark, small).count() == 11 - 2  # null text still pairs
    with pytest.raises(ValueError, match="GONE"):
        passages.attach_essays(spark, small, strict=True)


def test_rejects_and_orphans(spark, small, tmp_path):
    corpus.score_corpus(spark, small, out=str(tmp_path / "run"))
    rejects = {r.discourse_id: r.reason for r in spark.read.parquet(str(tmp_path / "run" / "rejects")).collect()}
    assert rejects == {"d7": "null_essay_id", "d8": "missing_essay", "d9": "null_text"}
    orphans = {(r.discourse_id, r.reason) for r in passages.orphan_passages(spark, small).collect()}
    assert orphans == {("d7", "null_essay_id"), ("d8", "missing_essay")}


def test_chunks_and_manifest(spark, small, tmp_path):
    out = str(tmp_path / "chunks")
    manifest = {r.essay_id: (r.n_rows, r.discourse_ids) for r in passages_manifest(spark, small, out)}
    assert manifest["ESSAY1"] == (3, ["d1", "d2", "d2"])
    assert manifest["A"] == (4, ["d4", "d6", "d9", "d10"])
    assert "GONE" in manifest and None not in manifest
    chunks = sorted(n for n in os.listdir(os.path.join(out, "chunks")) if n.startswith("chunk="))
    assert chunks == ["chunk=A", "chunk=B", "chunk=ESSAY1", "chunk=GONE"]
    assert os.path.isdir(os.path.join(out, "templates", "chunk=ESSAY1"))
    rejected = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert [(r.discourse_id, r.reason) for r in rejected] == [("d7", "null_essay_id")]


def passages_manifest(spark, folder, out):
    return corpus.export_essay_chunks(spark, folder, out=out).collect()


def test_drop_label_requires_the_column(spark, small):
    assert "discourse_effectiveness" not in passages.drop_label(spark, small).columns
    from quillspark.operators.prepare import drop_label
    with pytest.raises(ValueError, match="discourse_effectiveness"):
        drop_label(spark.read.parquet(os.path.join(small, "passages.parquet")).drop("discourse_effectiveness"))


def test_scoring_set_order_and_copies(spark, small, tmp_path):
    out = str(tmp_path / "set")
    combined = [r.discourse_id for r in passages.build_scoring_set(spark, small, out=out).collect()]
    template = [r.discourse_id for r in spark.read.parquet(os.path.join(out, "zero_template")).collect()]
    assert combined[-1] == "d10" and combined == template
    zeros = spark.read.parquet(os.path.join(out, "zero_template")).schema
    assert [f.dataType.simpleString() for f in zeros.fields[1:]] == ["int", "int", "int"]
    copies = passages.capacity_scoring_set(spark, small, out=str(tmp_path / "cap"))
    assert copies.count() == 3 * 11 and {r.copy for r in copies.collect()} == {0, 1, 2}


def test_approx_and_quantiles(spark, sf001):
    approx = {r.split: r.approx_essays for r in passages.approx_distinct_essays(spark, sf001).collect()}
    p = spark.read.parquet(os.path.join(sf001, "passages.parquet"))
    exact = {r.split: r.n for r in p.groupBy("split").agg(F.countDistinct("essay_id").alias("n")).collect()}
    for split, n in exact.items():
        assert abs(approx[split] - n) <= 0.05 * n
    q = passages.input_length_quantiles(spark, sf001).first()
    values = sorted(r.total_tokens for r in corpus_counts(spark, sf001))
    n = len(values)
    assert q.n == n and q.max == values[-1]
    assert q.share_truncated == pytest.approx(sum(v > 510 for v in values) / n)
    for qv, prob in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        ranks = [i + 1 for i, v in enumerate(values) if v == qv]
        assert any(abs(r - math.ceil(prob * n)) <= 0.01 * n for r in ranks)


def corpus_counts(spark, folder):
    from quillspark.operators.profile import input_token_counts
    p, e = corpus.load_inputs(spark, folder)
    return input_token_counts(p, e).collect()


def test_combine_tables_keeps_everything(spark, sf001):
    stacked = passages_and_uploads = uploads.combine_tables(spark, sf001)
    n_passages = spark.read.parquet(os.path.join(sf001, "passages.parquet")).count()
    n_uploads = uploads.read_upload_rows(spark, sf001).count()
    assert passages_and_uploads.count() == n_passages + n_uploads
    assert stacked.where((F.col("source") == "passages") & F.col("row_no").isNotNull()).count() == 0
    assert stacked.where((F.col("source") != "passages") & F.col("seq").isNotNull()).count() == 0


def test_staged_model_equals_fused(spark, sf001):
    staged = {(r.discourse_id, r.essay_id, r.seq): (r.Ineffective, r.Adequate, r.Effective)
              for r in corpus.label_probabilities(spark, sf001).collect()}
    fused = {(r.discourse_id, r.essay_id, r.seq): (r.Ineffective, r.Adequate, r.Effective)
             for r in corpus.score_corpus(spark, sf001).collect()}
    assert staged.keys() == fused.keys()
    for k, v in fused.items():
        assert staged[k] == pytest.approx(v, abs=1e-12)
