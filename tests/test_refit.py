"""New heads against their definition: the slope of the loss is zero, and labels of an essay don't touch its own scores."""

import hashlib

import numpy as np
import pytest

from quillspark.plans import checkpoints
from quillspark.sources import tables
from tests.helpers import T0, passage, write_tables

CLASSES = ["Adequate", "Effective", "Ineffective"]


def refit(spark, sf001, folder, rows):
    """Made-up labelled passages, one essay each, with the checkpoint of the shared tables."""
    for name in ("model_files", "score_models"):
        tables.read_table(spark, sf001, name).write.parquet(f"{folder}/{name}.parquet")
    write_tables(spark, str(folder), passages=rows, essay_files=[(f"{e}.txt", f"essay {e}", T0) for e in sorted({r[1] for r in rows if r[1] != "gone"})])
    got = checkpoints.refit_head(spark, str(folder), out=f"{folder}/out").collect()
    return {(r["discourse_id"], r["essay_id"], r["seq"]): r for r in got}, spark.read.parquet(f"{folder}/out/vectors").toPandas(), spark.read.parquet(f"{folder}/out/heads").collect()


def test_heads_minimise_their_loss(spark, sf001, tmp_path):
    words = ["people", "because", "should", "more", "the", "walk", "zzz", "à"]
    rows = [passage(f"d{i}", f"E{i % 40}", i, " ".join(words[j % 8] for j in range(i, i + 1 + i % 9)), label=CLASSES[(i * 7 + i // 9) % 3]) for i in range(200)]
    others = [passage("t", "E1", 0, "x", split="test", label="Adequate"), passage("n", "E1", 1, "x"), passage("o", "E1", 2, "x", label="effective"),
              passage("g", "gone", 0, "x", label="Adequate"), rows[0]]
    got, vectors, heads = refit(spark, sf001, tmp_path / "a", rows + others)
    assert len(got) == len(vectors) == len(rows) and len(heads) == 9
    x, fold, y = np.column_stack([np.stack(vectors["x"]), np.ones(len(vectors))]), vectors["fold"].to_numpy(), vectors["discourse_effectiveness"].map(CLASSES.index).to_numpy()
    assert [int(hashlib.md5(e.encode()).hexdigest()[:8], 16) % 3 for e in vectors["essay_id"]] == fold.tolist()
    for k in range(3):
        head = np.array([[*h["weights"], h["bias"]] for c in CLASSES for h in heads if (h["fold"], h["class"]) == (k, c)])
        p = np.exp(x @ head.T)
        p /= p.sum(axis=1, keepdims=True)
        slope = (p - np.eye(3)[y])[fold != k].T @ x[fold != k] + head
        assert np.abs(slope).max() < 1e-7
        for row, q in zip(vectors[fold == k].itertuples(), p[fold == k]):
            r = got[row.discourse_id, row.essay_id, row.seq]
            assert (r["Adequate"], r["Effective"], r["Ineffective"]) == pytest.approx(tuple(q)) and r["fold"] == k

    changed = [(*r[:5], "Effective", r[6]) if r[1] == "E3" else r for r in rows]
    again, _, _ = refit(spark, sf001, tmp_path / "b", changed)
    assert all(again[k]["Adequate"] == pytest.approx(r["Adequate"], abs=1e-9) for k, r in got.items() if k[1] == "E3")
    assert any(abs(again[k]["Adequate"] - r["Adequate"]) > 1e-4 for k, r in got.items())


def test_a_head_without_rows_gives_thirds(spark, sf001, tmp_path):
    got, _, _ = refit(spark, sf001, tmp_path, [passage("d", "E1", 0, "people", label="Adequate")])
    assert [r["Effective"] for r in got.values()] == pytest.approx([1 / 3])
    empty, _, _ = refit(spark, sf001, tmp_path / "none", [passage("d", "E1", 0, "people")])
    assert empty == {}
