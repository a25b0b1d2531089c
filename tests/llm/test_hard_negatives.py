import numpy as np
import pytest

from quillspark.llm.hard_negatives import mine, search_windows

SCHEMA = "id long, label long, vector array<double>, windows string"


def brute(rows, anchors, positives=5, negatives=3):
    """Scores every row for every anchor."""
    good = [r for r in rows if None not in r and all(x is not None and np.isfinite(x) for x in r[2])]
    for a, label, vector in sorted({r[0]: r for r in sorted(good, reverse=True) if r[0] in anchors}.values()):
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, la) for i, la, v in good if i != a)
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            yield from ((a, pid, n, i, -p, -s) for n, (s, i, _) in enumerate(inside, 1))


def results(df):
    return sorted(tuple(r[c] for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")) for r in df.collect())


@pytest.mark.parametrize("blocks", [(32768, 2048), (50, 7)])
def test_equals_scoring_all_pairs(spark, blocks):
    rng = np.random.default_rng(3)
    centres = rng.integers(-20, 20, (6, 8))
    rows = [(i, int(rng.integers(3)), (centres[rng.integers(6)] + rng.integers(-3, 4, 8)).astype(float).tolist()) for i in range(300)]
    # Equal vectors, a label of its own, and rows that take no part.
    rows += [(300 + i, i % 2, rows[0][2]) for i in range(20)] + [(330, 9, rows[5][2]), (331, None, rows[1][2]), (332, 1, None),
             (333, 1, [None] + rows[1][2][1:]), (334, 1, [float("nan")] * 8), (335, 1, [float("inf")] + [0.0] * 7), (None, 1, rows[1][2]),
             (336, 1, [0.0] * 8), (340, 2, rows[7][2]), (340, 2, rows[7][2])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = results(mine(table, table.where("id % 10 = 0"), block_rows=blocks[0], anchor_rows=blocks[1]))
    assert got == sorted(brute(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0}))


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine(empty, empty).collect() == []


def test_close_anchors_spare_most_scores():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16)) * 10
    vectors = (centres[np.arange(4000) % 20] + rng.normal(size=(4000, 16)) * 0.1)
    rows = {"id": np.arange(4000), "label": np.arange(4000) % 3, "vector": vectors}
    anchors = {k: v[:400] for k, v in rows.items()}
    found, scored = search_windows(anchors, rows, np.full((400, 1), -np.inf), np.full((400, 1), np.inf), 5, True)
    at, ids, _ = next(found)
    fits = (anchors["label"][:, None] == rows["label"]) & (anchors["id"][:, None] != rows["id"])
    want = np.argsort(np.where(fits, -(anchors["vector"] @ vectors.T), np.inf), axis=1)[:, :5]
    assert (ids.reshape(400, 5) == want).all() and scored < 0.4 * 400 * 4000, scored / 1.6e6
