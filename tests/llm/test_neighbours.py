import numpy as np

from quillspark.llm.neighbours import MultiIndex, nearest, search_embeddings


def brute(rows, queries, k):
    got = {}
    for q, v in dict(queries).items():
        scored = sorted((-float(np.dot(np.float64(v), np.float64(x))), i) for i, x in rows if i != q)
        got[q] = [i for _, i in scored[:k]]
    return got


def found(df):
    got = {}
    for r in df.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    return got


def test_probing_finds_every_code_within_the_radius():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 256, (700, 8), dtype=np.uint8)
    codes[::3] = codes[0] ^ (rng.random((234, 8)) < 0.2).astype(np.uint8)
    for code in codes[:40]:
        apart = np.bitwise_count(codes ^ code).sum(axis=1)
        cut = np.sort(apart)[49]
        assert MultiIndex(codes).search(code, 50).tolist() == np.flatnonzero(apart <= cut).tolist()


def test_recall_on_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=16) * rng.uniform(0.5, 2)).tolist()) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    want, got = brute(rows, rows[::60], 10), found(nearest(df, df.where("id % 60 = 0"), k=10, least=150, block_rows=1000))
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) > 0.9


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(20, 0, -1)] + [(0, [1.0, 1.0]), (30, None), (31, [0.0, 0.0]), (32, [nan, 1.0]), (33, [inf, 1.0]),
            (34, [None, 1.0]), (35, []), (36, [1.0]), (None, [9.0, 9.0]), (0, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    assert found(nearest(df, df.where("id % 30 = 0"), k=5)) == {0: [1, 2, 3, 4, 5]}


def test_empty_table(spark, workdir):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{workdir}/embeddings.parquet")
    assert search_embeddings(spark, workdir).count() == 0
