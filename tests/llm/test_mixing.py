from collections import defaultdict

import pytest

from quillspark.llm.mixing import apportion, level_targets, mix_documents, mix_sources
from tests.llm.helpers import documents, stored


def highest_quotients(claims, seats, most):
    got = [0] * len(claims)
    for _ in range(seats):
        open_ = [i for i in range(len(claims)) if got[i] < most[i] and claims[i] > 0]
        if not open_:
            break
        got[max(open_, key=lambda i: (claims[i] / (2 * got[i] + 1), -i))] += 1
    return got


@pytest.mark.parametrize("claims,seats,most", [
    ([53.0, 24.0, 23.0], 7, [99] * 3), ([5.0, 5.0, 5.0], 4, [9] * 3), ([100.0, 1.0, 0.0], 30, [10, 9, 9]),
    ([7.5, 3.2, 1.1, 0.4], 0, [5] * 4), ([3.0, 9.0, 2.5, 8.0, 1.0], 41, [99] * 5), ([1.0], 3, [2])])
def test_seats_go_to_the_highest_quotients(claims, seats, most):
    assert apportion(claims, seats, most) == highest_quotients(claims, seats, most)


def test_excess_is_shared_again_by_weight():
    assert level_targets([10, 100, 100], [5, 2, 1], 210, 2) == pytest.approx([20, 380 / 3, 190 / 3])
    assert level_targets([], [], 0, 2) == [] and level_targets([0, 4], [5, 2], 6, 2) == [0, 6]


@pytest.mark.parametrize("group_shards", [1, 4, 4096])
def test_each_source_comes_near_its_target(spark, group_shards):
    rows = [(i, ["b", "a", None, "ä"][i % 4 if i % 3 else 0], 40 + i * 7 % 900) for i in range(900)] + [(900, "a", 0)]
    df = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), shard_words=20_000, group_shards=group_shards)
    got = df.collect()
    assert len(got) == 901 and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.01)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_null_and_repeated_ids_give_the_same_mix_in_any_order(spark):
    rows = [(None if i % 3 else i % 7, "a" if i % 2 else None, i % 50) for i in range(600)]
    mixes = [mix_sources(spark.createDataFrame(some, "doc_id long, source string, size long").repartition(n), shard_words=2000)
             for some, n in ((rows, 1), (rows[::-1], 5))]
    first, second = (sorted(map(tuple, m.collect()), key=str) for m in mixes)
    assert first == second and len(first) == 600


def test_documents_query_takes_nulls_and_empty_tables(spark, workdir):
    texts = ["one two\tthree", None, "", " \n"]
    got = mix_documents(spark, stored(documents(spark, texts, ["x", None, "x", None]), workdir)).orderBy("doc_id").collect()
    assert [r["size"] for r in got] == [3, 0, 0, 0] and [r["taken"] for r in got][1:] == [0, 0, 0]
    assert mix_documents(spark, stored(documents(spark, []), workdir)).count() == 0
