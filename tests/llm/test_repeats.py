import random
from collections import Counter

import pytest

from quillspark.llm.repeats import remove_repeats
from tests.llm.helpers import documents


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield bytes(b for b, g in zip(d, gone) if not g), sum(gone), runs


@pytest.mark.parametrize("length,block", [(400, 1 << 20), (120, 3000)])
def test_every_repeated_string_goes_and_nothing_else(spark, length, block):
    rng = random.Random(length)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [prose(n) for n in (length - 2, length - 1, length, length + 1, 3 * length, 9 * length)]
    texts = [prose(rng.randrange(length)) + rng.choice(shared) + prose(rng.randrange(3)) + rng.choice(shared)[: rng.randrange(1, 4 * length)]
             for _ in range(40)]
    texts += ["a" * (length - 1), "a" * length, "ab" * length, "z" * (length + 1), "", None, prose(length), texts[0], texts[0], "y" * 5 * length]
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in remove_repeats(documents(spark, texts), length, block).collect()}
    assert [got[i] for i in range(len(texts))] == list(brute(texts, length))


def test_shorter_repeats_are_counted_but_stay(spark):
    rng = random.Random(2)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = prose(390)
    texts = [prose(500) + passage + prose(500) for _ in range(6)] + [prose(1500) for _ in range(6)] + [prose(900) * 2]
    got = {r["doc_id"]: r for r in remove_repeats(documents(spark, texts)).collect()}
    for i, (_, most, _) in enumerate(brute(texts, 100)):
        assert got[i]["n_removed"] <= got[i]["n_repeated"] <= most
    assert all(got[i]["n_removed"] == 0 and got[i]["n_repeated"] >= 100 for i in range(6))
    assert all(got[i]["n_repeated"] == 0 for i in range(6, 12)) and got[12]["n_removed"] == 1800


def test_no_documents(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
