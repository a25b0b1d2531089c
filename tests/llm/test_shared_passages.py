import random
import re

import pytest

from quillspark.llm.shared_passages import remove_shared_passages
from tests.llm.helpers import documents


def brute(rows, length):
    """A plain loop over all runs of words; ``rows`` are (id, text), a null id being the last."""
    words = [re.findall(r"[^ \t-\r]+", t or "") for _, t in rows]
    ids = [float("inf") if i is None else i for i, _ in rows]
    earliest = {}
    for i, w in zip(ids, words):
        for at in range(len(w) - length + 1):
            run = tuple(w[at : at + length])
            earliest[run] = min(i, earliest.get(run, i))
    for i, w in zip(ids, words):
        gone = [False] * len(w)
        for at in range(len(w) - length + 1):
            if earliest[tuple(w[at : at + length])] < i:
                gone[at : at + length] = [True] * length
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        yield " ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone), runs


def results(df):
    return sorted(((r["doc_id"], r["kept"], r["n_words"], r["n_removed"], r["n_spans"]) for r in df.collect()), key=repr)


@pytest.mark.parametrize("length,seed_words,block", [(13, 5, 1 << 20), (13, 5, 2000), (6, 2, 700)])
def test_every_run_of_an_earlier_document_goes_and_nothing_else(spark, length, seed_words, block):
    rng = random.Random(length + block)
    prose = lambda n, kinds=40: "".join(f"w{rng.randrange(kinds)}" + rng.choice([" ", "\n", "  ", "\t "]) for _ in range(n))
    shared = [prose(n) for n in (length - 1, length, length + 1, 3 * length, 9 * length)]
    texts = [prose(rng.randrange(length)) + rng.choice(shared) + prose(rng.randrange(3)) + rng.choice(shared)[: rng.randrange(1, 20 * length)]
             for _ in range(60)]
    texts += ["a " * (length - 1), "a " * 3 * length, "a b " * length, "a b " * 2 * length, "", None, "é ü " * length, texts[0], texts[0], " \n",
              prose(4000, 2), "x" * 100_000, prose(400, 2)]
    assert results(remove_shared_passages(documents(spark, texts), length, seed_words, block)) == sorted(
        ((i, *x) for i, x in enumerate(brute(list(enumerate(texts)), length))), key=repr)


def test_null_and_repeated_ids_and_extra_columns(spark):
    long, other = " ".join(f"w{i}" for i in range(30)), " ".join(f"v{i}" for i in range(20))
    rows = [(None, long), (7, long), (7, long), (9, long + " " + other), (None, other), (12, None)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, block int, kept string")
    got = results(remove_shared_passages(docs))
    assert got == sorted(((i, *x) for (i, _), x in zip(rows, brute(rows, 13))), key=repr)
    assert [r[3] for r in got if r[0] == 7] == [0, 0]


def test_no_documents(spark):
    assert remove_shared_passages(documents(spark, [])).collect() == []
