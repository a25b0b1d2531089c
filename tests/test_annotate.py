"""Places of passages in their essays against a plain loop, on made-up essays and on the shared tables."""

import os
import random

import pytest

from quillspark.operators.prepare import essay_heads, rebuild_essays
from quillspark.plans import passages, predictions
from quillspark.sources import tables
from tests.helpers import T0, passage, write_tables


def plain_loop(rows, essays):
    """``rows``: distinct (essay_id, seq, discourse_id, text)."""
    ends = dict.fromkeys(essays, 0)
    for essay, seq, discourse, text in sorted(r for r in rows if r[0] in essays and r[3] is not None):
        sought = text.replace("\r\n", "\n").replace("\r", "\n").strip(" \t\r\n")
        start = essays[essay].find(sought, ends[essay]) if sought else -1
        if start >= 0:
            ends[essay] = start + len(sought)
        yield discourse, essay, seq, text, *((start, ends[essay]) if start >= 0 else (None, None))


def check(spark, folder):
    essays = {r["essay_id"]: r["essay_text"] for r in passages.read_essays(spark, folder).collect()}
    rows = {(r["essay_id"], r["seq"], r["discourse_id"], r["discourse_text"]) for r in tables.passages(spark, folder).collect() if r["essay_id"] is not None}
    got = passages.annotate_essays(spark, folder).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted(plain_loop(rows, essays), key=repr)
    return got


def test_made_up_essays(spark, workdir):
    rng = random.Random(2)
    essays = {f"E{i}": "".join(rng.choice(["a", "b", "é🙂", " ", "\r\n", "\n"]) for _ in range(n)) for i, n in enumerate([0, 5, 60, 900])}
    rows = [passage(rng.choice("xyz"), rng.choice([*essays, "none", None]), rng.randrange(40),
                    rng.choice([None, "", " ", "".join(rng.choice(["a", "b", "é🙂", " ", "\r"]) for _ in range(rng.randrange(5)))])) for _ in range(900)]
    scores = [("run", "efx-v1", 0, r[0], r[1], r[2], "sha", 0.2, 0.3, 0.5, T0) for r in rows[:200] if r[1]]
    write_tables(spark, workdir, passages=rows * 2, essay_files=[(f"{k}.txt", v, T0) for k, v in essays.items()], fold_predictions=scores)
    scored = {(s[3], s[4], s[5]) for s in scores}
    assert all((r["Adequate"] == 0.3) == ((r["discourse_id"], r["essay_id"], r["seq"]) in scored) for r in check(spark, workdir))


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_shared_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = check(spark, folder)
    latest = {(r["discourse_id"], r["essay_id"], r["seq"]): r["Effective"] for r in predictions.latest_fold_predictions(spark, folder).where(
        "model_id = 'efx-v1' and fold = 0").collect()}
    assert all(r["Effective"] == latest.get((r["discourse_id"], r["essay_id"], r["seq"])) for r in got)


@pytest.mark.parametrize("words", [1, 7, 510])
def test_heads_hold_the_first_words_of_rebuilt_essays(spark, words):
    rng = random.Random(words)
    rows = [passage(rng.choice("xyz"), rng.choice(["E", "F", None]), rng.randrange(300),
                    rng.choice([None, "", " \n", "\x0b", "".join(rng.choice(["a ", "b", "\r\n"]) for _ in range(rng.randrange(9)))])) for _ in range(900)]
    table = spark.createDataFrame([*rows, passage("x", "blank", 0, " ")], tables.schemas.PASSAGES)
    whole, heads = ({r["essay_id"]: r["essay_text"].replace("\n", " ").split(" ") for r in df.collect()} for df in (rebuild_essays(table, True), essay_heads(table, words)))
    first = lambda parts: [p for p in parts if p][:words]
    assert set(heads) == {"E", "F", "blank"} and all(first(heads[e]) == first(whole[e]) for e in heads)
