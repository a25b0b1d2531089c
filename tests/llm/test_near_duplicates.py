import os
import random
import re

import pytest

from quillspark.llm import near_duplicates
from quillspark.llm.components import connected_components
from quillspark.llm.near_duplicates import group_documents
from quillspark.session import shared_dir
from tests.llm.helpers import documents


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute(texts, n, percent):
    sets, group = [shingles(t, n) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], [f"n{rng.random()}"], [words[at], words[at]]])
    return " ".join(words)


@pytest.mark.parametrize("n,percent,chunk", [(3, 90, 1 << 25), (5, 80, 20_000), (1, 60, 1 << 25)])
def test_groups_match_all_pairs(spark, n, percent, chunk):
    rng = random.Random(n)
    texts = []
    for size in (2, 5, 9, 20, 60, 150, 400, 900):
        words = [f"w{rng.randrange(5000)}" for _ in range(size)]
        texts += [edited(rng, words, rng.randrange(1 + size // 12)) for _ in range(25)]
    texts += ["", None, " \n", "One two", "one TWO", "one", "É x", "é x"] + texts[40:60]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_documents(documents(spark, texts), n, percent, chunk).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, n, percent)


def test_rows_without_id_and_empty_tables(spark):
    docs = documents(spark, ["a b c d e f"] * 3).selectExpr("if(doc_id = 1, null, doc_id) doc_id", "text", "'x' component_id")
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in group_documents(docs).collect()) == [("0", "0"), ("2", "0"), ("None", "None")]
    assert group_documents(documents(spark, [])).count() == 0


def test_a_long_chain_becomes_one_component_and_leaves_one_table(spark):
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    found = connected_components(spark.range(200).selectExpr("id a", "id + 1 b"))
    assert {(r["node"], r["component"]) for r in found.collect()} == {(i, 0) for i in range(201)}
    assert len(set(os.listdir(folder)) - before) == 1


def test_documents_that_share_a_passage_are_not_compared_as_texts(spark, monkeypatch):
    rng = random.Random(1)
    common = " ".join(f"c{i}" for i in range(150))
    texts = [f"{common} " + " ".join(f"w{rng.random()}" for _ in range(150)) for _ in range(300)]
    placed, place = [], near_duplicates._placed
    monkeypatch.setattr(near_duplicates, "_placed", lambda *args: placed.append(place(*args)) or placed[-1])
    got = group_documents(documents(spark, [*texts, texts[7] + " end"])).where("component_id <> doc_id").collect()
    assert [(r["doc_id"], r["component_id"]) for r in got] == [(300, 7)]
    sketches, whole = ({r["doc_id"] for r in p.collect()} for p in placed)
    assert len(sketches) > 100 and whole == {7, 300}
