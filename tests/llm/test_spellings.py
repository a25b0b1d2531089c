import random
import re
from collections import Counter

import numpy as np
import pytest

from quillspark.llm.spellings import group_variants, letter_counts, near_pairs, spelling_variants
from tests.llm.helpers import documents


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(counts, times=5):
    """Compares all words with each other."""
    forms, rows = {}, []
    for w, n in counts.items():
        others = [(-m, v) for v, m in counts.items() if near(w, v)]
        best = min(others) if others and -min(others)[0] >= times * n else None
        forms[w] = best and best[1]
        rows.append([w, forms[w], w, n, len(others), best and -best[0]])
    for r in rows:
        while forms[r[2]]:
            r[2] = forms[r[2]]
    return sorted(map(tuple, rows))


def results(df):
    return sorted(tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in df.collect())


@pytest.mark.parametrize("cell", [32768, 40])
def test_equals_comparing_all_words(spark, cell):
    rng = random.Random(cell)
    stems = ["".join(rng.choice("abeést") for _ in range(rng.randrange(5, 10))) for _ in range(60)]
    words = set(stems)
    for _ in range(400):
        w, at = rng.choice(sorted(words)), rng.randrange(5)
        words.add(rng.choice([w[:at] + w[at + 1 :], w[:at] + rng.choice("abtÿ") + w[at:], w[:at] + rng.choice("abtÿ") + w[at + 1 :]]))
    words |= {"a" * 40, "a" * 41, "a" * 39 + "b", "ÿ" * 12, "ÿ" * 13}
    counts = {w: rng.choice([5, 6, 30, 150, 800, 5000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert results(group_variants(table, cell_words=cell)) == brute(counts)


def test_words_of_texts(spark):
    texts = ["Believe " * 30 + "beleive belive, BELIEVE'S" * 6, "belive-belive\nCafé-Crémes " * 5, None, "", "7 ŝ œuvres ça", "x" * 70_000,
             "naïvely naívely NAÏVELY " * 3, "crémes" * 2]
    docs = documents(spark, texts * 2).withColumnRenamed("n_chars", "word")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts * 2 for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert results(spelling_variants(docs)) == brute({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})


def test_no_words(spark):
    assert spelling_variants(documents(spark, [])).collect() == []


def test_pairs_of_many_random_words():
    rng = np.random.default_rng(1)
    long, short = np.unique(rng.integers(97, 101, (3000, 8), np.uint8), axis=0), np.unique(rng.integers(97, 101, (500, 7), np.uint8), axis=0)
    for asked in (long[:500], short):
        i, j = near_pairs(asked, long)
        text = [[bytes(w).decode() for w in x] for x in (asked, long)]
        assert set(zip(i.tolist(), j.tolist())) == {(a, b) for a, x in enumerate(text[0]) for b, y in enumerate(text[1]) if near(x, y)}
    assert len(letter_counts(long)) == len(long)
