import random
import re

from quillspark.llm.licenses import ERROR_SHARE, NOTICES, PHRASES, label_documents, search
from tests.llm.helpers import documents, stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = ["MIT License", "the mit\n-license, MIT LICENSE mit licenses", "permit license", "GNU General-Public  License v3", None, "",
         "Apachelicense apache license", "é mit license", "Released under the MTI Licence, friends",
         "Permission is herby granted, free of charge, to any persn obtaining a copy of", "nothing here " * 3000,
         "Licensed under CC BY-NC 4.0.", "license mit"]


def places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                              if words[i : i + phrase.count(" ") + 1] == phrase.split())


def test_phrases_match_a_plain_search_and_edited_notices_are_found(spark, workdir):
    got = label_documents(spark, stored(documents(spark, TEXTS), workdir)).orderBy("doc_id").collect()
    for r, text in zip(got, TEXTS):
        n, found = places(text)
        assert (r["n_words"], r["n_base"]) == (n, len(found))
        assert (r["first_word"], r["last_word"]) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert set(r["base_labels"].split(",")) <= {"", *r["labels"].split(",")} and 0 <= r["score"] <= 1
    assert [got[i]["labels"] for i in (8, 9, 10, 11, 12)] == ["mit", "mit", "", "cc-by-nc", ""]
    assert label_documents(spark, stored(documents(spark, []), workdir)).count() == 0


def fewest_edits(text, notice):
    """Edits between the notice and the closest stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(notice, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return min(row)


def test_a_notice_is_found_exactly_when_few_enough_edits_lead_to_it():
    rng = random.Random(5)
    for _ in range(150):
        notice = rng.choice(list(NOTICES))
        letters = list(notice)
        for _ in range(rng.randint(0, int(len(notice) * ERROR_SHARE) + 2)):
            at = rng.randrange(len(letters))
            letters[at : at + 1] = rng.choice(["", "xé", "o", " "])
        text = f" some words {' '.join(''.join(letters).split())} and more "
        found = [p for p in search(text, {notice: "own"}) if not p["exact"]]
        assert bool(found) == (fewest_edits(text, notice) <= int(len(notice) * ERROR_SHARE)), text


def test_texts_that_repeat_one_notice_give_every_place():
    text = " " + "all rights reserved " * 30_000 + "mit license " * 30_000
    places = search(text)
    assert [p["word"] for p in places if p["exact"]] == list(range(90_000, 150_000, 2))
    assert [p["word"] for p in places if p["label"] == "all-rights-reserved"] == list(range(0, 90_000, 3))


def test_notices_of_the_caller_are_normalised(spark, workdir):
    docs = documents(spark, ["Use of this corpus requres a written agreement.", "none", None])
    got = label_documents(spark, stored(docs, workdir), {"Use of this corpus requires a WRITTEN agreement!": "house", " . ": "blank"})
    assert [r["labels"] for r in got.orderBy("doc_id").collect()] == ["house", "", ""]
