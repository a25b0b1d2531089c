"""Find licence phrases and short licence notices, the latter also with small edits."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quillspark.llm import corpus
from quillspark.llm.wordbytes import slices

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices in lower-case words, as they stand in files and below articles.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by 4 0": "cc-by",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}
ERROR_SHARE = 0.1
WINDOWS = 4096

#: Every byte that separates words becomes a space, capital letters small ones.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

_FOUND = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.struct([
    ("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("errors", pa.int32()), ("score", pa.float64()), ("exact", pa.bool_())])))])


@lru_cache(4096)
def _plan(notice: str) -> tuple[int, list[tuple[int, str]], regex.Pattern, list[tuple[int, int]]]:
    """Allowed edits, exact seeds with their places, the pattern that verifies, and how often the notice has each letter.

    With ``k`` edits at most, one of ``k + 1`` parts of the notice is untouched: the pigeonhole principle.
    """
    edits = int(len(notice) * ERROR_SHARE)
    cuts = [round(i * len(notice) / (edits + 1)) for i in range(edits + 2)]
    pattern = regex.compile(rf"(?:{regex.escape(notice)}){{e<={edits}}}", regex.BESTMATCH)
    letters = [(ord(c), notice.count(c)) for c in sorted(set(notice)) if ord(c) < 128]
    return edits, [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])], pattern, letters


def _all(text: str, part: str) -> list[int]:
    places, at = [], text.find(part)
    while at >= 0:
        places.append(at)
        at = text.find(part, at + 1)
    return places


def _rich_enough(points: np.ndarray, low: np.ndarray, width: int, letters: list[tuple[int, int]], edits: int) -> np.ndarray:
    """Which windows of ``width`` characters hold all letters of a notice but for ``edits``; only these can match it."""
    rich = np.zeros(len(low), bool)
    for at in range(0, len(low), WINDOWS):
        places = low[at : at + WINDOWS, None] + np.arange(width)
        windows = np.where(places < len(points), points[np.minimum(places, len(points) - 1)], 0)
        lacking = sum(np.maximum(0, n - (windows == letter).sum(axis=1)) for letter, n in letters)
        rich[at : at + WINDOWS] = lacking <= edits
    return rich


def search(text: str, notices: dict[str, str] = NOTICES) -> list[dict]:
    """Places of phrases and notices in ``text``: lower-case words with one space around each.

    Where several notices match the same words, the closest one counts. Time grows in proportion to the text,
    however often a phrase or notice stands in it.
    """
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    spaces = np.flatnonzero(points == 32)
    word_at = lambda at: int(np.searchsorted(spaces, at))
    places = [{"label": label, "word": word_at(at), "words": phrase.count(" ") + 1, "errors": 0,
               "score": 1.0, "exact": True} for phrase, label in PHRASES.items() for at in _all(text, f" {phrase} ")]
    near = []
    for notice, label in notices.items():
        edits, seeds, pattern, letters = _plan(notice)
        begins = np.array(sorted({at - offset for offset, seed in seeds for at in _all(text, seed)}), np.int64)
        low, width = np.maximum(0, begins - edits - 1), len(notice) + 2 * edits + 2
        done = -1
        for begin, start in np.stack([begins, low], axis=1)[_rich_enough(points, low, width, letters, edits)].tolist():
            if begin < done:
                continue
            found = pattern.search(text, start, begin + len(notice) + edits + 1)
            if found:
                start = found.start() + (text[found.start()] == " ")
                done, errors = found.end(), sum(found.fuzzy_counts)
                near.append({"label": label, "word": word_at(start) - 1, "words": found[0].strip().count(" ") + 1,
                             "errors": errors, "score": 1 - errors / len(notice), "exact": False})
    taken = np.zeros(len(spaces) + 1, bool)
    for place in sorted(near, key=lambda p: (-p["score"], -p["words"], p["word"])):
        words = slice(place["word"], place["word"] + place["words"])
        if not taken[words].any():
            taken[words] = True
            places.append(place)
    return places


def _words(text: str) -> str:
    """Lower-case words with one space between them."""
    return b" ".join(text.encode().translate(_WORDS).split()).decode()


def license_finder(notices: dict[str, str] = NOTICES) -> Callable[[str], Column]:
    """A function of a text column that gives the number of words and the licence places; null counts as empty.

    ``notices`` maps the text of short notices, in any case and punctuation, to labels.
    """
    notices = {_words(notice): label for notice, label in notices.items() if _words(notice)}

    def find(texts: pa.Array) -> pa.Array:
        out = []
        for _, run in slices(texts):
            clean = run.mapped(_WORDS)
            n_words = np.diff(clean.words(np.arange(256) != 32)[2]).tolist()
            data = clean.data.tobytes()
            for n, a, b in zip(n_words, clean.offsets[:-1].tolist(), clean.offsets[1:].tolist()):
                words = b" ".join(data[a:b].split(b" ")) if b"  " not in data[a:b] else b" ".join(data[a:b].split())
                out.append({"n_words": n, "places": search(f" {words.decode().strip(' ')} ", notices) if n else []})
        return pa.array(out, _FOUND)

    return F.arrow_udf(find, from_arrow_type(_FOUND))


def label_documents(spark: SparkSession, folder: str, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence labels of every document, from exact phrases and from notices with up to a tenth of edits.

    One row per row of the table, so repeated rows give repeated results and an empty table gives none. A null text
    counts as empty: no words, no labels, score 0.
    """
    found = corpus.documents(spark, folder).select("doc_id", license_finder(notices)("text").alias("found"))
    exact = F.filter("found.places", lambda p: p["exact"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    words = F.transform(exact, lambda p: p["word"])
    return found.select(
        "doc_id", "found.n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), joined(exact).alias("base_labels"), joined(F.col("found.places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found.places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
        F.transform("found.places", lambda p: F.struct(p["label"], p["word"], p["words"], p["errors"])).alias("places"))
