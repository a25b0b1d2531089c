"""Remove passages that an earlier document has already, word for word, by seed and extend."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm import corpus
from quillspark.llm.wordbytes import SPACES, TextBytes, byte_set, mix, slices

LENGTH = 13
SEED_WORDS = 5
SLICE_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20

REPEATED, COMPARED = 1, 2

_LAST = np.iinfo(np.int64).max
_ODD = 0x9E3779B97F4A7C15


class Seeds:
    """The winnowed seeds of some texts, and the windows of ``length`` words that belong to each.

    A seed is a short run of words. Of all seeds inside a window, the one with the lowest hash stands for it (the
    first, if equal). Equal windows therefore have the same seed at the same place. Windows that
    share an occurrence of a seed follow one another; their ``frame`` is all that they cover together.
    """

    def __init__(self, run: TextBytes, ids: np.ndarray, length: int, seed_words: int):
        self.run, self.length = run, length
        self.starts, self.ends, self.first = run.words(byte_set(SPACES))
        n = len(self.starts)
        powers = np.full((2, n + 1), [[_ODD], [pow(_ODD, -1, 1 << 64)]], np.uint64)
        powers[:, 0] = 1
        powers, self._inverse = np.multiply.accumulate(powers, axis=1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(run.spans_hash(self.starts, self.ends) * powers[:n])])

        text = np.repeat(np.arange(len(run)), np.diff(self.first))
        windows = np.flatnonzero(np.arange(n) + length <= self.first[1:][text])
        seeds = self.hashes(np.arange(max(0, n - seed_words + 1)), seed_words)
        lowest, at = seeds[windows], windows.copy()
        for shift in range(1, length - seed_words + 1):
            other = seeds[windows + shift]
            lower = other < lowest
            lowest[lower], at[lower] = other[lower], windows[lower] + shift
        new = np.append(True, at[1:] != at[:-1])[: len(at)]
        last = np.append(new[1:], True)[: len(at)]
        self.low, self.high, self.seed = windows[new], windows[last], lowest[new]
        self.frame = self.hashes(self.low, self.high - self.low + length)
        self.doc = ids[text[self.low]]

    def hashes(self, at: np.ndarray, words: np.ndarray | int) -> np.ndarray:
        """A 64-bit hash of so many words from each place on, whatever white space lies between them."""
        return mix((self._sums[at + words] - self._sums[at]) * self._inverse[at] + np.uint64(1) * np.asarray(words, np.uint64))

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, hashes and documents of the windows that belong to the chosen seeds."""
        sizes = (self.high - self.low + 1)[chosen]
        first = np.repeat(self.low[chosen] - np.append(0, np.cumsum(sizes))[:-1], sizes)
        starts = first + np.arange(len(first))
        return starts, self.hashes(starts, self.length), np.repeat(self.doc[chosen], sizes)


class Entries:
    """The distinct keys of a block (one or two numbers each), each with the smallest document that has it.

    ``index`` gives the entry of every occurrence. The order of entries depends on the keys alone.
    """

    def __init__(self, keys: list[np.ndarray], docs: np.ndarray, buckets: int):
        self.bucket = keys[0] % np.uint64(buckets)
        order = np.lexsort((docs, *reversed(keys), self.bucket))
        new = np.append(True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0))[: len(order)]
        self.index = np.empty(len(order), np.int64)
        self.index[order] = np.cumsum(new) - 1
        first = order[new]
        self.bucket, self.docs = self.bucket[first], docs[first]
        self.table = np.stack([*(k[first] for k in keys), self.docs.view(np.uint64)], axis=1)

    def rows(self, block: int) -> pa.Table:
        """One packed row for each bucket."""
        cuts = np.flatnonzero(np.append(True, self.bucket[1:] != self.bucket[:-1])[: len(self.bucket)])
        packed = [part.tobytes() for part in np.split(self.table, cuts[1:])] if len(cuts) else []
        return pa.table({"bucket": pa.array(self.bucket[cuts].astype(np.int32)), "block": pa.array([block] * len(cuts), pa.int32()),
                         "entries": pa.array(packed, pa.binary())})

    def answers(self, table: pa.Table, windows: bool) -> np.ndarray:
        """The answers that came back for these entries."""
        rows = sorted((r["bucket"], r["answers"]) for r in table.to_pylist() if r["windows"] == windows)
        return np.frombuffer(b"".join(a for _, a in rows), np.uint8)


_DEALT = "bucket int, block int, entries binary"
_ANSWERS = "block int, bucket int, windows boolean, answers binary"


def _judge(windows: bool) -> Callable:
    """Tell each block which of its entries an earlier document has, over the whole corpus.

    For seeds, also tell which have to be extended word by word: those found in several frames, in the first document of each frame.
    """
    width = 2 if windows else 3

    def judge(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint64).reshape(-1, width) for x in table["entries"]]
        *keys, docs = np.concatenate(parts).T
        docs = docs.view(np.int64)
        order = np.lexsort((docs, *reversed(keys)))
        new_key = np.append(True, keys[0][order][1:] != keys[0][order][:-1])
        new = new_key | np.append(True, keys[-1][order][1:] != keys[-1][order][:-1])
        earliest = docs[order][new][np.cumsum(new) - 1]
        answer = np.where(docs[order] > earliest, REPEATED, 0).astype(np.uint8)
        if not windows:
            seed = np.cumsum(new_key) - 1
            answer[(answer == 0) & (np.bincount(seed, new)[seed] > 1)] = COMPARED
        found = np.empty(len(order), np.uint8)
        found[order] = answer
        packed = [x.tobytes() for x in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "windows": pa.array([windows] * len(table)),
                         "answers": pa.array(packed, pa.binary())})

    return judge


class Block:
    """The texts that one task handles, cut into seeds."""

    def __init__(self, texts: pa.Table, length: int, seed_words: int, buckets: int):
        self.texts, self.buckets = texts.combine_chunks(), buckets
        ids = self.texts["doc_id"].fill_null(_LAST).to_numpy()
        self.runs = [Seeds(run, ids[at : at + len(run)], length, seed_words) for at, run in slices(self.texts["text"], SLICE_BYTES)]
        self.cuts = np.cumsum([len(r.low) for r in self.runs])[:-1]
        seed, frame, self.docs = (np.concatenate([getattr(r, x) for r in self.runs]) for x in ("seed", "frame", "doc"))
        self.seeds = Entries([seed, frame], self.docs, buckets)

    def extend(self, answers: np.ndarray) -> tuple[list[np.ndarray], Entries, np.ndarray]:
        """Windows around the seeds that have to be compared word by word: their starts by run, entries and documents."""
        chosen = ((answers & COMPARED) > 0)[self.seeds.index] & (self.docs == self.seeds.docs[self.seeds.index])
        found = [r.windows(c) for r, c in zip(self.runs, np.split(chosen, self.cuts))]
        starts, hashes, docs = zip(*found)
        docs = np.concatenate(docs)
        return list(starts), Entries([np.concatenate(hashes)], docs, self.buckets), docs


def _send_seeds(length: int, seed_words: int, buckets: int) -> Callable:
    def send(texts: pa.Table) -> pa.Table:
        return Block(texts, length, seed_words, buckets).seeds.rows(texts["block"][0].as_py())

    return send


def _send_windows(length: int, seed_words: int, buckets: int) -> Callable:
    def send(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts, length, seed_words, buckets)
        return block.extend(block.seeds.answers(answers, False))[1].rows(texts["block"][0].as_py())

    return send


def _cut(seeds: Seeds, low: np.ndarray, high: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Take out the words that the windows from ``low`` to ``high`` cover: what is left, words and runs of words removed."""
    run, starts, ends, first = seeds.run, seeds.starts, seeds.ends, seeds.first
    edge = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edge, low, 1)
    np.add.at(edge, high + seeds.length, -1)
    gone = np.cumsum(edge[:-1]) > 0
    total = np.append(0, np.cumsum(gone))
    opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
    opens[first[:-1][np.diff(first) > 0]] = gone[first[:-1][np.diff(first) > 0]]
    runs = np.append(0, np.cumsum(opens))

    kept = np.flatnonzero(~gone)
    text = np.searchsorted(first, kept, "right") - 1
    follows = np.append(text[1:] == text[:-1], False)[: len(kept)]
    data, inside = np.append(run.data, 0).astype(np.uint8), np.zeros(len(run.data) + 2, np.int8)
    data[ends[kept][follows]] = ord(" ")
    inside[starts[kept]] += 1
    inside[ends[kept] + follows] -= 1
    left = np.cumsum(inside[:-1], dtype=np.int8) > 0
    size = np.append(0, np.cumsum(left))[run.offsets]
    whole = data[left].tobytes()
    return [whole[a:b] for a, b in zip(size[:-1].tolist(), size[1:].tolist())], np.diff(total[first]), np.diff(runs[first])


def _remove(length: int, seed_words: int, buckets: int) -> Callable:
    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts, length, seed_words, buckets)
        flags = block.seeds.answers(answers, False)
        starts, windows, docs = block.extend(flags)
        whole = ((flags & REPEATED) > 0)[block.seeds.index] | (block.docs > block.seeds.docs[block.seeds.index])
        single = ((windows.answers(answers, True) & REPEATED) > 0)[windows.index] | (docs > windows.docs[windows.index])
        kept, words, removed, spans = [], [], [], []
        for run, w, at, one in zip(block.runs, np.split(whole, block.cuts), starts, np.split(single, np.cumsum([len(s) for s in starts])[:-1])):
            left, gone, runs = _cut(run, np.append(run.low[w], at[one]), np.append(run.high[w], at[one]))
            kept += left
            words.append(np.diff(run.first))
            removed.append(gone)
            spans.append(runs)
        return pa.table({"doc_id": block.texts["doc_id"], "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                         **{name: pa.array(np.concatenate(x).astype(np.int64)) for name, x in
                            (("n_words", words), ("n_removed", removed), ("n_spans", spans))}})

    return remove


def remove_shared_passages(docs: DataFrame, length: int = LENGTH, seed_words: int = SEED_WORDS,
                           block_bytes: int = corpus.BLOCK_BYTES) -> DataFrame:
    """Remove each word that lies in a run of ``length`` words which a document with a smaller id has too.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored. Words are what white space separates, and count
    unchanged. Returns one row per row of ``docs``: ``doc_id``, ``kept`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed`` and ``n_spans``, the number of maximal runs removed. All runs are judged on the input. A null or empty text
    has no words. A null id counts as larger than any other. Rows with equal ids are one document, which never
    repeats itself; an empty table gives an empty table.

    Every run of ``length`` words holds a seed, a few words chosen by their hash alone. Documents meet at the
    seeds they share. From there a match is extended both ways: if all that surrounds the seed agrees, as inside a copied
    passage, one comparison settles it; near the ends of a passage, runs of words are compared one by one. Texts are handled in
    blocks, and a block names each seed and its surroundings once, so a passage with very many copies doesn't crowd
    a task. No pairs of documents are built.
    """
    blocks, block = corpus.text_blocks(docs, block_bytes)
    buckets = max(1, math.ceil(blocks * block_bytes / BUCKET_BYTES))
    job = (length, seed_words, buckets)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), block.alias("block"))
    first = texts.groupBy("block").applyInArrow(_send_seeds(*job), _DEALT).groupBy("bucket").applyInArrow(_judge(False), _ANSWERS)
    windows = texts.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(_send_windows(*job), _DEALT)
    second = windows.groupBy("bucket").applyInArrow(_judge(True), _ANSWERS)
    return texts.groupBy("block").cogroup(first.unionByName(second).groupBy("block")).applyInArrow(
        _remove(*job), "doc_id long, kept string, n_words long, n_removed long, n_spans long")


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the passages of 13 words or more that documents with smaller ids have."""
    cleaned = remove_shared_passages(corpus.documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_spans")
