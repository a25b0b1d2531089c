"""Remove long passages that occur more than once, byte for byte, by prefix-free parsing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm import corpus
from quillspark.llm.exchange import DEALT, deal, pack_like, packed, restore
from quillspark.llm.wordbytes import TextBytes, slices

LENGTH = 400
TRIGGER_BYTES = 16
PHRASE_BYTES = 64
LEAD_SHARE = 0.75
SLICE_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20

REPEATED, COMPARED = 1, 2


class Parse:
    """The phrases of some texts, and the windows of ``length`` bytes that start in each.

    A phrase ends where a hash of the next few bytes is divisible by ``PHRASE_BYTES``. Equal windows hold the
    same phrase ends at the same places, whatever surrounds them. So the windows that start in one
    phrase, no more than ``lead`` bytes before its end, can be judged together. ``core`` is what all of them share,
    ``frame`` all that they cover together.
    """

    def __init__(self, run: TextBytes, length: int):
        self.run, self.length = run, length
        lead, ends = int(length * LEAD_SHARE), run.offsets[1:]
        places = np.arange(max(0, len(run.data) - TRIGGER_BYTES + 1))
        triggers = np.flatnonzero(run.spans_hash(places, places + TRIGGER_BYTES) % np.uint64(PHRASE_BYTES) == 0)
        text = np.searchsorted(ends, triggers, "right")
        inside = triggers + TRIGGER_BYTES <= ends[text]
        triggers, text = triggers[inside], text[inside]
        before = np.append(-1, triggers[:-1])[: len(triggers)]
        low = np.maximum.reduce([before + 1, run.offsets[text], triggers - lead])
        high = np.minimum(triggers, ends[text] - length)
        some = low <= high
        self.low, self.high, self.triggers, self.core_bytes = low[some], high[some], triggers[some], length - lead
        self.core = run.spans_hash(self.triggers, self.triggers + self.core_bytes)
        self.frame = run.spans_hash(self.low, self.high + length)
        free = np.zeros(len(run.data) + 1, np.int32)
        whole = np.diff(run.offsets) >= length
        np.add.at(free, run.offsets[:-1][whole], 1)
        np.add.at(free, ends[whole] - length + 1, -1)
        free[self.low] -= 1
        free[self.high + 1] += 1
        self.loose = np.flatnonzero(np.cumsum(free[:-1]) > 0)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows in the chosen phrases, and of those that no phrase end is near."""
        sizes = (self.high - self.low + 1)[chosen]
        first = np.repeat(self.low[chosen] - np.append(0, np.cumsum(sizes))[:-1], sizes)
        starts = np.concatenate([first + np.arange(len(first)), self.loose])
        return starts, self.run.spans_hash(starts, starts + self.length)


def _ordered(table: pa.Table) -> pa.Table:
    """The texts of a block in an order that does not depend on how they arrived."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _frames(parses: list[Parse]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (core, frame) pairs of a block; a frame's lowest bit says whether the block has it twice.

    Also returns, for each phrase of the block, the index of its pair.
    """
    core, frame = (np.concatenate([np.zeros(0, np.uint64), *(getattr(p, x) for p in parses)]) for x in ("core", "frame"))
    order = np.lexsort((frame, core))
    core, frame = core[order], frame[order]
    new = np.append(True, (core[1:] != core[:-1]) | (frame[1:] != frame[:-1]))[: len(core)]
    pair = np.empty(len(order), np.int64)
    pair[order] = np.cumsum(new) - 1
    twice = np.bincount(pair, minlength=int(new.sum())) > 1
    return core[new], (frame[new] & ~np.uint64(1)) | twice.astype(np.uint64), pair


def _send_frames(length: int, buckets: int) -> Callable:
    def send(table: pa.Table) -> pa.Table:
        parses = [Parse(run, length) for _, run in slices(_ordered(table)["text"], SLICE_BYTES)]
        core, frame, _ = _frames(parses)
        return deal(table["block"][0].as_py(), core, frame, buckets)

    return send


def _judge(with_frames: bool) -> Callable:
    """Judge the entries of one bucket over all blocks; answers stand in the order in which each block sent them."""

    def judge(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys, more = packed(table["keys"]), packed(table["more"])
        kind, twice = more & ~np.uint64(1), (more & np.uint64(1)).astype(np.int64)
        order = np.lexsort((kind, keys))
        new_key = np.append(True, keys[order][1:] != keys[order][:-1])
        new = new_key | np.append(True, kind[order][1:] != kind[order][:-1])
        group = np.cumsum(new) - 1
        answer = np.zeros(len(order), np.uint8)
        answer[order] = np.where(np.bincount(group, 1 + twice[order])[group] > 1, REPEATED, 0)
        if with_frames:
            of_key = np.cumsum(new_key) - 1
            answer[order] |= np.where(new & (np.bincount(of_key, new)[of_key] > 1), COMPARED, 0).astype(np.uint8)
        return pa.table({"block": table["block"], "bucket": table["bucket"], "frames": pa.array([with_frames] * len(table)),
                         "answers": pack_like(table["keys"], answer)})

    return judge


_ANSWERS = "block int, bucket int, frames boolean, answers binary"


def _answers(table: pa.Table, frames: bool, keys: np.ndarray, more: np.ndarray, buckets: int) -> np.ndarray:
    """Bring the answers for a block's entries back into the order of the entries."""
    rows = [(r["bucket"], r["answers"]) for r in table.to_pylist() if r["frames"] == frames]
    return restore(rows, keys, more, buckets, np.uint8)


def _compared(parses: list[Parse], pair: np.ndarray, flags: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Windows that have to be compared one by one: their starts by parse, distinct hashes, whether twice, and indexes."""
    first = np.zeros(len(pair), bool)
    first[np.unique(pair, return_index=True)[1]] = True
    chosen = first & ((flags[pair] & COMPARED) > 0)
    found = [p.windows(c) for p, c in zip(parses, np.split(chosen, np.cumsum([len(p.low) for p in parses])[:-1]))]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(h for _, h in found)])
    keys, index, count = np.unique(hashes, return_inverse=True, return_counts=True)
    return [s for s, _ in found], keys, (count > 1).astype(np.uint64), index


def _send_windows(length: int, buckets: int) -> Callable:
    def send(texts: pa.Table, answers: pa.Table) -> pa.Table:
        parses = [Parse(run, length) for _, run in slices(_ordered(texts)["text"], SLICE_BYTES)]
        core, frame, pair = _frames(parses)
        _, keys, twice, _ = _compared(parses, pair, _answers(answers, True, core, frame, buckets))
        return deal(texts["block"][0].as_py(), keys, twice, buckets)

    return send


def _remove(length: int, buckets: int) -> Callable:
    """Cut out every byte that a repeated window covers."""

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _ordered(texts)
        parses = [Parse(run, length) for _, run in slices(texts["text"], SLICE_BYTES)]
        core, frame, pair = _frames(parses)
        flags = _answers(answers, True, core, frame, buckets)
        starts, keys, twice, index = _compared(parses, pair, flags)
        again = (_answers(answers, False, keys, twice, buckets)[index] & REPEATED) > 0
        whole = np.split((flags[pair] & REPEATED) > 0, np.cumsum([len(p.low) for p in parses])[:-1])
        single = np.split(again, np.cumsum([len(s) for s in starts])[:-1])
        shared = np.split(flags[pair] > 0, np.cumsum([len(p.low) for p in parses])[:-1])
        kept, removed, spans, repeated = [], [], [], []
        for p, w, at, one, met in zip(parses, whole, starts, single, shared):
            edge = np.zeros(len(p.run.data) + 1, np.int32)
            np.add.at(edge, p.low[w], 1)
            np.add.at(edge, p.high[w] + length, -1)
            np.add.at(edge, at[one], 1)
            np.add.at(edge, at[one] + length, -1)
            covered = np.cumsum(edge[:-1]) > 0
            np.add.at(edge, p.triggers[met], 1)
            np.add.at(edge, p.triggers[met] + p.core_bytes, -1)
            repeated.append(np.diff(np.append(0, np.cumsum(np.cumsum(edge[:-1]) > 0))[p.run.offsets]))
            total = np.append(0, np.cumsum(covered))
            removed.append(np.diff(total[p.run.offsets]))
            spans.append(np.diff(TextBytes(covered.view(np.uint8), p.run.offsets).words(np.arange(256) > 0)[2]))
            left, cuts = p.run.data[~covered].tobytes(), p.run.offsets - total[p.run.offsets]
            kept += [left[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        return pa.table({"doc_id": texts["doc_id"], "kept": pa.array(kept, pa.binary()),
                         "n_removed": pa.array(np.concatenate(removed).astype(np.int64)), "n_spans": pa.array(np.concatenate(spans).astype(np.int64)),
                         "n_repeated": pa.array(np.concatenate(repeated).astype(np.int64))})

    return remove


def remove_repeats(docs: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which starts anywhere else as well.

    Needs ``doc_id`` and ``text``; a null text counts as empty. Returns one row per row of ``docs``: ``doc_id``, ``kept``
    (the remaining bytes), ``n_removed``, ``n_spans``, the number of maximal removed runs, and ``n_repeated``. Strings never cross
    texts, and all are judged on the input. Repeated rows are copies of each other, so long ones vanish. An empty table gives no rows.

    ``n_repeated`` shows shorter repeats, which stay: it counts the removed bytes and those of what the windows of a phrase share, a quarter of
    ``length``, where that occurs elsewhere too. Each such byte lies in a repeated string that long; not all of these are counted.

    Texts are dealt into blocks. Each block parses its texts into phrases and sends two hashes for each phrase, what its
    windows share and what they cover together, sorted into buckets. A bucket sees every occurrence in the corpus. If all that
    the windows cover is repeated, so are they; if what they share is unique, they are too. Only in between, near
    the ends of a repeated passage, are windows compared one by one. A block sends equal content once, so
    a passage with many copies doesn't crowd a bucket. Texts move once, and no suffix of a text ever does.
    """
    blocks, block = corpus.text_blocks(docs, block_bytes)
    buckets = max(1, math.ceil(blocks * block_bytes / BUCKET_BYTES))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), block.alias("block"))
    frames = texts.groupBy("block").applyInArrow(_send_frames(length, buckets), DEALT)
    first = frames.groupBy("bucket").applyInArrow(_judge(True), _ANSWERS)
    windows = texts.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(_send_windows(length, buckets), DEALT)
    second = windows.groupBy("bucket").applyInArrow(_judge(False), _ANSWERS)
    return texts.groupBy("block").cogroup(first.unionByName(second).groupBy("block")).applyInArrow(
        _remove(length, buckets), "doc_id long, kept binary, n_removed long, n_spans long, n_repeated long")


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated strings of 400 bytes from all documents, and count bytes in repeats from 100 bytes on."""
    cleaned = remove_repeats(corpus.documents(spark, folder))
    return cleaned.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                          "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_repeated")
