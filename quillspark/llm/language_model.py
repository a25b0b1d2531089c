"""Score documents with an n-gram model of the whole corpus, by stupid backoff."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm import corpus
from quillspark.llm.exchange import DEALT, deal, pack_rows, restore, unpack_rows
from quillspark.llm.mixing import count_words
from quillspark.llm.wordbytes import SPACES, TextBytes, byte_set, mix, slices

ORDER = 3
BACKOFF = 0.4
SLICE_BYTES = 2 << 20
BLOCK_BYTES = 12 << 20
BUCKET_BYTES = 32 << 20


def _grams(run: TextBytes, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For every order, the hash of the n-gram that ends at each word; each word's text; words before it there."""
    starts, ends, first = run.words(byte_set(SPACES))
    grams = [run.spans_hash(starts, ends)]
    for n in range(2, order + 1):
        longer = mix(grams[0] + np.uint64(n))
        longer[1:] = mix(grams[-1][:-1] * np.uint64(3) + grams[0][1:])
        grams.append(longer)
    text = np.repeat(np.arange(len(run)), np.diff(first))
    return grams, text, np.arange(len(starts)) - first[text]


def _keys(runs: list[tuple], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a block with ``n`` words of context, and how often it has them."""
    found = [grams[n][place >= n] for grams, _, place in runs]
    keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
    return keys, counts.astype(np.uint64)


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers, all lowest bytes first, then all second ones, and so on; small numbers take little room."""
    return len(numbers).to_bytes(8, "little") + pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _numbers(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _send(order: int, buckets: int) -> Callable:
    """Each order has buckets of its own. Keys of a bucket leave the same remainder and are in order, so differences of quotients travel."""
    def send(table: pa.Table) -> pa.Table:
        runs = [_grams(run, order) for _, run in slices(unpack_rows(table)["text"], SLICE_BYTES)]
        rows = []
        for n in range(order):
            for r in deal(table["block"][0].as_py(), *_keys(runs, n), buckets).to_pylist():
                keys, counts = (np.frombuffer(r[c], np.uint64) for c in ("keys", "more"))
                rows.append({"bucket": n * buckets + r["bucket"], "block": r["block"],
                             "keys": _squeeze(np.diff(keys // np.uint64(buckets), prepend=np.uint64(0))), "more": _squeeze(counts)})
        return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("more", pa.binary())]))

    return send


def _total(table: pa.Table) -> pa.Table:
    """Add up the counts of each n-gram over all blocks."""
    parts = [np.cumsum(_numbers(x.as_py()), dtype=np.uint64) for x in table["keys"]]
    cuts = np.cumsum([len(x) for x in parts])[:-1]
    keys, counts = np.concatenate(parts), np.concatenate([_numbers(x.as_py()) for x in table["more"]])
    del parts
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])
    totals = np.empty(len(keys), np.uint64)
    totals[order] = np.add.reduceat(counts[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return pa.table({"block": table["block"], "bucket": table["bucket"],
                     "totals": pa.array([_squeeze(x) for x in np.split(totals, cuts)], pa.binary())})


def _score(order: int, buckets: int, words: int) -> Callable:
    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        texts = unpack_rows(texts).combine_chunks()
        runs = [_grams(run, order) for _, run in slices(texts["text"], SLICE_BYTES)]
        answers = [(b.as_py(), t) for b, t in zip(totals["bucket"], totals["totals"])]
        known = []
        for n in range(order):
            keys, counts = _keys(runs, n)
            rows = [(b, _numbers(t.as_py()).tobytes()) for b, t in answers if b // buckets == n]
            known.append((keys, restore(rows, keys, counts, buckets, np.uint64)))
        at, out = 0, []
        for _, run in slices(texts["text"], SLICE_BYTES):
            grams, text, place = runs[at]
            at += 1
            size = np.bincount(text, minlength=len(run))
            elsewhere = []
            for n, (gram, (keys, total)) in enumerate(zip(grams, known)):
                inside = place >= n
                of_text = mix(gram[inside]) ^ mix(text[inside].astype(np.uint64) + np.uint64(1))
                _, same, own = np.unique(of_text, return_inverse=True, return_counts=True)
                others = np.zeros(len(gram))
                others[inside] = total[np.searchsorted(keys, gram[inside])].astype(np.int64) - own[same]
                elsewhere.append(others)
            logs = np.log(np.maximum(elsewhere[0], 0.5) / max(1, words))
            seen = np.zeros(len(text), np.int64)
            for n in range(1, order):
                context = np.append(1.0, elsewhere[n - 1][:-1])[: len(text)]
                met = (place >= n) & (elsewhere[n] > 0) & (context > 0)
                logs = np.where(met, np.log(np.maximum(elsewhere[n], 1) / np.maximum(context, 1)),
                                logs + np.where(place >= n, math.log(BACKOFF), 0))
                seen += met
            out.append((size, np.bincount(text, logs, len(run)), np.bincount(text, seen > 0, len(run))))
        size, logs, seen = (np.concatenate(x) for x in zip(*out))
        return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(size.astype(np.int64)), "log_score": pa.array(logs.astype(np.float64)),
                         "n_known": pa.array(seen.astype(np.int64))})

    return score


def score_texts(docs: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score each document with the n-gram counts of all others.

    Needs ``doc_id`` and ``text``; returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``log_score`` and ``n_known``, the number of words
    that follow their predecessors elsewhere too. A word's score is the share of its longest known n-gram among those with the
    same beginning, times 0.4 for every word of context given up. A word that no other document has counts as
    half an occurrence. Texts that are null, empty or blank score 0. A document's own words are left out of the
    counts, or else every n-gram would be known; copies do count for each other.

    Blocks of texts count their n-grams and send each distinct one to the bucket of its hash. Buckets hold the count
    table of the corpus, each a part of it, and answer every block. Frequent n-grams cost a bucket one entry per block.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = docs.select(F.sum(count_words("text"))).first()[0] or 0
    blocks, block = corpus.text_blocks(docs, block_bytes)
    buckets = max(1, math.ceil(blocks * block_bytes / BUCKET_BYTES))
    texts = pack_rows(docs.select("doc_id", "text", block.alias("block")))
    sent = texts.groupBy("block").applyInArrow(_send(order, buckets), DEALT)
    totals = sent.groupBy("bucket").applyInArrow(_total, "block int, bucket int, totals binary")
    return texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _score(order, buckets, words), "doc_id long, n_words long, log_score double, n_known long")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with the corpus they belong to."""
    return score_texts(corpus.documents(spark, folder)).withColumn(
        "log_score_per_word", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
