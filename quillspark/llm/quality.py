"""Quality rules and a likelihood-ratio score that compares texts with trusted ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quillspark.llm import corpus
from quillspark.llm.wordbytes import SPACES, TextBytes, byte_set, mix, slices

GRAM_BYTES = 4
BUCKET_BITS = 18
TRUSTED_ROWS = 20_000
PSEUDO_COUNT = 2.0
LEAST_SCORE = -0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FACT_TYPE = pa.struct([*((x, pa.int64()) for x in FACTS), ("score", pa.float64())])


def _gram_buckets(run: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every n-gram of bytes, and the bounds of each text's n-grams in that list."""
    data = run.data.astype(np.uint64)
    count = max(0, len(data) - GRAM_BYTES + 1)
    grams = np.zeros(count, np.uint64)
    for i in range(GRAM_BYTES):
        grams = (grams << np.uint64(8)) | data[i : i + count]
    inside = np.ones(count, bool)
    for i in range(1, GRAM_BYTES):
        ends = run.offsets[1:-1] - i
        inside[ends[(ends >= 0) & (ends < count)]] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    buckets = (mix(grams[inside]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return buckets, kept[np.minimum(run.offsets, count)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        trusted = batch["trusted"].to_numpy(zero_copy_only=False)
        for at, run in slices(batch["text"]):
            buckets, bounds = _gram_buckets(run)
            counts[0] += np.bincount(buckets, minlength=counts.shape[1])
            of_text = np.repeat(trusted[at : at + len(run)], np.diff(bounds))
            counts[1] += np.bincount(buckets[of_text], minlength=counts.shape[1])
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], ["bucket", "raw", "trusted"])


def learn_weights(docs: DataFrame, trusted_ids: DataFrame, trusted_rows: int = TRUSTED_ROWS) -> np.ndarray:
    """The log-likelihood ratio of each n-gram bucket: trusted texts against the whole corpus.

    ``docs`` has ``doc_id`` and ``text``; every text is counted. The trusted side is fitted on at most
    ``trusted_rows`` of the ids in ``trusted_ids``, those with the lowest hashes, which bounds what is broadcast.
    Both counts, the trusted one and the one expected from the corpus, are smoothed by ``PSEUDO_COUNT``, so an
    n-gram too rare to tell weighs next to nothing.
    """
    ids = trusted_ids.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(trusted_rows)
    marked = docs.join(F.broadcast(ids), F.col("doc_id") == F.col("trusted_id"), "left")
    counted = marked.select("text", F.col("trusted_id").isNotNull().alias("trusted")).mapInArrow(
        _count_grams, "bucket long, raw long, trusted long")
    table = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas()
    raw, trusted = np.zeros((2, 1 << BUCKET_BITS))
    raw[table["bucket"]], trusted[table["bucket"]] = table["raw"], table["trusted"]
    expected = raw * (trusted.sum() / max(1.0, raw.sum()))
    return np.log((trusted + PSEUDO_COUNT) / (expected + PSEUDO_COUNT)).astype(np.float32)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), bool)
    return again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys


def _facts(run: TextBytes, weights: np.ndarray) -> list[np.ndarray]:
    starts, ends, first = run.words(byte_set(SPACES))
    n_words, text_of = np.diff(first), np.repeat(np.arange(len(run), dtype=np.uint64), np.diff(first))
    inside = byte_set(SPACES)[run.data]
    chars = _sums(inside & ((run.data & 0xC0) != 0x80), run.offsets)
    symbols = _sums(~byte_set(SYMBOLS)[run.data], run.offsets)

    line_starts, line_ends, first_line = run.words(byte_set(b"\n"))
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = np.repeat(np.arange(len(run), dtype=np.uint64), np.diff(first_line))[full]
    lines = mix(run.spans_hash(line_starts[full], line_ends[full]) ^ mix(line_text + np.uint64(1)))
    once = np.unique(lines, return_index=True)[1]
    dup_lines = np.bincount(line_text.astype(np.int64), minlength=len(run)) - np.bincount(
        line_text[once].astype(np.int64), minlength=len(run))

    words = run.spans_hash(starts, ends)
    windows = mix(mix(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(5) + words[2:]) ^ mix(text_of[:-2] + np.uint64(1))
    own = np.flatnonzero(text_of[:-2] == text_of[2:]) if len(words) > 2 else np.zeros(0, np.int64)
    own = own[_repeats(windows[own])]
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[own + i] = True
    buckets, bounds = _gram_buckets(run)
    score = _sums(weights[buckets].astype(np.float64), bounds) / np.maximum(1, np.diff(bounds))
    return [n_words, chars, symbols, dup_lines, _sums(covered, first), score]


def quality_facts(weights: np.ndarray) -> Callable:
    """A column function: the facts in ``FACTS`` about a text, and its mean n-gram weight as ``score``."""

    def rate(texts: pa.Array) -> pa.Array:
        parts = [_facts(run, weights) for _, run in slices(texts)]
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0)] * (len(FACTS) + 1)
        return pa.StructArray.from_arrays(
            [pa.array(c.astype(np.int64)) for c in columns[:-1]] + [pa.array(columns[-1].astype(np.float64))],
            fields=list(_FACT_TYPE))

    return F.arrow_udf(rate, from_arrow_type(_FACT_TYPE))


def rate_documents(docs: DataFrame, trusted_ids: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Judge every document; returns ``docs`` with one more struct column, ``quality``.

    It holds the facts in ``FACTS``, ``score``, ``base_failed`` and ``kept``; an existing column of that name is
    replaced. The rules reject texts of fewer than 50 words and those with more than half of their words
    in repeated 3-word windows. The others are kept from ``least_score`` on: the log-likelihood ratio per
    n-gram of trusted texts against the corpus. A null text counts as empty and is rejected.
    """
    weights = learn_weights(docs.select("doc_id", "text"), trusted_ids)
    docs = docs.drop("quality").withColumn("quality", quality_facts(weights)("text"))
    q = F.col("quality")
    failed = (q["n_words"] < LEAST_WORDS) | (q["n_repeat_words"] * 100 > q["n_words"] * MOST_REPEATED_PERCENT)
    return docs.withColumn("quality", q.withField("base_failed", failed).withField(
        "kept", ~failed & (q["score"] >= least_score)))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that readers have marked as good."""
    return corpus.table(spark, folder, "labels").where("quality = 1").select("doc_id")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents against those labelled as good."""
    rated = rate_documents(corpus.documents(spark, folder).select("doc_id", "text"), trusted_documents(spark, folder))
    return rated.select("doc_id", *(f"quality.{x}" for x in (*FACTS, "base_failed", "kept", "score")))
