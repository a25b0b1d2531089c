"""Byte-level BPE: encode texts of any length in parallel pieces, and decode them."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.llm import corpus

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank file: merges never cross its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 512


def read_ranks(folder: str | None = None) -> bytes:
    """The contents of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@lru_cache(2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


@lru_cache(2)
def _tokens(ranks: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in ranks.splitlines() if line)}


def _ids(ranks: bytes, text: str) -> bytes:
    return _encoding(ranks).encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


def encoder(ranks: bytes) -> Callable:
    """A column function: a text's token ids as little-endian unsigned 32-bit integers; null counts as empty."""

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array((_ids(ranks, x.as_py() or "") for x in texts), pa.binary())

    return F.arrow_udf(encode, T.BinaryType())


def decoder(ranks: bytes) -> Callable:
    """A column function: the bytes that token ids stand for, one after another."""

    def decode(ids: pa.Array) -> pa.Array:
        token = _tokens(ranks).__getitem__
        return pa.array((b"".join(map(token, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in ids), pa.binary())

    return F.arrow_udf(decode, T.BinaryType())


def resynchronised(before: str, after: str) -> int | None:
    """Where two overlapping chunks agree on a border between pre-tokens, counted from the start of ``after``.

    The chunk before reads on through ``before + after``; the next one begins at ``after``, perhaps within
    a pre-token. The border must lie between a visible character and a space or line end: no pre-token
    holds such a pair, so it's a border wherever reading began. None if there is no such place.
    """
    both = before + after
    theirs = {m.end() - len(before) for m in regex.finditer(PATTERN, both)}
    for m in regex.finditer(PATTERN, after):
        at = m.end()
        if at < len(after) and at in theirs and after[at] in " \n" and not after[at - 1].isspace():
            return at
    return None


def _cut(chunk_chars: int, overlap: int) -> Callable:
    """Cut texts into chunks that overlap on both sides."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"]):
                text = text.as_py()
                for n, at in enumerate(range(0, len(text), chunk_chars)):
                    yield pa.RecordBatch.from_pylist([{
                        "text_key": key.as_py(), "chunk": n, "left": min(at, overlap), "last": at + chunk_chars >= len(text),
                        "text": text[max(0, at - overlap) : at + chunk_chars + overlap]}], _CHUNKS)

    return cut


_CHUNKS = pa.schema([("text_key", pa.string()), ("chunk", pa.int32()), ("left", pa.int32()), ("last", pa.bool_()), ("text", pa.string())])


def _encode_chunks(ranks: bytes, chunk_chars: int, overlap: int) -> Callable:
    """Encode each chunk between its agreed borders; a chunk without one on either side stays text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text, begin = row["text"], row["left"]
                end = begin + chunk_chars
                first = resynchronised(text[:begin], text[begin : begin + overlap]) if row["chunk"] else 0
                stop = None if row["last"] else resynchronised(text[max(0, end - overlap) : end], text[end:])
                piece = text[begin + (first or 0) : len(text) if row["last"] else end + (stop or 0)]
                open_ = first is None or (stop is None and not row["last"])
                out.append({"text_key": row["text_key"], "chunk": row["chunk"], "piece": piece if open_ else None,
                            "ids": None if open_ else _ids(ranks, piece)})
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("text_key", pa.string()), ("chunk", pa.int32()), ("piece", pa.string()), ("ids", pa.binary())]))

    return encode


def _join_pieces(ranks: bytes) -> Callable:
    """Put the chunks of one text together; neighbours that found no border are encoded as one."""

    def join(table: pa.Table) -> pa.Table:
        ids, open_ = [], []
        for row in [*table.sort_by("chunk").to_pylist(), {"piece": None, "ids": b""}]:
            if row["piece"] is not None:
                open_.append(row["piece"])
                continue
            if open_:
                ids.append(_ids(ranks, "".join(open_)))
                open_ = []
            ids.append(row["ids"])
        return pa.table({"text_key": table["text_key"][:1], "ids": pa.array([b"".join(ids)], pa.binary())})

    return join


def encode_documents(docs: DataFrame, ranks: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Encode every text; returns ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers).

    Texts of up to ``chunk_chars`` characters are encoded where they are read. Longer ones are cut into
    overlapping chunks that are encoded in parallel; equal long texts are encoded once. One row for each
    row of ``docs``, which needs ``doc_id`` and ``text``; a null text gives no ids.
    """
    overlap = min(OVERLAP_CHARS, chunk_chars)
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    short = docs.where(~is_long).select("doc_id", encoder(ranks)("text").alias("ids"))
    keyed = docs.where(is_long).withColumn("text_key", F.md5(F.col("text").cast("binary")))
    chunks = keyed.select("text_key", "text").dropDuplicates(["text_key"]).mapInArrow(
        _cut(chunk_chars, overlap), "text_key string, chunk int, left int, last boolean, text string")
    pieces = chunks.repartition("text_key", "chunk").mapInArrow(
        _encode_chunks(ranks, chunk_chars, overlap), "text_key string, chunk int, piece string, ids binary")
    whole = pieces.groupBy("text_key").applyInArrow(_join_pieces(ranks), "text_key string, ids binary")
    return short.unionByName(keyed.select("doc_id", "text_key").join(whole, "text_key").select("doc_id", "ids"))


def digest_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode texts; returns the number of tokens and digests of the ids and decoded bytes."""
    coded = encode_documents(docs, ranks).withColumn("decoded", decoder(ranks)("ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again."""
    return digest_tokens(corpus.documents(spark, folder), read_ranks())
