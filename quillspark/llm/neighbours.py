"""Approximate nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from quillspark.llm import corpus

NEAREST = 20
CODE_BITS = 256
SAMPLE_ROWS = 4096
BLOCK_ROWS = 16384
QUERY_ROWS = 2048
LEAST_CANDIDATES = 400

#: Number of bits in which any two byte values differ.
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learn_rotations(sample: np.ndarray, bits: int = CODE_BITS, rounds: int = 15, seed: int = 11) -> np.ndarray:
    """Rotations that bring a sample's vectors close to the corners of a cube, side by side (iterative quantisation).

    Every rotation of ``d`` dimensions gives ``d`` bits: the signs of the rotated vector. Several starts
    give several rotations, until there are ``bits`` bits.
    """
    rng, width, parts = np.random.default_rng(seed), sample.shape[1], []
    for _ in range(math.ceil(bits / width)):
        rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(rounds if len(sample) else 0):
            left, _, right = np.linalg.svd(np.where(sample @ rotation >= 0, 1.0, -1.0).T @ sample)
            rotation = (left @ right).T
        parts.append(rotation)
    return np.concatenate(parts, axis=1)[:, :bits]


def _codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotations >= 0, axis=1)


class MultiIndex:
    """Binary codes of a block of rows, indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self._words = np.ascontiguousarray(codes.view(np.uint64).T)
        self._near: dict[int, np.ndarray] = {}
        self._flips: int | None = None

    def _apart(self, code: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Hamming distances of some rows to a code."""
        return sum(np.bitwise_count(words[rows] ^ word).astype(np.uint16) for words, word in zip(self._words, code.view(np.uint64)))

    def _tables(self, flips: int) -> np.ndarray:
        """For every byte position and value: a bitmap of the rows whose byte there differs in at most ``flips`` bits."""
        if flips not in self._near:
            near = _APART <= flips
            self._near[flips] = np.stack([np.packbits(near[:, column], axis=1) for column in self.codes.T])
        return self._near[flips]

    def search(self, code: np.ndarray, least: int) -> np.ndarray:
        """Rows within the smallest probed Hamming radius that holds ``least`` rows, cut at the distance of the last needed.

        Two codes that differ in fewer than ``(flips + 1) * bytes`` bits have a byte that differs in at
        most ``flips`` bits. So the union of that many probes holds every code within the radius. Probing starts
        with the radius that the search before needed; a wider one than necessary finds the same rows.
        """
        places = np.arange(self.codes.shape[1])
        if self._flips is None:
            apart = np.sort(self._apart(code, slice(None)))
            self._flips = int(apart[min(least, len(apart)) - 1]) // len(places)
        for flips in range(self._flips, 9):
            union = np.bitwise_or.reduce(self._tables(flips)[places, code], axis=0)
            rows = np.flatnonzero(np.unpackbits(union, count=len(self.codes)))
            apart = self._apart(code, rows)
            inside = apart < (flips + 1) * len(places)
            if np.count_nonzero(inside) >= least or flips == 8:
                break
        self._flips = flips
        rows, apart = (rows, apart) if flips == 8 else (rows[inside], apart[inside])
        return rows[apart <= np.partition(apart, least - 1)[least - 1]] if len(rows) > least else rows


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _search_block(rotations: np.ndarray, longest: float, k: int, least: int) -> Callable:
    width = len(rotations) - 1

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"], width) if len(rows) else np.zeros((0, width))
        found: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(queries):
            lift = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
            index = MultiIndex(_codes(np.column_stack([vectors, lift]), rotations))
            wanted = _matrix(queries["vector"], width)
            codes = _codes(np.column_stack([wanted, np.zeros(len(wanted))]), rotations)
            for query, vector, code in zip(queries["id"].to_numpy(), wanted, codes):
                near = index.search(code, least)
                near = near[ids[near] != query]
                scores = (vectors[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query), ids[near][best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0)] * 3
        return pa.table({"query_id": pa.array(columns[0].astype(np.int64)), "vec_id": pa.array(columns[1].astype(np.int64)),
                         "score": pa.array(columns[2].astype(np.float64))})

    return search


def nearest(rows: DataFrame, queries: DataFrame, k: int = NEAREST, least: int = LEAST_CANDIDATES,
            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows with the largest inner products for each query, found by binary codes.

    Both tables have ``id`` (long) and ``vector`` (array of numbers). Vectors that are null, zero or hold null or
    non-finite numbers take no part, nor do those of another length than most. A row with a query's
    own id is no candidate. Equal scores are ordered by id. Repeated queries count once.

    Rows are dealt into blocks; each block indexes all its codes and searches them for all queries, in blocks
    as well. In every block at least ``least`` candidates are compared in double precision, so smaller blocks search
    more closely. One more coordinate lifts all rows to the length of the longest, which turns the largest
    inner product into the smallest angle. The rotations are learned from ``SAMPLE_ROWS`` rows.
    """
    number = F.col("vector").cast("array<double>")
    sound = lambda v: (F.size(v) > 0) & F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < math.inf), F.lit(False))) & F.exists(
        v, lambda x: x != 0)
    rows, queries = (t.where("id is not null").select(F.col("id").cast("long"), number.alias("vector")).where(
        F.coalesce(sound(F.col("vector")), F.lit(False))) for t in (rows, queries))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    lengths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).orderBy(
        F.desc("n"), "width").first()
    width, n, longest = lengths or (1, 0, 0.0)
    rows, queries = (t.where(F.size("vector") == width) for t in (rows, queries.dropDuplicates(["id"])))
    sample = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"], width)
    lift = np.sqrt(np.maximum(0, longest**2 - (sample**2).sum(axis=1)))
    rotations = learn_rotations(np.column_stack([sample, lift]))

    n_blocks, n_parts = max(1, math.ceil(n / block_rows)), max(1, math.ceil(queries.count() / QUERY_ROWS))
    deal = lambda count: F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = rows.select("id", "vector", deal(n_blocks).alias("block"), every(n_parts).alias("part"))
    right = queries.select("id", "vector", every(n_blocks).alias("block"), deal(n_parts).alias("part"))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        _search_block(rotations, longest, k, least), "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = corpus.table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("id % 20 = 0"))
