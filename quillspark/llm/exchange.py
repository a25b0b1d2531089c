"""Send hashed keys of text blocks to buckets that see the whole corpus, and bring answers back.

A block packs its distinct keys into one row for each bucket, which costs far less than a row for each key.
Answers come back in the same packed order, without the keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

DEALT = "bucket int, block int, keys binary, more binary"


def _order(keys: np.ndarray, more: np.ndarray, buckets: int) -> np.ndarray:
    return np.lexsort((more, keys, keys % np.uint64(buckets)))


def deal(block: int, keys: np.ndarray, more: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket with its keys in order. ``more`` is a second number; pairs are distinct."""
    order = _order(keys, more, buckets)
    cuts = np.searchsorted((keys % np.uint64(buckets))[order], np.arange(buckets + 1, dtype=np.uint64))
    rows = [(b, keys[order[i:j]].tobytes(), more[order[i:j]].tobytes()) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([block] * len(rows), pa.int32()),
                     "keys": pa.array([r[1] for r in rows], pa.binary()), "more": pa.array([r[2] for r in rows], pa.binary())})


def packed(column: pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    """All numbers in a column of packed arrays."""
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def pack_like(column: pa.ChunkedArray, answers: np.ndarray) -> pa.Array:
    """Cut answers into rows as long as those of a column of packed 64-bit keys."""
    sizes = [len(x.as_py()) // 8 for x in column]
    return pa.array([x.tobytes() for x in np.split(answers, np.cumsum(sizes)[:-1])], pa.binary())


def restore(rows: list[tuple[int, bytes]], keys: np.ndarray, more: np.ndarray, buckets: int, kind: type) -> np.ndarray:
    """Answers, given as (bucket, packed answers), in the order of a block's keys."""
    out = np.zeros(len(keys), kind)
    out[_order(keys, more, buckets)] = np.frombuffer(b"".join(a for _, a in sorted(rows)), kind)
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        batch = batch.sort_by("block")
        blocks = batch["block"].to_numpy()
        cuts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])[: len(blocks)]).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(blocks)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                out.write_batch(batch.take(pa.array(range(a, b))))
            yield pa.RecordBatch.from_arrays([pa.array(blocks[a : a + 1], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "packed"])


def pack_rows(rows: DataFrame) -> DataFrame:
    """Pack the rows of each ``block`` that stand in one Arrow batch into one compressed row, which halves what a shuffle moves."""
    return rows.mapInArrow(_pack, "block int, packed binary")


def unpack_rows(table: pa.Table) -> pa.Table:
    """The rows that ``pack_rows`` packed."""
    return pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in table["packed"]])
