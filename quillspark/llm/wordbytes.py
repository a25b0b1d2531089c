"""Vectorised access to the words of an Arrow column of texts.

Inside a task, the texts of an Arrow batch are one run of UTF-8 bytes. Finding word borders
and hashing every word or n-gram on that run takes a few NumPy passes instead of a Python
loop over words. Hashes have 64 bits: two different words or n-grams of a corpus are treated
as equal with a probability near ``pairs / 2**64``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@lru_cache(1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


_POWERS: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and those of its inverse, for at least ``size`` places."""
    if not _POWERS or len(_POWERS[0]) < size:
        size = max(size, SLICE_BYTES + 1)
        _POWERS[:] = [np.full(size, x, np.uint64) for x in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))]
        for values in _POWERS:
            values[0] = 1
            np.multiply.accumulate(values, out=values)
    return _POWERS[0], _POWERS[1]


class TextBytes:
    """The bytes of several texts in one array; ``offsets`` has one more entry than there are texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def mapped(self, table: bytes) -> TextBytes:
        """The same texts after a byte-for-byte translation such as lower-casing A-Z."""
        return TextBytes(np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets)

    def spans_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end."""
        powers, inverse = _powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_byte_codes()[self.data] * powers[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def words(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of maximal runs of word bytes, and the index of the first word of each text.

        ``is_word`` holds a truth value for each of the 256 byte values. Words never span texts. The
        third array has one more entry than there are texts.
        """
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = is_word[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = np.zeros(len(inside), bool)
        last[1:] = inside[:-1] & ~inside[1:]
        borders = self.offsets[1:-1]
        borders = borders[(borders > 0) & (borders < len(self.data))]
        joined = borders[inside[borders] & inside[borders - 1]]
        first[joined] = last[joined] = True
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        return starts, ends, np.searchsorted(starts, self.offsets)


def byte_set(outside: bytes) -> np.ndarray:
    """Truth values for the 256 byte values: all but those given."""
    inside = np.ones(256, bool)
    inside[list(outside)] = False
    return inside


def slices(texts: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, TextBytes]]:
    """Cut a column of texts into runs of about ``most`` bytes; null counts as empty.

    Yields the index of the run's first text and the run. A longer text makes a run of its own.
    """
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if chunk.null_count:
            chunk = chunk.fill_null("" if pa.types.is_string(chunk.type) else b"")
        if not len(chunk):
            continue
        wide = np.int64 if pa.types.is_large_string(chunk.type) or pa.types.is_large_binary(chunk.type) else np.int32
        _, ends, data = chunk.buffers()
        offsets = np.frombuffer(ends, wide)[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield at, TextBytes(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to
