"""The stand-in model: a deterministic test double with the real model's stages.

Its scores carry no meaning about writing quality.  It exists so that the dataflow around
the network (tokenisation, truncation, padding, pooling, head, softmax, fold averaging)
can be checked exactly, in NumPy, Spark SQL and DuckDB alike.

Definition (fold f in 0..2, dimension j in 0..3, class c in model order):

    tokens      maximal runs of characters other than space, tab, LF and CR
    id(token)   2 for "[SEP]", else 3 + (first 8 hex digits of md5(utf8(token))) mod 1021
    ids         [1] + token ids (first max_length - 2) + [2], padded with 0
    h[f][j](id) (((id * (2j + 3) + j + 5f) mod 17) - 8) / 8
    W[f][c][j]  (((7c + 3j + 5f) mod 11) - 5) / 2
    b[f][c]     (c - f) / 8
    probs[f]    softmax(W[f] . masked_mean(h[f]) + b[f])
"""

from __future__ import annotations

import hashlib
import re

import numpy as np

from quillspark.backends.base import Backend
from quillspark.schemas import SEP_TOKEN

TOKEN_RE = re.compile("[^ \t\n\r]+")
VOCAB_MOD = 1021
HIDDEN = 4
N_CLASSES = 3
ID_RANGE = 3 + VOCAB_MOD  # ids are 0 (padding), 1, 2 and 3 .. 1023

# Per-process memo of token ids: texts reuse a small vocabulary, so most lookups hit. Rare words keep coming, so it is emptied when full.
_TOKEN_CACHE: dict[str, int] = {SEP_TOKEN: 2}
_TOKEN_CACHE_LIMIT = 100_000


def token_id(token: str) -> int:
    value = _TOKEN_CACHE.get(token)
    if value is None:
        if len(_TOKEN_CACHE) >= _TOKEN_CACHE_LIMIT:
            _TOKEN_CACHE.clear()
            _TOKEN_CACHE[SEP_TOKEN] = 2
        digest = hashlib.md5(token.encode("utf-8")).digest()
        value = 3 + int.from_bytes(digest[:4], "big") % VOCAB_MOD
        _TOKEN_CACHE[token] = value
    return value


def tokens(text: str, limit: int | None = None) -> list[str]:
    """The tokens of ``text``; with ``limit``, only the first ``limit``.

    A long text is scanned in growing windows: once a window holds more than ``limit``
    tokens its first ``limit`` are complete, so the rest of the text is never read.
    """
    if limit is None or len(text) <= 16 * (limit + 1):
        found = TOKEN_RE.findall(text)
        return found if limit is None else found[:limit]
    end = 16 * (limit + 1)
    while True:
        found = TOKEN_RE.findall(text, 0, end)
        if len(found) > limit or end >= len(text):
            return found[:limit]
        end = min(len(text), end * 2)


def hidden_table(fold: int) -> np.ndarray:
    """h[fold] for every possible id, shape (ID_RANGE, HIDDEN)."""
    ids = np.arange(ID_RANGE, dtype=np.int64)[:, None]
    j = np.arange(HIDDEN, dtype=np.int64)[None, :]
    return (((ids * (2 * j + 3) + j + 5 * fold) % 17) - 8) / 8.0


def head_weights(fold: int) -> tuple[np.ndarray, np.ndarray]:
    c = np.arange(N_CLASSES)[:, None]
    j = np.arange(HIDDEN)[None, :]
    weights = (((7 * c + 3 * j + 5 * fold) % 11) - 5) / 2.0
    bias = (np.arange(N_CLASSES) - fold) / 8.0
    return weights, bias


class StandinModel(Backend):
    name = "standin"
    separable = True

    def __init__(self, max_length: int = 512, batch_size: int = 16):
        self.max_length = max_length
        self.batch_size = batch_size
        self._tables: dict[int, np.ndarray] = {}

    def __getstate__(self):
        return {"max_length": self.max_length, "batch_size": self.batch_size}

    def __setstate__(self, state):
        self.__init__(**state)

    def token_ids(self, texts: list, limit: int | None) -> list[list[int]]:
        get = _TOKEN_CACHE.get
        return [None if x is None else [get(t) or token_id(t) for t in tokens(x, limit)] for x in texts]

    def _table(self, fold: int) -> np.ndarray:
        if fold not in self._tables:
            self._tables[fold] = hidden_table(fold)
        return self._tables[fold]

    def hidden(self, ids: np.ndarray, mask: np.ndarray, fold: int) -> np.ndarray:
        return self._table(fold)[ids]

    def pooled(self, values: np.ndarray, offsets: np.ndarray, fold: int) -> np.ndarray:
        # Every token's vector depends on its id alone, so the masked mean of a ragged row
        # is the plain mean of its table rows: no padding is materialised.
        if len(offsets) <= 1:
            return np.zeros((0, HIDDEN))
        vectors = self._table(fold)[values]
        sums = np.add.reduceat(vectors, offsets[:-1], axis=0)
        counts = np.diff(offsets).astype(np.float64)
        return sums / np.maximum(counts, 1e-9)[:, None]

    def head(self, fold: int) -> tuple[np.ndarray, np.ndarray]:
        return head_weights(fold)
