"""The backend interface and the NumPy arithmetic shared by every backend."""

from __future__ import annotations

import numpy as np

CLS_ID = 1
SEP_ID = 2
PAD_ID = 0


def masked_mean_pool(hidden: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean of the hidden vectors over non-padding positions.

    ``hidden`` is (rows, tokens, dims) and ``mask`` (rows, tokens).  The denominator is held
    at 1e-9 or more, so an all-padding row pools to zeros instead of dividing by zero.
    """
    mask = mask.astype(hidden.dtype)[..., None]
    summed = (hidden * mask).sum(axis=1)
    return summed / np.maximum(mask.sum(axis=1), 1e-9)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Row-wise softmax, shifted by the row maximum so large logits cannot overflow."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    e = np.exp(shifted)
    return e / e.sum(axis=-1, keepdims=True)


class Backend:
    """A three-class passage classifier with one encoder and one linear head per fold.

    Subclasses provide ``token_ids`` and either ``hidden`` (padded batches) or a faster
    ``pooled`` of their own, plus ``head``.  ``separable`` is True when the tokens of
    ``a + ' [SEP] ' + b`` are exactly the tokens of ``a``, the separator, then those of
    ``b``; jobs then tokenize each essay once instead of once per passage.  ``by_words`` is
    True when no token spans white space and every word gives one at least; jobs then pass on
    only as many words of a text as can be kept.
    """

    name = "backend"
    max_length = 512
    batch_size = 16
    folds = (0, 1, 2)
    separable = False
    by_words = False

    def spec(self) -> tuple:
        return (type(self).__name__, self.name, self.max_length, self.batch_size)

    def token_ids(self, texts: list, limit: int | None) -> list[list[int]]:
        raise NotImplementedError

    def hidden(self, ids: np.ndarray, mask: np.ndarray, fold: int) -> np.ndarray:
        raise NotImplementedError

    def head(self, fold: int) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def pooled(self, values: np.ndarray, offsets: np.ndarray, fold: int) -> np.ndarray:
        """Pooled vectors of ragged rows ``values[offsets[i]:offsets[i+1]]``.

        Rows are taken by length, so a batch holds rows about as long as its longest, to which
        they are padded.  Padding is masked, so the result equals padding every row to ``max_length``.
        """
        lengths = np.diff(offsets)
        by_length = np.argsort(lengths, kind="stable")
        out = None
        for start in range(0, len(lengths), self.batch_size):
            rows = by_length[start : start + self.batch_size]
            mask = (np.arange(lengths[rows].max()) < lengths[rows, None]).astype(np.int64)
            ids = np.full(mask.shape, PAD_ID, dtype=np.int64)
            ids[mask > 0] = np.concatenate([values[offsets[r] : offsets[r + 1]] for r in rows])
            pooled = masked_mean_pool(self.hidden(ids, mask, fold), mask)
            if out is None:
                out = np.zeros((len(lengths), pooled.shape[1]))
            out[rows] = pooled
        return np.zeros((0, 0)) if out is None else out

    def probabilities(self, values: np.ndarray, offsets: np.ndarray, fold: int) -> np.ndarray:
        """Class probabilities in model order for ragged rows of full ids (specials included)."""
        weights, bias = self.head(fold)
        pooled = self.pooled(values, offsets, fold).reshape(-1, weights.shape[1])
        return softmax(pooled @ weights.T + bias)


def frame_ids(passage_ids: list[int], essay_ids, max_length: int) -> list[int]:
    """Full model ids: [CLS], passage, [SEP], essay, cut on the right to fit, then [SEP]."""
    room = max_length - 2
    body = passage_ids[:room] + [SEP_ID]
    if len(body) < room:
        body += list(essay_ids[: room - len(body)])
    return [CLS_ID] + body[:room] + [SEP_ID]


def frame_text_ids(token_ids: list[int], max_length: int) -> list[int]:
    """Full model ids for an already joined input string."""
    return [CLS_ID] + token_ids[: max_length - 2] + [SEP_ID]
