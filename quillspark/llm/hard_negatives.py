"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from quillspark.session import ship_package

POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT = 50
MOST_PERCENT = 95
BLOCK_ROWS = 32768
ANCHOR_ROWS = 2048
SLICE_ROWS = 1024
DENSE_SHARE = 0.1


class AnchorTree:
    """A spanning tree over a batch of anchors, whose edges bound scores.

    Every level holds as many anchors as all levels above it, each hung on the nearest anchor above. So
    the tree is shallow and its edges are short. The scores of a candidate at two anchors differ by no more than the
    distance between them times the candidate's norm.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.levels = vectors, []
        size, at = (vectors**2).sum(axis=1), 1
        while at < len(vectors):
            to = min(len(vectors), 2 * at)
            apart = size[at:to, None] + size[:at] - 2 * (vectors[at:to] @ vectors[:at].T)
            # Rounding must not shorten an edge.
            spare = 1e-9 * (size[at:to] + size[:at].max())
            self.levels.append((slice(at, to), apart.argmin(axis=1), np.sqrt(np.maximum(apart.min(axis=1), 0) + spare)))
            at = to
        self.rescored = 0

    def scores(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, fits: np.ndarray) -> np.ndarray:
        """Scores (anchors x rows) of all pairs that fit and may lie between ``low`` and ``high`` of their anchor; else NaN or any exact score.

        From the root down, a pair's bounds follow from those at the parent. Only pairs whose bounds overlap the
        anchor's window are scored anew.
        """
        norm = np.sqrt((rows**2).sum(axis=1))
        least = np.empty((len(self.vectors), len(rows)))
        least[:1] = self.vectors[:1] @ rows.T
        most, exact = least.copy(), np.zeros(least.shape, bool)
        exact[0] = True
        self.rescored += len(rows)
        for level, parent, edge in self.levels:
            slack = edge[:, None] * norm
            below, above = least[parent] - slack, most[parent] + slack
            near = fits[level] & (above >= low[level, None]) & (below <= high[level, None])
            count = np.count_nonzero(near)
            if count > DENSE_SHARE * near.size:
                below = above = self.vectors[level] @ rows.T
                near[:], count = True, near.size
            else:
                at, row = np.nonzero(near)
                below[at, row] = above[at, row] = np.einsum("ij,ij->i", self.vectors[level][at], rows[row])
            least[level], most[level], exact[level] = below, above, near
            self.rescored += count
        return np.where(exact, least, np.nan)


class Best:
    """The highest scores in one window of every anchor; equal scores go by id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.astype(np.float64), high, k
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def add(self, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        at, row = np.nonzero(fits & (scores >= self.low[:, None]) & (scores <= self.high[:, None]))
        if not len(at):
            return
        at, ids, scores = (np.concatenate(x) for x in zip(self.found, (at, ids[row], scores[at, row])))
        order = np.lexsort((ids, -scores, at))
        at, ids, scores = at[order], ids[order], scores[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        kept = place < self.k
        full = place == self.k - 1
        self.low[at[full]] = scores[full]
        self.found = at[kept], ids[kept], scores[kept]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def search_windows(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, k: int,
                   same_label: bool) -> tuple[Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], int]:
    """The ``k`` best rows in each window of each anchor, as (anchor's index, row's id, score) for each window.

    ``low`` and ``high`` have a line for every anchor and a column for every window (NaN: none). Also returns how many pairs were scored.
    """
    tree = AnchorTree(anchors["vector"])
    best = [Best(lo, hi, k) for lo, hi in zip(low.T, high.T)]
    for at in range(0, len(rows["id"]), SLICE_ROWS):
        ids, labels, vectors = (rows[x][at : at + SLICE_ROWS] for x in ("id", "label", "vector"))
        fits = ((anchors["label"][:, None] == labels) == same_label) & (anchors["id"][:, None] != ids)
        bounds = [np.where(np.isnan(b.low), math.inf, b.low) for b in best], [np.where(np.isnan(b.high), -math.inf, b.high) for b in best]
        scores = tree.scores(vectors, np.min(bounds[0], axis=0), np.max(bounds[1], axis=0), fits)
        for b in best:
            b.add(scores, fits, ids)
    return (b.found for b in best), tree.rescored


def _search(width: int, k: int, same_label: bool) -> Callable:
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(anchors):
            sides = [{"id": t["id"].to_numpy(), "label": t["label"].to_numpy(), "vector": _matrix(t["vector"], width)} for t in (rows, anchors)]
            spans = anchors["windows"].to_pylist()
            windows = np.full((2, len(spans), max(1, max(map(len, spans)))), np.nan)
            for i, span in enumerate(spans):
                for j, w in enumerate(span):
                    windows[:, i, j] = w["low"], w["high"]
            found, _ = search_windows(sides[1], sides[0], windows[0], windows[1], k, same_label)
            for j, (at, ids, scores) in enumerate(found):
                out.append((sides[1]["id"][at], np.full(len(at), j, np.int32), ids, scores))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, t) for t in (np.int64, np.int32, np.int64, np.float64)]
        return pa.table(dict(zip(("anchor_id", "window", "id", "score"), map(pa.array, columns))))

    return search


def _best_rows(rows: DataFrame, anchors: DataFrame, width: int, blocks: int, parts: int, k: int, same_label: bool) -> DataFrame:
    """Bring every block of rows and every batch of anchors together, and keep the ``k`` best rows of each window over all blocks."""
    deal = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = rows.select("id", "label", "vector", deal(blocks).alias("block"), every(parts).alias("part"))
    right = anchors.select("id", "label", "vector", "windows", every(blocks).alias("block"), deal(parts).alias("part"))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        _search(width, k, same_label), "anchor_id long, window int, id long, score double")
    order = W.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
         percent: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT), block_rows: int = BLOCK_ROWS, anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Both tables have ``id`` and ``label`` (whole numbers) and ``vector`` (array of numbers); other columns are ignored. A row's
    score is its inner product with the anchor in double precision, exact for whole numbers as long as it stays below 2**53.
    Higher scores come first, equal ones by id. The first ``positives`` other rows of an anchor's label are its
    positives. For each, the first ``negatives`` rows of another label are returned that score from ``percent[0]`` to
    ``percent[1]`` percent of the positive's score: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. An anchor without positives, or a positive without such rows, gives none.

    Rows without id, label or vector take no part, nor do vectors with null or non-finite numbers or of another length than
    most. A repeated anchor id counts once (its smallest label and vector); repeated rows are candidates each. An empty table gives an empty table.

    Blocks of rows meet batches of anchors, so no task holds all rows or anchors, whatever the labels' sizes. In a task, a spanning
    tree over the anchors bounds most scores from those at the parent (see ``AnchorTree``).
    """
    ship_package(rows.sparkSession)
    number = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < math.inf), F.lit(False))
    rows, anchors = (t.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                              F.col("vector").cast("array<double>").alias("vector"))
                     .where("id is not null and label is not null and size(vector) > 0").where(F.forall("vector", number)) for t in (rows, anchors))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first() or {"width": 1, "count": 0}
    width = widths["width"]
    rows, anchors = (t.where(F.size("vector") == width) for t in (rows, anchors))
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.label", "a.vector")
    size = (width, max(1, math.ceil(widths["count"] / block_rows)), max(1, math.ceil(anchors.count() / anchor_rows)))

    window = lambda low, high: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    everywhere = anchors.withColumn("windows", F.array(window(F.lit(-math.inf), F.lit(math.inf))))
    best = _best_rows(rows, everywhere, *size, positives, True).groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "score", F.col("id").alias("positive_id")))).alias("positives"))
    share = lambda p, x: p["score"] * F.lit(x) / F.lit(100)
    asked = anchors.join(best, "id").withColumn("windows", F.transform("positives", lambda p: window(share(p, percent[0]), share(p, percent[1]))))
    found = _best_rows(rows, asked, *size, negatives, False)
    pairs = best.select(F.col("id").alias("anchor_id"), F.posexplode("positives").alias("window", "p"))
    return found.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", F.col("p.positive_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score"))
