"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm import corpus
from quillspark.plans.common import remove_own_folder


def spanning_links(links: np.ndarray) -> np.ndarray:
    """The fewest links that connect the same nodes: one from each node to the smallest that it reaches.

    ``links`` has two rows, the ends of each link. Labels of linked nodes meet at their minimum and paths of labels are
    shortened, until nothing changes.
    """
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(links.shape)
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, np.concatenate([label[a], label[b]]), np.concatenate([low, low]))
        while (label[label] != label).any():
            label = label[label]
    moved = label != np.arange(len(nodes))
    return np.stack([nodes[moved], nodes[label[moved]]])


def _stars(links: DataFrame, both_ways: bool, written: list[str]) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them (links run from larger to smaller ids).

    With ``both_ways``, only larger neighbours move, and all neighbours count; otherwise the node and its smaller ones do.
    The smallest neighbours are written first: a join that reads them from files is broadcast while they are few, and
    otherwise the links of a node that has very many can be split over several tasks.
    """
    sides = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        sides = sides.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = corpus.stored(sides.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least")), "least", written)
    moved = sides.where("other > node") if both_ways else sides
    hung = moved.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        hung = hung.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return hung.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, the smallest node it reaches.

    ``links`` has the columns ``a`` and ``b`` (long) in any direction. Rounds of star contraction (large and small stars in
    turn) shorten all paths until each component is one star; the number of rounds grows with the logarithm of the
    size of a component. Every round is written to the shared folder, and the tables of the round before are removed.
    """
    written: list[str] = []
    links = corpus.stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links", written)
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, now = None, links.select(state).first()[0]
    while before != now:
        links = corpus.stored(_stars(_stars(links, True, written), False, written), "links", written)
        while len(written) > 1:
            remove_own_folder(links.sparkSession, written.pop(0))
        before, now = now, links.select(state).first()[0]
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
