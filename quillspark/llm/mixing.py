"""Mix sources to target weights by apportioning equal blocks of words."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from quillspark.llm import corpus
from quillspark.llm.wordbytes import SPACES, byte_set, slices

BLOCK_WORDS = 64
SHARD_WORDS = 1 << 20
GROUP_SHARDS = 4096
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
SEED = 17


@F.arrow_udf(T.LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Number of runs of anything but ASCII white space; 0 for null."""
    word, out = byte_set(SPACES), [np.zeros(0, np.int64)]
    for _, run in slices(texts):
        out.append(np.diff(run.words(word)[2]))
    return pa.array(np.concatenate(out).astype(np.int64))


def level_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; the excess is shared again by weight."""
    targets, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    while open_:
        scale = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * scale > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * scale
        if not full:
            break
        total -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def apportion(claims: list[float], seats: int, most: list[int]) -> list[int]:
    """Sainte-Laguë: give each seat to the highest quotient ``claim / (2 * seats so far + 1)``.

    Nobody gets more than ``most`` seats. Seats that any order of awards would give out are
    given at once; only the last few, at most two for each claimant, are awarded one by one. Ties go
    to the earlier claimant.
    """
    whole = sum(claims)
    sure = [min(m, max(0, math.floor(c * seats / whole) - 1)) if whole else 0 for c, m in zip(claims, most)]
    queue = [(-c / (2 * s + 1), i) for i, (c, s, m) in enumerate(zip(claims, sure, most)) if c > 0 and s < m]
    heapq.heapify(queue)
    for _ in range(seats - sum(sure)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        sure[i] += 1
        if sure[i] < most[i]:
            heapq.heappush(queue, (-claims[i] / (2 * sure[i] + 1), i))
    return sure


def _within(blocks: list[int], seats: int, most_copies: int) -> list[int]:
    """Split the seats of a source, or of a group of its shards, by the blocks that each part holds."""
    return apportion([float(b) for b in blocks], seats, [most_copies * b for b in blocks])


def _split_seats(most_copies: int) -> Callable:
    def split(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        return shards.assign(quota=_within(shards["blocks"].tolist(), int(shards["seats"].iloc[0]), most_copies))[
            ["source", "shard", "shard_words", "blocks", "quota"]]

    return split


def mix_sources(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most_copies: int = MOST_COPIES, block_words: int = BLOCK_WORDS,
                shard_words: int = SHARD_WORDS, group_shards: int = GROUP_SHARDS, seed: int = SEED) -> DataFrame:
    """Say how many words of each document a mix takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size``, the document's words. Sources in code-point
    order, null last, weigh ``weights`` in turn and share ``share`` times all words; a target ends at
    ``most_copies`` times the source's own size. Large sources are cut into shards of about
    ``shard_words`` words and documents, so many empty ones fill no single task. Within a shard, documents stand in an order set by ``seed`` and their words
    are cut into blocks of equal length. Each source gets whole blocks by highest quotients, split the same way over groups of
    ``group_shards`` shards, and then within each group. A shard with more quota than blocks repeats all of them; the first blocks of
    the seeded order make up the rest. So nearly all documents are taken whole, and one per shard in part.

    Returns ``sizes`` with ``source_size``, ``target`` (the source's) and ``taken``. Empty documents take 0
    words. A null id is an id like any other; repeated rows are rows of their own, and an empty table gives none.
    The driver handles a number for each source and group of shards, about one per four billion words; tasks split the seats of a group.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    per_source.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-32-be")))
    words = [r["words"] or 0 for r in per_source]
    targets = level_targets(words, [weights[i % len(weights)] for i in range(len(words))],
                            share * sum(words), most_copies)
    plan = [(r["source"], w, t, max(1, (w + r["docs"]) // shard_words)) for r, w, t in zip(per_source, words, targets)]
    facts = sizes.sparkSession.createDataFrame(
        plan, "source string, source_size long, target double, shards long")
    draw = F.xxhash64("doc_id", "size", F.lit(seed))
    dealt = (sizes.alias("d").join(facts.alias("f"), F.col("d.source").eqNullSafe(F.col("f.source")))
             .select("d.doc_id", "d.source", "d.size", "source_size", "target", draw.alias("draw"),
                     F.pmod(F.xxhash64(F.lit(seed), "d.doc_id", "d.size"), "shards").alias("shard")))

    blocks = F.when(F.col("shard_words") > 0, F.greatest(F.lit(1), F.round(F.col("shard_words") / block_words))).otherwise(0)
    shards = corpus.stored(dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_words")).select(
        "source", "shard", "shard_words", blocks.cast("long").alias("blocks"), F.floor(F.col("shard") / group_shards).alias("group")), "shards")
    groups: dict[str | None, list[tuple[int, int]]] = {}
    for r in shards.groupBy("source", "group").agg(F.sum("blocks").alias("blocks")).orderBy("group").collect():
        groups.setdefault(r["source"], []).append((r["group"], r["blocks"]))
    owned = [sum(b for _, b in groups.get(source, [])) for source, *_ in plan]
    seats = apportion(targets, round(sum(t * b / w for (_, w, t, _), b in zip(plan, owned) if w)), [most_copies * b for b in owned])
    shares = [(source, group, share) for (source, *_), n in zip(plan, seats)
              for (group, _), share in zip(groups.get(source, []), _within([b for _, b in groups.get(source, [])], n, most_copies))]
    shares = sizes.sparkSession.createDataFrame(shares, "source string, group long, seats long")
    quota = corpus.stored(
        shards.alias("s").join(shares.alias("g"), F.col("s.source").eqNullSafe(F.col("g.source")) & (F.col("s.group") == F.col("g.group")))
        .select("s.source", "s.group", "shard", "shard_words", "blocks", "seats").groupBy("source", "group").applyInPandas(
            _split_seats(most_copies), "source string, shard long, shard_words long, blocks long, quota long"), "quotas")

    before = F.coalesce(F.sum("size").over(W.partitionBy("source", "shard").orderBy("draw", "doc_id", "size")
                                           .rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    placed = dealt.withColumn("before", before).alias("d").join(
        quota.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.shard") == F.col("q.shard")))
    rounds = F.when(F.col("blocks") > 0, F.floor(F.col("quota") / F.col("blocks"))).otherwise(0)
    part = F.when(F.col("blocks") > 0, F.round(
        (F.col("quota") - rounds * F.col("blocks")) * F.col("shard_words") / F.col("blocks"))).otherwise(0).cast("long")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), part - F.col("before")))
    return placed.select("doc_id", "d.source", "size", "source_size", "target",
                         (rounds * F.col("size") + extra).cast("long").alias("taken"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: weights 5, 2, 1 in turn, one and a half times the corpus, no text above two copies."""
    docs = corpus.documents(spark, folder)
    sizes = corpus.stored(docs.select("doc_id", "source", count_words("text").alias("size")), "sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def take_mix(docs: DataFrame, **options: float) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``; ``options`` are those of ``mix_sources``.

    A document taken twice gives two rows. One in which a share ends is taken whole if at least half of it belongs to the share, or
    else not, so no text is cut. Documents without words go. Needs ``doc_id``, ``source`` and ``text``; rows with equal ids are told apart by their text.
    """
    key, copies, copy = (corpus.free_name(docs, n) for n in ("mix_key", "mix_copies", "mix_copy"))
    row_key = F.xxhash64("doc_id", "source", "text")
    sizes = corpus.stored(docs.select(row_key.alias("doc_id"), "source", count_words("text").alias("size")), "sizes")
    whole = F.round(F.max("taken") / F.max("size")).cast("int")
    plan = mix_sources(sizes, **options).where("size > 0").groupBy("doc_id").agg(whole.alias(copies)).where(
        F.col(copies) > 0).withColumnRenamed("doc_id", key)
    mixed = docs.join(plan, row_key == F.col(key)).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return mixed.select(*docs.columns)
