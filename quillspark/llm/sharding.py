"""Assign rows to shards with jump consistent hashing, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from quillspark.llm import corpus

SHARDS = 24
SLOT_BLOCKS = 256

#: Multiplier of the generator that jump consistent hashing steps through (Lamping and Veach, 2014).
_STEP = 2862933555777941757
_LOW = (1 << 32) - 1


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """One generator step, ``state * _STEP + 1`` modulo 2**64, on a state held as two 32-bit halves.

    Plain 64-bit multiplication would fail on overflow in ANSI mode, so the product is put
    together from parts that stay below 2**50.
    """
    s0, s1, s_high = _STEP & 0xFFFF, (_STEP >> 16) & 0xFFFF, _STEP >> 32

    def times_low_word(x: Column, word0: int, word1: int) -> Column:
        return x * F.lit(word0) + F.shiftleft((x * F.lit(word1)).bitwiseAND(F.lit(0xFFFF)), 16)

    upper = F.shiftright(low * F.lit(s1), 16)
    total = low * F.lit(s0) + F.shiftleft((low * F.lit(s1)).bitwiseAND(F.lit(0xFFFF)), 16) + F.lit(1)
    next_high = (F.shiftright(total, 32) + upper + times_low_word(high, s0, s1)
                 + times_low_word(low, s_high & 0xFFFF, s_high >> 16))
    return next_high.bitwiseAND(F.lit(_LOW)), total.bitwiseAND(F.lit(_LOW))


def jump_state(key: Column, shards: int) -> Column:
    """Follow a key's jumps until they leave ``shards`` shards.

    Returns a struct: ``shard``, the last stop inside, and ``jump``, the next one. A key moves
    only when the shard it jumps to is appended, so ``jump = shards`` says that one more shard
    would take it.
    """
    key = F.coalesce(key.cast("long"), F.lit(0).cast("long"))

    def leap(state: Column, _: Column) -> Column:
        high, low = _next_state(state["high"], state["low"])
        draw = F.shiftrightunsigned(high, 1) + F.lit(1)
        jump = F.floor((state["jump"] + F.lit(1)).cast("double") * (F.lit(float(1 << 31)) / draw.cast("double")))
        moved = F.struct(high.alias("high"), low.alias("low"), state["jump"].alias("shard"),
                         F.least(jump, F.lit(1 << 40)).cast("long").alias("jump"))
        return F.when(state["jump"] < F.lit(shards), moved).otherwise(state)

    start = F.struct(F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(F.lit(_LOW)).alias("low"),
                     F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("jump"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, leap)


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS, slot_blocks: int = SLOT_BLOCKS) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to rows; existing columns of these names are replaced.

    ``shard`` (from 0) depends only on the key and the number of shards. ``grown_shard`` is the
    shard with one more: either unchanged or the new one. ``slot`` numbers a shard's rows from 0
    without gaps. A null key counts as 0; rows with equal keys share a shard.

    Slots are numbered within ``slot_blocks`` blocks a shard, and block sizes give each block its
    first slot, so no task has to order a whole shard.
    """
    names = {n: f"_{n}" for n in ("shard", "slot", "grown_shard")}
    rows = rows.drop(*(c for c in rows.columns if c in names and c != key))
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    state, block = corpus.free_name(rows, "jump_state"), corpus.free_name(rows, "slot_block")
    rows = (rows.withColumn(state, jump_state(F.col(f"`{key}`"), shards))
            .withColumn("shard", F.col(state)["shard"].cast("int"))
            .withColumn("grown_shard", F.when(F.col(state)["jump"] == shards, shards)
                        .otherwise(F.col(state)["shard"]).cast("int"))
            .withColumn(block, F.pmod(whole, F.lit(slot_blocks)).cast("int")).drop(state))
    first, size = corpus.free_name(rows, "first_slot"), corpus.free_name(rows, "block_rows")
    sizes = rows.groupBy("shard", block).agg(F.count("*").alias(size))
    starts = sizes.select("shard", block, (F.sum(size).over(
        W.partitionBy("shard").orderBy(block)) - F.col(size)).alias(first))
    within = F.row_number().over(W.partitionBy("shard", block).orderBy(F.col(f"`{key}`")))
    return (rows.join(starts, ["shard", block])
            .withColumn("slot", F.col(first) + within - 1).drop(block, first))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 24 shards by its id; texts are measured and stay in the scan."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = corpus.documents(spark, folder).select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    placed = assign_shards(docs, "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         "slot", "grown_shard")
