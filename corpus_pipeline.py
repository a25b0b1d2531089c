"""Prepare a training corpus: five stages from raw documents to token ids.

Each stage takes the documents that the one before kept and returns those that remain, with the same columns.
Every result is written to the shared work folder and read back, so a stage never runs twice and a lost
executor costs only its own tasks. The last stage returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm import bpe, corpus, mixing, near_duplicates, quality, secrets


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the rules or read unlike the documents labelled as good."""
    rest = corpus.free_name(docs, "rest")
    others = F.struct(*(c for c in docs.columns if c != "text"))
    rated = quality.rate_documents(docs.select("doc_id", "text", others.alias(rest)), quality.trusted_documents(spark, folder))
    return rated.where("quality.kept").select(*("text" if c == "text" else F.col(rest)[c].alias(c) for c in docs.columns))


def near_duplicate_join(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Two documents are near copies when they share four fifths of their 5-word sequences. Different texts under one id
    are documents of their own; of rows with equal id and text, one stays. Documents without an id belong to no group and stay.
    """
    key, fate = corpus.free_name(docs, "row_key"), corpus.free_name(docs, "row_fate")
    keyed = docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = near_duplicates.group_documents(keyed.select(F.col(key).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(key), "component_id").where(F.col(key).isNotNull())
    rows = keyed.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    members = corpus.stored(groups.distinct().join(rows, key), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct("id", key))[key].alias(key)).select(key, F.lit(True).alias("first"))
    fates = members.join(first, key, "left").select(key, F.when(F.col("first").isNull(), "goes").when(F.col("n") > 1, "repeats").alias(fate))
    left = keyed.join(fates.where(F.col(fate).isNotNull()), key, "left")
    once = left.where(F.col(fate).isNull()).select(*docs.columns)
    return once.unionAll(left.where(F.col(fate) == "repeats").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a marker; all documents stay."""
    masked = secrets.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share: documents repeat, stay or go, always whole."""
    return mixing.take_mix(docs)


def byte_bpe(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; returns ``doc_id``, ``ids`` and ``n_tokens``."""
    ranks = bpe.read_ranks()
    return bpe.encode_documents(docs, ranks).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("near_duplicate_join", near_duplicate_join),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = corpus.documents(spark, folder)
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, folder), name)
    return docs
