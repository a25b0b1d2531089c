"""The tables of a training corpus, and helpers that several operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.session import new_work_dir, ship_package

BLOCK_BYTES = 8 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; also makes this package importable on the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def stored(df: DataFrame, name: str, written: list[str] | None = None) -> DataFrame:
    """Write a table to a new folder in the shared work folder and read it back.

    Later steps then reread files that every executor sees, so a lost executor costs no
    recomputation and no step runs twice. The folder is added to ``written``, so that a loop can
    remove what it no longer reads.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    if written is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[int, Column]:
    """Deal texts into blocks of about ``block_bytes`` bytes each.

    Returns the number of blocks and the column that says which block a row belongs to. It
    depends on key and text only, so a recomputed task deals its rows the same way. Needs the
    columns ``doc_id`` and ``text``.
    """
    total = docs.select(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    n = max(1, math.ceil(total / block_bytes))
    return n, F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
