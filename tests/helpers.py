"""Build small input tables for tests, with the library's fixed schemas."""

import datetime as dt
import os

from quillspark import schemas

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def write_tables(spark, folder, files=1, **tables):
    """Write each ``name=rows`` as ``<folder>/<name>.parquet`` (``files`` parts) and return the folder."""
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, schemas.TABLES[name])
        df = df.coalesce(1) if files == 1 else df.repartition(files)
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def passage(did, eid, seq, text, dtype="Claim", label=None, split="train"):
    return (did, eid, seq, text, dtype, label, split)
