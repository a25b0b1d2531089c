"""Essay stores: the essay folder as a table keyed by file stem."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.text import normalize_newlines
from quillspark.session import ship_package

ESSAY_SUFFIX = ".txt"
TASK_BYTES = 64 << 20


def essays_from_files(files: DataFrame) -> DataFrame:
    """Essays from a file listing ``(file_name, essay_text, modified_at)``.

    Only names ending in '.txt' (case-sensitive) are essays; the id is the name without that
    suffix, kept byte-exact.  Line ends are normalised to LF; nothing else changes, and an
    empty file is an essay with empty text.
    """
    name = F.col("file_name")
    return (files.where(name.endswith(ESSAY_SUFFIX))
            .select(F.expr(f"substring(file_name, 1, length(file_name) - {len(ESSAY_SUFFIX)})").alias("essay_id"),
                    normalize_newlines(F.col("essay_text")).alias("essay_text"),
                    F.col("modified_at")))


def skipped_files(files: DataFrame) -> DataFrame:
    """Files the essay reader skips ('not_txt') or reads as empty essays ('empty')."""
    reason = (F.when(~F.col("file_name").endswith(ESSAY_SUFFIX), F.lit("not_txt"))
              .when(F.col("essay_text") == "", F.lit("empty")))
    return files.select("file_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def file_system(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path there; as for Spark, a bare path is on the default one."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    if uri.getScheme() == "file":
        return fs.LocalFileSystem(), uri.getPath()
    return fs.FileSystem.from_uri(uri.toString())


_FILES = pa.schema([("file_name", pa.string()), ("essay_text", pa.string()), ("modified_at", pa.timestamp("us", "UTC"))])


def _read_files(files: fs.FileSystem, folder: str) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_stream(f"{folder}/{row['file_name']}", compression=None) as file:
                    text = file.readall().decode("utf-8", "replace")
                yield pa.RecordBatch.from_pylist([{**row, "essay_text": text}], _FILES)

    return read


def read_essay_folder(spark: SparkSession, path: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Scan a folder of essay files into the ``(file_name, essay_text, modified_at)`` listing.

    Spark's own readers leave out empty files and those whose name starts with '_' or '.', and hand
    over names in URL form.  Here the folder is listed as it is, and tasks read its files whole, about ``task_bytes``
    bytes each.  CRLF survives until ``essays_from_files`` normalises it.  Folders inside are ignored.
    """
    ship_package(spark)
    files, folder = file_system(spark, path)
    found = [f for f in files.get_file_info(fs.FileSelector(folder)) if f.type == fs.FileType.File]
    listing = pa.table({"file_name": pa.array([f.base_name for f in found], pa.string()),
                        "modified_at": pa.array([f.mtime for f in found], pa.timestamp("us", "UTC"))})
    tasks = max(spark.sparkContext.defaultParallelism, sum(f.size for f in found) // task_bytes)
    return spark.createDataFrame(listing).repartition(max(1, min(tasks, len(found)))).mapInArrow(
        _read_files(files, folder), "file_name string, essay_text string, modified_at timestamp")
