"""Result files as header CSV that round-trips awkward text exactly.

Spark's CSV defaults would trim spaces on write and escape quotes with a backslash; these
options double quotes instead, keep every space, and read multi-line fields back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.session import ship_package
from quillspark.sources.essays import file_system

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "nanValue": "NaN",
}
# A null is written as nothing and an empty string as "", so the two stay apart.
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "lineSep": "\n"}
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def write_results_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as header CSV; one file only when asked for."""
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def _csv_line(df: DataFrame, columns: Sequence[str]) -> Column:
    """A row as CSV text: strings always quoted, so that line breaks and outer spaces are safe, null as nothing."""
    types = dict(df.dtypes)

    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        if types[name] == "string":
            text = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(text, F.lit(""))

    return F.concat_ws(",", *map(field, columns))


def _write_keys(files: fs.FileSystem, key: str, targets: Sequence[tuple[str, str]]) -> Callable:
    """Store sorted rows of (key, a CSV line for each target) in one file for each key and target, a folder and its header."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, draft = f"part-{task.partitionId():05d}.csv", f".part-{task.taskAttemptId()}"
        current, opened, count = None, [], 0

        def close() -> None:
            for folder, file in opened:
                file.close()
                files.move(f"{folder}/{draft}", f"{folder}/{name}")

        for batch in batches:
            for value, rows in groupby(zip(*(column.to_pylist() for column in batch.columns)), itemgetter(0)):
                if value != current:
                    close()
                    current, opened, count = value, [], count + 1
                    for path, header in targets:
                        folder = f"{path}/{key}={value}"
                        files.create_dir(folder)
                        opened.append((folder, files.open_output_stream(f"{folder}/{draft}", compression=None)))
                        opened[-1][1].write(f"{header}\n".encode())
                _, *lines = zip(*rows)
                for (_, file), some in zip(opened, lines):
                    file.write("".join(f"{line}\n" for line in some).encode())
        close()
        yield pa.RecordBatch.from_pydict({"keys": pa.array([count], pa.int64())})

    return write


def write_csv_by_key(df: DataFrame, key: str, targets: Mapping[str, Sequence[str]]) -> None:
    """Overwrite each folder of ``targets`` with its columns of ``df`` as header CSV, in a folder ``<key>=<value>`` for each key.

    Within each partition, the rows of a key have to stand together. Keys have to be safe as file names. This is for very many small
    files: tasks create them directly, as Spark's own writer spends far longer on creating and moving a file than on its rows.
    """
    ship_package(df.sparkSession)
    places = []
    for path, columns in targets.items():
        # Writing no rows replaces what an earlier run left in the folder.
        df.limit(0).select(key, *columns).write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(key).csv(path)
        files, folder = file_system(df.sparkSession, path)
        places.append((folder, ",".join(columns)))
    lines = df.select(key, *(_csv_line(df, columns).alias(f"line{i}") for i, columns in enumerate(targets.values())))
    lines.mapInArrow(_write_keys(files, key, places), "keys long").count()
    for folder, _ in places:
        files.create_dir(folder)
        files.open_output_stream(f"{folder}/_SUCCESS", compression=None).close()


def write_ordered_csv(df: DataFrame, path: str, columns: Sequence[str], order: Sequence[str]) -> None:
    """Write ``columns`` as one header CSV file, its rows ordered by ``order``; an existing file is replaced.

    Tasks sort and write ranges of rows in parallel, and the parts are then joined byte for byte, so no task
    holds all rows.  ``df`` is computed once: a sort samples its input, so it reads a stored copy.
    """
    spark = df.sparkSession
    parts = f"{path}-parts-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{parts}/rows")
    rows = spark.read.schema(df.schema).parquet(f"{parts}/rows")
    rows.orderBy(*order).select(_csv_line(df, columns)).write.option("lineSep", "\n").text(f"{parts}/lines")

    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(f"{parts}/lines")
    files = folder.getFileSystem(conf)
    found = [f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("part-")]
    out = files.create(jvm.org.apache.hadoop.fs.Path(path), True)
    try:
        out.write((",".join(columns) + "\n").encode())
        for part in sorted(found, key=lambda p: int(p.getName().split("-")[1])):
            source = files.open(part)
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            source.close()
    finally:
        out.close()
    files.delete(jvm.org.apache.hadoop.fs.Path(parts), True)


def read_results_csv(spark: SparkSession, path: str, string_cols: Sequence[str],
                     double_cols: Sequence[str]) -> DataFrame:
    """Read result CSV back: every field as a string first, then the scores as doubles.

    Columns bind by header name (``enforceSchema`` off makes a mismatch fail), so files
    with another column order cannot be mixed in silently.
    """
    names = list(string_cols) + list(double_cols)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = (spark.read.schema(schema).options(**READ_OPTIONS)
           .option("enforceSchema", "false").option("mode", "FAILFAST")
           .csv(path))
    return raw.select(*string_cols, *[F.col(c).cast("double").alias(c) for c in double_cols])
