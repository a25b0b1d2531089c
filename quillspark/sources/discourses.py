"""Discourse tables shipped as header CSV files (passages with quoted, multi-line text).

Text fields hold line breaks, so a line of a file may start inside a field, and where a record starts depends on all quotes
before it.  Large files are read in parallel all the same.  Lines are scanned as they come and
packed into chunks.  Each chunk is scanned twice, as if it began outside a quoted field and
inside one; combining what both give over the chunks of a file tells how each really begins.
Then chunks are split into records on their own, and the few records that span chunks are put
together from their pieces.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.schemas import REQUIRED_COLUMNS
from quillspark.session import SLICE_ROWS, new_work_dir, ship_package
from quillspark.sources.uploads import next_line, next_record

OPTIONAL_COLUMNS = ("discourse_effectiveness",)
COLUMNS = (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
CHUNK_BYTES = 4 << 20
# Spark reads the rows of a parquet file thousands at a time, so a file has to hold few chunks.
FILE_CHUNKS = 4

_REST_OF_FIELD = re.compile(r'[^"]*+(?:""[^"]*+)*+("?)')
_QUOTED_FIELD = re.compile(r'(?<![^,\n])"[^"]*+(?:""[^"]*+)*+("?)')


def ends_inside(text: str, inside: bool) -> bool:
    """Whether text that starts inside a quoted field, or outside, ends inside one."""
    at = 0
    if inside:
        rest = _REST_OF_FIELD.match(text)
        if not rest.group(1):
            return True
        at = rest.end()
    last = None
    for last in _QUOTED_FIELD.finditer(text, at):
        pass
    return last is not None and not last.group(1)


_CHUNKS = "file string, place long, text string, header string, after_outside boolean, after_inside boolean"
MOST_HEADER = 1 << 16


def _first_record(text: str) -> str:
    text = text.removeprefix("\ufeff")
    return text[: min(next_record(text, next_line(text, 0))[1], MOST_HEADER)]


def _chunks(size: int):
    """Pack the lines of each file split, which come in order, into chunks; ``place`` orders the chunks of a file."""

    def chunk(file: str, place: int, lines: list[bytes]) -> pa.RecordBatch:
        text = b"".join(lines).decode("utf-8", "replace")
        return pa.RecordBatch.from_pylist([{"file": file, "place": place, "text": text, "header": None if place else _first_record(text),
                                            "after_outside": ends_inside(text, False), "after_inside": ends_inside(text, True)}],
                                          pa.schema([("file", pa.string()), ("place", pa.int64()), ("text", pa.string()),
                                                     ("header", pa.string()), ("after_outside", pa.bool_()), ("after_inside", pa.bool_())]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, lines, held, done = None, [], 0, 0
        for batch in batches:
            for file, start, line in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), batch["line"].to_pylist()):
                if lines and (held >= size or split != (file, start)):
                    yield chunk(split[0], split[1] + done, lines)
                    done, lines, held = done + held, [], 0
                if split != (file, start):
                    split, done = (file, start), 0
                lines.append(line + b"\n")
                held += len(line) + 1
        if lines:
            yield chunk(split[0], split[1] + done, lines)

    return pack


def _starts(chunks: DataFrame) -> DataFrame:
    """Whether each chunk begins inside a quoted field, from the chunks before it.

    A chunk either keeps the state in which it is entered, flips it, or always ends in the same. So the state before a chunk
    is the one that the last chunk of the third kind left, flipped as often as chunks since then flip.
    """
    before = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flips = chunks.select("file", "place", "after_outside", (F.col("after_outside") == F.col("after_inside")).alias("fixed"),
                          F.sum((F.col("after_outside") & ~F.col("after_inside")).cast("int")).over(so_far).alias("flips"))
    last = F.last(F.when(F.col("fixed"), F.struct("after_outside", "flips")), ignorenulls=True).over(before)
    states = flips.select("file", "place", last.alias("last"), F.coalesce(F.last("flips").over(before), F.lit(0)).alias("flips"))
    flipped = (F.col("flips") - F.coalesce(F.col("last.flips"), F.lit(0))) % 2 == 1
    return states.select("file", "place", (F.coalesce(F.col("last.after_outside"), F.lit(False)) != flipped).alias("inside"))


_ROWS = ", ".join(["file string", "place long", "nth int", *(f"{c} string" for c in COLUMNS), "piece string", "opens boolean"])
_ROWS_ARROW = pa.schema([("file", pa.string()), ("place", pa.int64()), ("nth", pa.int32()), *((c, pa.string()) for c in COLUMNS),
                         ("piece", pa.string()), ("opens", pa.bool_())])


def _header(file: str, text: str) -> dict[str, int]:
    names, _, unclosed = next_record(text, next_line(text, 0))
    columns = {name: i for i, name in reversed(list(enumerate(names)))}
    missing = [c for c in REQUIRED_COLUMNS if c not in columns]
    if missing or unclosed:
        raise ValueError(f"{file} lacks columns: {', '.join(missing)}")
    return columns


def _chunk_records(chunk: dict) -> Iterator[pa.RecordBatch]:
    file, text, at, rows, seen = chunk["file"], chunk["text"], 0, [], Counter()
    columns = _header(file, chunk["header"])
    place = {"file": file, "place": 2 * chunk["place"]}
    if chunk["inside"]:
        _, end, unclosed = next_record(f'"{text}', 0)
        at = len(text) if unclosed else end - 1
        rows.append(place | {"piece": text[:at], "opens": False})
    elif chunk["first"]:
        at = next_record(text, next_line(text, 0))[1]
    at = next_line(text, at)
    while at < len(text):
        if len(rows) >= SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(rows, _ROWS_ARROW)
            rows = []
        fields, end, unclosed = next_record(text, at, keep_empty=True)
        if unclosed and not chunk["whole"]:
            rows.append(place | {"piece": text[at:], "opens": True})
        elif unclosed or len(fields) > len(columns):
            raise ValueError(f"{file} has a record with {'an open quote' if unclosed else 'too many fields'}: {text[at : at + 80]!r}")
        else:
            row = {c: fields[columns[c]] if columns.get(c, len(fields)) < len(fields) else None for c in COLUMNS}
            rows.append(place | row | {"nth": seen[row["essay_id"]]})
            seen[row["essay_id"]] += 1
        at = next_line(text, end)
    yield pa.RecordBatch.from_pylist(rows, _ROWS_ARROW)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole records of each chunk, and the pieces of those that it shares with others, a few rows at a time.

    ``nth`` counts the records of a chunk with the same essay id. A piece that ``opens`` a record starts there.
    """
    for batch in batches:
        for i in range(len(batch)):
            # The text of one chunk is let go before the next is taken.
            yield from _chunk_records(batch.slice(i, 1).to_pylist()[0])


def read_discourses(spark: SparkSession, *paths: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Scan header CSV discourse files into ``file_name``, the canonical columns, the label (null if a file has none) and ``seq``.

    Every field is the exact string of the file (no type inference, so '007' stays '007'); an
    empty field is null, a quoted empty one is ''.  Columns are bound by each file's own header, so files may order them
    differently.  ``seq`` is a row's 0-based position among the rows of its essay within its file, null without an
    essay id.  Blank lines are skipped and short records give nulls.  A file without one of the four required columns, a record with too
    many fields or a quote that never closes fails the scan.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    stored = new_work_dir(spark, "discourse-chunks")
    lines.mapInArrow(_chunks(chunk_bytes), _CHUNKS).write.option("maxRecordsPerFile", FILE_CHUNKS).parquet(stored)
    chunks = spark.read.parquet(stored)
    # The header is a file's first record; it has to end inside the first chunk. Headers go to all tasks: a shuffle by file would leave each file to one task.
    headers = F.broadcast(chunks.where("place = 0").select("file", "header"))
    begun = chunks.select("file", "place", "text").join(_starts(chunks), ["file", "place"]).join(headers, "file").select(
        "file", "place", "text", "inside", "header", (F.col("place") == 0).alias("first"), F.lit(False).alias("whole"))
    parsed = new_work_dir(spark, "discourse-records")
    # Each chunk is a group, as a plain batch would hand all chunks of a task to Python at once, up to tens of megabytes.
    begun.groupBy("file", "place").applyInArrow(_records, _ROWS).write.parquet(parsed)
    rows = spark.read.parquet(parsed)

    # Records that span chunks: number them by the pieces that open them, join their pieces and read them like a chunk of one record.
    pieces = rows.where("piece is not null")
    chain = F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file").orderBy("place", "opens"))
    joined = pieces.withColumn("chain", chain).groupBy("file", "chain").agg(
        F.array_sort(F.collect_list(F.struct("place", "opens", "piece"))).alias("pieces"))
    spanning = joined.select("file", ((F.col("pieces")[0]["place"] / 2).cast("long")).alias("place"),
                             F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("text")).join(headers, "file").select(
        "file", "place", "text", F.lit(False).alias("inside"), "header", F.lit(False).alias("first"), F.lit(True).alias("whole"))
    after = spanning.mapInArrow(_records, _ROWS).withColumn("place", F.col("place") + 1)
    records = rows.where("piece is null").unionByName(after)

    # A row's seq is its number inside its chunk plus all rows of its essay in earlier chunks.
    key = ["file", "place", "essay_id"]
    counts = records.where("essay_id is not null").groupBy(*key).agg((F.max("nth") + 1).alias("n"))
    earlier = Window.partitionBy("file", "essay_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    name = F.url_decode(F.replace(F.regexp_extract("file", "([^/]*)$", 1), F.lit("+"), F.lit("%2B")))
    return records.join(offsets, key, "left").select(
        name.alias("file_name"), *COLUMNS, (F.col("nth") + F.col("offset")).cast("int").alias("seq"))
