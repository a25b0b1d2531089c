"""Where each passage stands in its essay, so that an essay can be shown marked up."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.functions.text import normalize_newlines, strip_edges
from quillspark.operators.prepare import ROW_ID, scorable
from quillspark.session import ship_package

_PLACED = pa.schema([("discourse_id", pa.string()), ("essay_id", pa.string()), ("seq", pa.int32()), ("discourse_text", pa.string()),
                     ("start_char", pa.int32()), ("end_char", pa.int32())])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by essay, its text first and then its passages in order; only the text and the end of the last place are held."""
    essay, text, end = None, None, 0
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["is_essay"]:
                essay, text, end = row["essay_id"], row["sought"], 0
            elif row["essay_id"] == essay:
                start = text.find(row["sought"], end) if row["sought"] else -1
                if start >= 0:
                    end = start + len(row["sought"])
                rows.append({name: row.get(name) for name in _PLACED.names[:4]}
                            | {"start_char": start if start >= 0 else None, "end_char": end if start >= 0 else None})
        yield pa.RecordBatch.from_pylist(rows, _PLACED)


def place_passages(passages: DataFrame, essays: DataFrame) -> DataFrame:
    """The place of each distinct scorable passage row in its stored essay.

    An essay's rows are taken by ``seq``, then discourse id and text.  A passage's place is the first occurrence of its text,
    without outer white space and with normalised line ends, after the end of the last place found; ``start_char`` and
    ``end_char`` (exclusive) count code points.  Both are null if there is none or the text is blank, and the search goes
    on from the same point.  So an essay's places never overlap.

    Essays and passages are sorted together and read as a stream: no essay's rows are gathered, and its text travels once.
    """
    ship_package(passages.sparkSession)
    columns = [*ROW_ID, "discourse_text"]
    rows = scorable(passages).select(*columns).distinct().select(
        *columns, strip_edges(normalize_newlines(F.col("discourse_text"))).alias("sought"), F.lit(False).alias("is_essay"))
    texts = essays.select(F.lit(None).cast("string").alias("discourse_id"), "essay_id", F.lit(None).cast("int").alias("seq"),
                          F.lit(None).cast("string").alias("discourse_text"), F.col("essay_text").alias("sought"), F.lit(True).alias("is_essay"))
    ordered = rows.unionByName(texts).repartition("essay_id").sortWithinPartitions(
        "essay_id", F.desc("is_essay"), "seq", "discourse_id", "discourse_text")
    return ordered.mapInArrow(_places, "discourse_id string, essay_id string, seq int, discourse_text string, start_char int, end_char int")
