"""Uploaded CSV files: records, header, rows selected by header name.

Upload rules: comma separator; records end at LF or CRLF; a field may be enclosed in double
quotes, inside which quotes are doubled and line breaks are kept as written; the first
record is the header; an empty field is null.  Blank lines between records, nothing but spaces and tabs, are skipped.

Each upload is one file of bounded size, so splitting its text into records is a small
per-row helper run in Arrow batches; everything after that (field counts, header lookup,
gates, positions) is Spark SQL over the exploded records.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from quillspark.schemas import REQUIRED_COLUMNS
from quillspark.session import by_slices, ship_package

_QUOTED = re.compile(r'"([^"]*+(?:""[^"]*+)*+)"')
_UNQUOTED = re.compile(r'(?:[^,\r\n]|\r(?!\n))*')
_BLANK_LINES = re.compile(r'(?:[ \t]*+\r?\n)*+(?:[ \t]++\Z)?')


def next_record(content: str, i: int, keep_empty: bool = False) -> tuple[list[str | None], int, bool]:
    """The fields of the record that starts at ``i``, where it ends, and whether it ends inside an unclosed quote.

    The fields of an unclosed record are what was read up to the end of the text. An empty field is null; with
    ``keep_empty`` only without quotes.
    """
    fields: list[str | None] = []
    n = len(content)
    while True:
        quoted = i < n and content[i] == '"'
        value = ""
        if quoted:
            m = _QUOTED.match(content, i)
            if m is None:
                fields.append(content[i + 1:].replace('""', '"') or None)
                return fields, n, True
            value = m.group(1).replace('""', '"')
            i = m.end()
        tail = _UNQUOTED.match(content, i)
        value += tail.group()
        i = tail.end()
        fields.append(value if value != "" or (quoted and keep_empty) else None)
        if i < n and content[i] == ",":
            i += 1
            continue
        return fields, i + (2 if content.startswith("\r\n", i) else i < n), False


def next_line(content: str, i: int) -> int:
    """The start of the first line from ``i`` on that is not blank."""
    return _BLANK_LINES.match(content, i).end()


def split_records(content: str) -> tuple[list[list[str | None]], bool]:
    """Split CSV text into records of fields; also tells whether the last one ends inside an unclosed quote."""
    records: list[list[str | None]] = []
    i, unclosed = next_line(content, 0), False
    while i < len(content):
        fields, i, unclosed = next_record(content, i)
        records.append(fields)
        i = next_line(content, i)
    return records, unclosed


PARSED = T.StructType([
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("unclosed", T.BooleanType()),
    ]))),
])
_PARSED_ARROW = pa.struct([
    ("header", pa.list_(pa.string())),
    ("records", pa.list_(pa.struct([("fields", pa.list_(pa.string())), ("unclosed", pa.bool_())]))),
])


def _parsed(contents: pa.Array) -> pa.Array:
    out = []
    for text in contents.to_pylist():
        records, unclosed = split_records(text or "")
        if not records:
            out.append({"header": None, "records": []})
            continue
        body = [{"fields": r, "unclosed": False} for r in records[1:]]
        if unclosed and body:
            body[-1]["unclosed"] = True
        elif unclosed:
            body = [{"fields": [], "unclosed": True}]
        out.append({"header": records[0], "records": body})
    return pa.array(out, type=_PARSED_ARROW)


@arrow_udf(PARSED)
def parse_csv(contents: pa.Array) -> pa.Array:
    """Arrow UDF: CSV text -> struct<header, records> (header null when there is no record).

    A quote left open in the header swallows the whole file, which then counts as one unclosed record without fields.
    """
    return by_slices(_parsed, contents)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload: upload_id, uploaded_at, header, records (one Arrow call per upload)."""
    ship_package(uploads.sparkSession)
    return uploads.select("upload_id", "uploaded_at", parse_csv(F.col("content")).alias("_p")).select(
        "upload_id", "uploaded_at", F.col("_p.header").alias("header"), F.col("_p.records").alias("records"))


def record_problems(parsed: DataFrame) -> DataFrame:
    """Per data record of each upload: record_no, n_fields, n_expected and problem (or null)."""
    rec = parsed.select("upload_id", F.size("header").alias("n_expected"),
                        F.posexplode("records").alias("record_no", "r"))
    n_fields = F.size("r.fields")
    problem = (F.when(F.col("r.unclosed"), F.lit("unclosed_quote"))
               .when(n_fields > F.col("n_expected"), F.lit("too_many_fields"))
               .when(n_fields < F.col("n_expected"), F.lit("too_few_fields")))
    return rec.select("upload_id", F.col("record_no").cast("int").alias("record_no"),
                      problem.alias("problem"), n_fields.cast("int").alias("n_fields"),
                      F.col("n_expected").cast("int").alias("n_expected"))


def malformed_upload_rows(parsed: DataFrame) -> DataFrame:
    """Bad records of every upload; empty content gives one 'empty' row with no record number."""
    bad = record_problems(parsed.where(F.col("header").isNotNull())).where(F.col("problem").isNotNull())
    empty = parsed.where(F.col("header").isNull()).select(
        "upload_id", F.lit(None).cast("int").alias("record_no"), F.lit("empty").alias("problem"),
        F.lit(0).alias("n_fields"), F.lit(0).alias("n_expected"))
    return bad.unionByName(empty)


def missing_columns(header: F.Column) -> F.Column:
    """The required column names absent from a header, in required order."""
    names = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(names, lambda c: ~F.coalesce(F.array_contains(header, c), F.lit(False)))


def upload_rows(parsed: DataFrame) -> DataFrame:
    """Data records of well-formed uploads, the four columns taken by header name.

    A column the header lacks gives null; extra columns are dropped; values stay the exact
    strings of the file (no trimming or type inference), an empty field being null.
    """
    rec = parsed.select("upload_id", "header", F.posexplode("records").alias("row_no", "r"))

    def by_name(name: str) -> F.Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.try_element_at(F.col("r.fields"), pos.cast("int"))).alias(name)

    return rec.select("upload_id", F.col("row_no").cast("int").alias("row_no"),
                      *[by_name(c) for c in REQUIRED_COLUMNS])
