"""Typed-essay submissions: JSON request bodies -> canonical discourse rows.

A body is valid when it is a JSON object with a string ``essay_id`` and a non-empty array
``entries`` whose items are objects with a string ``discourse``. Extra and repeated keys do no harm (the
last value counts), and a body may have any size. Each request is one bounded row, so a small helper reads
its JSON in Arrow batches. Each request id is answered once, from its earliest line.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from quillspark.session import by_slices, ship_package

ENTRY_FIELDS = ("discourse_id", "discourse", "type")


_ENTRY = pa.struct([(name, pa.string()) for name in ENTRY_FIELDS])
_VERDICT = pa.struct([("reason", pa.string()), ("essay_id", pa.string()), ("entries", pa.list_(_ENTRY))])


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_SPACE = re.compile(r"[ \t\n\r]*")
_SCALAR = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null")


def _key(text: str, at: int) -> tuple[str, int]:
    """The key of an object's next member, and where its value starts."""
    if text[at : at + 1] != '"':
        raise ValueError("expected a key")
    key, at = scanstring(text, at + 1, True)
    at = _SPACE.match(text, at).end()
    if text[at : at + 1] != ":":
        raise ValueError("expected a colon")
    return key, _SPACE.match(text, at + 1).end()


def read_nested(text: str) -> object:
    """Read JSON nested to any depth, which ``json.loads`` does not. Numbers, true, false and null all become None."""
    at, outside, key = _SPACE.match(text).end(), [], None
    while True:
        mark = text[at : at + 1]
        if mark and mark in "{[":
            value, closing = ({}, "}") if mark == "{" else ([], "]")
            at = _SPACE.match(text, at + 1).end()
            if text[at : at + 1] != closing:
                outside.append((value, closing, key))
                if mark == "{":
                    key, at = _key(text, at)
                continue
            at += 1
        elif mark == '"':
            value, at = scanstring(text, at + 1, True)
        else:
            scalar = _SCALAR.match(text, at)
            if scalar is None:
                raise ValueError("expected a value")
            value, at = None, scalar.end()
        while True:  # a value has ended: put it into what it stands in, and close that if it ends too
            at = _SPACE.match(text, at).end()
            if not outside:
                if at < len(text):
                    raise ValueError("text after the value")
                return value
            holder, closing, outer_key = outside[-1]
            if closing == "}":
                holder[key] = value
            else:
                holder.append(value)
            mark, at = text[at : at + 1], at + 1
            if mark == ",":
                at = _SPACE.match(text, at).end()
                if closing == "}":
                    key, at = _key(text, at)
                break
            if mark != closing:
                raise ValueError("expected a comma or an end")
            value, key = holder, outer_key
            outside.pop()


def _read_json(body: str) -> object:
    try:
        # Numbers are never used, and Python refuses to convert very long ones.
        return json.loads(body, parse_constant=_no_constant, parse_int=len)
    except RecursionError:
        return read_nested(body)


def _text(value: object) -> str | None:
    """A JSON string as valid Unicode (a lone surrogate becomes '?'); None for any other value."""
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None


def judge_body(body: str | None) -> dict:
    """The reason to reject a request body, or else its essay id and entries."""
    try:
        request = _read_json(body or "")
    except ValueError:
        return {"reason": "invalid_json"}
    if not isinstance(request, dict):
        return {"reason": "invalid_json"}
    entries = request.get("entries")
    if not isinstance(request.get("essay_id"), str):
        return {"reason": "missing_essay_id"}
    if not isinstance(entries, list) or not entries:
        return {"reason": "no_entries"}
    if not all(isinstance(e, dict) and isinstance(e.get("discourse"), str) for e in entries):
        return {"reason": "bad_entry"}
    return {"essay_id": _text(request["essay_id"]),
            "entries": [{name: _text(e.get(name)) for name in ENTRY_FIELDS} for e in entries]}


@arrow_udf(from_arrow_type(_VERDICT))
def judge_bodies(bodies: pa.Array) -> pa.Array:
    return by_slices(lambda some: pa.array([judge_body(body) for body in some.to_pylist()], _VERDICT), bodies)


def first_lines(log: DataFrame) -> DataFrame:
    """The earliest line of each request id (retries and redeliveries are ignored)."""
    earliest = F.min(F.struct(F.col("received_at"), F.col("body")))
    return log.groupBy("request_id").agg(earliest.alias("_e")).select(
        "request_id", F.col("_e.received_at").alias("received_at"), F.col("_e.body").alias("body"))


def parse_bodies(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid), ``essay_id`` and ``entries`` (array<struct>) to each line.

    Reasons, first match wins: 'invalid_json' (not JSON or not an object), 'missing_essay_id'
    (absent or not a string), 'no_entries' (absent, null, not an array or empty), 'bad_entry'
    (some entry is not an object with a string 'discourse').
    """
    ship_package(lines.sparkSession)
    judged = lines.withColumn("_verdict", judge_bodies("body"))
    return judged.select(*lines.columns, "_verdict.reason", "_verdict.essay_id", "_verdict.entries")


def entry_rows(valid: DataFrame) -> DataFrame:
    """One canonical row per entry of each valid request; seq is the entry's position."""
    exploded = valid.select("request_id", "essay_id", F.posexplode("entries").alias("seq", "e"))
    return exploded.select(
        "request_id", "essay_id", F.col("seq").cast("int").alias("seq"),
        F.col("e.discourse_id").alias("client_discourse_id"),
        F.col("e.discourse").alias("discourse_text"),
        F.col("e.type").alias("discourse_type"))


def joined_essay(entries: Column) -> Column:
    """The typed essay: entries' texts in order, joined by a newline between them."""
    return F.array_join(F.transform(entries, lambda e: e["discourse"]), "\n")
