"""Discourse CSV files that are read in parallel, with records across all borders. All texts are made up."""

import csv
import io
import random
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillspark.sources import discourses
from quillspark.sources.discourses import COLUMNS, ends_inside, read_discourses

HEAD = ["discourse_id", "essay_id", "discourse_text", "discourse_type", "discourse_effectiveness"]


def write(path, rows, columns, end="\n"):
    """Quotes text, leaves numbers and nulls bare."""
    with open(path, "w", encoding="utf-8", newline="") as file:
        for row in [columns, *([r.get(c) for c in columns] for r in rows)]:
            file.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + end)


def made_up(rng, n):
    words = ["a", " ", "\n", "\r", "\r\n", ",", '"', '""', "\\", "NA", "é🙂", '\n"', '",\n', "x" * 40]
    text = lambda: "".join(rng.choice(words) for _ in range(rng.choice([0, 1, 3, 8, 60])))
    return [{"discourse_id": f"{i:03d}", "essay_id": rng.choice(["007", "E", "E", "E", None]), "discourse_text": rng.choice([text(), text(), None]),
             "discourse_type": rng.choice(["Claim", "", " "]), "discourse_effectiveness": "Adequate", "extra": text()} for i in range(n)]


def expected(name, rows, columns):
    seen = {}
    for r in rows:
        seen[r["essay_id"]] = seen.get(r["essay_id"], -1) + 1
        yield name, *(r[c] if c in columns else None for c in COLUMNS), None if r["essay_id"] is None else seen[r["essay_id"]]


@pytest.mark.parametrize("chunk,split", [(64, 2000), (1000, 5000), (4 << 20, 128 << 20)])
def test_files_of_any_layout_come_back_exactly(spark, tmp_path, chunk, split):
    rng = random.Random(chunk)
    files = {"train.csv": HEAD, "a b+%20.csv": ["extra", "discourse_type", "essay_id", "discourse_text", "discourse_id"]}
    want = []
    for name, columns in files.items():
        rows = made_up(rng, 300)
        write(tmp_path / name, rows, columns, rng.choice(["\n", "\r\n"]))
        want += expected(name, rows, columns)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > (split < 5000) * 10
        got = read_discourses(spark, str(tmp_path), chunk_bytes=chunk)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stray_quotes_blank_lines_and_short_records(spark, tmp_path):
    (tmp_path / "f.csv").write_text('﻿discourse_id,essay_id,discourse_text,discourse_type\n \t\nd,E,5" tall,Claim\n\ne,E,"a"b"c\nf,E', encoding="utf-8")
    got = sorted(tuple(r)[1:5] + (r["seq"],) for r in read_discourses(spark, str(tmp_path), chunk_bytes=8).collect())
    assert got == [("d", "E", '5" tall', "Claim", 0), ("e", "E", 'ab"c', None, 1), ("f", "E", None, None, 2)]


@pytest.mark.parametrize("text", ["discourse_id,essay_id\nd,E\n", ",".join(HEAD) + '\nd,E,"open,Claim,\nx\n', ",".join(HEAD) + "\n1,2,3,4,5,6\n"])
def test_unreadable_files_fail(spark, tmp_path, text):
    (tmp_path / "f.csv").write_text(text)
    with pytest.raises(Exception, match="lacks columns|open quote|too many fields"):
        read_discourses(spark, str(tmp_path)).collect()


def test_quote_states():
    for text in ['a,"b', '"a""', 'a"b', '"a",b\n', '"a"\n"', '', '","', 'x","\n']:
        outside = list(csv.reader(io.StringIO(text + '\n"')))  # an open field swallows the added line
        assert ends_inside(text, False) == (len(outside) < 2 or outside[-1] != [""]), text
    assert [ends_inside(t, True) for t in ("a", 'a""', 'a"', 'a","', '",\n"')] == [True, True, False, True, True]


def test_one_large_file_is_parsed_by_several_tasks(spark, tmp_path, monkeypatch):
    """Each task that parses chunks stores one file of records; joins are shuffles, as for large files."""
    write(tmp_path / "f.csv", [{"discourse_id": str(i), "essay_id": "E", "discourse_text": "x" * 99} for i in range(2000)], HEAD)
    made, new = {}, discourses.new_work_dir
    monkeypatch.setattr(discourses, "new_work_dir", lambda session, name: made.setdefault(name, new(session, name)))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        assert read_discourses(spark, str(tmp_path), chunk_bytes=1000).count() == 2000
        stored = spark.read.parquet(made["discourse-records"])
        assert stored.where("piece is null").select(F.input_file_name()).distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_stored_file_holds_few_chunks(spark, tmp_path, monkeypatch):
    """Spark reads thousands of rows of a file into memory at once, and each chunk is a row of several MB."""
    write(tmp_path / "f.csv", [{"discourse_id": str(i), "essay_id": "E", "discourse_text": "x" * 99} for i in range(500)], HEAD)
    made, new = {}, discourses.new_work_dir
    monkeypatch.setattr(discourses, "new_work_dir", lambda session, name: made.setdefault(name, new(session, name)))
    assert read_discourses(spark, str(tmp_path), chunk_bytes=1000).count() == 500
    rows = spark.read.parquet(made["discourse-chunks"]).groupBy(F.input_file_name()).count().collect()
    assert len(rows) > 1 and max(r["count"] for r in rows) <= 4


def test_chunks_reach_the_parser_one_at_a_time(spark, tmp_path, monkeypatch):
    parse = discourses._records

    def one_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        assert sum(not whole for batch in held for whole in batch["whole"].to_pylist()) <= 1
        return parse(iter(held))

    monkeypatch.setattr(discourses, "_records", one_chunk)
    rows = made_up(random.Random(1), 200)
    write(tmp_path / "f.csv", rows, HEAD)
    got = read_discourses(spark, str(tmp_path), chunk_bytes=500)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected("f.csv", rows, HEAD), key=repr)
