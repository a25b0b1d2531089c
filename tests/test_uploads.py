"""Upload parsing and the four validation gates, on uploads the tests build."""

import pytest
from pyspark.sql import functions as F

from quillspark.plans import uploads
from quillspark.sources.uploads import split_records
from tests.helpers import T0, write_tables

HEADER = "discourse_id,essay_id,discourse_text,discourse_type"


def csv_of(rows, header=HEADER, eol="\n"):
    return eol.join([header, *rows]) + eol


def test_split_records_rules():
    assert split_records('a,b\r\n1,"x, ""y""\r\nz"\r\n\r\n2,\n') == ([["a", "b"], ["1", 'x, "y"\r\nz'], ["2", None]], False)
    assert split_records("a,b\n1,\"open\n") == ([["a", "b"], ["1", "open\n"]], True)
    assert split_records("") == ([], False)
    assert split_records("a,b\n1,2,3\n4\n") == ([["a", "b"], ["1", "2", "3"], ["4"]], False)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    many = [f"d{i},E{i:02d},text {i},Claim" for i in range(21)]
    twenty_and_null = [f"d{i},E{i:02d},text {i},Claim" for i in range(20)] + ["dn,,orphan,Claim"]
    rows = [
        ("up-ok", "ok.csv", T0, csv_of(['d1,E1,"Cars, ""fast"" pollute.",Claim', "d2,E1,We walk.,Position",
                                        "d3,E2,Other essay.,Lead"], eol="\r\n")),
        ("up-empty", "e.csv", T0, ""),
        ("up-header", "h.csv", T0, HEADER + "\n"),
        ("up-long", "l.csv", T0, csv_of(["d1,E1,a,Claim,extra", "d2,E1,b"])),
        ("up-open", "o.csv", T0, csv_of(["d1,E1,a,Claim", 'd2,E1,"never closed'])),
        ("up-cols", "c.csv", T0, "discourse_id,essay id,discourse_text\nd1,E1,a\n"),
        ("up-types", "t.csv", T0, csv_of(["d1,E1,a,claim", "d2,E1,b,Other", "d3,E1,c,claim", "d4,E1,d,"] +
                                         [f"x{i},F{i:02d},t,Claim" for i in range(21)])),
        ("up-21", "m.csv", T0, csv_of(many)),
        ("up-20null", "n.csv", T0, csv_of(twenty_and_null)),
        ("up-order", "r.csv", T0 + __import__("datetime").timedelta(days=1),
         "essay_id,discourse_text,discourse_type,discourse_id,discourse_effectiveness\nE9,NA,Claim,007,Adequate\n"),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("uploads")), upload_files=rows)


def test_gates_and_precedence(spark, folder):
    report = {r.upload_id: (r.status, r.rule, r.detail) for r in uploads.validate_uploads(spark, folder).collect()}
    assert report["up-ok"] == ("accepted", None, None)
    assert report["up-empty"] == ("rejected", "empty", None)
    assert report["up-header"] == ("accepted", None, None)
    assert report["up-long"] == ("rejected", "malformed", None)
    assert report["up-open"] == ("rejected", "malformed", None)
    assert report["up-cols"] == ("rejected", "missing_columns", "essay_id, discourse_type")
    assert report["up-types"] == ("rejected", "invalid_types", "claim, Other, <null>")
    assert report["up-21"] == ("rejected", "too_many_essays", "21")
    assert report["up-20null"] == ("accepted", None, None)
    assert report["up-order"] == ("accepted", None, None)


def test_malformed_rows(spark, folder):
    got = {(r.upload_id, r.record_no, r.problem, r.n_fields, r.n_expected)
           for r in uploads.malformed_upload_rows(spark, folder).collect()}
    assert got == {("up-long", 0, "too_many_fields", 5, 4), ("up-long", 1, "too_few_fields", 3, 4),
                   ("up-open", 1, "unclosed_quote", 3, 4), ("up-empty", None, "empty", 0, 0)}


def test_rows_by_header_name_and_sequence(spark, folder):
    rows = {(r.upload_id, r.row_no): r for r in uploads.read_upload_rows(spark, folder).collect()}
    odd = rows[("up-order", 0)]
    assert (odd.discourse_id, odd.essay_id, odd.discourse_text, odd.discourse_type) == ("007", "E9", "NA", "Claim")
    assert rows[("up-ok", 0)].discourse_text == 'Cars, "fast" pollute.'
    assert ("up-long", 0) not in rows and ("up-empty", 0) not in rows
    seq = {(r.upload_id, r.row_no): r.seq for r in uploads.sequence_discourses(spark, folder).collect()}
    assert [seq[("up-ok", i)] for i in range(3)] == [0, 1, 0]
    assert ("up-20null", 20) not in seq


def test_limits_types_and_missing(spark, folder):
    limits = {r.upload_id: (r.n_essays, r.n_null_essay, r.passes) for r in uploads.essay_limit(spark, folder).collect()}
    assert limits["up-21"] == (21, 0, False) and limits["up-20null"] == (20, 1, True) and limits["up-header"] == (0, 0, True)
    types = {r.upload_id: (r.bad_types, r.message) for r in uploads.invalid_types(spark, folder).collect()}
    assert types == {"up-types": (["claim", "Other", "<null>"], "claim, Other, <null>")}
    missing = {r.upload_id: r.missing for r in uploads.upload_missing_columns(spark, folder).collect()}
    assert missing == {"up-cols": ["essay_id", "discourse_type"]}


def test_summary_and_scoring(spark, folder):
    summary = {(r.outcome, r.n_uploads, r.n_rows) for r in uploads.upload_validation_summary(spark, folder)
               .where(F.col("day") == T0.date()).collect()}
    assert ("accepted", 3, 24) in summary and ("empty", 1, 0) in summary and ("malformed", 2, 0) in summary
    scored = uploads.score_uploads(spark, folder).collect()
    by_key = {(r.upload_id, r.essay_id, r.seq): r for r in scored}
    assert {k[0] for k in by_key} == {"up-ok", "up-20null", "up-order"}
    assert len([k for k in by_key if k[0] == "up-20null"]) == 20
    for r in scored:
        assert r.Ineffective + r.Adequate + r.Effective == pytest.approx(1.0)


def test_split_records_agrees_with_python_csv(data_root):
    """On every shipped upload without an open quote, records equal those of Python's csv module."""
    import csv
    import io
    import os

    import pyarrow.parquet as pq

    checked = 0
    for folder in ("sf0.01", "sf0.1", "odd"):
        path = os.path.join(data_root, folder, "upload_files.parquet")
        if not os.path.exists(path):
            continue
        for content in pq.read_table(path, columns=["content"]).column(0).to_pylist():
            records, unclosed = split_records(content)
            if unclosed:
                continue
            expected = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
            assert [[v if v is not None else "" for v in r] for r in records] == expected
            checked += 1
    assert checked > 0
