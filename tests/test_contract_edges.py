"""Inputs at the edges of the file formats: open quotes, odd JSON, tables of several files, late lines. All invented for the tests."""

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quillspark.functions.text import is_safe_id, strip_edges
from quillspark.plans import passages, submissions, uploads
from quillspark.sources.submissions import read_nested
from quillspark.streaming import jobs as streams
from tests.helpers import T0, passage, write_tables
from tests.reference_model import probs

HEAD = "discourse_id,essay_id,discourse_text,discourse_type\n"


def test_open_quotes_are_malformed(spark, workdir):
    contents = [HEAD + 'd,E,"x ""hi"" y,Claim', HEAD + 'd,E,x,"Claim', 'discourse_id,"essay_id\nd,E\n', HEAD + 'd,E,"x ""hi"" y",Claim']
    write_tables(spark, workdir, upload_files=[(f"00{i}", "f.csv", T0, c) for i, c in enumerate(contents)])
    rules = {r["upload_id"]: r["rule"] for r in uploads.validate_uploads(spark, workdir).collect()}
    assert rules == {"000": "malformed", "001": "malformed", "002": "malformed", "003": None}
    assert {r["upload_id"]: r["problem"] for r in uploads.malformed_upload_rows(spark, workdir).collect()} == dict.fromkeys(["000", "001", "002"], "unclosed_quote")
    assert [r["upload_id"] for r in uploads.score_uploads(spark, workdir).collect()] == ["003"]


def test_no_accepted_upload_gives_no_scores(spark, workdir):
    assert uploads.score_uploads(spark, write_tables(spark, workdir, upload_files=[("1", "f.csv", T0, "")])).count() == 0


GOOD = '{"essay_id": "E", "entries": [{"discourse": "a b", "type": "Claim"}]}'


def test_json_verdicts_and_stored_essays(spark, workdir):
    bodies = {"ok": GOOD, "tail": GOOD + " trailing", "brace": GOOD + "}", "twice": GOOD[:-1] + ', "x": 1, "x": 2}', "two": GOOD + "," + GOOD,
              "odd": GOOD.replace('"E"', '"a/b\\n"'), "large": GOOD.replace("a b", "a b " * 5_000_000)}
    write_tables(spark, workdir, submission_log=[(k, T0, v) for k, v in bodies.items()])
    assert {r["request_id"] for r in submissions.submission_rejects(spark, workdir).collect()} == {"tail", "brace", "two"}
    submissions.score_submissions(spark, workdir, out=f"{workdir}/out")
    assert {r["request_id"] for r in spark.read.parquet(f"{workdir}/out/essays").collect()} == {"ok", "twice", "odd", "large"}


@pytest.mark.parametrize("files_per_trigger", [None, 1])
def test_stream_answers_the_earliest_line_of_a_table_of_several_files(spark, workdir, files_per_trigger):
    line = lambda text, hours: ("r1", T0 + dt.timedelta(hours=hours), json.dumps({"essay_id": "E", "entries": [{"discourse": text}]}))
    rows = [line("late", 5), line("early", 1), line("later", 9), ("bad", T0, "{"), ("bad", T0 + dt.timedelta(hours=1), GOOD)]
    write_tables(spark, workdir, files=4, submission_log=rows)
    got = streams.stream_submissions(spark, workdir, out=f"{workdir}/out", files_per_trigger=files_per_trigger).collect()
    assert [r["discourse_text"] for r in got] == ["early"]
    spark.createDataFrame([line("first", 0)], "request_id string, received_at timestamp, body string").write.mode("append").parquet(f"{workdir}/submission_log.parquet")
    got = streams.stream_submissions(spark, workdir, out=f"{workdir}/out").collect()
    want = submissions.score_submissions(spark, workdir).collect()
    assert [(r["request_id"], r["discourse_text"], r["Adequate"]) for r in got] == [(r["request_id"], r["discourse_text"], r["Adequate"]) for r in want]
    assert [r["request_id"] for r in spark.read.parquet(f"{workdir}/out/rejects").collect()] == ["bad"]


def test_missing_label_column_fails(spark, workdir):
    write_tables(spark, workdir, passages=[passage("d", "E", 0, "x")])
    bare = spark.read.parquet(f"{workdir}/passages.parquet").drop("discourse_effectiveness")
    bare.write.parquet(f"{workdir}/bare/passages.parquet")
    for job in (passages.drop_label, passages.build_scoring_set):
        job(spark, workdir)
        with pytest.raises(ValueError, match="discourse_effectiveness"):
            job(spark, f"{workdir}/bare")


def test_final_line_ends_and_time_zones(spark, workdir):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([("abc\n", " a \u0085")], "i string, t string").select(is_safe_id(F.col("i")), strip_edges(F.col("t"))).first()
    assert tuple(row) == (False, "a \u0085")
    night = dt.datetime(2024, 3, 2, 1, 30, tzinfo=dt.timezone.utc)
    write_tables(spark, workdir, upload_files=[("1", "f.csv", night, "")], submission_log=[("r", night, GOOD)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(uploads.upload_validation_summary(spark, workdir).first()["day"]) == "2024-03-02"
        hour = streams.submission_volume_by_hour(spark, workdir).select(F.unix_micros("hour")).first()[0]
        assert hour == int(night.replace(minute=0).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_lines_of_spaces_and_tabs_are_no_records(spark, workdir):
    row = "d,E,a b,Claim\n"
    contents = [" \t\n" + HEAD + row, HEAD + "\t \r\n" + row + "  \n" + row, HEAD + row + " \t", HEAD + row + "\t\n \n", " \t", HEAD + ' ,E,"  \n \n",Claim\n']
    write_tables(spark, workdir, upload_files=[(str(i), "f.csv", T0, c) for i, c in enumerate(contents)])
    rules = {r["upload_id"]: r["rule"] for r in uploads.validate_uploads(spark, workdir).collect()}
    assert rules == {"0": None, "1": None, "2": None, "3": None, "4": "empty", "5": None}
    rows = sorted((r["upload_id"], r["row_no"], r["discourse_id"], r["discourse_text"]) for r in uploads.read_upload_rows(spark, workdir).collect())
    assert rows == [("0", 0, "d", "a b"), ("1", 0, "d", "a b"), ("1", 1, "d", "a b"), ("2", 0, "d", "a b"), ("3", 0, "d", "a b"), ("5", 0, " ", "  \n \n")]
    scores = {(r["upload_id"], r["seq"]): (r["Ineffective"], r["Adequate"], r["Effective"]) for r in uploads.score_uploads(spark, workdir).collect()}
    assert len(scores) == 6 and scores[("1", 1)] == pytest.approx(probs("a b [SEP] a b\na b\n")) and scores[("2", 0)] == pytest.approx(probs("a b [SEP] a b\n"))


def test_extra_keys_of_any_kind_do_no_harm(spark, workdir):
    deep = "[" * 50_000 + '{"a": [1, "x"]}' + "]" * 50_000
    extra = lambda value: GOOD[:-1] + f', "x": {value}}}'
    bodies = {"digits": extra("9" * 5000), "deep": extra(deep), "open": extra(deep[:-1]), "exponent": extra("-1.5e999"), "after": extra(deep) + "]",
              "hidden": GOOD.replace('"Claim"', deep)}
    write_tables(spark, workdir, submission_log=[(k, T0, v) for k, v in bodies.items()])
    assert {r["request_id"] for r in submissions.submission_rejects(spark, workdir).collect()} == {"open", "after"}
    got = {r["request_id"]: (r["discourse_text"], r["discourse_type"]) for r in submissions.score_submissions(spark, workdir).collect()}
    assert got == {"digits": ("a b", "Claim"), "deep": ("a b", "Claim"), "exponent": ("a b", "Claim"), "hidden": ("a b", None)}


@given(st.text('[]{}:,"\\ \n01-.eEtrue null', max_size=12) | st.recursive(st.none() | st.text(), lambda x: st.lists(x) | st.dictionaries(st.text(), x)).map(json.dumps))
@settings(max_examples=500, deadline=None)
def test_nested_reader_agrees_with_the_json_module(text):
    def plain(value):
        if isinstance(value, dict):
            return {k: plain(v) for k, v in value.items()}
        return [plain(v) for v in value] if isinstance(value, list) else value if isinstance(value, str) else None

    try:
        want = plain(json.loads(text))
    except ValueError:
        with pytest.raises(ValueError):
            read_nested(text)
    else:
        assert read_nested(text) == want
