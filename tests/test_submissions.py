"""Typed-essay requests: validity, once per request id, ids, essays and scores."""

import datetime as dt

import pytest

from quillspark.plans import submissions
from tests.helpers import T0, write_tables
from tests.reference_model import probs

H = dt.timedelta(hours=1)
# Made-up request bodies for the test, including broken and retried ones.
GOOD = '{"essay_id": "AAAA00000001", "entries": [{"discourse_id": "C1", "discourse": "  Cars pollute.", "type": "Claim"}, {"discourse_id": "C2", "discourse": "We should walk.\\u00e9", "extra": 1}]}'
LOG = [
    ("req-good", T0 + 2 * H, GOOD),
    ("req-good", T0 + 5 * H, GOOD),
    ("req-good", T0 + 2 * H, GOOD),
    ("req-bad-json", T0, '{"essay_id": "X", "entries": [{"discourse"'),
    ("req-no-essay", T0, '{"entries": [{"discourse": "a"}]}'),
    ("req-num-essay", T0, '{"essay_id": 7, "entries": [{"discourse": "a"}]}'),
    ("req-empty", T0 + H, '{"essay_id": "B", "entries": []}'),
    ("req-bad-entry", T0 + H, '{"essay_id": "B", "entries": [{"type": "Claim"}]}'),
    ("req-one", T0 + 30 * H, '{"essay_id": "CCCC00000003", "entries": [{"discourse": ""}]}'),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("subs")), submission_log=LOG)


def test_rejects_with_reasons(spark, folder):
    got = {r.request_id: r.reason for r in submissions.submission_rejects(spark, folder).collect()}
    assert got == {"req-bad-json": "invalid_json", "req-no-essay": "missing_essay_id",
                   "req-num-essay": "missing_essay_id", "req-empty": "no_entries", "req-bad-entry": "bad_entry"}


def test_entries_ids_and_essays(spark, folder):
    rows = {(r.request_id, r.seq): r for r in submissions.read_submissions(spark, folder).collect()}
    assert len(rows) == 3
    assert rows[("req-good", 0)].discourse_text == "  Cars pollute."
    assert rows[("req-good", 1)].discourse_text == "We should walk.é"
    assert rows[("req-good", 1)].discourse_type is None and rows[("req-good", 0)].client_discourse_id == "C1"
    ids = {(r.request_id, r.seq): r.discourse_id for r in submissions.assign_ids(spark, folder).collect()}
    again = {(r.request_id, r.seq): r.discourse_id for r in submissions.assign_ids(spark, folder).collect()}
    assert ids == again and len(set(ids.values())) == 3
    assert all(len(v) == 12 and v.isalnum() and v == v.lower() for v in ids.values())
    essays = {r.request_id: (r.n_entries, r.essay_text) for r in submissions.submission_essays(spark, folder).collect()}
    assert essays["req-good"] == (2, "  Cars pollute.\nWe should walk.é")
    assert essays["req-one"] == (1, "")


def test_scores_match_brute_force(spark, folder):
    rows = submissions.score_submissions(spark, folder).collect()
    assert len(rows) == 3
    essay = "  Cars pollute.\nWe should walk.é"
    for r in rows:
        if r.request_id != "req-good":
            continue
        want = probs(f"{r.discourse_text} [SEP] {essay}")
        assert (r.Ineffective, r.Adequate, r.Effective) == pytest.approx(want, abs=1e-12)


def python_reason(body):
    """The validity rules written with the json module, as a brute-force check."""
    import json

    try:
        value = json.loads(body)
    except ValueError:
        return "invalid_json"
    if not isinstance(value, dict):
        return "invalid_json"
    if not isinstance(value.get("essay_id"), str):
        return "missing_essay_id"
    entries = value.get("entries")
    if not isinstance(entries, list) or not entries:
        return "no_entries"
    if not all(isinstance(e, dict) and isinstance(e.get("discourse"), str) for e in entries):
        return "bad_entry"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_reasons_agree_with_json_module(spark, data_root, folder):
    import os

    from quillspark.sources import submissions as S

    path = os.path.join(data_root, folder, "submission_log.parquet")
    if not os.path.exists(path):
        pytest.skip("no data")
    parsed = S.parse_bodies(spark.read.parquet(path).select("body").distinct()).collect()
    mismatches = [(r.body[:80], r.reason, python_reason(r.body)) for r in parsed if r.reason != python_reason(r.body)]
    assert not mismatches, mismatches[:3]
    for r in parsed:
        if r.reason is None:
            import json

            entries = json.loads(r.body)["entries"]
            assert [e.discourse for e in r.entries] == [x["discourse"] for x in entries]
