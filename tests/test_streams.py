"""Streaming jobs equal their batch jobs, across several batches and a restart."""

import os

import pyarrow.parquet as pq

from quillspark.plans import corpus, submissions, uploads
from quillspark.streaming import jobs as streams
from tests.compare import multiset_diff, rows_of_spark


def split_table(src, dest, parts):
    """Copy a parquet table into ``parts`` files under ``dest`` (a stream source folder)."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def stage(src, parts, tmp):
    """Write the parts one by one into a folder; return the folder and a function adding the rest."""
    staged = split_table(src, os.path.join(tmp, "all"), parts)
    live = os.path.join(tmp, "live")
    os.makedirs(live)

    def add(k):
        for p in staged[:k]:
            target = os.path.join(live, os.path.basename(p))
            if not os.path.exists(target):
                with open(p, "rb") as a, open(target, "wb") as b:
                    b.write(a.read())
    return live, add


def test_stream_score_corpus_restart(spark, sf001, tmp_path):
    live, add = stage(os.path.join(sf001, "passages.parquet"), 3, str(tmp_path))
    out = str(tmp_path / "job")
    add(2)
    streams.stream_score_corpus(spark, sf001, out=out, source=live, files_per_trigger=1)
    add(3)
    streamed = streams.stream_score_corpus(spark, sf001, out=out, source=live, files_per_trigger=1)
    again = streams.stream_score_corpus(spark, sf001, out=out, source=live, files_per_trigger=1)
    batch = corpus.score_corpus(spark, sf001)
    assert multiset_diff(rows_of_spark(streamed), rows_of_spark(batch)) is None
    assert again.count() == batch.count()


def test_stream_submissions_answers_each_request_once(spark, sf001, tmp_path):
    live, add = stage(os.path.join(sf001, "submission_log.parquet"), 4, str(tmp_path))
    out = str(tmp_path / "job")
    add(1)
    streams.stream_submissions(spark, sf001, out=out, source=live, files_per_trigger=1)
    add(4)
    streamed = streams.stream_submissions(spark, sf001, out=out, source=live, files_per_trigger=1)
    batch = submissions.score_submissions(spark, sf001)
    assert multiset_diff(rows_of_spark(streamed), rows_of_spark(batch.select(*streamed.columns))) is None


def test_stream_upload_validation_equals_batch(spark, sf001, tmp_path):
    live, add = stage(os.path.join(sf001, "upload_files.parquet"), 3, str(tmp_path))
    out = str(tmp_path / "job")
    add(2)
    streams.stream_upload_validation(spark, sf001, out=out, source=live, files_per_trigger=1)
    add(3)
    streamed = streams.stream_upload_validation(spark, sf001, out=out, source=live, files_per_trigger=1)
    batch = uploads.validate_uploads(spark, sf001)
    got = rows_of_spark(streamed.select("upload_id", "status", "rule", "detail"))
    assert multiset_diff(got, rows_of_spark(batch)) is None


def test_volume_by_hour_counts_each_request_once(spark, sf001, tmp_path):
    live, add = stage(os.path.join(sf001, "submission_log.parquet"), 3, str(tmp_path))
    out = str(tmp_path / "job")
    add(3)
    hourly = streams.submission_volume_by_hour(spark, sf001, out=out, source=live, files_per_trigger=1)
    log = pq.read_table(os.path.join(sf001, "submission_log.parquet")).to_pandas()
    first = log.sort_values("received_at").drop_duplicates("request_id")
    assert hourly.agg({"n_requests": "sum"}).first()[0] == len(first)
    valid = submissions.read_submissions(spark, sf001)
    assert hourly.agg({"n_entries": "sum"}).first()[0] == valid.count()
    counts = first.assign(hour=first.received_at.dt.floor("h")).groupby("hour").size()
    got = {r.hour: r.n_requests for r in hourly.collect()}
    assert sorted(got.values()) == sorted(counts.tolist())
