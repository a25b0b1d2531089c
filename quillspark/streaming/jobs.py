"""Streaming jobs: bulk scoring, typed-essay scoring, upload validation, request volume."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark import schemas
from quillspark.backends.base import Backend
from quillspark.operators import prepare
from quillspark.operators import validate as V
from quillspark.operators.scoring import essay_context, fold_zero_columns, score_pairs
from quillspark.plans.common import default_model, output_dir, remove_own_folder, write_parquet
from quillspark.plans.submissions import score_requests
from quillspark.session import new_work_dir
from quillspark.sources import submissions as S
from quillspark.sources import tables
from quillspark.sources.essays import essays_from_files
from quillspark.sources.parts import PartStore
from quillspark.sources.uploads import parse_uploads


def table_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of parquet files of one table (fixed schema) arriving in ``source``."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _source(tables_dir: str, table: str, source: str | None) -> str:
    """Stream a folder of arriving files, or else the table in the data folder.

    A table is one file or a folder of part files; a path with a pattern lets a file stream read either.
    """
    return source or f"{tables_dir.rstrip('/')}/{table}.parque[t]"


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                name: str, available_now: bool = True, timeout: float | None = None):
    """Drive ``handle(batch, batch_id)`` over the stream with a checkpoint.

    ``available_now`` processes everything present and stops; otherwise the query keeps
    running and is returned to the caller.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout)
        return query
    return writer.start()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Everything the sink holds: the union of all batch folders."""
    return spark.read.option("basePath", root).parquet(f"{root}/batch_id=*").select(*columns)


SCORE_COLUMNS = ["discourse_id", "essay_id", "seq", "Ineffective", "Adequate", "Effective"]
REJECT_COLUMNS = ["discourse_id", "essay_id", "seq", "reason"]


def stream_score_corpus(spark: SparkSession, tables_dir: str, out: str | None = None, source: str | None = None,
                        files_per_trigger: int | None = None, model: Backend | None = None,
                        available_now: bool = True) -> DataFrame:
    """Score passage rows as they arrive against the stored essays; rejects go to their own sink.

    The essays' model context is computed once per start and written to the job folder, so
    micro-batches join a stored table instead of re-tokenizing essays.
    """
    model = default_model(model)
    out = output_dir(spark, "stream_score_corpus", out)
    essays = essays_from_files(tables.essay_files(spark, tables_dir))
    context = write_parquet(essay_context(essays, model), f"{out}/essay_context")
    known = context.select("essay_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_parquet(prepare.passage_rejects(batch, known), batch_path(f"{out}/rejects", batch_id))
        rows = prepare.scorable(batch).select(*prepare.ROW_ID, "discourse_text")
        pairs = rows.join(context.hint("merge"), "essay_id", "inner")
        scored = fold_zero_columns(score_pairs(pairs, model, (0,), prepare.ROW_ID))
        write_parquet(scored, batch_path(f"{out}/results", batch_id))

    path = _source(tables_dir, "passages", source)
    stream = table_stream(spark, path, "passages", files_per_trigger)
    query = run_batches(stream, handle, f"{out}/checkpoint", "stream_score_corpus", available_now)
    if not available_now:
        return query
    return read_batches(spark, f"{out}/results", SCORE_COLUMNS)


SUBMISSION_COLUMNS = ["request_id", "essay_id", "seq", "discourse_id", "discourse_text", "discourse_type",
                      "Ineffective", "Adequate", "Effective"]


def stream_submissions(spark: SparkSession, tables_dir: str, out: str | None = None, source: str | None = None,
                       files_per_trigger: int | None = None, model: Backend | None = None,
                       available_now: bool = True) -> DataFrame:
    """Score typed-essay requests as log lines arrive; each request id is answered once, from its earliest line.

    The earliest line of every request is kept in the stream's checkpointed state. A repeated line, even in a later
    batch or after a restart, changes nothing; one that is earlier than those before replaces the
    answer. Answers and rejects go to a store by batch, in which the newest answer of a request counts. It merges its
    batches from time to time, so reading it costs no more after many small ones.
    """
    model = default_model(model)
    out = output_dir(spark, "stream_submissions", out)
    store = answer_store(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed_path = new_work_dir(spark, "parsed-requests")
        parsed = write_parquet(S.parse_bodies(batch.select("request_id", "first.*")), parsed_path)
        rejects = parsed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")
        answers = score_requests(parsed, model).unionByName(rejects, allowMissingColumns=True)
        store.write(answers.withColumn("batch_id", F.lit(batch_id).cast("long")), f"batch_id={batch_id}")
        remove_own_folder(spark, parsed_path)
        store.merge(newest_answers)

    stream = table_stream(spark, _source(tables_dir, "submission_log", source), "submission_log", files_per_trigger)
    first = stream.groupBy("request_id").agg(F.min(F.struct("received_at", "body")).alias("first"))
    writer = (first.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", f"{out}/checkpoint").queryName("stream_submissions"))
    if not available_now:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    answers = newest_answers(store.rows())
    write_parquet(answers.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason"), f"{out}/rejects")
    return answers.where(F.col("reason").isNull()).select(*SUBMISSION_COLUMNS)


def answer_store(spark: SparkSession, out: str) -> PartStore:
    """The answers that ``stream_submissions`` has given: a row for each entry, or one with the reason of a reject."""
    return PartStore(spark, f"{out}/answers", schemas.ANSWERS)


def newest_answers(answers: DataFrame) -> DataFrame:
    """The answers that come from the last batch in which their request was answered."""
    newest = answers.groupBy("request_id").agg(F.max("batch_id").alias("batch_id"))
    return answers.join(newest, ["request_id", "batch_id"], "left_semi")


REPORT_COLUMNS = ["upload_id", "uploaded_at", "status", "rule", "detail"]


def stream_upload_validation(spark: SparkSession, tables_dir: str, out: str | None = None,
                             source: str | None = None, files_per_trigger: int | None = None,
                             available_now: bool = True) -> DataFrame:
    """Judge uploads as they arrive; the running report is the union of the batch reports."""
    out = output_dir(spark, "stream_upload_validation", out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        report = V.validation_report(parse_uploads(batch))
        write_parquet(report.select(*REPORT_COLUMNS), batch_path(f"{out}/report", batch_id))

    path = _source(tables_dir, "upload_files", source)
    stream = table_stream(spark, path, "upload_files", files_per_trigger).dropDuplicates(["upload_id"])
    query = run_batches(stream, handle, f"{out}/checkpoint", "stream_upload_validation", available_now)
    if not available_now:
        return query
    return read_batches(spark, f"{out}/report", REPORT_COLUMNS)


def utc_hour(moment: Column) -> Column:
    """The start of the hour in UTC, whatever the session's time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(moment) / 3_600_000_000) * 3_600_000_000)


def submission_volume_by_hour(spark: SparkSession, tables_dir: str, out: str | None = None,
                              source: str | None = None, files_per_trigger: int | None = None,
                              available_now: bool = True) -> DataFrame:
    """Hourly request counts over the request stream, each request id at its earliest line.

    A streaming aggregation keeps, per request id, the earliest (received_at, valid,
    n_entries) in checkpointed state and emits only the ids a batch changed.  A late line
    that is earlier than what was seen moves its request to its own hour; repeats never
    add to any count.  The hourly report is the final aggregation over the emitted rows.
    """
    out = output_dir(spark, "submission_volume_by_hour", out)
    path = _source(tables_dir, "submission_log", source)
    lines = S.parse_bodies(table_stream(spark, path, "submission_log", files_per_trigger))
    valid = F.col("reason").isNull()
    facts = F.struct(F.col("received_at"), valid.alias("valid"),
                     F.when(valid, F.size("entries")).otherwise(0).alias("n_entries"))
    per_request = lines.groupBy("request_id").agg(F.min(facts).alias("first"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, batch_path(f"{out}/requests", batch_id))

    query = (per_request.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{out}/checkpoint").queryName("submission_volume_by_hour"))
    if not available_now:
        return query.start()
    query.trigger(availableNow=True).start().awaitTermination()
    emitted = read_batches(spark, f"{out}/requests", ["request_id", "first"])
    earliest = emitted.groupBy("request_id").agg(F.min("first").alias("first"))
    return (earliest.groupBy(utc_hour(F.col("first.received_at")).alias("hour"))
            .agg(F.count("*").alias("n_requests"),
                 F.count_if(F.col("first.valid")).alias("n_valid"),
                 F.sum("first.n_entries").cast("bigint").alias("n_entries")))
