"""Physical plans: pushdown, pruning, one inference per row, shuffle joins and skew splitting."""

import os


from quillspark.backends import StandinModel
from quillspark.operators.scoring import fold_zero_columns, score_passages
from quillspark.plans import corpus, submissions
from tests.helpers import passage, write_tables


def plan_text(df, executed=False):
    if executed:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_prunes_pushes_and_scores_once(spark, sf001):
    passages, essays = corpus.load_inputs(spark, sf001)
    df = fold_zero_columns(score_passages(passages, essays, StandinModel()))
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert plan.count("score_pair(") == 1
    assert "PushedFilters: [IsNotNull(essay_id), IsNotNull(discourse_text)]" in plan
    assert "ReadSchema: struct<discourse_id:string,essay_id:string,seq:int,discourse_text:string>" in plan
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_submission_scoring_needs_no_join(spark, sf001):
    df = submissions.score_requests(submissions.parsed_requests(
        spark.read.parquet(os.path.join(sf001, "submission_log.parquet"))), StandinModel())
    plan = plan_text(df)
    assert "Join" not in plan
    assert plan.count("Exchange") <= 1  # the once-per-request aggregation only


def test_hot_essay_partition_is_split(spark, tmp_path):
    # Made-up input: one essay holds most of the rows.
    rows = [passage(f"h{i:05d}", "HOT", i, f"word{i % 50} text") for i in range(6000)]
    rows += [passage(f"c{i:05d}", f"E{i % 40:03d}", i, "cold text") for i in range(400)]
    files = [("HOT.txt", "hot essay " * 200, None)] + [(f"E{i:03d}.txt", "cold essay", None) for i in range(40)]
    # Several files, so the join's shuffle has several map outputs to divide.
    folder = write_tables(spark, str(tmp_path), files=8, passages=rows, essay_files=files)
    conf = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        passages, essays = corpus.load_inputs(spark, folder)
        df = fold_zero_columns(score_passages(passages, essays, StandinModel()))
        plan = plan_text(df, executed=True)
        assert df.count() == 6400
        assert "skew=true" in plan or "isSkewJoin=true" in plan, plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_templates_of_many_essays_are_written_by_several_tasks(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), passages=[passage(f"d{i}", f"E{i}", 0, "x") for i in range(200)])
    corpus.export_essay_chunks(spark, folder, str(tmp_path / "out"))
    for kind in ("chunks", "templates"):
        files = list((tmp_path / "out" / kind).glob("chunk=*/part-*.csv"))
        assert len(files) == 200 and len({f.name.split("-")[1] for f in files}) > 1
