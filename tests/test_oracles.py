"""Every job with reference SQL returns the same multiset of rows as DuckDB does."""

import os

import pytest

from quillspark.oracles import ORACLES
from quillspark.plans import corpus, passages, predictions
from quillspark.streaming import jobs as streams
from tests.compare import duck, multiset_diff, rows_of_duck, rows_of_spark

JOBS = {
    "score_corpus": corpus.score_corpus,
    "score_ensemble": corpus.score_ensemble,
    "predict_folds": corpus.predict_folds,
    "score_corpus_terminated_essays": corpus.score_corpus_terminated_essays,
    "stream_score_corpus": streams.stream_score_corpus,
    "label_probabilities": corpus.label_probabilities,
    "model_input": corpus.model_input,
    "tokenize": corpus.tokenize,
    "embed": corpus.embed,
    **{name: getattr(passages, name) for name in (
        "read_essays", "skipped_essay_files", "unreferenced_essays", "attach_essays", "orphan_passages",
        "invalid_type_rows", "duplicate_discourse_ids", "label_distribution_by_type", "essay_passage_stats",
        "top_essays_by_passages", "truncated_inputs", "passage_not_in_essay", "assemble_essays_joined",
        "write_rebuilt_essays", "drop_label", "prediction_template", "zero_submission", "build_scoring_set",
        "capacity_scoring_set")},
    **{name: getattr(predictions, name) for name in (
        "latest_fold_predictions", "ensemble_mean", "fold_disagreement", "model_agreement", "log_loss_by_model",
        "calibration_by_model", "run_summary", "essay_effectiveness_summary", "type_effectiveness_summary", "pending_discourses", "stale_predictions",
        "prediction_coverage", "fill_template", "merge_run_results", "write_predictions_csv")},
}

FOLDERS = [f for f in os.environ.get("ORACLE_FOLDERS", "sf0.01,odd").split(",") if f]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} data")
    result = JOBS[name](spark, tables_dir)
    got = rows_of_spark(result)
    want = rows_of_duck(duck(tables_dir), ORACLES[name], result.columns)
    diff = multiset_diff(got, want)
    assert diff is None, diff
