"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement runs over views named after the input tables (``passages``,
``essay_files``, ``fold_predictions``, ``score_models``...).  Jobs whose result is
approximate by design (sketches, approximate quantiles) or that parse CSV and JSON files
have no entry here; their tests use hand-built inputs instead.
"""

from quillspark.plans import corpus, passages, predictions

ORACLES: dict[str, str] = {
    "score_corpus": corpus.SCORE_CORPUS_SQL,
    "score_ensemble": corpus.SCORE_ENSEMBLE_SQL,
    "predict_folds": corpus.PREDICT_FOLDS_SQL,
    "score_corpus_terminated_essays": corpus.SCORE_CORPUS_TERMINATED_ESSAYS_SQL,
    "stream_score_corpus": corpus.SCORE_CORPUS_SQL,
    "label_probabilities": corpus.SCORE_CORPUS_SQL,
    "model_input": corpus.MODEL_INPUT_SQL,
    "tokenize": corpus.TOKENIZE_SQL,
    "embed": corpus.EMBED_SQL,
    "read_essays": passages.READ_ESSAYS_SQL,
    "skipped_essay_files": passages.SKIPPED_ESSAY_FILES_SQL,
    "unreferenced_essays": passages.UNREFERENCED_ESSAYS_SQL,
    "attach_essays": passages.ATTACH_ESSAYS_SQL,
    "orphan_passages": passages.ORPHAN_PASSAGES_SQL,
    "invalid_type_rows": passages.INVALID_TYPE_ROWS_SQL,
    "duplicate_discourse_ids": passages.DUPLICATE_DISCOURSE_IDS_SQL,
    "label_distribution_by_type": passages.LABEL_DISTRIBUTION_BY_TYPE_SQL,
    "essay_passage_stats": passages.ESSAY_PASSAGE_STATS_SQL,
    "top_essays_by_passages": passages.TOP_ESSAYS_BY_PASSAGES_SQL,
    "truncated_inputs": passages.TRUNCATED_INPUTS_SQL,
    "passage_not_in_essay": passages.PASSAGE_NOT_IN_ESSAY_SQL,
    "assemble_essays_joined": passages.ASSEMBLE_ESSAYS_JOINED_SQL,
    "write_rebuilt_essays": passages.WRITE_REBUILT_ESSAYS_SQL,
    "drop_label": passages.DROP_LABEL_SQL,
    "prediction_template": passages.PREDICTION_TEMPLATE_SQL,
    "zero_submission": passages.ZERO_SUBMISSION_SQL,
    "build_scoring_set": passages.BUILD_SCORING_SET_SQL,
    "capacity_scoring_set": passages.CAPACITY_SCORING_SET_SQL,
    "latest_fold_predictions": predictions.LATEST_FOLD_PREDICTIONS_SQL,
    "ensemble_mean": predictions.ENSEMBLE_MEAN_SQL,
    "fold_disagreement": predictions.FOLD_DISAGREEMENT_SQL,
    "model_agreement": predictions.MODEL_AGREEMENT_SQL,
    "log_loss_by_model": predictions.LOG_LOSS_BY_MODEL_SQL,
    "calibration_by_model": predictions.CALIBRATION_BY_MODEL_SQL,
    "run_summary": predictions.RUN_SUMMARY_SQL,
    "essay_effectiveness_summary": predictions.ESSAY_EFFECTIVENESS_SUMMARY_SQL,
    "type_effectiveness_summary": predictions.TYPE_EFFECTIVENESS_SUMMARY_SQL,
    "pending_discourses": predictions.PENDING_DISCOURSES_SQL,
    "stale_predictions": predictions.STALE_PREDICTIONS_SQL,
    "prediction_coverage": predictions.PREDICTION_COVERAGE_SQL,
    "fill_template": predictions.FILL_TEMPLATE_SQL,
    "merge_run_results": predictions.MERGE_RUN_RESULTS_SQL,
    "write_predictions_csv": predictions.WRITE_PREDICTIONS_CSV_SQL,
}

TABLES = ("passages", "essay_files", "upload_files", "submission_log", "fold_predictions", "score_models")
