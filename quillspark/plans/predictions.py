"""Jobs over stored per-fold results: selection, ensembles, drift, coverage, merges, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import predictions as P
from quillspark.operators.prepare import ROW_ID
from quillspark.plans.common import output_dir, write_parquet
from quillspark.schemas import RESULT_CLASSES
from quillspark.sources import tables
from quillspark.sources.essays import essays_from_files
from quillspark.sources.results import read_results_csv, write_results_csv
from quillspark.plans.passages import ESSAYS_SQL

DEFAULT_MODEL = "efx-v1"


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.fold_predictions(spark, tables_dir)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    essays = essays_from_files(tables.essay_files(spark, tables_dir))
    return P.current_inputs(tables.passages(spark, tables_dir), essays)


def latest_fold_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.latest_fold_predictions(_stored(spark, tables_dir))


def ensemble_mean(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    return P.ensemble_mean(_stored(spark, tables_dir), model_id)


def fold_disagreement(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    return P.fold_disagreement(_stored(spark, tables_dir), model_id)


def model_agreement(spark: SparkSession, tables_dir: str, model_a: str = "efx-v1", model_b: str = "efx-v2") -> DataFrame:
    return P.model_agreement(_stored(spark, tables_dir), model_a, model_b)


def log_loss_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.log_loss_by_model(_stored(spark, tables_dir), tables.passages(spark, tables_dir))


def calibration_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model's stored probabilities can be trusted, by class and band of probability."""
    return P.calibration_by_model(_stored(spark, tables_dir), tables.passages(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.run_summary(_stored(spark, tables_dir))


def essay_effectiveness_summary(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    return P.essay_effectiveness_summary(_stored(spark, tables_dir), tables.passages(spark, tables_dir), model_id)


def type_effectiveness_summary(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Mean stored fold-0 probabilities of one model per discourse type."""
    return P.type_effectiveness_summary(_stored(spark, tables_dir), tables.passages(spark, tables_dir), model_id)


def pending_discourses(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL, fold: int = 0) -> DataFrame:
    return P.pending_discourses(_current(spark, tables_dir), _stored(spark, tables_dir), model_id, fold)


def _staged_keys(spark: SparkSession, tables_dir: str, name: str, out: str | None) -> DataFrame:
    """Current (row, input hash) keys, hashed once and stored: the jobs below read them several times."""
    keys = _current(spark, tables_dir).select(*ROW_ID, "input_sha").distinct()
    return write_parquet(keys, f"{output_dir(spark, name, out)}/current_keys")


def stale_predictions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    keys = _staged_keys(spark, tables_dir, "stale_predictions", out)
    return P.stale_predictions(keys, _stored(spark, tables_dir))


def prediction_coverage(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    keys = _staged_keys(spark, tables_dir, "prediction_coverage", out)
    return P.prediction_coverage(keys, _stored(spark, tables_dir), tables.score_models(spark, tables_dir))


def fill_template(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL, fold: int = 0,
                  out: str | None = None) -> DataFrame:
    """A result template (one row per passage row) filled with stored predictions by key.

    Predictions that match no template row are written to ``unmatched``.
    """
    out = output_dir(spark, "fill_template", out)
    template = tables.passages(spark, tables_dir).select(*ROW_ID)
    preds = P.model_fold_latest(_stored(spark, tables_dir), model_id, fold)
    filled, unmatched = P.fill_template(template, preds)
    write_parquet(unmatched, f"{out}/unmatched")
    return filled


def merge_run_results(spark: SparkSession, tables_dir: str, run_id: str = "run-a-000", out: str | None = None) -> DataFrame:
    """All result rows of one run, merged into one table ordered by essay, passage order and fold."""
    out = output_dir(spark, "merge_run_results", out)
    rows = (_stored(spark, tables_dir).where(F.col("run_id") == run_id)
            .select("discourse_id", "essay_id", "seq", "fold", *RESULT_CLASSES)
            .orderBy("essay_id", "seq", "fold"))
    return write_parquet(rows, f"{out}/merged")


def write_predictions_csv(spark: SparkSession, tables_dir: str, run_id: str = "run-a-000",
                          out: str | None = None, single_file: bool = False) -> DataFrame:
    """Write one run's results with their passage text as header CSV and read it back."""
    out = output_dir(spark, "write_predictions_csv", out)
    texts = (tables.passages(spark, tables_dir).select(*ROW_ID, "discourse_text").distinct()
             .groupBy(*ROW_ID).agg(F.min("discourse_text").alias("discourse_text")))
    rows = (_stored(spark, tables_dir).where(F.col("run_id") == run_id)
            .join(texts, ROW_ID, "left")
            .select("discourse_id", "discourse_text", *RESULT_CLASSES))
    path = f"{out}/predictions_csv"
    write_results_csv(rows, path, single_file=single_file)
    return read_results_csv(spark, path, ["discourse_id", "discourse_text"], list(RESULT_CLASSES))


# Reference SQL (DuckDB) over views named after the tables.
USABLE_SQL = "Ineffective IS NOT NULL AND Adequate IS NOT NULL AND Effective IS NOT NULL AND NOT isnan(Ineffective) AND NOT isnan(Adequate) AND NOT isnan(Effective)"


def latest_sql(key: str, where: str = "TRUE") -> str:
    """Rows of fold_predictions that are the latest usable one per ``key``."""
    return f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY scored_at DESC, run_id DESC) AS rn
      FROM fold_predictions WHERE {USABLE_SQL} AND {where}) WHERE rn = 1"""


LATEST_FOLD_PREDICTIONS_SQL = f"""
SELECT model_id, fold, essay_id, seq, discourse_id, run_id, input_sha, Ineffective, Adequate, Effective, scored_at
FROM ({latest_sql('model_id, fold, essay_id, seq, discourse_id')})
"""
ENSEMBLE_MEAN_SQL = f"""
SELECT discourse_id, essay_id, seq, CAST(count(*) AS INTEGER) AS n_folds,
       avg(Ineffective) AS Ineffective, avg(Adequate) AS Adequate, avg(Effective) AS Effective
FROM ({latest_sql('fold, essay_id, seq, discourse_id', "model_id = 'efx-v1'")}) GROUP BY ALL
"""
FOLD_DISAGREEMENT_SQL = f"""
WITH s AS (
  SELECT discourse_id, essay_id, seq, max(Ineffective) - min(Ineffective) AS spread_ineffective,
         max(Adequate) - min(Adequate) AS spread_adequate, max(Effective) - min(Effective) AS spread_effective
  FROM ({latest_sql('fold, essay_id, seq, discourse_id', "model_id = 'efx-v1' AND fold IN (0, 1, 2)")})
  GROUP BY ALL HAVING count(*) = 3)
SELECT *, greatest(spread_ineffective, spread_adequate, spread_effective) AS max_spread FROM s
"""
MODEL_AGREEMENT_SQL = f"""
WITH a AS ({latest_sql('essay_id, seq, discourse_id', "model_id = 'efx-v1' AND fold = 0")}),
     b AS ({latest_sql('essay_id, seq, discourse_id', "model_id = 'efx-v2' AND fold = 0")}),
     d AS (SELECT a.discourse_id, a.essay_id, a.seq, a.Ineffective - b.Ineffective AS diff_ineffective,
                  a.Adequate - b.Adequate AS diff_adequate, a.Effective - b.Effective AS diff_effective
           FROM a JOIN b USING (essay_id, seq, discourse_id))
SELECT *, greatest(abs(diff_ineffective), abs(diff_adequate), abs(diff_effective)) AS max_abs_diff FROM d
"""
LOG_LOSS_BY_MODEL_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM passages
           WHERE split = 'train' AND discourse_effectiveness IN ('Ineffective', 'Adequate', 'Effective')),
     p AS ({latest_sql('model_id, essay_id, seq, discourse_id', 'fold = 0')})
SELECT p.model_id, count(*) AS n,
       avg(-ln(greatest(CASE l.discourse_effectiveness WHEN 'Ineffective' THEN p.Ineffective
                        WHEN 'Adequate' THEN p.Adequate ELSE p.Effective END
                        / (p.Ineffective + p.Adequate + p.Effective), 1e-15))) AS log_loss
FROM p JOIN l USING (discourse_id, essay_id, seq) GROUP BY p.model_id
"""
RUN_SUMMARY_SQL = """
WITH d AS (SELECT run_id, model_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM fold_predictions) GROUP BY ALL)
SELECT f.run_id, f.model_id, count(*) AS n_rows, any_value(d.n_distinct) AS n_distinct,
       count(*) FILTER (WHERE isnan(Ineffective) OR isnan(Adequate) OR isnan(Effective)) AS n_nan,
       count(*) FILTER (WHERE Ineffective IS NULL OR Adequate IS NULL OR Effective IS NULL) AS n_null,
       count(DISTINCT essay_id) AS n_essays, list_sort(list_distinct(list(fold))) AS folds,
       min(scored_at) AS first_scored, max(scored_at) AS last_scored
FROM fold_predictions f JOIN d USING (run_id, model_id) GROUP BY f.run_id, f.model_id
"""
ESSAY_EFFECTIVENESS_SUMMARY_SQL = f"""
WITH p AS ({latest_sql('essay_id, seq, discourse_id', "model_id = 'efx-v1' AND fold = 0")}),
     s AS (SELECT essay_id, count(*) AS n_scored, avg(Ineffective) AS Ineffective, avg(Adequate) AS Adequate,
                  avg(Effective) AS Effective FROM p GROUP BY essay_id),
     n AS (SELECT essay_id, count(*) AS n_passages FROM (SELECT DISTINCT * FROM passages) GROUP BY essay_id)
SELECT s.essay_id, coalesce(n.n_passages, 0) AS n_passages, n_scored, Ineffective, Adequate, Effective
FROM s LEFT JOIN n USING (essay_id)
"""
CURRENT_SQL = f"""
{ESSAYS_SQL}, cur AS (
  SELECT DISTINCT p.discourse_id, p.essay_id, p.seq, sha256(p.discourse_text || ' [SEP] ' || e.essay_text) AS input_sha
  FROM passages p JOIN essays e ON p.essay_id = e.essay_id WHERE p.discourse_text IS NOT NULL)
"""
PENDING_DISCOURSES_SQL = f"""
WITH {CURRENT_SQL}
SELECT * FROM cur c WHERE NOT EXISTS (
  SELECT 1 FROM fold_predictions f WHERE f.model_id = 'efx-v1' AND f.fold = 0 AND {USABLE_SQL}
  AND f.discourse_id = c.discourse_id AND f.essay_id = c.essay_id AND f.seq = c.seq AND f.input_sha = c.input_sha)
"""
STALE_PREDICTIONS_SQL = f"""
WITH {CURRENT_SQL}, newest AS (SELECT discourse_id, essay_id, seq, min(input_sha) AS current_sha FROM cur GROUP BY ALL),
     w AS (SELECT DISTINCT model_id, fold, discourse_id, essay_id, seq, input_sha FROM fold_predictions)
SELECT w.model_id, w.fold, w.discourse_id, w.essay_id, w.seq, w.input_sha, n.current_sha
FROM w JOIN newest n USING (discourse_id, essay_id, seq)
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.discourse_id = w.discourse_id AND c.essay_id = w.essay_id
                  AND c.seq = w.seq AND c.input_sha = w.input_sha)
"""
PREDICTION_COVERAGE_SQL = f"""
WITH {CURRENT_SQL},
     u AS (SELECT * FROM fold_predictions WHERE fold = 0 AND {USABLE_SQL}),
     m AS (SELECT DISTINCT model_id FROM score_models),
     flags AS (
       SELECT m.model_id, c.*,
              EXISTS (SELECT 1 FROM u WHERE u.model_id = m.model_id AND u.discourse_id = c.discourse_id
                      AND u.essay_id = c.essay_id AND u.seq = c.seq AND u.input_sha = c.input_sha) AS is_current,
              EXISTS (SELECT 1 FROM u WHERE u.model_id = m.model_id AND u.discourse_id = c.discourse_id
                      AND u.essay_id = c.essay_id AND u.seq = c.seq) AS has_any
       FROM m, cur c)
SELECT model_id, count(*) AS n_scorable, count(*) FILTER (WHERE is_current) AS n_current,
       count(*) FILTER (WHERE has_any AND NOT is_current) AS n_stale, count(*) FILTER (WHERE NOT has_any) AS n_missing
FROM flags GROUP BY model_id
"""
FILL_TEMPLATE_SQL = f"""
WITH p AS ({latest_sql('essay_id, seq, discourse_id', "model_id = 'efx-v1' AND fold = 0")})
SELECT t.discourse_id, t.essay_id, t.seq, p.Ineffective, p.Adequate, p.Effective
FROM passages t LEFT JOIN p USING (discourse_id, essay_id, seq)
"""
MERGE_RUN_RESULTS_SQL = """
SELECT discourse_id, essay_id, seq, fold, Ineffective, Adequate, Effective FROM fold_predictions WHERE run_id = 'run-a-000'
"""
WRITE_PREDICTIONS_CSV_SQL = """
WITH t AS (SELECT discourse_id, essay_id, seq, min(discourse_text) AS discourse_text FROM passages GROUP BY ALL)
SELECT f.discourse_id, t.discourse_text, f.Ineffective, f.Adequate, f.Effective
FROM fold_predictions f LEFT JOIN t USING (discourse_id, essay_id, seq) WHERE f.run_id = 'run-a-000'
"""
TYPE_EFFECTIVENESS_SUMMARY_SQL = f"""
WITH p AS ({latest_sql('essay_id, seq, discourse_id', "model_id = 'efx-v1' AND fold = 0")}),
     t AS (SELECT DISTINCT discourse_id, essay_id, seq, discourse_type, discourse_text, discourse_effectiveness, split
           FROM passages)
SELECT t.discourse_type, count(*) AS n_scored, avg(p.Ineffective) AS Ineffective, avg(p.Adequate) AS Adequate,
       avg(p.Effective) AS Effective
FROM p JOIN t USING (discourse_id, essay_id, seq) GROUP BY t.discourse_type
"""

CALIBRATION_BY_MODEL_SQL = """
WITH labels AS (
    SELECT essay_id, seq, discourse_id, discourse_effectiveness AS label
    FROM (SELECT DISTINCT * FROM passages)
    WHERE split = 'train' AND discourse_effectiveness IN ('Ineffective', 'Adequate', 'Effective')),
preds AS (
    SELECT * FROM fold_predictions
    WHERE fold = 0 AND NOT isnan(Ineffective) AND NOT isnan(Adequate) AND NOT isnan(Effective)
    QUALIFY row_number() OVER (PARTITION BY model_id, essay_id, seq, discourse_id
                               ORDER BY scored_at DESC, run_id DESC) = 1),
pairs AS (SELECT * FROM preds JOIN labels USING (essay_id, seq, discourse_id)),
rated AS (
    SELECT model_id, label, 'Ineffective' AS class, Ineffective AS p FROM pairs
    UNION ALL SELECT model_id, label, 'Adequate', Adequate FROM pairs
    UNION ALL SELECT model_id, label, 'Effective', Effective FROM pairs),
banded AS (
    SELECT *, CASE WHEN p < 0.1 THEN 0 WHEN p < 0.2 THEN 1 WHEN p < 0.3 THEN 2 WHEN p < 0.4 THEN 3 WHEN p < 0.5 THEN 4
                   WHEN p < 0.6 THEN 5 WHEN p < 0.7 THEN 6 WHEN p < 0.8 THEN 7 WHEN p < 0.9 THEN 8 ELSE 9 END AS band
    FROM rated)
SELECT model_id, class, band, count(*) AS n, avg(p) AS mean_probability,
       avg(CASE WHEN label = class THEN 1.0 ELSE 0.0 END) AS observed_share
FROM banded GROUP BY model_id, class, band
"""
