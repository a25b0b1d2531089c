"""Jobs over the passage table and the essay folder: profiling, pairing, rebuilt essays, templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.text import is_safe_id
from quillspark.operators import prepare, profile
from quillspark.operators.annotate import place_passages
from quillspark.operators.predictions import model_fold_latest
from quillspark.plans.common import output_dir, write_parquet
from quillspark.schemas import RESULT_CLASSES
from quillspark.sources import tables
from quillspark.sources.essays import essays_from_files, skipped_files

SCORING_COLUMNS = ["discourse_id", "essay_id", "seq", "discourse_text", "discourse_type"]


def _essays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return essays_from_files(tables.essay_files(spark, tables_dir))


def read_essays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The essay folder as a table keyed by file stem, line ends normalised."""
    return _essays(spark, tables_dir)


def skipped_essay_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the essay reader skips (not '.txt') or reads as empty essays."""
    return skipped_files(tables.essay_files(spark, tables_dir))


def unreferenced_essays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored essays no passage row refers to."""
    return prepare.unreferenced_essays(_essays(spark, tables_dir), tables.passages(spark, tables_dir))


def attach_essays(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every passage row with a stored essay, paired with that essay's text."""
    return prepare.attach_essays(tables.passages(spark, tables_dir), _essays(spark, tables_dir), strict=strict)


def orphan_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct passage rows with no essay id or no stored essay, and why."""
    return prepare.orphan_passages(tables.passages(spark, tables_dir), _essays(spark, tables_dir))


def invalid_type_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.invalid_type_rows(tables.passages(spark, tables_dir))


def duplicate_discourse_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_discourse_ids(tables.passages(spark, tables_dir))


def label_distribution_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.label_distribution_by_type(tables.passages(spark, tables_dir))


def essay_passage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.essay_passage_stats(tables.passages(spark, tables_dir))


def top_essays_by_passages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return profile.top_essays_by_passages(tables.passages(spark, tables_dir), k)


def approx_distinct_essays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_essays(tables.passages(spark, tables_dir))


def truncated_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.truncated_inputs(tables.passages(spark, tables_dir), _essays(spark, tables_dir))


def input_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.input_length_quantiles(tables.passages(spark, tables_dir), _essays(spark, tables_dir))


def passage_not_in_essay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.passage_not_in_essay(tables.passages(spark, tables_dir), _essays(spark, tables_dir))


def annotate_essays(spark: SparkSession, tables_dir: str, model_id: str = "efx-v1", fold: int = 0) -> DataFrame:
    """Every distinct scorable passage with its place in its essay and its latest stored scores, if any."""
    placed = place_passages(tables.passages(spark, tables_dir), _essays(spark, tables_dir))
    stored = model_fold_latest(tables.fold_predictions(spark, tables_dir), model_id, fold)
    return placed.join(stored.select(*prepare.ROW_ID, *RESULT_CLASSES), prepare.ROW_ID, "left").select(
        *prepare.ROW_ID, "discourse_text", "start_char", "end_char", *RESULT_CLASSES)


def assemble_essays_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each essay rebuilt from its distinct passages with a newline between them."""
    rebuilt = prepare.rebuild_essays(tables.passages(spark, tables_dir), terminate=False)
    return rebuilt.select("essay_id", "n_passages", "essay_text")


def write_rebuilt_essays(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rebuild every essay (each passage followed by a newline) and store one text per id.

    Ids unsafe as file names are written to ``rejected`` instead of ``essays``.
    """
    out = output_dir(spark, "write_rebuilt_essays", out)
    rebuilt = prepare.rebuild_essays(tables.passages(spark, tables_dir), terminate=True)
    stored = write_parquet(rebuilt.select("essay_id", "essay_text", "has_gaps"), f"{out}/all")
    write_parquet(stored.where(~is_safe_id(F.col("essay_id"))), f"{out}/rejected")
    write_parquet(stored.where(is_safe_id(F.col("essay_id"))), f"{out}/essays")
    return stored


def labelled_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passage table, after a look at its own columns: the fixed schema would hide that the label is missing."""
    prepare.drop_label(spark.read.parquet(tables.table_path(tables_dir, "passages")))
    return tables.passages(spark, tables_dir)


def drop_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows without their label column; fails when there is no label column."""
    train = labelled_passages(spark, tables_dir).where(F.col("split") == "train")
    return prepare.drop_label(train)


def prediction_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.prediction_template(tables.passages(spark, tables_dir), with_text=True)


def zero_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.zero_submission(tables.passages(spark, tables_dir))


def scoring_set(passages: DataFrame) -> DataFrame:
    """Training rows without their label, then test rows, in one table with an ordinal."""
    train = prepare.drop_label(passages.where(F.col("split") == "train")).withColumn("_part", F.lit(0))
    test = prepare.drop_label(passages.where(F.col("split") == "test")).withColumn("_part", F.lit(1))
    return train.unionByName(test)


def build_scoring_set(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Combined scoring input (label dropped, test rows appended) and its zero template.

    Both are written in the same order: training rows first, then test rows, each by essay
    id and passage order.
    """
    out = output_dir(spark, "build_scoring_set", out)
    rows = scoring_set(labelled_passages(spark, tables_dir)).orderBy("_part", "essay_id", "seq", "discourse_id")
    combined = write_parquet(rows.select(*SCORING_COLUMNS), f"{out}/scoring_set")
    write_parquet(prepare.zero_submission(rows), f"{out}/zero_template")
    return combined


def capacity_scoring_set(spark: SparkSession, tables_dir: str, copies: int = 3, out: str | None = None) -> DataFrame:
    """The scoring set stacked ``copies`` times for endurance runs, ids unchanged.

    Each row is replicated by exploding a copy number, a narrow per-row operation.
    """
    out = output_dir(spark, "capacity_scoring_set", out)
    base = scoring_set(tables.passages(spark, tables_dir))
    copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")
    rows = base.select(copy, *SCORING_COLUMNS, "_part").orderBy("copy", "_part", "essay_id", "seq", "discourse_id")
    enlarged = write_parquet(rows.select("copy", *SCORING_COLUMNS), f"{out}/scoring_set")
    write_parquet(prepare.zero_submission(rows), f"{out}/zero_template")
    return enlarged


# Reference SQL (DuckDB) over views named after the tables.  ESSAYS_SQL is the essay folder
# as a table; the others state the result of the job of the same name.
ESSAYS_SQL = r"""
essays AS (
  SELECT substr(file_name, 1, length(file_name) - 4) AS essay_id,
         regexp_replace(essay_text, '\r\n?', chr(10), 'g') AS essay_text, modified_at
  FROM essay_files WHERE ends_with(file_name, '.txt'))
"""
TOKEN_COUNT_SQL = "len(regexp_extract_all({0}, '[^ \\t\\n\\r]+'))"

READ_ESSAYS_SQL = f"WITH {ESSAYS_SQL} SELECT essay_id, essay_text, modified_at FROM essays"
SKIPPED_ESSAY_FILES_SQL = """
SELECT file_name, CASE WHEN NOT ends_with(file_name, '.txt') THEN 'not_txt' ELSE 'empty' END AS reason
FROM essay_files WHERE NOT ends_with(file_name, '.txt') OR essay_text = ''
"""
UNREFERENCED_ESSAYS_SQL = f"""
WITH {ESSAYS_SQL}
SELECT essay_id, CAST(length(essay_text) AS INTEGER) AS n_chars FROM essays
WHERE essay_id NOT IN (SELECT essay_id FROM passages WHERE essay_id IS NOT NULL)
"""
ATTACH_ESSAYS_SQL = f"""
WITH {ESSAYS_SQL}
SELECT p.discourse_id, p.essay_id, p.seq, p.discourse_text, e.essay_text
FROM passages p JOIN essays e ON p.essay_id = e.essay_id
"""
ORPHAN_PASSAGES_SQL = f"""
WITH {ESSAYS_SQL}, d AS (SELECT DISTINCT * FROM passages)
SELECT discourse_id, essay_id, seq,
       CASE WHEN essay_id IS NULL THEN 'null_essay_id' ELSE 'missing_essay' END AS reason
FROM d WHERE essay_id IS NULL OR essay_id NOT IN (SELECT essay_id FROM essays)
"""
VALID_TYPES_SQL = "('Lead', 'Position', 'Claim', 'Evidence', 'Concluding Statement', 'Counterclaim', 'Rebuttal')"
INVALID_TYPE_ROWS_SQL = f"""
SELECT discourse_id, essay_id, seq, discourse_type FROM passages
WHERE discourse_type IS NULL OR discourse_type NOT IN {VALID_TYPES_SQL}
"""
DUPLICATE_DISCOURSE_IDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM passages),
     t AS (SELECT discourse_id, count(*) AS n_total FROM passages GROUP BY discourse_id)
SELECT d.discourse_id, count(*) AS n_rows, count(DISTINCT d.essay_id) AS n_essays,
       max(t.n_total) - count(*) AS exact_copies
FROM d JOIN t USING (discourse_id) GROUP BY d.discourse_id HAVING count(*) >= 2
"""
LABEL_DISTRIBUTION_BY_TYPE_SQL = """
WITH d AS (SELECT DISTINCT * FROM passages WHERE split = 'train' AND discourse_effectiveness IS NOT NULL),
     c AS (SELECT discourse_type, discourse_effectiveness AS label, count(*) AS n FROM d GROUP BY ALL)
SELECT discourse_type, label, n, n / sum(n) OVER (PARTITION BY discourse_type) AS share FROM c
"""
ESSAY_PASSAGE_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM passages WHERE essay_id IS NOT NULL),
     f AS (SELECT essay_id, discourse_type AS first_type, row_number() OVER (
              PARTITION BY essay_id ORDER BY seq, discourse_id, discourse_type NULLS FIRST) AS rn FROM d)
SELECT d.essay_id, count(*) AS n_passages,
       coalesce(sum(CASE WHEN discourse_text IS NOT NULL THEN {TOKEN_COUNT_SQL.format('discourse_text')} END), 0)::BIGINT AS n_words,
       count(DISTINCT discourse_type) AS n_types, any_value(f.first_type) AS first_type, max(seq) AS max_seq
FROM d JOIN f ON d.essay_id = f.essay_id AND f.rn = 1 GROUP BY d.essay_id
"""
TOP_ESSAYS_BY_PASSAGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM passages WHERE essay_id IS NOT NULL),
     c AS (SELECT essay_id, count(*) AS n_passages FROM d GROUP BY essay_id)
SELECT CAST(row_number() OVER (ORDER BY n_passages DESC, essay_id) AS INTEGER) AS rank, essay_id, n_passages
FROM c ORDER BY n_passages DESC, essay_id LIMIT 10
"""
INPUT_TOKENS_SQL = f"""
{ESSAYS_SQL}, toks AS (
  SELECT p.discourse_id, p.essay_id, p.seq, {TOKEN_COUNT_SQL.format('p.discourse_text')} AS passage_tokens,
         {TOKEN_COUNT_SQL.format("p.discourse_text || ' [SEP] ' || e.essay_text")} AS total_tokens
  FROM passages p JOIN essays e ON p.essay_id = e.essay_id WHERE p.discourse_text IS NOT NULL)
"""
TRUNCATED_INPUTS_SQL = f"""
WITH {INPUT_TOKENS_SQL}
SELECT discourse_id, essay_id, seq, CAST(total_tokens AS INTEGER) AS total_tokens,
       CAST(passage_tokens AS INTEGER) AS passage_tokens,
       CAST(greatest(0, 510 - passage_tokens - 1) AS INTEGER) AS kept_essay_tokens,
       passage_tokens >= 510 AS separator_lost
FROM toks WHERE total_tokens > 510
"""
PASSAGE_NOT_IN_ESSAY_SQL = f"""
WITH {ESSAYS_SQL}, t AS (
  SELECT p.discourse_id, p.essay_id, p.seq,
         regexp_replace(regexp_replace(p.discourse_text, '\\r\\n?', chr(10), 'g'), '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g') AS txt,
         e.essay_text
  FROM passages p JOIN essays e ON p.essay_id = e.essay_id WHERE p.discourse_text IS NOT NULL)
SELECT discourse_id, essay_id, seq, CAST(length(txt) AS INTEGER) AS text_chars
FROM t WHERE txt <> '' AND NOT contains(essay_text, txt)
"""
ASSEMBLE_ESSAYS_JOINED_SQL = """
WITH d AS (SELECT DISTINCT * FROM passages WHERE essay_id IS NOT NULL AND discourse_text IS NOT NULL)
SELECT essay_id, count(*) AS n_passages,
       string_agg(discourse_text, chr(10) ORDER BY seq, discourse_id, discourse_text) AS essay_text
FROM d GROUP BY essay_id
"""
REBUILT_ESSAYS_SQL = """
rebuilt AS (
  SELECT essay_id,
         regexp_replace(string_agg(discourse_text || chr(10), '' ORDER BY seq, discourse_id, discourse_text)
                        FILTER (WHERE discourse_text IS NOT NULL), '\\r\\n?', chr(10), 'g') AS essay_text,
         bool_or(discourse_text IS NULL) AS has_gaps
  FROM (SELECT DISTINCT * FROM passages WHERE essay_id IS NOT NULL) d
  GROUP BY essay_id HAVING count(discourse_text) > 0)
"""
WRITE_REBUILT_ESSAYS_SQL = f"WITH {REBUILT_ESSAYS_SQL} SELECT essay_id, essay_text, has_gaps FROM rebuilt"
DROP_LABEL_SQL = """
SELECT discourse_id, essay_id, seq, discourse_text, discourse_type, split FROM passages WHERE split = 'train'
"""
PREDICTION_TEMPLATE_SQL = """
SELECT discourse_id, discourse_text, NULL::DOUBLE AS Ineffective, NULL::DOUBLE AS Adequate, NULL::DOUBLE AS Effective
FROM passages
"""
ZERO_SUBMISSION_SQL = "SELECT discourse_id, 0 AS Ineffective, 0 AS Adequate, 0 AS Effective FROM passages"
BUILD_SCORING_SET_SQL = """
SELECT discourse_id, essay_id, seq, discourse_text, discourse_type FROM passages WHERE split IN ('train', 'test')
"""
CAPACITY_SCORING_SET_SQL = """
SELECT c.copy::INTEGER AS copy, discourse_id, essay_id, seq, discourse_text, discourse_type
FROM passages, range(3) c(copy) WHERE split IN ('train', 'test')
"""
