"""Scoring jobs with a fine-tuned checkpoint, whose files come from the table ``model_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.vectors import label_columns
from quillspark.operators import prepare
from quillspark.operators.inference import encoded, pooled
from quillspark.operators.refit import fit_heads, held_out_probabilities
from quillspark.operators.scoring import essay_context, joined_input
from quillspark.plans import corpus, submissions, uploads
from quillspark.plans.common import checkpoint_backend, output_dir, write_parquet
from quillspark.schemas import MODEL_CLASSES

MODEL_ID = "efx-v1"


def score_corpus_real_model(spark: SparkSession, tables_dir: str, out: str | None = None, model_id: str = MODEL_ID) -> DataFrame:
    """Score every stored passage against its stored essay with fold 0 of a checkpoint."""
    return corpus.score_corpus(spark, tables_dir, out, checkpoint_backend(spark, tables_dir, None, model_id))


def score_ensemble_real_model(spark: SparkSession, tables_dir: str, out: str | None = None, model_id: str = MODEL_ID) -> DataFrame:
    """Score every stored passage with all folds of a checkpoint and keep the mean of their probabilities."""
    return corpus.score_ensemble(spark, tables_dir, out, checkpoint_backend(spark, tables_dir, None, model_id))


def score_submissions_real_model(spark: SparkSession, tables_dir: str, out: str | None = None, model_id: str = MODEL_ID) -> DataFrame:
    """Score typed essays with fold 0 of a checkpoint."""
    return submissions.score_submissions(spark, tables_dir, out, checkpoint_backend(spark, tables_dir, None, model_id))


def score_uploads_real_model(spark: SparkSession, tables_dir: str, out: str | None = None, model_id: str = MODEL_ID) -> DataFrame:
    """Score the passages of accepted uploads, against essays rebuilt from each upload, with fold 0 of a checkpoint."""
    return uploads.score_uploads(spark, tables_dir, out, checkpoint_backend(spark, tables_dir, None, model_id))


def tokenize_subword(spark: SparkSession, tables_dir: str, model_id: str = MODEL_ID) -> DataFrame:
    """Token ids and attention mask of every model input, by a checkpoint's subword tokenizer."""
    return corpus.tokenize(spark, tables_dir, checkpoint_backend(spark, tables_dir, None, model_id))


def refit_head(spark: SparkSession, tables_dir: str, out: str | None = None, model_id: str = MODEL_ID, folds: int = 3) -> DataFrame:
    """Refit the classifier's last layer to the labelled passages, and score each with a head that never saw its essay.

    Essays are dealt into folds by a hash of their id. The encoder of fold 0 gives each distinct labelled passage one vector. Each fold gets a
    head fitted to the passages of the others (see ``fit_heads``). Writes ``vectors``, ``heads`` (weights and biases in model class order) and ``results`` below ``out``.
    """
    model = checkpoint_backend(spark, tables_dir, None, model_id)
    out = output_dir(spark, "refit_head", out)
    passages, essays = corpus.load_inputs(spark, tables_dir)
    labelled = prepare.scorable(passages.where((F.col("split") == "train") & F.col("discourse_effectiveness").isin(*MODEL_CLASSES))).distinct()
    keep = [*prepare.ROW_ID, "discourse_effectiveness"]
    pairs = joined_input(prepare.join_essays(labelled, essay_context(essays, model)), model).select(*keep, encoded(passages, model).alias("e"))
    fold = F.conv(F.substring(F.md5(F.col("essay_id").cast("binary")), 1, 8), 16, 10).cast("long") % folds
    label = F.array_position(F.array(*map(F.lit, MODEL_CLASSES)), F.col("discourse_effectiveness")) - 1
    tokens = pairs.select(*keep, "e.ids", "e.mask")
    vectors = write_parquet(tokens.select(*keep, fold.cast("int").alias("fold"), label.cast("int").alias("label"), pooled(tokens, model, 0).alias("x")),
                            f"{out}/vectors")
    heads = fit_heads(vectors, folds, len(MODEL_CLASSES), model.head(0)[0].shape[1])
    rows = [(k, name, head[c, :-1].tolist(), float(head[c, -1])) for k, head in enumerate(heads) for c, name in enumerate(MODEL_CLASSES)]
    write_parquet(spark.createDataFrame(rows, "fold int, class string, weights array<double>, bias double"), f"{out}/heads")
    return write_parquet(held_out_probabilities(vectors, heads).select(*keep, "fold", *label_columns(F.col("probs"))), f"{out}/results")
