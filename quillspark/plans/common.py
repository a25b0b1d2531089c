"""Helpers shared by the jobs: the model to use, output folders, sinks."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.backends.base import Backend
from quillspark.backends.onnx import OnnxBackend, ship_checkpoint
from quillspark.backends.standin import StandinModel
from quillspark.session import new_work_dir
from quillspark.sources import tables


def default_model(model: Backend | None) -> Backend:
    return model if model is not None else StandinModel()


def output_dir(spark: SparkSession, name: str, given: str | None) -> str:
    return given.rstrip("/") if given else new_work_dir(spark, name)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write (overwriting) and return the written table, read back: lineage stops here."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging data), on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def write_sorted(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Write ``df`` globally ordered by ``order`` and return the written table.

    A global sort samples its input to choose range boundaries, which would evaluate the
    plan (model inference included) a second time.  The rows are therefore written once to a
    staging folder next to ``path``; the sort reads that copy, and the staging folder,
    created by this call, is removed afterwards.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}-staging"
    staged = write_parquet(df, staging)
    result = write_parquet(staged.orderBy(*order), path)
    remove_own_folder(spark, staging)
    return result


def checkpoint_backend(spark: SparkSession, tables_dir: str, model_root: str | None, model_id: str) -> OnnxBackend:
    """The ONNX backend of a model listed in ``score_models``.

    Its files lie below ``model_root``, a folder that all executors see; without one they come from
    the table ``model_files`` and are shipped to the executors.  ``score_models`` has one row per (model, fold); its
    checkpoint paths are relative to the model root and all folds of a model share one
    folder.  The table is small and fixed, so its rows for one model are read on the driver.
    """
    rows = (tables.score_models(spark, tables_dir).where(F.col("model_id") == model_id)
            .select("fold", "checkpoint", "max_length", "batch_size").distinct().collect())
    if not rows:
        raise ValueError(f"score_models has no model {model_id}")
    folders = {posixpath.dirname(r["checkpoint"]) for r in rows}
    if len(folders) != 1:
        raise ValueError(f"folds of {model_id} are spread over {sorted(folders)}")
    folder, shipped = folders.pop(), None
    if model_root is None:
        shipped = ship_checkpoint(tables.model_files(spark, tables_dir).where(F.col("path").startswith(f"{folder}/")))
        if not shipped:
            raise ValueError(f"model_files has no files of {model_id}")
    else:
        folder = f"{model_root.rstrip('/')}/{folder}"
    return OnnxBackend(folder, name=model_id, folds=tuple(sorted(r["fold"] for r in rows)),
                       max_length=rows[0]["max_length"], batch_size=rows[0]["batch_size"], shipped=shipped)
