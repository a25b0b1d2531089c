"""Scans of the parquet tables of a data folder, each with its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillspark import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with the table's fixed schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passages")


def essay_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "essay_files")


def upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_files")


def submission_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submission_log")


def fold_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fold_predictions")


def score_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_models")


def model_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_files")
