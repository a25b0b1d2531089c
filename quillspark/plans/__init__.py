"""End-to-end jobs.

Each job takes a SparkSession and the folder that holds the input tables as parquet
(``<folder>/<table>.parquet``), runs one plan, writes what it is meant to write into a fresh
folder below the shared folder (``spark.checkpoint.dir``) unless the caller names one, and
returns its main result as a DataFrame.
"""
