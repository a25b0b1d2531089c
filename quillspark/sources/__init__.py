"""Readers and writers: parquet tables, essay folders, uploaded CSV, JSON submissions, results."""
