"""Small document tables for tests of the corpus operators."""

import os

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """One row per text, ids from 0; a null text has a null length."""
    rows = [(i, t, "en", sources[i] if sources else f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def stored(docs, folder, **others):
    """Write the documents, and other tables, below a folder; returns the folder."""
    for name, table in {"documents": docs, **others}.items():
        table.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
