"""quillspark: Spark-native scoring of the argumentative passages of student essays.

The library reads passage tables, essay collections, uploaded CSV files and typed JSON
submissions, validates them, pairs every passage with its whole essay and runs a pluggable
three-class text classifier that gives each passage a probability of being Ineffective,
Adequate or Effective.  Every step is a DataFrame transformation, so the same code runs in
batch, incrementally or under Structured Streaming.

Layout:
    sources    readers and writers of tables, essay folders, uploads, submissions, results
    functions  Column expressions (text normalisation, model input, hashes, ids, vector math)
    backends   model backends (the deterministic stand-in model, an ONNX runtime backend)
    operators  DataFrame -> DataFrame building blocks (preparation, validation, inference,
               stored-prediction analytics, profiling)
    plans      end-to-end jobs that read a folder of tables and write their outputs
    streaming  Structured Streaming versions of the intake and scoring jobs
"""

__all__ = ["schemas", "session"]
