"""Structured Streaming versions of the intake and scoring jobs.

Each job reads its table as a file stream with the table's fixed schema, processes every
micro-batch with the same DataFrame code as the batch job (``foreachBatch``), and writes
each batch's output to its own folder named by batch id, overwriting it if the batch is
replayed.  With the checkpoint that makes every sink exactly-once across stops and
restarts: a replayed batch rewrites the same rows, a finished one is never read again.
"""
