"""Structured Streaming variants of the loads.

Each stream reads newly landed Parquet files, keeps its progress in a
checkpoint folder and applies every micro-batch with ``foreachBatch`` as an
idempotent merge that writes a new table snapshot. A micro-batch re-run after
a failure therefore changes nothing, and a stopped stream restarted with the
same checkpoint resumes where it stopped.
"""
