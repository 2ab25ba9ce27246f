"""Structured Streaming versions of the scheduled jobs.

Each job reads the logs as file streams (new Parquet files in a folder), keeps its progress in a
checkpoint under the shared checkpoint folder, and writes results idempotently: a micro-batch
that is replayed after a failure replaces exactly what its first attempt wrote.
"""
