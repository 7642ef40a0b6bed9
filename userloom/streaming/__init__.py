"""Structured Streaming versions of the ingest, merge and counter jobs.

Sources are folders where new Parquet files of export lines or change
events land. Every job keeps its progress (and any aggregation or dedup
state) in a checkpoint folder, and writes each micro-batch idempotently
(keyed by the batch id), so stopping and restarting at any point gives the
same final result without loss or duplicates.
"""
