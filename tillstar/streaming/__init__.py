"""Structured Streaming jobs that read Parquet files from a landing folder.

Rows may arrive months late and must still be counted, so no watermark can expire their state.
To avoid an unbounded state store, each job keeps its state in Parquet tables and commits them
atomically with its output and the batch id.
"""
