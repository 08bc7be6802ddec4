"""Readers for the inputs: Parquet tables, workbooks, the operational table and the change feed."""
