"""Storage layer: the shared work folder, committed Parquet tables and JDBC databases."""
