"""Readers and writers: Parquet tables, raw CSV, JDBC databases and shared scratch space."""
