"""Readers and writers: Parquet tables, CSV, JDBC and stored snapshots."""
