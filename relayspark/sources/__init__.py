"""Readers and writers: Parquet tables, message folders and JDBC tables."""
