"""Readers and writers: Parquet tables, delimited text, JSON payloads, JDBC, workbooks."""
