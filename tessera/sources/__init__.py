"""Readers and writers: parquet tables, delimited text, JSON, lines, HTML and files."""
