"""Readers and writers: input datasets, keyed Parquet tables, history files and JSON messages."""
