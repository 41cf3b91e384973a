"""Readers and writers: declared-schema Parquet tables, CSV scans and CSV sinks."""
