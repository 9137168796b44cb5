"""Readers and writers: parquet tables, raw CSV lines, saved text layouts."""
