"""Readers and writers: Parquet and CSV tables, sorted summary files, the paged API."""
