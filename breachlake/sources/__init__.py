"""Readers and writers for Parquet tables, raw batch files, CSV exports and published table sets."""
