"""Readers and writers for Parquet, CSV with headers, uploaded file contents, output directories and stored tables."""
