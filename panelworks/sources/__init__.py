"""Readers: Parquet tables, CSV files, uploaded file bytes."""
