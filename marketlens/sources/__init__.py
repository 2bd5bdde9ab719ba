"""Readers for listing exports: Parquet tables, CSV files and raw CSV lines."""
