"""Readers: the project's Parquet tables and raw delimited text."""
