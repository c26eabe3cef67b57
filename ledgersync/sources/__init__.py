"""Readers and writers for Parquet directories, named tables, text, feeds and SQL databases."""
