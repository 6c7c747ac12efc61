"""Readers and writers for CSV files, SQL databases and Parquet tables."""
