"""Readers and writers for CSV files, dealer uploads, Parquet tables and saved models."""
