"""Readers and writers: listing files, CSV, Parquet tables, databases and saved models."""
