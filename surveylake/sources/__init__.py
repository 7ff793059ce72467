"""Readers and writers: CSV, JSON, zip members, Parquet tables."""
