"""Readers for the raw exports and the versioned Parquet table store."""
