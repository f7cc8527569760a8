"""Parquet tables with upsert support and atomic commits."""
