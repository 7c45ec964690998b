"""Scans and sources: Parquet tables, archived JSON files and message streams."""
