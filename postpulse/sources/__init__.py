"""Readers: parquet tables, dictionaries, raw feed records and line streams."""
