"""Readers and writers: Parquet tables, CSV, JSON, JSON Lines output and managed tables."""

from sparkprep.sources.parquet import read_parquet, read_table

__all__ = ["read_parquet", "read_table"]
