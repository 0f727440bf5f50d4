"""Parquet input: columnar, so filters and column selections reach the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files (array, struct and map columns included) with the schema stored in the files."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
