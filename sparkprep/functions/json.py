"""JSON text held in string columns, parsed on access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.util import as_column


def json_value(col, path: str) -> Column:
    """Value at a JSONPath as text; null when the text is null, malformed or lacks the path."""
    return F.get_json_object(as_column(col), path)


def json_fields(df: DataFrame, col: str, keys: list[str], keep: list[str] | None = None) -> DataFrame:
    """Several top-level keys as string columns from one parse of ``col`` (objects come back as JSON text)."""
    keep = keep or []
    return df.select(*keep, F.json_tuple(F.col(col), *keys).alias(*keys))
