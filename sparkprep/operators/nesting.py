"""Unnesting arrays of structs into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest(df: DataFrame, col: str, fields: list[str], keep: list[str], outer: bool = False) -> DataFrame:
    """One row per element of array ``col`` with the element's ``fields`` lifted beside the ``keep`` columns.

    Parents with a null or empty array give no row, or one all-null row with ``outer``.  A null element gives
    a row whose lifted fields are null.
    """
    gen = F.explode_outer if outer else F.explode
    exploded = df.select(*keep, gen(F.col(col)).alias("_e"))
    return exploded.select(*keep, *[F.col("_e").getField(f).alias(f) for f in fields])
