"""A first look at delivered tables: rows, nulls, blank texts and distinct values of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.sources.parquet import read_table

RAW_TABLES = (
    "titles", "reviews", "prizes", "questions", "recipes", "card_holders", "cards", "card_txns", "fraud_flags", "prize_awards",
    "question_releases",
)
#: Input partitions are summed up in so many groups before these are put together.
GROUPS = 256


def _digest(name: str, kind: T.DataType) -> Column:
    """A hash that differs wherever values do; entries of a map may come in any order."""
    value = F.col(f"`{name}`")
    if isinstance(kind, T.MapType):
        value = F.array_sort(F.map_entries(value))
    if isinstance(kind, (T.MapType, T.ArrayType, T.StructType)):
        # Hashes of nested values pass over nulls; their text doesn't.
        value = F.to_json(value, {"ignoreNullFields": "false"})
    return F.when(F.col(f"`{name}`").isNotNull(), F.xxhash64(value))


def profile(df: DataFrame, lg_k: int = 12) -> DataFrame:
    """One row per column of ``df``: column_name, rows, nulls, blanks (texts of white space alone; null where the column holds
    no text) and distinct_values, estimated by a sketch of 2**``lg_k`` buckets (12: about 1.6 % error, small numbers exact).

    The table is read once.  Each column has one sketch in each group of partitions, so no task puts together those of all
    partitions.
    """
    sums, merged, found = [F.count(F.lit(1)).alias("rows")], [F.sum("rows").alias("rows")], []
    for k, field in enumerate(df.schema.fields):
        value = F.col(f"`{field.name}`")
        sums += [F.count(value).alias(f"filled{k}"), F.hll_sketch_agg(_digest(field.name, field.dataType), lg_k).alias(f"sketch{k}")]
        merged += [F.sum(f"filled{k}").alias(f"filled{k}"), F.hll_union_agg(f"sketch{k}").alias(f"sketch{k}")]
        blanks = F.lit(None).cast("long")
        if isinstance(field.dataType, T.StringType):
            sums.append(F.count_if(F.btrim(value, F.lit(" \t\r\n")) == "").alias(f"blank{k}"))
            merged.append(F.sum(f"blank{k}").alias(f"blank{k}"))
            blanks = F.coalesce(f"blank{k}", F.lit(0))
        rows = F.coalesce("rows", F.lit(0))
        found.append(F.struct(
            F.lit(field.name).alias("column_name"), rows.alias("rows"), (rows - F.coalesce(f"filled{k}", F.lit(0))).alias("nulls"),
            blanks.alias("blanks"), F.coalesce(F.hll_sketch_estimate(f"sketch{k}"), F.lit(0)).alias("distinct_values")))
    groups = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("_group")).agg(*sums)
    return groups.agg(*merged).select(F.inline(F.array(*found)))


def raw_tables_profile(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> DataFrame:
    """The :func:`profile` of each delivered table, with its ``table_name``."""
    profiles = [profile(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in tables]
    return reduce(DataFrame.unionByName, profiles)
