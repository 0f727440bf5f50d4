"""Grouped aggregates, pivots, approximate quantiles, ordered collection and keyed deduplication.

Counts, sums, extremes, pivoted counts and quantile sketches are decomposable (Spark computes partial results
before the shuffle), so a group holding a large share of the rows is combined map-side instead of landing
whole in one task.  :func:`collect_ordered` is the exception by nature: its result is one array per group,
so use it only where the output row must hold the group's values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions.util import as_column


def count_by(df: DataFrame, *keys, name: str = "count") -> DataFrame:
    """Rows per group; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def summarize(df: DataFrame, keys, **aggs: Column) -> DataFrame:
    """Several named aggregates in one pass, e.g. ``summarize(df, ["k"], n=F.count("id"), last=F.max("d"))``."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])


def pivot_count(
    df: DataFrame, keys, pivot: str, value: str, values=None, distinct: bool = False
) -> DataFrame:
    """One column per pivot value holding the (distinct) count of ``value``; absent cells are null, not 0.

    Pass ``values`` when they are known: it fixes the output schema and skips the job that discovers them.
    """
    agg = F.count_distinct(value) if distinct else F.count(value)
    grouped = df.groupBy(*keys)
    pivoted = grouped.pivot(pivot, list(values)) if values is not None else grouped.pivot(pivot)
    return pivoted.agg(agg)


def quantile_accuracy(rel_error: float) -> int:
    """``percentile_approx`` accuracy for a relative rank error."""
    return max(1, math.ceil(1.0 / rel_error))


def quantiles(
    df: DataFrame, col: str, probs, rel_error: float, keys=(), p_name: str = "p", value_name: str = "value"
) -> DataFrame:
    """Approximate quantiles (rank error ``rel_error``, nulls ignored) as one row per probability.

    The sketch is a mergeable aggregate, so it is built per partition and merged, never holding a column in
    one place.
    """
    probs = [float(p) for p in probs]
    est = F.percentile_approx(F.col(col).cast("double"), probs, quantile_accuracy(rel_error))
    grouped = df.groupBy(*keys).agg(est.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias(p_name), F.col("_q").alias(value_name))
    return grouped.select(*keys, F.inline(pairs))


def collect_ordered(values: Column, *order: Column) -> Column:
    """Aggregate: the group's non-null ``values`` as an array ordered by ``order`` (ascending, nulls first)."""
    keyed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], values.alias("_v"))
    gathered = F.collect_list(F.when(values.isNotNull(), keyed))
    return F.transform(F.array_sort(gathered), lambda s: s["_v"])


def dedup(df: DataFrame, keys, order_by=None) -> DataFrame:
    """One whole row per key tuple (null keys equal each other).

    Without ``order_by`` any row of the group survives (``dropDuplicates``).  With it the first row in that
    order wins; Spark plans this as a per-partition group limit before the shuffle, so a hot key is reduced
    map-side.
    """
    if order_by is None:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def copy_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs between two tables with the same columns, with ``copies_before`` and
    ``copies_after``.

    Nulls equal each other, in nested values too.  Copies are counted per partition first, so rows that repeat often are no
    burden.
    """
    marked = before.withColumn("_side", F.lit(0)).unionByName(after.withColumn("_side", F.lit(1)))
    counts = marked.groupBy(*before.columns).agg(
        F.count_if(F.col("_side") == 0).alias("copies_before"), F.count_if(F.col("_side") == 1).alias("copies_after"))
    return counts.where("copies_before != copies_after")
