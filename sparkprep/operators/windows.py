"""Row numbering within groups that stays balanced when one group, or one set of identical rows, holds a
large share of the data.

A plain ``row_number().over(partitionBy(g).orderBy(o))`` sorts each group in one task.  Here the input is
tagged with its partition and materialised once, and rows are counted per (group, order key, input
partition).  Two prefix sums over those counts give every slice its first number: one over the distinct
order keys of each group (a small table), one over the input partitions of each (group, order key) (at most
one row per partition).  Rows are then numbered within their slice, which is never larger than one input
partition, so no task holds a hot group or a hot set of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.sources.storage import materialize


def number_rows(
    df: DataFrame, partition_by: list[str], order_by: list[str], out: str = "row_number"
) -> DataFrame:
    """Add ``out`` = 1..n within each ``partition_by`` group, ordered by ``order_by`` ascending, nulls first.

    Rows tied on the whole order key are numbered in an unspecified order.  Null group values form a group of
    their own.  The input is checkpointed once (in the session's checkpoint folder), so the numbering is
    stable if a task is retried.
    """
    keys = list(partition_by) + list(order_by)
    data_cols = df.columns
    rows = materialize(df.withColumn("_pid", F.spark_partition_id()))

    slices = rows.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    per_key = slices.groupBy(*keys).agg(F.sum("_n").alias("_key_n"))
    before_key = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    key_start = per_key.withColumn("_key_start", F.coalesce(F.sum("_key_n").over(before_key), F.lit(0)))
    before_pid = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pid_start = slices.withColumn("_pid_start", F.coalesce(F.sum("_n").over(before_pid), F.lit(0)))
    starts = pid_start.join(key_start.drop("_key_n"), [pid_start[k].eqNullSafe(key_start[k]) for k in keys]).select(
        *[pid_start[k].alias(f"_s_{k}") for k in keys],
        pid_start["_pid"].alias("_s_pid"),
        (F.col("_key_start") + F.col("_pid_start")).alias("_start"),
    )

    cond = [rows[k].eqNullSafe(starts[f"_s_{k}"]) for k in keys] + [rows["_pid"] == starts["_s_pid"]]
    joined = rows.join(starts, cond, "inner")
    within = Window.partitionBy(*keys, "_pid").orderBy(F.xxhash64(*[F.col(f"`{c}`") for c in data_cols]))
    numbered = joined.withColumn(out, (F.col("_start") + F.row_number().over(within)).cast("int"))
    return numbered.select(*data_cols, out)
