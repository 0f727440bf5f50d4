"""Sessions, as-of matches and overlaps over event times, for keys of any size.

A key with a large share of all rows is never sorted in one task.  Sessions need only the first and last event of each short
stretch of time, and these are aggregated before the shuffle.  The others split a key's rows into slices of time: each slice
is worked out alone, and one row for each carries over what the following slices need.

Times are whole numbers, such as microseconds (:func:`sparkprep.functions.dates.wall_micros`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def _slice(time: Column, width: int) -> Column:
    return (time - F.pmod(time, F.lit(width))) / width


def sessions(events: DataFrame, key: str, at: str, micros: Column, idle: int) -> DataFrame:
    """(key, started_at, ended_at, length, events): a session ends where no event follows within ``idle``.

    ``at`` names the column with an event's time, and ``micros`` is the same as a number; ``length`` is in its units.  Rows with
    a null key or time are left out.  An event exactly ``idle`` after the last one starts a new session.
    """
    # Events of one stretch as long as the idle time are never idle among themselves.
    time = F.col("_time")
    stretches = (
        events.select(key, at, micros.alias("_time")).where(F.col(key).isNotNull() & time.isNotNull())
        .groupBy(key, _slice(time, idle).alias("_stretch"))
        .agg(F.min(at).alias("_first"), F.max(at).alias("_last"), F.min("_time").alias("_from"), F.max("_time").alias("_to"),
             F.count("*").alias("_rows"))
    )
    order = Window.partitionBy(key).orderBy("_stretch")
    gap = F.col("_from") - F.lag("_to").over(order)
    numbered = stretches.withColumn("_new", F.when(gap < idle, 0).otherwise(1)).withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"),
        (F.max("_to") - F.min("_from")).alias("length"), F.sum("_rows").alias("events")).drop("_session")


def nearest(rows: DataFrame, key: str, time: str, candidate: Column, out: str, later: bool = False, width: int = HOUR) -> DataFrame:
    """``rows`` with ``out``: the nearest ``candidate`` of the same key strictly before each row's time, or after it if ``later``.

    ``candidate`` is a struct that starts with the row's time, or null where a row is none; of several at that time the one with
    the largest following fields counts (the smallest if ``later``).  It is null where there is none.  Rows with a null key or
    time match among themselves, so leave them out.
    """
    best = F.min if later else F.max
    # Times count backwards if later ones are wanted, so that either way the window looks back.
    direction = F.col(time) * (-1 if later else 1)
    sliced = rows.withColumns({"_candidate": candidate, "_way": direction}).withColumn("_slice", _slice(F.col("_way"), width))
    before = Window.partitionBy(key, "_slice").orderBy("_way").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy(key, "_slice").agg(best("_candidate").alias("_best")).select(
        key, "_slice", best("_best").over(earlier).alias("_carried")).where(F.col("_carried").isNotNull())
    return (
        sliced.withColumn("_own", best("_candidate").over(before)).join(carried, [key, "_slice"], "left")
        .withColumn(out, F.coalesce("_own", "_carried")).select(*rows.columns, out)
    )


def most_at_once(spans: DataFrame, key: str, start: str, end: str, width: int = 30 * DAY) -> DataFrame:
    """(key, most, first): the greatest number of a key's spans that hold one time, and the earliest such time.

    Spans hold both their ends, so one that starts when another ends overlaps it.
    """
    points = spans.select(key, F.inline(F.array(
        F.struct(F.col(start).alias("_at"), F.lit(1).alias("_starts"), F.lit(0).alias("_ends")),
        F.struct(F.col(end).alias("_at"), F.lit(0).alias("_starts"), F.lit(1).alias("_ends")))))
    points = points.groupBy(key, "_at").agg(F.sum("_starts").alias("_starts"), F.sum("_ends").alias("_ends")).withColumn(
        "_slice", _slice(F.col("_at"), width))
    upto = Window.partitionBy(key, "_slice").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.col("_starts") - F.col("_ends")).over(upto) + F.col("_ends")
    # The smallest pair of a negative number and a time has the most spans, and the earliest time of those.
    slices = points.withColumn("_peak", F.struct((-running).alias("less"), F.col("_at").alias("at"))).groupBy(key, "_slice").agg(
        F.min("_peak").alias("_peak"), F.sum(F.col("_starts") - F.col("_ends")).alias("_left"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    still = F.coalesce(F.sum("_left").over(earlier), F.lit(0))
    peaks = slices.select(key, F.struct((F.col("_peak.less") - still).alias("less"), F.col("_peak.at").alias("at")).alias("_peak"))
    return peaks.groupBy(key).agg(F.min("_peak").alias("_peak")).select(
        key, (-F.col("_peak.less")).alias("most"), F.col("_peak.at").alias("first"))
