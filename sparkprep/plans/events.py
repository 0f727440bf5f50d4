"""Jobs over the ``events`` stream table: what users do, in which order, and when they stop.

Times are compared to the microsecond.  One user may cause a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.dates import wall_micros
from sparkprep.operators.temporal import HOUR, SECOND, nearest, sessions
from sparkprep.sources.parquet import read_table


def event_sessions(spark: SparkSession, data_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Sessions of each user: events with less than ``idle_minutes`` from one to the next."""
    events = read_table(spark, data_dir, "events")
    found = sessions(events, "user_id", "ts", wall_micros("ts"), idle_minutes * 60 * SECOND)
    return found.select("user_id", "started_at", "ended_at", (F.col("length") / SECOND).alias("length_s"), "events")


EVENT_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, ts, coalesce(ts - lag(ts) OVER w < INTERVAL 30 MINUTE, false) AS same
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), s AS (
  SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM e
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, date_diff('microsecond', min(ts), max(ts)) / 1e6 AS length_s,
       count(*) AS events
FROM s GROUP BY user_id, session
"""


def error_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each error with the same user's latest earlier click; of clicks at one instant the one with the smallest id."""
    events = read_table(spark, data_dir, "events").where(F.col("event_type").isin("click", "error")).select(
        "event_id", "user_id", "ts", "event_type", wall_micros("ts").alias("time"))
    whole = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    # An inverted id sorts the other way round.
    click = F.struct("time", (-1 - F.col("event_id")).alias("inverted"), "ts")
    matched = nearest(events.where(whole), "user_id", "time", F.when(F.col("event_type") == "click", click), "click")
    columns = ("event_id", "user_id", "ts")
    alone = events.where(~whole & (F.col("event_type") == "error")).select(
        *columns, F.lit(None).cast("long").alias("click_id"), F.lit(None).cast(events.schema["ts"].dataType).alias("click_ts"))
    return matched.where("event_type = 'error'").select(
        *columns, (-1 - F.col("click.inverted")).alias("click_id"), F.col("click.ts").alias("click_ts")).unionByName(alone)


ERROR_LAST_CLICK_SQL = """
WITH c AS (
  SELECT user_id, ts, min(event_id) AS id FROM events WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY ALL
), e AS (SELECT *, row_number() OVER () AS n FROM events WHERE event_type = 'error')
SELECT e.event_id, e.user_id, e.ts, arg_max(c.id, c.ts) AS click_id, max(c.ts) AS click_ts
FROM e LEFT JOIN c ON c.user_id = e.user_id AND c.ts < e.ts GROUP BY e.n, e.event_id, e.user_id, e.ts
"""


def event_funnels(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Per user, the most steps of view, later click and still later purchase done within ``hours`` of a view, and the time of
    the earliest view from which they are done."""
    events = read_table(spark, data_dir, "events").select("user_id", "ts", "event_type", wall_micros("ts").alias("time")).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    users = events.select("user_id").distinct()
    steps = events.where(F.col("event_type").isin("view", "click", "purchase"))
    bought = nearest(steps, "user_id", "time", F.when(F.col("event_type") == "purchase", F.struct("time")), "purchase", later=True)
    # The next click after a view has the earliest purchase after any of its clicks.
    click = F.struct("time", F.col("purchase.time").alias("purchase"))
    viewed = nearest(bought.where("event_type != 'purchase'"), "user_id", "time", F.when(F.col("event_type") == "click", click),
                     "click", later=True).where("event_type = 'view'")
    limit = F.col("time") + hours * HOUR
    done = 1 + F.when(F.col("click.purchase") <= limit, 2).when(F.col("click.time") <= limit, 1).otherwise(0)
    best = viewed.groupBy("user_id").agg(F.min(F.struct((-done).alias("less"), "ts")).alias("best"))
    return users.join(best, "user_id", "left").select(
        "user_id", F.coalesce(-F.col("best.less"), F.lit(0)).alias("steps"), F.col("best.ts").alias("started_at"))


EVENT_FUNNELS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (
  SELECT v.user_id, v.ts, CASE WHEN count(p.ts) > 0 THEN 3 WHEN count(c.ts) > 0 THEN 2 ELSE 1 END AS steps
  FROM e v LEFT JOIN e c ON c.user_id = v.user_id AND c.event_type = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
  LEFT JOIN e p ON p.user_id = v.user_id AND p.event_type = 'purchase' AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOUR
  WHERE v.event_type = 'view' GROUP BY ALL
), b AS (SELECT user_id, max(steps) AS steps FROM v GROUP BY user_id)
SELECT u.user_id, coalesce(b.steps, 0)::INT AS steps, min(v.ts) AS started_at
FROM (SELECT DISTINCT user_id FROM e) u LEFT JOIN b USING (user_id) LEFT JOIN v ON v.user_id = u.user_id AND v.steps = b.steps
GROUP BY u.user_id, b.steps
"""
