"""Jobs over customers' orders (``orders``, ``lineitem``, ``customer``, ``nation``, ``region``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.dates import wall_micros
from sparkprep.operators.temporal import most_at_once
from sparkprep.sources.parquet import read_table


def customer_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the most orders open at one time and when that was first reached.

    An order is open from its date to its last shipment, both included; orders without either, or shipped before their date,
    are left out.
    """
    shipped = read_table(spark, data_dir, "lineitem").groupBy("l_orderkey").agg(F.max("l_shipdate").alias("shipped"))
    orders = read_table(spark, data_dir, "orders").where("o_custkey IS NOT NULL").join(
        shipped, F.col("o_orderkey") == F.col("l_orderkey")).where(F.col("shipped") >= F.col("o_orderdate"))
    spans = orders.select("o_custkey", wall_micros("o_orderdate").alias("start"), wall_micros("shipped").alias("end"))
    first = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, first / 1000000BD)")
    return most_at_once(spans, "o_custkey", "start", "end").select(
        "o_custkey", F.col("most").alias("most_open"), first.alias("first_at"))


CUSTOMER_OPEN_ORDERS_SQL = """
WITH o AS (
  SELECT o_orderkey, o_custkey, o_orderdate AS a, max(l_shipdate) AS b FROM orders JOIN lineitem ON l_orderkey = o_orderkey
  WHERE o_custkey IS NOT NULL GROUP BY ALL HAVING max(l_shipdate) >= o_orderdate
), n AS (
  SELECT x.o_custkey, x.a, count(DISTINCT y.o_orderkey) AS open FROM o x JOIN o y ON y.o_custkey = x.o_custkey AND x.a BETWEEN y.a AND y.b
  GROUP BY ALL
)
SELECT o_custkey, max(open) AS most_open, min(a) AS first_at FROM n
WHERE (o_custkey, open) IN (SELECT (o_custkey, max(open)) FROM n GROUP BY o_custkey) GROUP BY o_custkey
"""


def region_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items and revenue by customer region, nation and market segment, with all subtotals and the grand total.

    ``all_*`` tells a total over all values from the group of items for which the value isn't known.  Rows are summed per order
    before they are joined, and per combination before the subtotals are made.
    """
    table = lambda name: read_table(spark, data_dir, name)
    per_order = table("lineitem").groupBy("l_orderkey").agg(
        F.count("*").alias("items"), F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    places = table("nation").join(table("region"), F.col("n_regionkey") == F.col("r_regionkey"), "left")
    found = (
        per_order.join(table("orders").select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .groupBy("o_custkey").agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
        .join(table("customer"), F.col("o_custkey") == F.col("c_custkey"), "left")
        .join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .groupBy(F.col("r_name").alias("region"), F.col("n_name").alias("nation"), F.col("c_mktsegment").alias("segment"))
        .agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    )
    totals = {"all_regions": "region", "all_nations": "nation", "all_segments": "segment"}
    return found.cube("region", "nation", "segment").agg(
        *((F.grouping(c) == 1).alias(name) for name, c in totals.items()),
        F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))


REGION_SALES_CUBE_SQL = """
SELECT r_name AS region, n_name AS nation, c_mktsegment AS segment, grouping(r_name) = 1 AS all_regions,
       grouping(n_name) = 1 AS all_nations, grouping(c_mktsegment) = 1 AS all_segments, count(*) AS items,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY CUBE (r_name, n_name, c_mktsegment)
"""
