"""Prize-document jobs over ``prizes``: deduplication, laureate names, unnesting and decade counts.

``laureates`` is an array of structs that may be null, empty, hold null elements or repeat an element;
organisations have no surname.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.nested import count_present, join_parts, map_elements
from sparkprep.functions.values import decimal_value
from sparkprep.operators.aggregates import dedup
from sparkprep.operators.nesting import unnest
from sparkprep.operators.relational import project_sql
from sparkprep.sources.parquet import read_table

LAUREATE_FIELDS = ["id", "firstname", "surname", "share", "motivation"]


def _prizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prizes")


def with_full_names(df: DataFrame) -> DataFrame:
    """Add ``laureates_full_name``: 'firstname surname' per laureate, null when either part is missing."""
    names = map_elements("laureates", lambda x: join_parts(x["firstname"], x["surname"], sep=" "))
    return df.withColumn("laureates_full_name", names)


def flatten_laureates(df: DataFrame, keep=("category", "overallMotivation"), outer: bool = False) -> DataFrame:
    """One row per laureate element with its fields beside the prize's ``keep`` columns."""
    return unnest(df, "laureates", LAUREATE_FIELDS, list(keep), outer=outer)


def prize_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prize row with the full name of each laureate, in laureate order."""
    p = _prizes(spark, data_dir).select("overallMotivation", "year", "category", "laureates")
    return with_full_names(p)


PRIZE_FULL_NAMES_SQL = """
SELECT overallMotivation, year, category, laureates,
       list_transform(laureates, lambda x: x.firstname || ' ' || x.surname) AS laureates_full_name
FROM prizes
"""


def prize_dedup(spark: SparkSession, data_dir: str, order_by=None) -> DataFrame:
    """One whole prize row per (category, overallMotivation, year), nulls equal; first in ``order_by`` wins."""
    return dedup(_prizes(spark, data_dir), ["category", "overallMotivation", "year"], order_by)


def prize_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prize columns projected and renamed by SQL expressions."""
    return project_sql(
        _prizes(spark, data_dir), "category AS Topic", "year AS Year", "overallMotivation AS Motivation"
    )


PRIZE_RENAME_SQL = "SELECT category AS Topic, year AS Year, overallMotivation AS Motivation FROM prizes"


def prize_laureate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prizes by topic, year and motivation, after adding laureate full names, renamed."""
    named = with_full_names(_prizes(spark, data_dir))
    distinct = dedup(named, ["category", "overallMotivation", "year"])
    return project_sql(distinct, "category AS Topic", "year AS Year", "overallMotivation AS Motivation")


PRIZE_LAUREATE_NAMES_SQL = (
    "SELECT DISTINCT category AS Topic, year AS Year, overallMotivation AS Motivation FROM prizes"
)


def prize_laureates_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per laureate; a prize without laureates (null or empty) gives one row of null laureate fields."""
    return flatten_laureates(_prizes(spark, data_dir), ("category", "year", "overallMotivation"), outer=True)


PRIZE_LAUREATES_OUTER_SQL = """
SELECT category, year, overallMotivation, l.id AS id, l.firstname AS firstname, l.surname AS surname,
       l.share AS share, l.motivation AS motivation
FROM (SELECT category, year, overallMotivation, unnest(laureates) AS l FROM prizes WHERE len(laureates) > 0)
UNION ALL
SELECT category, year, overallMotivation, NULL, NULL, NULL, NULL, NULL
FROM prizes WHERE laureates IS NULL OR len(laureates) = 0
"""

# Flattening the prize documents: one row per laureate element of every prize row.
PRIZE_LAUREATES_FLAT_SQL = """
SELECT category, overallMotivation, l.id AS id, l.firstname AS firstname, l.surname AS surname,
       l.share AS share, l.motivation AS motivation
FROM (SELECT category, overallMotivation, unnest(laureates) AS l FROM prizes)
"""


def prize_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prizes and their laureate elements per (category, decade of the numeric year)."""
    p = _prizes(spark, data_dir).distinct()
    decade = (F.floor(decimal_value("year") / 10) * 10).try_cast("int")
    keyed = p.select("category", decade.alias("decade"), count_present("laureates").alias("_n"))
    return keyed.groupBy("category", "decade").agg(
        F.count(F.lit(1)).alias("prizes"), F.sum("_n").cast("bigint").alias("laureates")
    )


PRIZE_DECADE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM prizes)
SELECT category,
       TRY_CAST(floor(CASE WHEN regexp_full_match(year, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                       THEN TRY_CAST(year AS DOUBLE) END / 10) * 10 AS INTEGER) AS decade,
       count(*) AS prizes,
       CAST(sum(coalesce(len(list_filter(laureates, lambda x: x IS NOT NULL)), 0)) AS BIGINT) AS laureates
FROM d GROUP BY 1, 2
"""


def prize_shared_laureates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laureates, by id, who appear in at least two prizes: how many, and in which categories.

    Rows with equal category, motivation and year are one prize.
    """
    key = ["category", "overallMotivation", "year"]
    named = read_table(spark, data_dir, "prize_awards").select(*key, F.explode("laureates").alias("l")).select(*key, "l.id")
    appearances = named.where(F.col("id").isNotNull()).distinct()
    return appearances.groupBy("id").agg(
        F.count(F.lit(1)).alias("prizes"), F.array_sort(F.collect_set("category")).alias("categories")
    ).where(F.col("prizes") > 1)


PRIZE_SHARED_LAUREATES_SQL = """
WITH a AS (SELECT DISTINCT category, overallMotivation, year, l.id AS id
           FROM (SELECT category, overallMotivation, year, unnest(laureates) AS l FROM prize_awards) WHERE l.id IS NOT NULL)
SELECT id, count(*) AS prizes,
       coalesce(list(DISTINCT category ORDER BY category) FILTER (WHERE category IS NOT NULL), []) AS categories
FROM a GROUP BY id HAVING count(*) > 1
"""
