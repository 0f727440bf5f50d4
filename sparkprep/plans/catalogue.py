"""Streaming-catalogue jobs over ``titles``: filters, per-country reports, genre and country splits, parsing.

``country`` is used whole as a group value in the per-country reports (the exact text 'null' means null), and
split into single countries only where a job says so.  ``date_added`` is text such as 'March 5, 2020', parsed
after trimming; anything else becomes a null date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.dates import parse_date
from sparkprep.functions.nested import join_parts, split_list
from sparkprep.functions.values import integer_value, null_token
from sparkprep.operators.aggregates import count_by, pivot_count, summarize
from sparkprep.operators.fuzzy import within_two_edits
from sparkprep.operators.relational import (
    preview,
    project,
    where,
    where_between,
    where_contains_text,
    where_in,
)
from sparkprep.operators.windows import number_rows
from sparkprep.sources.parquet import read_table

# DuckDB spelling of the 'March 5, 2020' date parse.
_DATE_SQL = "try_strptime(trim(date_added), '%B %-d, %Y')::DATE"


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def _with_parsed_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date_added", parse_date("date_added"))


def titles_released_after(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Titles released after ``year``; the comparison reaches the Parquet scan as a pushed filter."""
    return where(_titles(spark, data_dir), F.col("release_year") > year)


TITLES_RELEASED_AFTER_SQL = "SELECT * FROM titles WHERE release_year > 2020"


def titles_country_recent(
    spark: SparkSession, data_dir: str, country: str = "United States", year: int = 2020
) -> DataFrame:
    """Titles whose whole country value equals ``country`` and released after ``year``."""
    t = _titles(spark, data_dir)
    return where(t, F.col("country") == country, F.col("release_year") > year)


TITLES_COUNTRY_RECENT_SQL = (
    "SELECT * FROM titles WHERE country = 'United States' AND release_year > 2020"
)


def titles_in_countries(
    spark: SparkSession, data_dir: str, countries=("United States", "United Kingdom", "India")
) -> DataFrame:
    """Titles whose whole country value is one of ``countries`` (exact, case-sensitive)."""
    return where_in(_titles(spark, data_dir), "country", countries)


TITLES_IN_COUNTRIES_SQL = (
    "SELECT * FROM titles WHERE country IN ('United States', 'United Kingdom', 'India')"
)


def titles_genre_match(spark: SparkSession, data_dir: str, needles=("Crime", "Thriller")) -> DataFrame:
    """Titles whose genre list contains any needle as a case-sensitive substring."""
    return where_contains_text(_titles(spark, data_dir), "listed_in", *needles)


TITLES_GENRE_MATCH_SQL = (
    "SELECT * FROM titles WHERE contains(listed_in, 'Crime') OR contains(listed_in, 'Thriller')"
)


def titles_added_between(
    spark: SparkSession, data_dir: str, lo: str = "2021-02-01", hi: str = "2021-03-01"
) -> DataFrame:
    """Titles added between ISO dates ``lo`` and ``hi`` inclusive, with ``date_added`` parsed."""
    parsed = _with_parsed_date(_titles(spark, data_dir))
    return where_between(parsed, "date_added", F.lit(lo).cast("date"), F.lit(hi).cast("date"))


TITLES_ADDED_BETWEEN_SQL = f"""
SELECT * REPLACE ({_DATE_SQL} AS date_added) FROM titles
WHERE {_DATE_SQL} BETWEEN DATE '2021-02-01' AND DATE '2021-03-01'
"""


def titles_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` titles rows, for a quick look."""
    return preview(_titles(spark, data_dir), n)


def _country_key(df: DataFrame) -> DataFrame:
    return df.withColumn("country", null_token("country", "null"))


def titles_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per whole country value, most first."""
    counts = count_by(_country_key(_titles(spark, data_dir).select("country")), "country")
    return counts.orderBy(F.desc("count"))


TITLES_PER_COUNTRY_SQL = """
SELECT NULLIF(country, 'null') AS country, count(*) AS count
FROM titles GROUP BY 1 ORDER BY count DESC
"""


def country_type_counts(spark: SparkSession, data_dir: str, types=("Movie", "TV Show")) -> DataFrame:
    """Titles per whole country value with one column for each type, fewest of the first type first.

    A country without titles of a type has null there, and nulls come before all counts.
    """
    titles = _country_key(_titles(spark, data_dir).select("country", "type", "show_id"))
    return pivot_count(titles, ["country"], "type", "show_id", types).orderBy(F.asc_nulls_first(types[0]))


COUNTRY_TYPE_COUNTS_SQL = """
SELECT NULLIF(country, 'null') AS country, NULLIF(count(*) FILTER (WHERE type = 'Movie'), 0) AS "Movie",
       NULLIF(count(*) FILTER (WHERE type = 'TV Show'), 0) AS "TV Show"
FROM titles GROUP BY 1 ORDER BY 2 NULLS FIRST
"""


def top_countries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` countries with most titles, ties by country ascending with null first."""
    counts = count_by(_country_key(_titles(spark, data_dir).select("country")), "country")
    return counts.orderBy(F.desc("count"), F.asc_nulls_first("country")).limit(k)


TOP_COUNTRIES_SQL = """
SELECT NULLIF(country, 'null') AS country, count(*) AS count
FROM titles GROUP BY 1 ORDER BY count DESC, country ASC NULLS FIRST LIMIT 5
"""


def titles_last_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest parsed date added per whole country value."""
    t = _with_parsed_date(_country_key(_titles(spark, data_dir).select("country", "date_added")))
    return summarize(t, ["country"], max_date_added=F.max("date_added"))


TITLES_LAST_ADDED_SQL = f"""
SELECT NULLIF(country, 'null') AS country, max({_DATE_SQL}) AS max_date_added
FROM titles GROUP BY 1
"""


def title_release_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per whole country value: titles (non-null show_id) and the first and last date added, most first.

    One aggregate with partial counts per partition, then a sort of the (small) per-country result.
    """
    t = _titles(spark, data_dir).select("country", "show_id", "date_added")
    t = _with_parsed_date(_country_key(t))
    report = summarize(
        t,
        ["country"],
        NumberOfReleases=F.count("show_id"),
        LastReleaseDate=F.max("date_added"),
        FirstReleaseDate=F.min("date_added"),
    )
    return report.orderBy(F.desc("NumberOfReleases"))


TITLE_RELEASE_REPORT_SQL = f"""
SELECT NULLIF(country, 'null') AS country, count(show_id) AS NumberOfReleases,
       max({_DATE_SQL}) AS LastReleaseDate, min({_DATE_SQL}) AS FirstReleaseDate
FROM titles GROUP BY 1 ORDER BY NumberOfReleases DESC
"""


def title_country_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each title within its whole country value in order of date added (null dates first).

    Uses the skew-safe numbering of :func:`sparkprep.operators.windows.number_rows`, so a country holding a
    large share of the catalogue is numbered by many tasks.
    """
    t = _titles(spark, data_dir).select("title", "country", "date_added")
    t = t.withColumn("_country", null_token("country", "null")).withColumn(
        "date_added", parse_date("date_added")
    )
    numbered = number_rows(t, ["_country"], ["date_added"])
    return numbered.select("title", "country", "date_added", "row_number")


def title_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few columns, reordered and aliased: id, name, year."""
    return project(_titles(spark, data_dir), id="show_id", name="title", year="release_year")


TITLE_COLUMNS_SQL = "SELECT show_id AS id, title AS name, release_year AS year FROM titles"


def title_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """``date_added`` replaced in place by its parsed date, and ``added_year`` appended."""
    parsed = _with_parsed_date(_titles(spark, data_dir))
    return parsed.withColumn("added_year", F.year("date_added"))


TITLE_DERIVE_SQL = f"""
SELECT * REPLACE ({_DATE_SQL} AS date_added), CAST(year({_DATE_SQL}) AS INTEGER) AS added_year FROM titles
"""


def title_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw date-added text beside its parsed date."""
    t = _titles(spark, data_dir)
    return t.select("show_id", F.col("date_added").alias("date_added_text"), parse_date("date_added").alias("date_added"))


TITLE_DATE_PARSE_SQL = f"""
SELECT show_id, date_added AS date_added_text, {_DATE_SQL} AS date_added FROM titles
"""


def title_credit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """'<title> by <director>': null if a part is missing, or skipping missing parts (null if both are)."""
    t = _titles(spark, data_dir)
    both_missing = F.col("title").isNull() & F.col("director").isNull()
    return t.select(
        "show_id",
        join_parts("title", "director", sep=" by ").alias("credit"),
        F.when(~both_missing, join_parts("title", "director", sep=" by ", skip_nulls=True)).alias("credit_skip"),
    )


TITLE_CREDIT_LINE_SQL = """
SELECT show_id, title || ' by ' || director AS credit,
       CASE WHEN title IS NULL AND director IS NULL THEN NULL ELSE concat_ws(' by ', title, director) END
         AS credit_skip
FROM titles
"""


def title_duration_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration text split into minutes ('93 min') or seasons ('1 Season', '2 Seasons'); else null."""
    t = _titles(spark, data_dir)
    minutes = F.regexp_extract("duration", r"^([0-9]+) min\z", 1)
    seasons = F.regexp_extract("duration", r"^([0-9]+) Seasons?\z", 1)
    return t.select(
        "show_id",
        "duration",
        integer_value(minutes, "int").alias("minutes"),
        integer_value(seasons, "int").alias("seasons"),
    )


TITLE_DURATION_PARSE_SQL = """
SELECT show_id, duration,
       TRY_CAST(regexp_extract(duration, '^([0-9]+) min$', 1) AS INTEGER) AS minutes,
       TRY_CAST(regexp_extract(duration, '^([0-9]+) Seasons?$', 1) AS INTEGER) AS seasons
FROM titles
"""


def _split_counts(df: DataFrame, col: str, out: str) -> DataFrame:
    pieces = df.select("show_id", F.explode(split_list(col)).alias(out))
    # Distinct (piece, title) pairs are counted per piece: a shuffle on both keys, then partial counts.
    return pieces.distinct().groupBy(out).agg(F.count(F.lit(1)).alias("titles"))


def title_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles per genre, splitting each comma-separated genre list."""
    return _split_counts(_titles(spark, data_dir).select("show_id", "listed_in"), "listed_in", "genre")


TITLE_GENRE_COUNTS_SQL = """
SELECT genre, count(DISTINCT show_id) AS titles FROM (
  SELECT show_id, trim(unnest(string_split(listed_in, ','))) AS genre FROM titles
) WHERE genre <> '' GROUP BY genre
"""


def title_country_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles per single country, splitting co-production lists."""
    t = _country_key(_titles(spark, data_dir).select("show_id", "country"))
    return _split_counts(t, "country", "country")


TITLE_COUNTRY_SPLIT_COUNTS_SQL = """
SELECT country, count(DISTINCT show_id) AS titles FROM (
  SELECT show_id, trim(unnest(string_split(NULLIF(country, 'null'), ','))) AS country FROM titles
) WHERE country <> '' GROUP BY country
"""


# A rating value that is really a duration ('74 min', '1 Season'), shifted into the rating column upstream.
DURATION_TEXT = r"^[0-9]+ (min|Seasons?)$"


def title_rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles per (type, rating); a rating that holds a duration counts as a missing rating.

    Distinct (title, type, rating) triples are counted per (type, rating) from partial counts, so a common
    rating is counted by many tasks.
    """
    t = _titles(spark, data_dir).select(
        "show_id", "type", F.when(~F.col("rating").rlike(DURATION_TEXT), F.col("rating")).alias("rating")
    )
    return t.distinct().groupBy("type", "rating").agg(F.count(F.lit(1)).alias("titles"))


TITLE_RATING_MIX_SQL = """
SELECT type, rating, count(*) AS titles FROM (
  SELECT DISTINCT show_id, type,
         CASE WHEN NOT regexp_full_match(rating, '[0-9]+ (min|Seasons?)') THEN rating END AS rating FROM titles
) GROUP BY type, rating
"""


def title_cast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles per cast member, splitting each comma-separated cast list (names trimmed, exact)."""
    return _split_counts(_titles(spark, data_dir).select("show_id", "cast"), "cast", "cast_member")


TITLE_CAST_COUNTS_SQL = """
SELECT cast_member, count(DISTINCT show_id) AS titles FROM (
  SELECT show_id, trim(unnest(string_split("cast", ','))) AS cast_member FROM titles
) WHERE cast_member <> '' GROUP BY cast_member
"""


def title_director_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per director (splitting co-directed lists): distinct titles and distinct single countries of those titles.

    Both counts are two-level (distinct pairs first, then partial counts), so a prolific director is counted
    by many tasks.
    """
    t = _country_key(_titles(spark, data_dir).select("show_id", "director", "country"))
    directed = t.select("show_id", "country", F.explode(split_list("director")).alias("director"))
    titles = directed.select("director", "show_id").distinct().groupBy("director").agg(
        F.count(F.lit(1)).alias("titles")
    )
    countries = (
        directed.select("director", F.explode(split_list("country")).alias("c"))
        .distinct()
        .groupBy("director")
        .agg(F.count(F.lit(1)).alias("countries"))
    )
    joined = titles.join(countries, "director", "left")
    return joined.select("director", "titles", F.coalesce("countries", F.lit(0)).alias("countries"))


TITLE_DIRECTOR_REACH_SQL = """
WITH d AS (SELECT show_id, NULLIF(country, 'null') AS country, trim(unnest(string_split(director, ','))) AS director
           FROM titles),
d2 AS (SELECT * FROM d WHERE director <> ''),
c AS (SELECT director, trim(unnest(string_split(country, ','))) AS c FROM d2)
SELECT director, count(DISTINCT show_id) AS titles,
       coalesce((SELECT count(DISTINCT c.c) FROM c WHERE c.director = d2.director AND c.c <> ''), 0) AS countries
FROM d2 GROUP BY director
"""


def director_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director names that may be spellings of one name: all pairs at most two edits apart, in code points."""
    names = _titles(spark, data_dir).select(F.explode(split_list("director")).alias("name"))
    return within_two_edits(names.where("name != ''"), "name")
