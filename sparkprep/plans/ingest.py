"""Ingest jobs: reading delivered CSV and JSON files of the catalogue, transaction and prize datasets.

Each job takes the folder holding the delivered files and returns the parsed rows.  CSV follows RFC 4180
(quoted fields may hold separators, doubled quotes and line breaks).  Malformed input never fails a job: bad
fields become null and, where a job keeps them, bad records land in a corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.dates import parse_date
from sparkprep.functions.values import decimal_value
from sparkprep.plans.prizes import flatten_laureates
from sparkprep.plans.reviews import REVIEW_COLUMNS
from sparkprep.sources.csv import read_csv, read_csv_permissive
from sparkprep.sources.json import read_json, read_json_permissive

TITLE_FIELDS = [
    "show_id", "type", "title", "director", "cast", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
]
TXN_CSV_FIELDS = [
    "Transaction_ID", "Transaction_Date", "Credit_Card_ID", "Transaction_Value", "Transaction_Segment", "received_at",
]

# Declared schema of the delivered titles files: text except the release year.  The date is read as text and
# parsed after trimming, since the CSV date parser does not trim.
TITLES_DECLARED = T.StructType(
    [T.StructField(n, T.IntegerType() if n == "release_year" else T.StringType()) for n in TITLE_FIELDS]
)
# Declared schema of the delivered reviews files.
REVIEWS_DECLARED = T.StructType(
    [
        T.StructField(n, {"Id": T.LongType(), "Score": T.IntegerType()}.get(n, T.StringType()))
        for n in REVIEW_COLUMNS
    ]
)
LAUREATE_TYPE = T.ArrayType(
    T.StructType([T.StructField(n, T.StringType()) for n in ["firstname", "id", "motivation", "share", "surname"]])
)
# Declared schema of the prize documents; the year is text because it arrives both as a number and as text.
PRIZES_DECLARED = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("laureates", LAUREATE_TYPE),
        T.StructField("overallMotivation", T.StringType()),
        T.StructField("year", T.StringType()),
    ]
)


def titles_csv_header_read(spark: SparkSession, path: str) -> DataFrame:
    """Titles CSV named from its header, every column as text; quoted empty fields stay empty text."""
    return read_csv(spark, path, recursiveFileLookup=True)


def titles_csv_null_token(spark: SparkSession, path: str, token: str = "null") -> DataFrame:
    """Titles CSV in which the unquoted ``token`` marks a missing value."""
    return read_csv(spark, path, null_token=token, recursiveFileLookup=True)


def titles_csv_typed(spark: SparkSession, path: str, schema: T.StructType = TITLES_DECLARED) -> DataFrame:
    """Titles CSV against a declared schema checked against the header; ``date_added`` parsed to a date.

    A schema whose names differ from the header is rejected when the files are read, never bound by
    position.  A release year that is not an integer, and a date that does not parse, become null.
    """
    df = read_csv(spark, path, schema=schema, check_header=True, recursiveFileLookup=True)
    return df.withColumn("date_added", parse_date("date_added"))


def reviews_csv_declared(spark: SparkSession, path: str, schema: T.StructType = REVIEWS_DECLARED) -> DataFrame:
    """Reviews CSV against a declared schema checked against the header.

    An id or score that is not an integer is null and leaves the row's other fields as they are.
    """
    return read_csv(spark, path, schema=schema, check_header=True, recursiveFileLookup=True)


def card_txns_csv_permissive(spark: SparkSession, path: str, corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Transaction CSV (all text) keeping malformed lines: raw text in ``corrupt_column``, fields as parsed.

    No field spans lines, so one large file is read by many tasks.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in TXN_CSV_FIELDS])
    return read_csv_permissive(spark, path, schema, corrupt_column, multiline=False, recursiveFileLookup=True)


def prizes_json_multiline(spark: SparkSession, path: str) -> DataFrame:
    """Prize files each holding one JSON array over many lines; one row per element, schema inferred."""
    return read_json(spark, path, multiline=True, recursiveFileLookup=True)


def prizes_json_permissive(spark: SparkSession, path: str, corrupt_column: str = "corrupt_record") -> DataFrame:
    """Prize JSON files; a file that does not parse becomes one row holding its whole text."""
    return read_json_permissive(
        spark, path, multiline=True, corrupt_column=corrupt_column, recursiveFileLookup=True
    )


def prizes_json_declared(spark: SparkSession, path: str, schema: T.StructType = PRIZES_DECLARED) -> DataFrame:
    """Prize JSON read against a declared schema; ``year_num`` is the year as a number when it is one."""
    df = read_json(spark, path, multiline=True, schema=schema, recursiveFileLookup=True)
    return df.withColumn("year_num", decimal_value("year"))


def prize_laureates_flat(spark: SparkSession, path: str, corrupt_column: str = "corrupt_record") -> DataFrame:
    """Read prize JSON keeping unparsable files aside, then one row per laureate of every parsed prize."""
    parsed = prizes_json_permissive(spark, path, corrupt_column)
    good = parsed.filter(F.col(corrupt_column).isNull())
    return flatten_laureates(good)
