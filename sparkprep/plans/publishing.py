"""Publishing the catalogue as a managed table and reading it back from storage.

Tables are stored at an explicit location: by default the catalog's warehouse folder (``<ns>.db/<table>``),
which on a cluster is shared storage.  See :mod:`sparkprep.sources.managed` for the guarantees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.dates import parse_short_date
from sparkprep.functions.values import decimal_value
from sparkprep.plans.cards import first_received
from sparkprep.sources.managed import (
    add_to_partitions,
    load_table,
    read_partitions,
    read_table_path,
    replace_table,
    save_table,
    table_location,
    write_partitions,
)
from sparkprep.sources.parquet import read_table
from sparkprep.sources.storage import materialize

TITLE_FIELDS = [
    "show_id", "type", "title", "director", "cast", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
]
# The declared table: the twelve catalogue columns, all text.
TITLES_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in TITLE_FIELDS])
NAMESPACE_COMMENT = "Streaming catalogue exports"


def default_location(spark: SparkSession, name: str) -> str:
    """``<warehouse>/<namespace>.db/<table>`` for a ``namespace.table`` name."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    namespace, table = name.rsplit(".", 1) if "." in name else ("default", name)
    return f"{warehouse}/{namespace}.db/{table}"


def titles_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All titles rows with every column as text (the release year as its decimal digits)."""
    t = read_table(spark, data_dir, "titles")
    return t.select(*[F.col(f"`{n}`").cast("string").alias(n) for n in TITLE_FIELDS])


def titles_table_publish(
    spark: SparkSession, data_dir: str, name: str = "catalogue.titles", location: str | None = None
) -> DataFrame:
    """Publish the titles as table ``name`` (namespace created if missing), keeping earlier columns.

    The table's rows are replaced; any column an earlier version had and the titles lack is kept, null in
    every row, and a column whose earlier type differs is an error.  Returns the table read back from its
    storage location.
    """
    location = location or default_location(spark, name)
    save_table(titles_as_text(spark, data_dir), name, location, merge_schema=True)
    return read_table_path(spark, table_location(spark, name))


def titles_table_replace_declared(
    spark: SparkSession,
    data_dir: str,
    name: str = "catalogue.titles_declared",
    location: str | None = None,
    namespace_comment: str = NAMESPACE_COMMENT,
) -> DataFrame:
    """Drop and recreate the titles table from its declared all-text schema, load every row, read it back.

    The load overwrites the table's folder, so files left there by an earlier run neither fail the job nor
    reappear as rows.
    """
    location = location or default_location(spark, name)
    replace_table(spark, name, TITLES_TEXT_SCHEMA, location, namespace_comment=namespace_comment)
    load_table(titles_as_text(spark, data_dir), name, overwrite=True)
    return spark.table(name)


TITLES_AS_TEXT_SQL = """
SELECT show_id, type, title, director, "cast", country, date_added, CAST(release_year AS VARCHAR) AS release_year,
       rating, duration, listed_in, description FROM titles
"""
TITLES_TABLE_PUBLISH_SQL = TITLES_AS_TEXT_SQL
TITLES_TABLE_REPLACE_DECLARED_SQL = TITLES_AS_TEXT_SQL


def card_ledger_publish(spark: SparkSession, data_dir: str, namespace: str = "card_ledger") -> DataFrame:
    """Publish each transaction once, typed, with its card and fraud flag; returns the ledger table read back.

    A transaction needs a decimal value, a readable date and a card on file.  The others go to the table ``rejects`` with
    the ``reason``: the first of these that fails.
    """
    txns = first_received(read_table(spark, data_dir, "card_txns"))
    card = read_table(spark, data_dir, "cards").groupBy(F.col("Card_Number").alias("Credit_Card_ID")).agg(
        F.min(F.struct("Card_Family", "Cust_ID")).alias("card"))
    flags = read_table(spark, data_dir, "fraud_flags").select("Transaction_ID", F.lit(True).alias("flagged")).distinct()
    typed = txns.join(card, "Credit_Card_ID", "left").join(flags, "Transaction_ID", "left").select(
        "Transaction_ID", parse_short_date("Transaction_Date").alias("txn_date"), decimal_value("Transaction_Value").alias("value"),
        "Credit_Card_ID", "card.Card_Family", "card.Cust_ID", F.coalesce("flagged", F.lit(False)).alias("flagged"), "received_at",
        F.when(decimal_value("Transaction_Value").isNull(), "value")
        .when(parse_short_date("Transaction_Date").isNull(), "date").when(F.col("card").isNull(), "card").alias("reason"))
    typed = materialize(typed)
    ledger, rejects = f"{namespace}.ledger", f"{namespace}.rejects"
    save_table(typed.where("reason is null").drop("reason"), ledger, default_location(spark, ledger))
    save_table(typed.where("reason is not null").select("Transaction_ID", "reason", "received_at"), rejects,
               default_location(spark, rejects))
    return read_table_path(spark, table_location(spark, ledger))


def txns_by_day(txns: DataFrame) -> DataFrame:
    """Each transaction once, as first received, with its ``txn_date``; unreadable dates are null."""
    return first_received(txns).withColumn("txn_date", parse_short_date("Transaction_Date"))


def create_txn_days(txns: DataFrame, location: str) -> None:
    """Store transactions by day."""
    write_partitions(txns_by_day(txns), location, "txn_date")


def refresh_txn_days(delivery: DataFrame, location: str) -> DataFrame:
    """Add a late delivery to the transactions stored by day and return the table read back.

    Transactions that are stored already stay as they are, and so do the files of days that gain none.
    """
    rows = txns_by_day(delivery)
    add_to_partitions(rows, location, "Transaction_ID", "txn_date")
    return read_partitions(delivery.sparkSession, location, rows.schema)
