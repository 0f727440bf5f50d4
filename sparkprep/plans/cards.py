"""Card-fraud jobs over ``card_holders``, ``cards``, ``card_txns`` and ``fraud_flags``.

Keys compare as exact strings: no trimming or case folding, and a null key never matches.  Transactions reach
a holder through ``Credit_Card_ID = Card_Number`` and ``cards.Cust_ID = card_holders.Cust_ID``.  A transaction
may be delivered more than once (the first-received copy is the one that counts), a holder may be listed twice
and one card carries a large share of all transactions; joins leave the strategy to Spark, whose adaptive
execution broadcasts a side that turns out small and splits skewed join keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.functions.dates import parse_short_date, utc_date, utc_text
from sparkprep.functions.json import json_fields, json_value
from sparkprep.functions.values import decimal_value, integer_value
from sparkprep.operators.aggregates import dedup, pivot_count
from sparkprep.sources.parquet import read_table
from sparkprep.sources.storage import materialize

SEGMENTS = ("Diamond", "Gold", "Platinum")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def first_received(txns: DataFrame) -> DataFrame:
    """The first-received copy of every Transaction_ID (copies received at the same instant are identical)."""
    return dedup(txns, ["Transaction_ID"], order_by=[F.asc("received_at")])


_FIRST_RECEIVED_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Transaction_ID ORDER BY received_at) AS rn FROM card_txns
) WHERE rn = 1
"""
_DECIMAL_SQL = (
    "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({c} AS DOUBLE) END"
)
_VALUE_SQL = _DECIMAL_SQL.format(c="Transaction_Value")
_SHORT_DATE_SQL = "try_strptime(trim(Transaction_Date), '%d-%b-%y')::DATE"


def card_holder_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card with its holder's details (inner join on Cust_ID; repeated rows multiply)."""
    return _t(spark, data_dir, "cards").join(_t(spark, data_dir, "card_holders"), "Cust_ID")


CARD_HOLDER_CARDS_SQL = """
SELECT c.Cust_ID, c.Card_Number, c.Card_Family, c.Credit_Limit, h.Age, h.Customer_Segment,
       h.Customer_Vintage_Group, h.profile
FROM cards c JOIN card_holders h ON c.Cust_ID = h.Cust_ID
"""


def txn_fraud_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its fraud flag, or null when it has none."""
    return _t(spark, data_dir, "card_txns").join(_t(spark, data_dir, "fraud_flags"), "Transaction_ID", "left")


TXN_FRAUD_LEFT_SQL = """
SELECT t.*, f.Fraud_Flag FROM card_txns t LEFT JOIN fraud_flags f ON t.Transaction_ID = f.Transaction_ID
"""


def flagged_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that have a fraud flag row (any value), one row per matching pair.

    Written as a left join followed by a not-null filter; the optimizer turns it into an inner join.
    """
    return txn_fraud_left(spark, data_dir).filter(F.col("Fraud_Flag").isNotNull())


FLAGGED_TXNS_SQL = """
SELECT t.*, f.Fraud_Flag FROM card_txns t JOIN fraud_flags f ON t.Transaction_ID = f.Transaction_ID
WHERE f.Fraud_Flag IS NOT NULL
"""


def card_fraud_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions attributed to their card and the card's holder."""
    cards_holders = card_holder_cards(spark, data_dir)
    flagged = flagged_txns(spark, data_dir)
    joined = cards_holders.join(flagged, cards_holders["Card_Number"] == flagged["Credit_Card_ID"])
    return joined.select(*cards_holders.columns, *flagged.columns)


CARD_FRAUD_ATTRIBUTION_SQL = f"""
SELECT ch.*, ft.* FROM ({CARD_HOLDER_CARDS_SQL}) ch JOIN ({FLAGGED_TXNS_SQL}) ft
  ON ch.Card_Number = ft.Credit_Card_ID
"""


def _card_segments(spark: SparkSession, data_dir: str, with_family: bool = False) -> DataFrame:
    """The card dimension: each card with the segment of every holder it names (one row per pair)."""
    cols = ["Card_Number", "Cust_ID"] + (["Card_Family"] if with_family else [])
    cards = _t(spark, data_dir, "cards").select(*cols).distinct()
    holders = _t(spark, data_dir, "card_holders").select("Cust_ID", "Customer_Segment").distinct()
    out = ["Card_Number", "Customer_Segment"] + (["Card_Family"] if with_family else [])
    return cards.join(holders, "Cust_ID").select(*out).distinct()


def _flagged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "fraud_flags").select("Transaction_ID").distinct()


def segment_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holder segment: distinct transactions reached, those flagged, and the fraud rate.

    The transaction table is joined to the (dimension-sized) card-segment table and marked from the distinct
    flag ids; one grouping on (transaction, segment) then removes repeats, so the fact table is shuffled once.
    """
    txns = _t(spark, data_dir, "card_txns").select("Transaction_ID", "Credit_Card_ID")
    segs = _card_segments(spark, data_dir)
    reach = txns.join(segs, txns["Credit_Card_ID"] == segs["Card_Number"]).select("Transaction_ID", "Customer_Segment")
    marked = reach.join(_flagged_ids(spark, data_dir).withColumn("_f", F.lit(1)), "Transaction_ID", "left")
    per_txn = marked.groupBy("Transaction_ID", "Customer_Segment").agg(F.max("_f").alias("_f"))
    counts = per_txn.groupBy("Customer_Segment").agg(
        F.count(F.lit(1)).alias("txns"), F.count("_f").alias("flagged")
    )
    return counts.withColumn("fraud_rate", F.col("flagged") / F.col("txns"))


_REACH_SQL = """
SELECT DISTINCT h.Customer_Segment, t.Transaction_ID {extra}
FROM card_txns t JOIN cards c ON t.Credit_Card_ID = c.Card_Number JOIN card_holders h ON c.Cust_ID = h.Cust_ID
"""
SEGMENT_FRAUD_RATES_SQL = f"""
WITH r AS ({_REACH_SQL.format(extra="")}),
f AS (SELECT DISTINCT Transaction_ID FROM fraud_flags)
SELECT Customer_Segment, count(*) AS txns, count(f.Transaction_ID) AS flagged,
       count(f.Transaction_ID) / count(*) AS fraud_rate
FROM r LEFT JOIN f ON r.Transaction_ID = f.Transaction_ID GROUP BY Customer_Segment
"""


def card_family_fraud_pivot(spark: SparkSession, data_dir: str, segments=SEGMENTS) -> DataFrame:
    """Distinct flagged transactions per card family, one column per holder segment (absent cells null).

    Transactions are reduced to the flagged ones first (a semi-join), so only that small share is joined
    to the card dimension and deduplicated.
    """
    txns = _t(spark, data_dir, "card_txns").select("Transaction_ID", "Credit_Card_ID")
    flagged = txns.join(_flagged_ids(spark, data_dir), "Transaction_ID", "left_semi")
    segs = _card_segments(spark, data_dir, with_family=True)
    reach = flagged.join(segs, flagged["Credit_Card_ID"] == segs["Card_Number"]).select(
        "Card_Family", "Customer_Segment", "Transaction_ID"
    )
    # Distinct triples first, then plain pivoted counts combined per partition: no family's transactions
    # have to meet in one task.
    return pivot_count(reach.distinct(), ["Card_Family"], "Customer_Segment", "Transaction_ID", segments)


CARD_FAMILY_FRAUD_PIVOT_SQL = """
WITH r AS (
  SELECT DISTINCT c.Card_Family, h.Customer_Segment, t.Transaction_ID
  FROM card_txns t JOIN cards c ON t.Credit_Card_ID = c.Card_Number JOIN card_holders h ON c.Cust_ID = h.Cust_ID
  WHERE t.Transaction_ID IN (SELECT Transaction_ID FROM fraud_flags))
SELECT Card_Family,
  NULLIF(count(DISTINCT CASE WHEN Customer_Segment = 'Diamond' THEN Transaction_ID END), 0) AS Diamond,
  NULLIF(count(DISTINCT CASE WHEN Customer_Segment = 'Gold' THEN Transaction_ID END), 0) AS Gold,
  NULLIF(count(DISTINCT CASE WHEN Customer_Segment = 'Platinum' THEN Transaction_ID END), 0) AS Platinum
FROM r GROUP BY Card_Family
"""


def holder_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holder with transactions: distinct transactions on their cards and the total value.

    Each transaction's value comes from its first-received copy (non-decimal values are ignored), and it
    counts once for every holder any of its copies reaches.  Both come from one grouping per transaction
    after a join to the (dimension-sized) card-owner table, so the transaction table is shuffled once.
    """
    txns = _t(spark, data_dir, "card_txns").select(
        "Transaction_ID", "Credit_Card_ID", "received_at", decimal_value("Transaction_Value").alias("value")
    )
    owners = _t(spark, data_dir, "cards").select("Card_Number", "Cust_ID").distinct().join(
        _t(spark, data_dir, "card_holders").select("Cust_ID").distinct(), "Cust_ID"
    )
    reach = txns.join(owners, txns["Credit_Card_ID"] == owners["Card_Number"], "left")
    per_txn = reach.groupBy("Transaction_ID").agg(
        F.min_by(F.struct("received_at", "value"), "received_at")["value"].alias("value"),
        F.collect_set("Cust_ID").alias("holders"),
    )
    per_holder = per_txn.select(F.explode("holders").alias("Cust_ID"), "value")
    return per_holder.groupBy("Cust_ID").agg(F.count(F.lit(1)).alias("txns"), F.sum("value").alias("total"))


HOLDER_SPEND_TOTALS_SQL = f"""
WITH v AS (SELECT Transaction_ID, {_VALUE_SQL} AS value FROM ({_FIRST_RECEIVED_SQL})),
r AS (SELECT DISTINCT c.Cust_ID, t.Transaction_ID FROM card_txns t JOIN cards c ON t.Credit_Card_ID = c.Card_Number
      WHERE c.Cust_ID IN (SELECT Cust_ID FROM card_holders))
SELECT r.Cust_ID, count(*) AS txns, sum(v.value) AS total FROM r JOIN v USING (Transaction_ID) GROUP BY r.Cust_ID
"""


def holder_contact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named profile entries as columns, with age also as an integer when it is one."""
    h = _t(spark, data_dir, "card_holders")
    entry = {k: F.try_element_at("profile", F.lit(k)) for k in ("name", "email", "age")}
    return h.select(
        "Cust_ID",
        entry["name"].alias("name"),
        entry["email"].alias("email"),
        entry["age"].alias("age"),
        integer_value(entry["age"], "int").alias("age_num"),
    )


HOLDER_CONTACT_FIELDS_SQL = """
SELECT Cust_ID, map_extract(profile, 'name')[1] AS name, map_extract(profile, 'email')[1] AS email,
       map_extract(profile, 'age')[1] AS age,
       CASE WHEN regexp_full_match(map_extract(profile, 'age')[1], '[+-]?[0-9]+')
            THEN TRY_CAST(map_extract(profile, 'age')[1] AS INTEGER) END AS age_num
FROM card_holders
"""


def holder_profile_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holder's profile map split into aligned key and value arrays."""
    h = _t(spark, data_dir, "card_holders")
    return h.select(
        "Cust_ID",
        "profile",
        F.map_keys("profile").alias("extracted_keys"),
        F.map_values("profile").alias("extracted_values"),
    )


HOLDER_PROFILE_ENTRIES_SQL = """
SELECT Cust_ID, profile, map_keys(profile) AS extracted_keys, map_values(profile) AS extracted_values
FROM card_holders
"""


def txn_meta_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel and device OS read from each transaction's JSON metadata by path."""
    t = _t(spark, data_dir, "card_txns")
    return t.select(
        "Transaction_ID",
        json_value("meta", "$.channel").alias("channel"),
        json_value("meta", "$.device.os").alias("device_os"),
    )


TXN_META_CHANNEL_SQL = """
SELECT Transaction_ID,
       CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.channel') END AS channel,
       CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.device.os') END AS device_os
FROM card_txns
"""


def txn_meta_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level metadata fields channel, mcc and device as text, from one parse per row."""
    return json_fields(_t(spark, data_dir, "card_txns"), "meta", ["channel", "mcc", "device"], keep=["Transaction_ID"])


TXN_META_FIELDS_SQL = """
SELECT Transaction_ID,
       CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.channel') END AS channel,
       CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.mcc') END AS mcc,
       CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.device') END AS device
FROM card_txns
"""


def txn_value_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction text fields converted to typed values; text that does not convert becomes null."""
    t = _t(spark, data_dir, "card_txns")
    return t.select(
        "Transaction_ID",
        decimal_value("Transaction_Value").alias("value"),
        parse_short_date("Transaction_Date").alias("txn_date"),
        integer_value(F.regexp_extract("Transaction_Segment", r"^SEG([0-9]+)$", 1), "int").alias("segment_no"),
        utc_text("received_at").alias("received_text"),
    )


TXN_VALUE_CAST_SQL = f"""
SELECT Transaction_ID, {_VALUE_SQL} AS value, {_SHORT_DATE_SQL} AS txn_date,
       TRY_CAST(NULLIF(regexp_extract(Transaction_Segment, '^SEG([0-9]+)$', 1), '') AS INTEGER) AS segment_no,
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS received_text
FROM card_txns
"""


def txn_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction date: distinct transactions (first-received copies) and their total value."""
    t = first_received(
        _t(spark, data_dir, "card_txns").select("Transaction_ID", "Transaction_Date", "Transaction_Value", "received_at")
    )
    daily = t.select(
        parse_short_date("Transaction_Date").alias("txn_date"), decimal_value("Transaction_Value").alias("value")
    ).groupBy("txn_date").agg(F.count(F.lit(1)).alias("txns"), F.sum("value").alias("total"))
    return daily.orderBy("txn_date")


TXN_DAILY_TOTALS_SQL = f"""
SELECT {_SHORT_DATE_SQL} AS txn_date, count(*) AS txns, sum({_VALUE_SQL}) AS total
FROM ({_FIRST_RECEIVED_SQL}) GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def txn_value_quantiles(spark: SparkSession, data_dir: str, rel_error: float = 0.001) -> DataFrame:
    """Approximate median and 95th percentile of first-received transaction values per segment.

    The sketch's rank error ``rel_error`` is kept well inside a 1% rank tolerance: Spark's bound is
    asymptotic, and at a few hundred values per segment a sketch of exactly 1% can miss it.
    """
    t = first_received(
        _t(spark, data_dir, "card_txns").select("Transaction_ID", "Transaction_Segment", "Transaction_Value", "received_at")
    )
    v = t.select("Transaction_Segment", decimal_value("Transaction_Value").alias("value")).filter(
        F.col("value").isNotNull()
    )
    return v.groupBy("Transaction_Segment").agg(
        F.count(F.lit(1)).alias("n"), *_median_and_tail("value", rel_error)
    )


def _median_and_tail(col: str, rel_error: float) -> list[Column]:
    """Approximate median and 95th percentile of a column, null without values."""
    accuracy = math.ceil(1 / rel_error)
    return [F.percentile_approx(col, p, accuracy).alias(name) for name, p in (("p50", 0.5), ("p95", 0.95))]


def card_family_limits(spark: SparkSession, data_dir: str, rel_error: float = 0.001) -> DataFrame:
    """Per card family: distinct cards, and the approximate median and 95th percentile of their credit limits.

    A limit that is not decimal text is none.  Repeated rows of a card count once.
    """
    cards = _t(spark, data_dir, "cards").groupBy("Card_Family", "Card_Number").agg(
        F.max(decimal_value("Credit_Limit")).alias("limit"))
    return cards.groupBy("Card_Family").agg(F.count(F.lit(1)).alias("cards"), *_median_and_tail("limit", rel_error))


def card_limit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card with transactions: distinct transactions, spend and the share of the credit limit used.

    Spend sums the first-received value of each distinct transaction charged to the card; the limit is the
    card's Credit_Limit when it is decimal text (the largest, if a card is listed with several).  Utilisation
    is spend over limit, null without a positive limit.  Cards furthest over their limit come first.
    """
    t = first_received(
        _t(spark, data_dir, "card_txns").select("Transaction_ID", "Credit_Card_ID", "Transaction_Value", "received_at")
    )
    spend = t.groupBy(F.col("Credit_Card_ID").alias("Card_Number")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum(decimal_value("Transaction_Value")).alias("spend")
    )
    limits = _t(spark, data_dir, "cards").groupBy("Card_Number").agg(
        F.max(decimal_value("Credit_Limit")).alias("credit_limit")
    )
    joined = spend.join(limits, "Card_Number", "left")
    util = F.when(F.col("credit_limit") > 0, F.col("spend") / F.col("credit_limit"))
    return joined.select("Card_Number", "txns", "spend", "credit_limit", util.alias("utilisation")).orderBy(
        F.desc_nulls_last("utilisation"), F.asc("Card_Number")
    )


CARD_LIMIT_UTILISATION_SQL = f"""
WITH t AS ({_FIRST_RECEIVED_SQL}),
s AS (SELECT Credit_Card_ID AS Card_Number, count(*) AS txns, sum({_VALUE_SQL}) AS spend FROM t GROUP BY 1),
l AS (SELECT Card_Number, max({_DECIMAL_SQL.format(c="Credit_Limit")}) AS credit_limit FROM cards GROUP BY 1)
SELECT s.Card_Number, txns, spend, credit_limit,
       CASE WHEN credit_limit > 0 THEN spend / credit_limit END AS utilisation
FROM s LEFT JOIN l USING (Card_Number)
ORDER BY utilisation DESC NULLS LAST, Card_Number
"""


def holder_segment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders listed under more than one segment, with their segments in alphabetical order.

    Distinct segments are gathered per holder (a handful of values), so the aggregate stays small whatever
    the number of repeated rows.
    """
    h = _t(spark, data_dir, "card_holders").select("Cust_ID", "Customer_Segment").distinct()
    per_holder = h.groupBy("Cust_ID").agg(F.array_sort(F.collect_list("Customer_Segment")).alias("segments"))
    return per_holder.filter(F.size("segments") > 1)


HOLDER_SEGMENT_CONFLICTS_SQL = """
SELECT Cust_ID, list(DISTINCT Customer_Segment ORDER BY Customer_Segment) AS segments
FROM card_holders GROUP BY Cust_ID HAVING count(DISTINCT Customer_Segment) > 1
"""


def txn_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: first-received transactions by how long after their transaction date they came.

    ``same_day`` arrived on or before their date, ``within_week`` 1 to 7 days after, ``later`` more than 7 days
    after, and ``undated`` have no readable transaction date.
    """
    t = first_received(
        _t(spark, data_dir, "card_txns").select("Transaction_ID", "Transaction_Date", "received_at")
    )
    arrival = utc_date("received_at")
    lag = F.datediff(arrival, parse_short_date("Transaction_Date"))
    dated = t.select(arrival.alias("arrival_date"), lag.alias("lag"))
    return dated.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count(F.when(F.col("lag") <= 0, 1)).alias("same_day"),
        F.count(F.when(F.col("lag").between(1, 7), 1)).alias("within_week"),
        F.count(F.when(F.col("lag") > 7, 1)).alias("later"),
        F.count(F.when(F.col("lag").isNull(), 1)).alias("undated"),
    )


TXN_ARRIVAL_LAG_SQL = f"""
WITH t AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
                  datediff('day', {_SHORT_DATE_SQL}, CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS lag
           FROM ({_FIRST_RECEIVED_SQL}))
SELECT arrival_date, count(*) AS txns, count(*) FILTER (WHERE lag <= 0) AS same_day,
       count(*) FILTER (WHERE lag BETWEEN 1 AND 7) AS within_week, count(*) FILTER (WHERE lag > 7) AS later,
       count(*) FILTER (WHERE lag IS NULL) AS undated
FROM t GROUP BY arrival_date
"""


def txn_card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, how often and for how much its card was used in the 24 hours before.

    Transactions count once, as first received; those of the same instant don't count.  Each card's history is cut into
    days, and a day also sees the day before it, so no task holds more than two days of a card.
    """
    day = 86_400_000_000
    txns = first_received(_t(spark, data_dir, "card_txns").select(
        "Transaction_ID", "Credit_Card_ID", "received_at", "Transaction_Value"))
    timed = txns.withColumn("_at", F.unix_micros("received_at")).withColumn("_value", decimal_value("Transaction_Value"))
    seen = timed.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_earlier")).withColumn(
        "_day", F.floor(F.col("_at") / day) + F.col("_earlier"))
    before = Window.partitionBy("Credit_Card_ID", "_day").orderBy("_at").rangeBetween(-day, -1)
    return (
        seen.withColumn("txns_24h", F.when(F.col("_at").isNull(), 0).otherwise(F.count(F.lit(1)).over(before)))
        .withColumn("value_24h", F.when(F.col("_at").isNotNull(), F.sum("_value").over(before)))
        .where(F.col("_earlier") == 0)
        .select("Transaction_ID", "Credit_Card_ID", "received_at", "txns_24h", "value_24h")
    )


TXN_CARD_VELOCITY_SQL = f"""
WITH t AS (SELECT Transaction_ID, Credit_Card_ID, received_at, {_VALUE_SQL} AS v FROM ({_FIRST_RECEIVED_SQL}))
SELECT a.Transaction_ID, a.Credit_Card_ID, a.received_at, count(b.Transaction_ID) AS txns_24h, sum(b.v) AS value_24h
FROM t a LEFT JOIN t b ON a.Credit_Card_ID IS NOT DISTINCT FROM b.Credit_Card_ID AND b.received_at < a.received_at
     AND b.received_at >= a.received_at - INTERVAL 24 HOUR
GROUP BY 1, 2, 3
"""


def card_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and month: transactions, spend, the spend of the month before and the total so far.

    A card has a row for every month from its first transaction to the last month of any card, quiet months included.
    Transactions count once, as first received; those without a date or a value are left out.  Months are summed up before
    a card's history is put in order, so a busy card is as short as any other.
    """
    txns = first_received(_t(spark, data_dir, "card_txns").select(
        "Transaction_ID", "Credit_Card_ID", "received_at", "Transaction_Date", "Transaction_Value"))
    dated = txns.select(
        "Credit_Card_ID", F.trunc(parse_short_date("Transaction_Date"), "month").alias("month"),
        decimal_value("Transaction_Value").alias("_value"),
    ).where("month is not null and _value is not null")
    months = materialize(dated.groupBy("Credit_Card_ID", "month").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("_value").alias("spend")))
    last = months.agg(F.max("month")).first()[0]
    card = Window.partitionBy("Credit_Card_ID").orderBy("month")
    # A month also stands for the quiet ones up to the next.
    until = F.coalesce(F.add_months(F.lead("month").over(card), -1), F.lit(last).cast("date"))
    filled = months.withColumn("_until", until).withColumn(
        "_month", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))))
    quiet = F.col("_month") != F.col("month")
    return filled.select(
        "Credit_Card_ID", F.col("_month").alias("month"), F.when(quiet, 0).otherwise(F.col("txns")).alias("txns"),
        F.when(quiet, 0.0).otherwise(F.col("spend")).alias("spend"),
    ).select("*", F.lag("spend").over(card).alias("previous_spend"), F.sum("spend").over(card).alias("total_spend"))


CARD_MONTHLY_STATEMENTS_SQL = f"""
WITH t AS (
  SELECT Credit_Card_ID, date_trunc('month', {_SHORT_DATE_SQL})::DATE AS month, {_VALUE_SQL} AS v FROM ({_FIRST_RECEIVED_SQL})
), m AS (SELECT * FROM t WHERE month IS NOT NULL AND v IS NOT NULL),
g AS (
  SELECT Credit_Card_ID, unnest(generate_series(min(month), (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month
  FROM m GROUP BY Credit_Card_ID
), s AS (
  SELECT g.Credit_Card_ID, g.month, count(v) AS txns, coalesce(sum(v), 0) AS spend
  FROM g LEFT JOIN m ON m.Credit_Card_ID IS NOT DISTINCT FROM g.Credit_Card_ID AND m.month = g.month GROUP BY 1, 2
)
SELECT *, lag(spend) OVER w AS previous_spend, sum(spend) OVER w AS total_spend
FROM s WINDOW w AS (PARTITION BY Credit_Card_ID ORDER BY month)
"""
