"""Column helpers on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from sparkprep.functions.dates import parse_date, parse_short_date, utc_text
from sparkprep.functions.json import json_fields, json_value
from sparkprep.functions.nested import count_present, element, join_parts, size_or_null, split_list
from sparkprep.functions.values import decimal_value, integer_value, null_token


def test_parse_date_lenient_and_strict(spark):
    rows = [(" March 5, 2020",), ("Mar 5, 2020",), ("February 30, 2020",), ("December 31, 2019 ",), ("March 05, 2020",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(parse_date("d")).collect()]
    assert got == [dt.date(2020, 3, 5), None, None, dt.date(2019, 12, 31), None, None]


def test_parse_short_date(spark):
    rows = [("5-Jan-16",), ("15-Mar-16",), ("31-Feb-16",), ("bad",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(parse_short_date("d")).collect()]
    assert got == [dt.date(2016, 1, 5), dt.date(2016, 3, 15), None, None, None]


def test_safe_numbers(spark):
    rows = [("872",), ("872.50",), ("",), ("n/a",), (None,), ("NaN",), ("1e5",), ("-3",), ("99999999999999999999",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(decimal_value("v").alias("d"), integer_value("v", "int").alias("i")).collect()
    assert [r["d"] for r in got] == [872.0, 872.5, None, None, None, None, None, -3.0, 1e20]
    assert [r["i"] for r in got] == [872, None, None, None, None, None, None, -3, None]


def test_null_token_is_exact(spark):
    df = spark.createDataFrame([("null",), ("NULL",), (" null",), (None,), ("India",)], "c string")
    assert [r[0] for r in df.select(null_token("c")).collect()] == [None, "NULL", " null", None, "India"]


def test_join_parts(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), (None, None)], "x string, y string")
    got = df.select(join_parts("x", "y", sep=" by ").alias("j"), join_parts("x", "y", sep=" by ", skip_nulls=True).alias("s")).collect()
    assert [r["j"] for r in got] == ["a by b", None, None]
    assert [r["s"] for r in got] == ["a by b", "a", ""]


def test_array_helpers(spark):
    df = spark.createDataFrame([(["a", None, "a"],), ([],), (None,)], "xs array<string>")
    got = df.select(
        element("xs", 0).alias("first"), element("xs", 5).alias("far"),
        count_present("xs").alias("n"), size_or_null("xs").alias("size"),
    ).collect()
    assert [(r["first"], r["far"], r["n"], r["size"]) for r in got] == [("a", None, 2, 3), (None, None, 0, 0), (None, None, 0, None)]


def test_split_list(spark):
    df = spark.createDataFrame([("India, France,, India,",), (None,)], "c string")
    got = [r[0] for r in df.select(split_list("c")).collect()]
    assert got == [["India", "France"], None]


def test_json_access(spark):
    # Made-up metadata documents, including a truncated one, for the test.
    rows = [
        ("1", '{"channel": "pos", "mcc": 5411, "device": {"os": "ios"}}'),
        ("2", '{"channel": "web", "mcc": "5411"}'),
        ("3", '{"channel": "atm", "mc'),
        ("4", None),
    ]
    df = spark.createDataFrame(rows, "id string, meta string")
    paths = df.select(json_value("meta", "$.channel").alias("c"), json_value("meta", "$.device.os").alias("os")).collect()
    assert [(r["c"], r["os"]) for r in paths] == [("pos", "ios"), ("web", None), (None, None), (None, None)]
    fields = json_fields(df, "meta", ["mcc", "device"], keep=["id"]).orderBy("id").collect()
    assert [(r["mcc"], r["device"]) for r in fields] == [("5411", '{"os":"ios"}'), ("5411", None), (None, None), (None, None)]


def test_utc_text(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 3, 0, 12, 48),)], "ts timestamp")
    assert df.select(utc_text("ts")).first()[0] == "2016-01-03 00:12:48"
    df.select(F.lit(1)).collect()


def test_cast_columns_safe_and_strict(spark):
    import pytest

    from sparkprep.functions.values import cast_columns

    df = spark.createDataFrame([("12", "x"), ("n/a", "y")], "a string, b string")
    assert [r["a"] for r in cast_columns(df, {"a": "int"}).collect()] == [12, None]
    assert cast_columns(df, {"a": "int"}).columns == ["a", "b"]
    with pytest.raises(Exception):
        cast_columns(df, {"a": "int"}, safe=False).collect()


def test_duration_and_cook_time_parsing(spark, scratch_dir):
    import os

    from sparkprep.plans import catalogue, recipes

    titles = spark.createDataFrame(
        [("s1", "93 min"), ("s2", "1 Season"), ("s3", "2 Seasons"), ("s4", "90 mins"), ("s5", "min"), ("s6", ""), ("s7", None), ("s8", "TV-MA")],
        "show_id string, duration string",
    )
    titles.write.parquet(os.path.join(scratch_dir, "titles.parquet"))
    got = {r["show_id"]: (r["minutes"], r["seasons"]) for r in catalogue.title_duration_parse(spark, scratch_dir).collect()}
    assert got == {
        "s1": (93, None), "s2": (None, 1), "s3": (None, 2), "s4": (None, None),
        "s5": (None, None), "s6": (None, None), "s7": (None, None), "s8": (None, None),
    }
    cook = spark.createDataFrame(
        [(1, "PT1H30M"), (2, "PT45M"), (3, "PT2H"), (4, "PT"), (5, "P1D"), (6, None), (7, "PT0M")], "RecipeId bigint, CookTime string"
    )
    cook.write.parquet(os.path.join(scratch_dir, "recipes.parquet"))
    mins = {r["RecipeId"]: r["cook_minutes"] for r in recipes.recipe_cook_minutes(spark, scratch_dir).collect()}
    assert mins == {1: 90, 2: 45, 3: 120, 4: None, 5: None, 6: None, 7: 0}


def test_split_list_edge_cases(spark):
    df = spark.createDataFrame([("a",), (",,",), ("",), (" b , a ,b",), ("  ",)], "c string")
    assert [r[0] for r in df.select(split_list("c")).collect()] == [["a"], [], [], ["b", "a"], []]


def test_transaction_casts_and_profile_fields(spark, scratch_dir):
    import os

    from sparkprep.plans import cards

    txns = spark.createDataFrame(
        [
            ("t1", "5-Jan-16", "872.50", "SEG11", dt.datetime(2016, 1, 6, 1, 2, 3)),
            ("t2", "31-Feb-16", "n/a", "seg12", dt.datetime(2016, 3, 1, 0, 0, 0)),
            ("t3", None, "", "SEG", dt.datetime(2016, 3, 2, 23, 59, 59)),
            ("t4", "15-Mar-16", "1e3", "SEG025", dt.datetime(2016, 3, 16, 12, 0, 0)),
        ],
        "Transaction_ID string, Transaction_Date string, Transaction_Value string, Transaction_Segment string, received_at timestamp",
    )
    txns.write.parquet(os.path.join(scratch_dir, "card_txns.parquet"))
    got = {r["Transaction_ID"]: tuple(r)[1:] for r in cards.txn_value_cast(spark, scratch_dir).collect()}
    assert got == {
        "t1": (872.5, dt.date(2016, 1, 5), 11, "2016-01-06 01:02:03"),
        "t2": (None, None, None, "2016-03-01 00:00:00"),
        "t3": (None, None, None, "2016-03-02 23:59:59"),
        "t4": (None, dt.date(2016, 3, 15), 25, "2016-03-16 12:00:00"),
    }
    # Made-up holder profiles for the test.
    holders = spark.createDataFrame(
        [
            ("h1", {"name": "Ann", "age": "41", "email": "ann@example.test"}),
            ("h2", {"Name": "Bob", "age": "unknown", "phone": "1"}),
            ("h3", None),
        ],
        "Cust_ID string, profile map<string,string>",
    )
    holders.write.parquet(os.path.join(scratch_dir, "card_holders.parquet"))
    fields = {r["Cust_ID"]: tuple(r)[1:] for r in cards.holder_contact_fields(spark, scratch_dir).collect()}
    assert fields == {
        "h1": ("Ann", "ann@example.test", "41", 41),
        "h2": (None, None, "unknown", None),
        "h3": (None, None, None, None),
    }


def test_array_counts_do_not_depend_on_ansi_mode(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("false", "true"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            df = spark.createDataFrame([(["a", None],), (None,)], "xs array<string>")
            got = [tuple(r) for r in df.select(count_present("xs"), size_or_null("xs")).collect()]
            assert got == [(1, 2), (0, None)], mode
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_utc_rendering_ignores_the_session_zone(spark):
    from sparkprep.functions.dates import utc_date

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            # 10:44:48 UTC on 2016-03-13 is 02:44:48 there, inside the Los Angeles daylight-saving gap.
            df = spark.sql("SELECT timestamp_seconds(1457865888) AS ts, timestamp_seconds(-1) AS before_epoch")
            row = df.select(utc_text("ts"), utc_date("ts"), utc_text("before_epoch"), utc_date("before_epoch")).first()
            assert tuple(row) == ("2016-03-13 10:44:48", dt.date(2016, 3, 13), "1969-12-31 23:59:59", dt.date(1969, 12, 31)), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
