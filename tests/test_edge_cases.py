"""Jobs and operators on small tables that hold the values which are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.values import decimal_value, integer_value
from sparkprep.operators.graph import connected_components
from sparkprep.plans import cards, catalogue, ingest, prizes, publishing, recipes, reviews
from sparkprep.sources import managed
from sparkprep.streaming import jobs


def table(df, folder, name):
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def smallest_reachable(edges):
    parent = {v: v for e in edges for v in e}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in parent}


def test_components_of_many_random_graphs(spark):
    # Graphs with disjoint vertices go through one call.
    random.seed(7)
    edges = [(6, 5), (5, 3), (3, 2), (6, 1)]
    for graph in range(1, 1500):
        n = random.randint(3, 9)
        edges += [tuple(graph * 10 + v for v in random.sample(range(n), 2)) for _ in range(random.randint(1, n))]
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert len(found) == len({r.vertex for r in found})
    assert {r.vertex: r.component for r in found} == smallest_reachable(edges)


def test_variant_families_follow_all_links(spark, scratch_dir):
    links = [("P6", "P5"), ("P5", "P3"), ("P3", "P2"), ("P6", "P1")]
    rows = [(p, f"u{k}", "1", "same") for k, link in enumerate(links) for p in link] + [("P9", "u9", "1", "alone")]
    folder = table(spark.createDataFrame(rows, "ProductId string, UserId string, Time string, Text string"), scratch_dir, "reviews")
    found = sorted(tuple(r) for r in reviews.product_variant_groups(spark, folder).collect())
    assert found == [*((p, "P1") for p in ("P1", "P2", "P3", "P5", "P6")), ("P9", "P9")]


def test_approximate_reviewers_are_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = spark.read.parquet(f"{folder}/reviews.parquet").groupBy("ProductId").agg(F.count_distinct("UserId").alias("d"))
    off = reviews.product_reviewer_count_approx(spark, folder).join(exact, "ProductId").where("abs(reviewers_approx - d) > 0.15 * d")
    assert off.isEmpty()


def test_review_vectors_hold_cleaned_text_words_and_counts(spark, scratch_dir):
    fields = ", ".join(f"{c} string" for c in reviews.REVIEW_COLUMNS)
    row = {c: None for c in reviews.REVIEW_COLUMNS} | {"Id": "1", "Text": "Good <br />tea, GOOD cup of tea; good!"}
    folder = table(spark.createDataFrame([tuple(row.values())], fields), scratch_dir, "reviews")
    found = reviews.review_text_vectors(spark, folder).first()
    assert found.words == ["good", "tea", "good", "cup", "of", "tea", "good"]
    assert found.Text.split() == ["Good", "tea", "GOOD", "cup", "of", "tea", "good"]
    assert (found.features.indices, found.features.values) == ([0, 1, 2], [3.0, 2.0, 1.0])


def test_numbers_and_durations_end_with_the_text(spark, scratch_dir):
    row = spark.createDataFrame([("872\n",)], "v string").select(decimal_value("v").alias("d"), integer_value("v").alias("i")).first()
    assert (row.d, row.i) == (None, None)
    folder = table(spark.createDataFrame([("a", "90 min\n"), ("b", "90 min")], "show_id string, duration string"), scratch_dir, "titles")
    assert {r.show_id: r.minutes for r in catalogue.title_duration_parse(spark, folder).collect()} == {"a": None, "b": 90}


def test_cook_times_with_seconds(spark, scratch_dir):
    texts = {"PT0S": 0, "PT1H30M": 90, "PT90S": 1, "PT": None, "P1D": None, "PT5M\n": None}
    df = spark.createDataFrame(list(enumerate(texts)), "RecipeId long, CookTime string")
    found = recipes.recipe_cook_minutes(spark, table(df, scratch_dir, "recipes")).collect()
    assert {r.CookTime: r.cook_minutes for r in found} == texts


def test_a_year_out_of_range_has_no_decade(spark, scratch_dir):
    rows = [("peace", None, "99999999999", None), ("peace", None, "1951", None)]
    df = spark.createDataFrame(rows, "category string, overallMotivation string, year string, laureates array<string>")
    assert {r.decade for r in prizes.prize_decade_counts(spark, table(df, scratch_dir, "prizes")).collect()} == {None, 1950}


def test_quantiles_have_a_group_for_the_null_segment(spark, scratch_dir):
    now = dt.datetime(2016, 1, 1)
    rows = [(str(k), None if k % 2 else "S", str(k), now) for k in range(1, 101)]
    df = spark.createDataFrame(rows, "Transaction_ID string, Transaction_Segment string, Transaction_Value string, received_at timestamp")
    found = {r.Transaction_Segment: (r.n, r.p50, r.p95) for r in cards.txn_value_quantiles(spark, table(df, scratch_dir, "card_txns")).collect()}
    assert found == {None: (50, 49.0, 95.0), "S": (50, 50.0, 96.0)}


def test_limits_per_card_family(spark, scratch_dir):
    rows = [("Gold", str(k), str(100 * k)) for k in range(1, 101)] * 2 + [("Gold", "x", ""), ("Premium", "y", "n/a")]
    df = spark.createDataFrame(rows, "Card_Family string, Card_Number string, Credit_Limit string")
    found = {r.Card_Family: tuple(r)[1:] for r in cards.card_family_limits(spark, table(df, scratch_dir, "cards")).collect()}
    assert found == {"Gold": (101, 5000.0, 9500.0), "Premium": (1, None, None)}


def test_namespace_comment_and_saving_an_array_column_twice(spark, scratch_dir):
    location = os.path.join(scratch_dir, "t")
    df = spark.range(3).select("id", F.array("id").alias("ids"))
    for _ in range(2):
        managed.save_table(df, "edge_cases.t", location)
    managed.replace_table(spark, "edge_cases.u", T.StructType([T.StructField("id", T.LongType())]),
                          os.path.join(scratch_dir, "u"), namespace_comment="kept here")
    described = spark.sql("DESCRIBE NAMESPACE edge_cases").collect()
    assert "kept here" in {r[1] for r in described}


def test_one_large_transaction_file_is_read_by_many_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "txns.csv")
    with open(path, "w") as fh:
        fh.write(",".join(ingest.TXN_CSV_FIELDS) + "\n")
        fh.writelines(f'T{k},5-Jan-16,"1,2",{k},SEG11,2016-01-05\n' for k in range(50_000))
        fh.write("T,cut\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        found = ingest.card_txns_csv_permissive(spark, path)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found.rdd.getNumPartitions() > 4
    assert (found.count(), found.where("_corrupt_record is not null").count()) == (50_001, 1)


def test_daily_totals_count_open_days_once_and_drop_late_rows(spark, scratch_dir):
    source, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    schema = "Transaction_ID string, Transaction_Date string, Transaction_Value string, received_at timestamp"
    at = dt.datetime(2016, 1, 10)
    feed = [
        [("a", "5-Jan-16", "10", at), ("a", "5-Jan-16", "99", at + dt.timedelta(hours=1)), ("b", "10-Jan-16", "5", at)],
        [("b", "10-Jan-16", "7", at + dt.timedelta(days=1)), ("c", "8-Jan-16", "1", at), ("late", "2-Jan-16", "1", at), ("d", None, "1", at)],
    ]
    for rows in feed:
        df = spark.createDataFrame(rows, schema)
        df.write.mode("append").parquet(source)
        jobs.start_daily_windows(spark, source, df.schema, out, ckpt).awaitTermination()
    found = {(r.txn_date.day, r.txns, r.total) for r in jobs.daily_totals(spark, out).collect()}
    assert found == {(5, 1, 10.0), (10, 1, 5.0), (8, 1, 1.0)}


@pytest.mark.parametrize("job, column, descending", [
    (catalogue.titles_per_country, "count", True),
    (catalogue.country_type_counts, "Movie", False),
    (catalogue.title_release_report, 1, True),
    (recipes.recipe_ingredient_counts, 1, True),
    (reviews.review_word_counts, "count", True),
    (cards.txn_daily_totals, "txn_date", False),
])
def test_reports_come_in_order(spark, sf001, job, column, descending):
    values = [r[column] for r in job(spark, sf001).collect()]
    known = [v for v in values if v is not None]
    assert len(known) > 1 and known == sorted(known, reverse=descending)
    assert descending or values[: len(values) - len(known)] == [None] * (len(values) - len(known))


def test_upsert_replaces_adds_keeps_and_repeats(spark, scratch_dir):
    schema = "id long, v string"
    managed.save_table(spark.createDataFrame([(1, "old"), (2, "kept"), (None, "old")], schema), "edge_cases.up", os.path.join(scratch_dir, "up"))
    delivery = spark.createDataFrame([(1, "new"), (1, "new"), (3, "added"), (None, "new")], schema)
    for _ in range(2):
        managed.upsert_table(delivery, "edge_cases.up", "id")
        found = {(r.id, r.v) for r in managed.read_table_path(spark, os.path.join(scratch_dir, "up")).collect()}
        assert found == {(1, "new"), (2, "kept"), (3, "added"), (None, "new")}


def test_ledger_and_rejects_hold_each_transaction_once(spark, sf001):
    for _ in range(2):
        ledger = publishing.card_ledger_publish(spark, sf001, "edge_ledger")
        rejects = spark.table("edge_ledger.rejects")
        every = spark.read.parquet(f"{sf001}/card_txns.parquet").select("Transaction_ID").distinct().count()
        ids = ledger.select("Transaction_ID").unionByName(rejects.select("Transaction_ID"))
        assert (ids.count(), ids.distinct().count()) == (every, every)
        assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {"value", "date", "card"}
        assert ledger.where("value is null or txn_date is null").isEmpty() and ledger.count() > 0
