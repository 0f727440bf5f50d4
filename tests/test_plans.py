"""Jobs over the sf0.01 tables: DuckDB comparisons where the result is determined, laws elsewhere."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sparkprep.plans import cards, catalogue, events, orders, prizes, publishing, questions, recipes, reviews
from sparkprep.sources.parquet import read_table
from tests.oracle import assert_matches_sql

MODULES = [catalogue, reviews, prizes, questions, recipes, cards, publishing, events, orders]
CASES = [
    (mod, name[: -len("_SQL")].lower())
    for mod in MODULES
    for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("mod,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_duckdb(spark, sf001, mod, job):
    df = getattr(mod, job)(spark, sf001)
    assert_matches_sql(df, sf001, getattr(mod, job.upper() + "_SQL"))


@pytest.mark.parametrize("mod,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_duckdb_on_odd_rows(spark, data_root, mod, job):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_matches_sql(getattr(mod, job)(spark, odd), odd, getattr(mod, job.upper() + "_SQL"))


def test_title_country_sequence_numbers_by_date(spark, sf001):
    out = catalogue.title_country_sequence(spark, sf001).collect()
    assert len(out) == read_table(spark, sf001, "titles").count()
    groups = defaultdict(list)
    for r in out:
        groups[None if r["country"] == "null" else r["country"]].append(r)
    for rs in groups.values():
        rs.sort(key=lambda r: r["row_number"])
        assert [r["row_number"] for r in rs] == list(range(1, len(rs) + 1))
        dates = [r["date_added"] for r in rs]
        nulls = sum(d is None for d in dates)
        assert all(d is None for d in dates[:nulls]) and dates[nulls:] == sorted(dates[nulls:])


def test_titles_preview_rows_come_from_titles(spark, sf001):
    rows = catalogue.titles_preview(spark, sf001, n=5).collect()
    src = {tuple(r) for r in read_table(spark, sf001, "titles").collect()}
    assert len(rows) == 5 and all(tuple(r) in src for r in rows)


def test_prize_dedup_keeps_one_input_row_per_key(spark, sf001):
    out = prizes.prize_dedup(spark, sf001).collect()
    keys = [(r["category"], r["overallMotivation"], r["year"]) for r in out]
    assert len(keys) == len(set(keys))
    src = read_table(spark, sf001, "prizes")
    assert len(keys) == src.select("category", "overallMotivation", "year").distinct().count()
    src_rows = {repr(tuple(r)) for r in src.collect()}
    assert all(repr(tuple(r)) in src_rows for r in out)


def test_reviewer_count_within_error(spark, sf001):
    approx = {r["ProductId"]: r["reviewers_approx"] for r in reviews.product_reviewer_count_approx(spark, sf001).collect()}
    exact = {
        r["ProductId"]: r["d"]
        for r in read_table(spark, sf001, "reviews").groupBy("ProductId").agg(F.count_distinct("UserId").alias("d")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[p] - d) <= 0.15 * d for p, d in exact.items())


def _rank_ok(values, v, p, e):
    n = len(values)
    return v in values and sum(x < v for x in values) / n <= p + e and sum(x <= v for x in values) / n >= p - e


def test_review_score_quartiles_rank_bound(spark, sf001):
    scores = [r[0] for r in read_table(spark, sf001, "reviews").select("Score").collect() if r[0] is not None]
    for r in reviews.review_score_quartiles(spark, sf001).collect():
        assert _rank_ok(scores, r["score"], r["p"], 0.1)


def test_txn_value_quantiles_rank_bound(spark, sf001):
    first = cards.first_received(read_table(spark, sf001, "card_txns"))
    vals = defaultdict(list)
    for r in first.select("Transaction_Segment", cards.decimal_value("Transaction_Value").alias("v")).collect():
        if r["v"] is not None:
            vals[r["Transaction_Segment"]].append(r["v"])
    out = cards.txn_value_quantiles(spark, sf001).collect()
    assert {r["Transaction_Segment"] for r in out} == set(vals)
    for r in out:
        xs = vals[r["Transaction_Segment"]]
        assert r["n"] == len(xs)
        assert _rank_ok(xs, r["p50"], 0.5, 0.01) and _rank_ok(xs, r["p95"], 0.95, 0.01)


def test_product_variant_groups_law(spark, sf001):
    out = {r["ProductId"]: r["group_id"] for r in reviews.product_variant_groups(spark, sf001).collect()}
    src = read_table(spark, sf001, "reviews").collect()
    assert set(out) == {r["ProductId"] for r in src}
    by_copy = defaultdict(set)
    for r in src:
        if r["UserId"] is not None and r["Time"] is not None and r["Text"] is not None:
            by_copy[(r["UserId"], r["Time"], r["Text"])].add(r["ProductId"])
    parent = {p: p for p in out}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for prods in by_copy.values():
        ps = sorted(prods)
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    assert out == {p: find(p) for p in out}


def test_review_text_vectors_agree_with_count_vectors(spark, sf001):
    vec = reviews.review_text_vectors(spark, sf001)
    assert vec.columns[-3:] == ["words", "filtered_words", "features"]
    entries = vec.select("Id", F.inline(F.arrays_zip(F.col("features.indices").alias("index"), F.col("features.values").alias("count"))))
    other = reviews.review_count_vectors(spark, sf001)
    assert sorted(map(tuple, entries.collect())) == sorted(map(tuple, other.collect()))
    sizes = {r[0] for r in vec.select("features.size").distinct().collect()}
    assert sizes == {reviews.review_vocabulary(spark, sf001).count()}


def test_review_vectors_export_writes_requested_files(spark, sf001, scratch_dir):
    out = reviews.review_vectors_export(spark, sf001, out_path=scratch_dir + "/vectors", num_files=2)
    rows = out.collect()
    assert len(rows) == 2 and sum(r["rows"] for r in rows) == read_table(spark, sf001, "reviews").count()
    back = spark.read.json(scratch_dir + "/vectors")
    assert set(back.select("features.*").columns) == {"type", "size", "indices", "values"}
    assert not math.isnan(float(len(rows)))
