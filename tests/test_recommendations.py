"""Recommendations: similar titles against all pairs, and picks against the most reviewed products."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from sparkprep.operators import similar
from sparkprep.plans import recommendations
from sparkprep.sources.parquet import read_table


def all_similarities(features):
    """{item: {other: cosine}} over every pair that shares a feature."""
    spread = Counter(f for own in features.values() for f in own)
    weight = {f: math.log(len(features) / d) for f, d in spread.items()}
    length = {i: math.sqrt(sum(weight[f] ** 2 for f in own)) for i, own in features.items()}
    holders = defaultdict(list)
    for i, own in features.items():
        for f in own:
            holders[f].append(i)
    found = {}
    for i, own in features.items():
        dot = Counter()
        for f in own:
            for j in holders[f] if weight[f] else ():
                dot[j] += weight[f] ** 2
        found[i] = {j: d / length[i] / length[j] for j, d in dot.items() if j != i}
    return found


@pytest.mark.parametrize("group_rows, share", [(256, 0.9999), (60, 0.9)])
def test_similar_titles_are_nearly_those_of_all_pairs(spark, data_root, monkeypatch, group_rows, share):
    monkeypatch.setattr(similar, "GROUP_ROWS", group_rows)
    folder = os.path.join(data_root, "sf0.01")
    features = {r.show_id: r.features for r in recommendations.title_features(read_table(spark, folder, "titles")).collect()}
    assert all(len(set(own)) == len(own) for own in features.values())
    true = all_similarities(features)
    rows = recommendations.title_recommendations(spark, folder).collect()
    assert all(r.similarity == pytest.approx(true[r.show_id][r.similar_id]) for r in rows)
    ranks = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.show_id, r.rank)):
        ranks[r.show_id].append((r.rank, -r.similarity))
    assert all([n for n, _ in own] == list(range(1, len(own) + 1)) and own == sorted(own, key=lambda x: x[1])
               for own in ranks.values())
    best = sum(sum(sorted(others.values(), reverse=True)[:10]) for others in true.values())
    assert share * best <= sum(r.similarity for r in rows) <= best * 1.0001


def test_similar_rows_of_odd_tables(spark):
    rows = [("a", ["x", "y"]), ("b", ["x", "y"]), ("c", ["x"]), ("d", []), ("e", None), (None, ["x"]), ("f", ["z"])]
    items = spark.createDataFrame(rows, "name string, features array<string>")
    found = similar.most_similar(items, "name", "features").collect()
    assert {(r.name, r.other) for r in found} == {("a", "b"), ("b", "a"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "b")}
    assert all(r.similarity == pytest.approx(1) for r in found if r.name == "a" and r.rank == 1)
    assert similar.most_similar(items.limit(0), "name", "features").count() == 0


def test_groups_that_are_compared_together_stay_apart():
    one = {"length": 1.0, "keys": np.array([7]), "weights": np.array([1.0]), "part": 0}
    batch = pd.DataFrame([{"item": item, "feature": feature, **one} for item, feature in zip("acbde", [1, 2, 1, 2, 3], strict=True)])
    found = similar._nearest(10)(batch)
    assert set(zip(found["item"], found["other"], strict=True)) == {("a", "b"), ("b", "a"), ("c", "d"), ("d", "c")}


def test_picks_are_new_to_each_reviewer_and_hit_later_reviews(spark, data_root):
    folder, cutoff = os.path.join(data_root, "sf0.1"), 1293840000
    before, after, reviewed = defaultdict(set), defaultdict(set), {}
    for r in read_table(spark, folder, "reviews").select("Id", "UserId", "ProductId", "Time").collect():
        (before if int(r.Time) < cutoff else after)[r.UserId].add(r.ProductId)
        if int(r.Time) < cutoff:
            reviewed[r.Id] = r.ProductId
    popular = [p for p, _ in Counter(reviewed.values()).most_common()]
    plain = sum(p in after[u] for u, own in before.items() for p in [p for p in popular if p not in own][:10])
    picks = defaultdict(dict)
    for r in recommendations.reviewer_product_picks(spark, folder).collect():
        picks[r.UserId][r.rank] = r.ProductId
    assert picks.keys() == before.keys()
    for user, own in picks.items():
        assert sorted(own) == list(range(1, 11)) and len({*own.values()} - before[user]) == 10
    hits = sum(p in after[u] for u, own in picks.items() for p in own.values())
    print("hits", hits, "of the most reviewed", plain)
    assert plain >= 100 and hits >= 0.8 * plain


def test_picks_where_few_products_are_left(spark):
    pairs = spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "a"), ("w", "c")], "user string, item string")
    found = {(r.user, r.item) for r in recommendations.recommend_unseen(pairs, "user", "item").collect()}
    assert found == {("u", "c"), ("v", "b"), ("v", "c"), ("w", "a"), ("w", "b")}
    assert recommendations.recommend_unseen(pairs.limit(0), "user", "item").count() == 0


def test_picks_score_no_user_against_every_item(spark):
    pairs = spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "a"), ("w", "c")], "user string, item string")
    plan = recommendations.recommend_unseen(pairs, "user", "item")._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "MapPartitions" not in plan and "_place" in plan
