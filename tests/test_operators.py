"""Operators checked against brute-force versions on small built inputs with odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from sparkprep.operators.aggregates import collect_ordered, dedup, pivot_count, quantiles
from sparkprep.operators.graph import connected_components
from sparkprep.operators.nesting import unnest
from sparkprep.operators.windows import number_rows


def test_number_rows_matches_order_with_hot_and_null_groups(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else rng.choice(["a", "b", None])
        day = rng.choice([None, 1, 2, 3, 4, 5])
        rows.append((i % 500, group, day))
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "v int, g string, d int")
    out = number_rows(df.repartition(5), ["g"], ["d"]).collect()
    assert len(out) == len(rows)
    by_group = defaultdict(list)
    for r in out:
        by_group[r["g"]].append(r)
    for g, rs in by_group.items():
        assert sorted(r["row_number"] for r in rs) == list(range(1, len(rs) + 1)), g
        ordered = sorted(rs, key=lambda r: r["row_number"])
        keys = [(-1 if r["d"] is None else r["d"]) for r in ordered]
        assert keys == sorted(keys), g


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    vertices = [f"p{i:03d}" for i in range(200)]
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(150)]
    edges += [("p000", "p001"), ("p001", "p002"), ("p002", "p003"), ("p003", "p004")]  # a chain
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for v in vertices:
        members[find(v)].add(v)
    expected = {}
    for group in members.values():
        if len(group) > 1:
            for v in group:
                expected[v] = min(group)
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert got == expected


def test_dedup_keeps_first_in_order(spark):
    df = spark.createDataFrame(
        [(None, 3, "x"), (None, 1, "y"), ("k", 2, "z"), ("k", 2, "z"), ("k", 5, "w")], "k string, o int, v string"
    )
    got = {(r["k"], r["o"], r["v"]) for r in dedup(df, ["k"], [F.asc("o")]).collect()}
    assert got == {("k", 2, "z"), (None, 1, "y")}
    assert dedup(df, ["k"]).count() == 2


def test_pivot_count_leaves_absent_cells_null(spark):
    df = spark.createDataFrame(
        [("A", "Gold", "t1"), ("A", "Gold", "t1"), ("A", "Gold", "t2"), ("B", "Diamond", "t3"), ("C", "Other", "t4")],
        "f string, s string, t string",
    )
    got = {r["f"]: tuple(r)[1:] for r in pivot_count(df, ["f"], "s", "t", ["Diamond", "Gold", "Platinum"], distinct=True).collect()}
    assert got == {"A": (None, 2, None), "B": (1, None, None), "C": (None, None, None)}


def test_quantiles_meet_rank_bound(spark):
    rng = random.Random(11)
    values = [rng.choice([1, 2, 3, 4, 5, 5, 5, None]) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    present = [v for v in values if v is not None]
    n = len(present)
    for r in quantiles(df, "x", [0.25, 0.5, 0.75], 0.1).collect():
        v, p = r["value"], r["p"]
        assert v in present
        assert sum(x < v for x in present) / n <= p + 0.1
        assert sum(x <= v for x in present) / n >= p - 0.1


def test_collect_ordered_skips_nulls(spark):
    df = spark.createDataFrame([(1, 3, ["c"]), (1, 1, None), (1, 2, []), (2, 9, None)], "a int, id int, kw array<string>")
    got = {r["a"]: r["lists"] for r in df.groupBy("a").agg(collect_ordered(F.col("kw"), F.col("id")).alias("lists")).collect()}
    assert got == {1: [[], ["c"]], 2: []}


def test_unnest_inner_and_outer(spark):
    df = spark.createDataFrame(
        [("x", [{"a": "1"}, None, {"a": "1"}]), ("y", []), ("z", None)], "k string, xs array<struct<a:string>>"
    )
    inner = [(r["k"], r["a"]) for r in unnest(df, "xs", ["a"], ["k"]).collect()]
    outer = [(r["k"], r["a"]) for r in unnest(df, "xs", ["a"], ["k"], outer=True).collect()]
    assert sorted(inner, key=str) == sorted([("x", "1"), ("x", None), ("x", "1")], key=str)
    assert sorted(outer, key=str) == sorted([("x", "1"), ("x", None), ("x", "1"), ("y", None), ("z", None)], key=str)


def test_relational_helpers(spark):
    from sparkprep.operators.relational import derive, preview, project, top_k, where, where_matches

    df = spark.createDataFrame(
        [("red widget", 3, None), ("blue gadget", 5, "x"), ("Red box", 5, "y"), (None, 1, "z")], "name string, n int, t string"
    )
    assert [r[0] for r in where_matches(df, "name", "red|gadget").collect()] == ["red widget", "blue gadget"]
    assert project(df, "n", label="name").columns == ["n", "label"]
    derived = derive(df, n=F.col("n") * 2, twice=F.col("n") * 2)
    assert derived.columns == ["name", "n", "t", "twice"] and derived.first()["n"] == 6
    assert where(df, F.col("n") > 2, F.col("t").isNotNull()).count() == 2
    assert [tuple(r) for r in top_k(df.select("name", "n"), 2, F.desc("n"), F.asc("name")).collect()] == [
        ("Red box", 5), ("blue gadget", 5)
    ]
    assert preview(df, 3).count() == 3 and preview(df, 10).count() == 4


def test_number_rows_with_a_hot_set_of_identical_rows(spark):
    rows = [("hot", 1, "same")] * 2000 + [("hot", i % 3, f"r{i}") for i in range(300)] + [(None, None, "x")] * 5
    df = spark.createDataFrame(rows, "g string, d int, v string").repartition(8)
    out = number_rows(df, ["g"], ["d"]).collect()
    hot = sorted((r for r in out if r["g"] == "hot"), key=lambda r: r["row_number"])
    assert [r["row_number"] for r in hot] == list(range(1, 2301))
    assert [r["d"] for r in hot] == sorted(r["d"] for r in hot)
    assert sorted(r["row_number"] for r in out if r["g"] is None) == [1, 2, 3, 4, 5]


def test_first_received_copy_wins(spark):
    import datetime as dt

    from sparkprep.plans.cards import first_received

    t0 = dt.datetime(2016, 1, 1)
    rows = [("t1", "200", t0 + dt.timedelta(minutes=30)), ("t1", "100", t0), ("t2", "5", t0), ("t2", "5", t0)]
    df = spark.createDataFrame(rows, "Transaction_ID string, Transaction_Value string, received_at timestamp")
    got = sorted((r["Transaction_ID"], r["Transaction_Value"]) for r in first_received(df).collect())
    assert got == [("t1", "100"), ("t2", "5")]
