"""Property tests of the distributed algorithms against direct computations on random inputs."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparkprep.operators.graph import connected_components
from sparkprep.operators.windows import number_rows

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

GROUPS = st.sampled_from(["a", "b", "hot", None])
ROWS = st.lists(st.tuples(GROUPS, st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 3)), min_size=1, max_size=80)


@SLOW
@given(rows=ROWS, parts=st.integers(1, 9))
def test_number_rows_is_a_per_group_ranking(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, d int, v int").repartition(parts)
    out = number_rows(df, ["g"], ["d"]).collect()
    assert sorted((r["g"] or "", r["d"] if r["d"] is not None else -1, r["v"]) for r in out) == sorted(
        (g or "", d if d is not None else -1, v) for g, d, v in rows
    )
    by_group = defaultdict(list)
    for r in out:
        by_group[r["g"]].append(r)
    for rs in by_group.values():
        rs.sort(key=lambda r: r["row_number"])
        assert [r["row_number"] for r in rs] == list(range(1, len(rs) + 1))
        keys = [-1 if r["d"] is None else r["d"] for r in rs]
        assert keys == sorted(keys)


EDGES = st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=60)


@SLOW
@given(edges=EDGES)
def test_components_are_minimum_labels_of_connected_vertices(spark, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    linked = {v for a, b in edges if a != b for v in (a, b)}
    expected = {v: find(v) for v in linked}
    df = spark.createDataFrame([(f"{a:02d}", f"{b:02d}") for a, b in edges], "u string, v string")
    got = {int(r["vertex"]): int(r["component"]) for r in connected_components(df).collect()}
    assert got == expected
