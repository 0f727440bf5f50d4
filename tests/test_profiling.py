"""Column profiles against plain counts."""

from __future__ import annotations

import json

import pytest

from sparkprep.plans import profiling
from sparkprep.sources.parquet import read_table


def test_profile_tells_nested_values_apart(spark):
    rows = [
        ("", [None], {"a": "1", "b": "2"}, 1.5), (" \r\n", [], {"b": "2", "a": "1"}, 1.5), (None, [None, "x"], None, None),
        ("x", ["x", None], {}, 0.0), ("x", ["x"], {}, None),
    ]
    df = spark.createDataFrame(rows, "`a.b` string, list array<string>, map map<string,string>, number double")
    found = {r.column_name: tuple(r)[1:] for r in profiling.profile(df).collect()}
    assert found == {"a.b": (5, 1, 2, 3), "list": (5, 0, None, 5), "map": (5, 1, None, 2), "number": (5, 2, None, 2)}


def test_profile_of_an_empty_table(spark):
    found = profiling.profile(spark.createDataFrame([], "a string, b long")).collect()
    assert [tuple(r) for r in found] == [("a", 0, 0, 0, 0), ("b", 0, 0, None, 0)]


@pytest.mark.parametrize("table", ["reviews", "prizes", "card_holders", "recipes"])
def test_profile_of_sample_tables(spark, sf001, table):
    df = read_table(spark, sf001, table)
    rows = [r.asDict(recursive=True) for r in df.collect()]
    for r in profiling.profile(df).collect():
        values = [row[r.column_name] for row in rows]
        filled = [v for v in values if v is not None]
        distinct = len({json.dumps(v, sort_keys=True, default=str) for v in filled})
        assert (r.rows, r.nulls) == (len(values), len(values) - len(filled))
        assert r.blanks == (sum(not v.strip(" \t\r\n") for v in filled) if dict(df.dtypes)[r.column_name] == "string" else None)
        assert abs(r.distinct_values - distinct) <= 0.1 * distinct


def test_raw_tables_profile_has_every_column(spark, sf0001):
    found = profiling.raw_tables_profile(spark, sf0001).collect()
    expected = {(t, c) for t in profiling.RAW_TABLES for c in read_table(spark, sf0001, t).columns}
    assert len(found) == len(expected) and {(r.table_name, r.column_name) for r in found} == expected
