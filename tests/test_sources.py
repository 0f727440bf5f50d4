"""Readers, writers and managed tables on small hand-written files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.sources.csv import read_csv, read_csv_permissive, split_corrupt
from sparkprep.sources.json import read_json, read_json_permissive
from sparkprep.sources.managed import (
    SchemaConflictError,
    load_table,
    read_table_path,
    replace_table,
    save_table,
    table_location,
)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_csv_quoting_nulls_and_empty_text(spark, scratch_dir):
    path = _write(
        os.path.join(scratch_dir, "with space"),
        "a.csv",
        'id,name,note\n1,,"x"\n2,"",null\n3,"say ""hi"", then","line\nbreak"\n4,café,\n',
    )
    rows = {r["id"]: r for r in read_csv(spark, path).collect()}
    assert rows["1"]["name"] is None and rows["2"]["name"] == ""
    assert rows["2"]["note"] == "null"
    assert rows["3"]["name"] == 'say "hi", then' and rows["3"]["note"] == "line\nbreak"
    assert rows["4"]["name"] == "café" and rows["4"]["note"] is None
    tokens = {r["id"]: r for r in read_csv(spark, path, null_token="null").collect()}
    assert tokens["2"]["note"] is None and tokens["2"]["name"] == ""


def test_csv_declared_schema_checks_header(spark, scratch_dir):
    path = _write(scratch_dir, "t.csv", "id,year,when\n1,2020,x\n2,abc,y\n")
    good = T.StructType([T.StructField("id", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("when", T.StringType())])
    assert [r["year"] for r in read_csv(spark, path, schema=good).orderBy("id").collect()] == [2020, None]
    shifted = T.StructType([T.StructField("id", T.StringType()), T.StructField("when", T.StringType()), T.StructField("year", T.IntegerType())])
    with pytest.raises(Exception):
        read_csv(spark, path, schema=shifted).collect()


def test_corrupt_csv_lines_survive_pruning(spark, scratch_dir):
    # Made-up damaged lines for the test: line 3 is cut short, line 5 has too many fields.
    path = _write(scratch_dir, "c.csv", "a,b,c\n1,2,3\n4,5\n6,7,8\n9,10,11,12\n")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in "abc"])
    df = read_csv_permissive(spark, path, schema)
    assert df.filter(F.col("_corrupt_record").isNotNull()).count() == 2
    assert df.select("a", "_corrupt_record").filter(F.col("_corrupt_record").isNotNull()).count() == 2
    good, bad = split_corrupt(df)
    assert good.count() == 2 and sorted(r[0] for r in bad.collect()) == ["4,5", "9,10,11,12"]


def test_json_multiline_arrays_and_truncated_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "j")
    _write(folder, "a.json", '[\n{"k": "x", "n": 1, "xs": []},\n{"k": "y", "n": null, "xs": null}\n]')
    # Made-up truncated file for the test.
    _write(folder, "b.json", '[\n{"k": "z", "n": 2, "xs": [1')
    df = read_json_permissive(spark, folder, multiline=True, corrupt_column="bad")
    rows = df.collect()
    assert len(rows) == 3
    bad = [r for r in rows if r["bad"] is not None]
    assert len(bad) == 1 and bad[0]["bad"].startswith('[\n{"k": "z"') and bad[0]["k"] is None
    assert df.select("k", "bad").filter(F.col("bad").isNotNull()).count() == 1
    declared = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.StringType())])
    good = read_json(spark, os.path.join(folder, "a.json"), multiline=True, schema=declared).collect()
    assert sorted((r["k"], r["n"]) for r in good) == [("x", "1"), ("y", None)]


def test_save_table_merges_columns_and_rejects_conflicts(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "tables", "people")
    first = spark.createDataFrame([("a", "1", "x")], "name string, age string, Extra string")
    save_table(first, "testns.people", loc)
    second = spark.createDataFrame([("b", "2"), ("c", "3")], "NAME string, age string")
    save_table(second, "testns.people", loc)
    back = read_table_path(spark, table_location(spark, "testns.people"))
    assert back.columns == ["NAME", "age", "Extra"]
    assert sorted((r["NAME"], r["Extra"]) for r in back.collect()) == [("b", None), ("c", None)]
    with pytest.raises(SchemaConflictError):
        save_table(spark.createDataFrame([("d", 4)], "name string, age int"), "testns.people", loc)


def test_replace_table_ignores_stale_folder(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "tables", "stale")
    _write(loc, "part-old.parquet", "not parquet at all")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    replace_table(spark, "testns2.t", schema, loc, namespace_comment="made for a test")
    load_table(spark.createDataFrame([("1", "x")], "b string, a string"), "testns2.t")
    assert [tuple(r) for r in spark.table("testns2.t").collect()] == [("x", "1")]
    replace_table(spark, "testns2.t", schema, loc, namespace_comment="made for a test")
    load_table(spark.createDataFrame([("2", "y")], "b string, a string"), "testns2.t")
    assert [tuple(r) for r in spark.table("testns2.t").collect()] == [("y", "2")]


def test_json_permissive_when_nothing_parses(spark, scratch_dir):
    # Made-up truncated documents for the test.
    folder = _write(os.path.join(scratch_dir, "allbad"), "a.json", '[{"k": 1')
    _write(folder, "b.json", '{"k": ')
    df = read_json_permissive(spark, folder, multiline=True, corrupt_column="bad")
    assert df.columns == ["bad"] and sorted(r["bad"] for r in df.collect()) == ['[{"k": 1', '{"k": ']


def test_save_table_from_a_fresh_session_merges_with_files_left_behind(spark, scratch_dir):
    import subprocess
    import sys
    import textwrap

    import sparkprep

    root = os.path.dirname(os.path.dirname(os.path.abspath(sparkprep.__file__)))
    loc = os.path.join(scratch_dir, "tables", "shared")
    first = spark.createDataFrame([("a", "1", "old")], "name string, age string, legacy string")
    save_table(first, "freshns.people", loc)
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {root!r})
        from pyspark.sql import SparkSession
        from sparkprep.sources.managed import save_table
        spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
                 .config("spark.sql.warehouse.dir", {os.path.join(scratch_dir, "wh2")!r}).getOrCreate())
        assert not spark.catalog.tableExists("freshns.people")
        save_table(spark.createDataFrame([("b", "2")], "name string, age string"), "freshns.people", {loc!r})
        spark.stop()
        """
    )
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    back = spark.read.parquet(loc)
    assert back.columns == ["name", "age", "legacy"]
    assert [tuple(r) for r in back.collect()] == [("b", "2", None)]


def test_late_rows_rewrite_only_their_partitions(spark, scratch_dir):
    import glob
    import os

    from sparkprep.sources.managed import add_to_partitions, read_partitions, write_partitions

    def frame(*rows):
        return spark.createDataFrame(rows, "id long, value string, day string").selectExpr("id", "value", "CAST(day AS DATE) AS day")

    def files():
        return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{table}/*/*.parquet")}

    table = os.path.join(scratch_dir, "days")
    write_partitions(frame((1, "a", "2020-01-01"), (2, "b", "2020-01-02"), (3, "c", None)), table, "day")
    first = files()
    late = frame((1, "changed", "2020-01-02"), (4, "d", "2020-01-02"), (5, "e", None), (6, "f", "2020-01-03"))
    add_to_partitions(late, table, "id", "day")
    second = files()
    assert {p for p in first if "2020-01-01" in p} == {p for p in second if "2020-01-01" in p and first.get(p) == second[p]}
    add_to_partitions(late, table, "id", "day")
    assert files() == second
    found = [(r.id, r.value, str(r.day)) for r in read_partitions(spark, table, late.schema).orderBy("id").collect()]
    assert found == [(1, "a", "2020-01-01"), (2, "b", "2020-01-02"), (3, "c", "None"), (4, "d", "2020-01-02"), (5, "e", "None"),
                     (6, "f", "2020-01-03")]
