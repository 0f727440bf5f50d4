"""Physical-plan properties: pushdown, pruning, join rewrites, group limits and JVM-only execution."""

from __future__ import annotations

import inspect

import pytest

from sparkprep.plans import cards, catalogue, prizes, questions, recipes, reviews

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_release_year_filter_reaches_the_scan(spark, sf001):
    plan = _plan(catalogue.titles_released_after(spark, sf001))
    assert "PushedFilters: [IsNotNull(release_year), GreaterThan(release_year,2020)]" in plan


def test_report_reads_only_needed_columns(spark, sf001):
    plan = _plan(catalogue.title_release_report(spark, sf001))
    assert "ReadSchema: struct<show_id:string,country:string,date_added:string>" in plan
    assert "partial_count" in plan


def test_left_join_then_not_null_becomes_inner(spark, sf001):
    plan = _plan(cards.flagged_txns(spark, sf001))
    assert "LeftOuter" not in plan and "Inner" in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(catalogue.top_countries(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(reviews.review_top_words(spark, sf001))


def test_first_per_key_limits_before_the_shuffle(spark, sf001):
    for df in (reviews.product_top_review(spark, sf001), reviews.review_dedup(spark, sf001)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


BATCH_JOBS = [
    (mod, name)
    for mod in (catalogue, reviews, prizes, questions, recipes, cards)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
    and name not in ("product_variant_groups", "review_vectors_export")
]


@pytest.mark.parametrize("mod,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_jobs_run_without_python_workers(spark, sf001, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_country_numbering_windows_over_partition_slices(spark, sf001):
    plan = _plan(catalogue.title_country_sequence(spark, sf001))
    windows = [line for line in plan.splitlines() if "row_number()" in line and "windowspecdefinition" in line]
    assert windows, plan
    assert all("_pid" in line for line in windows)


def test_name_variants_send_no_keyed_names_to_the_driver(spark, sf001):
    plan = _plan(catalogue.director_name_variants(spark, sf001))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
