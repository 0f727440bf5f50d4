"""Streaming jobs on small hand-built feeds: files arrive in order and the query restarts between them."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import types as T

from sparkprep.streaming import jobs

SCHEMA = T.StructType(
    [T.StructField("Transaction_ID", T.StringType()), T.StructField("v", T.StringType()), T.StructField("received_at", T.TimestampType())]
)
T0 = dt.datetime(2016, 1, 1, 12, 0, 0)


def _feed(spark, folder, batches):
    """Write each batch as its own Parquet file, in order."""
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run_dedup(spark, scratch_dir, batches, horizon=None, restart_after=1):
    source, target, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    _feed(spark, source, batches[:restart_after])
    jobs.start_dedup_sink(spark, source, SCHEMA, target, ckpt, horizon_seconds=horizon).awaitTermination()
    _feed(spark, source, batches[restart_after:])
    jobs.start_dedup_sink(spark, source, SCHEMA, target, ckpt, horizon_seconds=horizon).awaitTermination()
    return sorted((r["Transaction_ID"], r["v"], r["received_at"]) for r in jobs.read_batches(spark, target).collect())


def _batches():
    later = T0 + dt.timedelta(minutes=30)
    return [
        # Batch 1: an identical copy, and a copy of "b" redelivered half an hour later in the same batch,
        # written before the original.
        [("a", "1", T0), ("a", "1", T0), ("b", "late", later), ("b", "2", T0)],
        # Batch 2: a redelivery of "a" two hours later and a new transaction.
        [("a", "again", T0 + dt.timedelta(hours=2)), ("c", "3", T0 + dt.timedelta(hours=3))],
        # Batch 3: "c" again ten days later.
        [("c", "much later", T0 + dt.timedelta(days=10))],
    ]


def test_dedup_keeps_earliest_copy_across_batches_and_restarts(spark, scratch_dir):
    assert _run_dedup(spark, scratch_dir, _batches()) == [
        ("a", "1", T0), ("b", "2", T0), ("c", "3", T0 + dt.timedelta(hours=3))
    ]


def test_dedup_with_horizon_forgets_copies_beyond_it(spark, scratch_dir):
    got = _run_dedup(spark, scratch_dir, _batches(), horizon=86400, restart_after=2)
    assert got == [
        ("a", "1", T0), ("b", "2", T0), ("c", "3", T0 + dt.timedelta(hours=3)),
        ("c", "much later", T0 + dt.timedelta(days=10)),
    ]


def test_feed_ingest_splits_good_and_cut_messages(spark, scratch_dir):
    source, target, quarantine, ckpt = (os.path.join(scratch_dir, n) for n in ("msgs", "good", "bad", "ckpt"))
    os.makedirs(source)
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    good = [json.dumps({"id": "x", "n": 1}), json.dumps({"id": "x", "n": 1}), json.dumps({"id": "y", "n": 2})]
    # Made-up truncated message for the test.
    cut = '{"id": "z", "n'
    with open(os.path.join(source, "part-1.json"), "w") as fh:
        fh.write("\n".join(good[:2] + [cut]) + "\n")
    jobs.start_feed_ingest(spark, source, schema, target, quarantine, ckpt).awaitTermination()
    with open(os.path.join(source, "part-2.json"), "w") as fh:
        fh.write(good[2] + "\n")
    jobs.start_feed_ingest(spark, source, schema, target, quarantine, ckpt).awaitTermination()
    assert sorted(tuple(r) for r in jobs.read_batches(spark, target).collect()) == [("x", 1), ("x", 1), ("y", 2)]
    assert [r["raw"] for r in jobs.read_batches(spark, quarantine).collect()] == [cut]


def test_running_word_counts_survive_restart(spark, scratch_dir):
    source, out, ckpt = (os.path.join(scratch_dir, n) for n in ("rev", "wc", "ckpt"))
    schema = T.StructType([T.StructField("Text", T.StringType())])
    spark.createDataFrame([("Tea is good<br />tea",), (None,)], schema).coalesce(1).write.parquet(source)
    jobs.start_word_counts(spark, source, schema, out, ckpt).awaitTermination()
    spark.createDataFrame([("GOOD coffee, good!",)], schema).coalesce(1).write.mode("append").parquet(source)
    jobs.start_word_counts(spark, source, schema, out, ckpt).awaitTermination()
    got = {r["word"]: r["count"] for r in jobs.latest_word_counts(spark, out).collect()}
    assert got == {"tea": 2, "good": 3, "coffee": 1}
