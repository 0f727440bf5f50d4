"""Streaming jobs: deduplicating sink, running fraud counts, running word counts, feed ingest, daily windows, followed views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkprep.functions.dates import parse_short_date, utc_date, utc_midnight, wall_micros
from sparkprep.functions.values import decimal_value
from sparkprep.plans.reviews import with_tokens


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Files arriving in ``path`` as a stream, oldest first; ``max_files_per_trigger`` bounds each batch."""
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def first_arrivals(
    stream: DataFrame, key: str, event_time: str, horizon_seconds: int | None = None
) -> DataFrame:
    """Per key: its earliest copy so far (by ``event_time``) and the first and last micro-batch it appeared in.

    Written as a streaming aggregation, so it runs in the JVM with Spark's keyed state store.  In update mode
    each micro-batch emits only the groups it touched; a key is new in that batch exactly when ``first_batch``
    equals ``last_batch`` (``current_timestamp`` is the micro-batch's timestamp inside a streaming query, and
    is kept in the offset log, so a replayed batch sees the same value; successive batches start at distinct
    milliseconds, since each takes longer than that to run).  Copies of a key that share the earliest
    ``event_time`` must be identical: any one of them is kept.

    Without ``horizon_seconds`` the state holds one entry per distinct key for the life of the query (use the
    RocksDB state store provider so it lives on local disk).  With a horizon H the state is bounded: groups
    are (key, sliding window of length 2H sliding by H), so two copies less than H apart always share a
    window, and the watermark (H behind the latest event time) evicts windows once they close.  Copies more
    than H apart are then treated as separate arrivals; rows more than H behind the latest event time seen in
    earlier batches are dropped as late.  Use :func:`new_arrivals` on either form.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in stream.columns])
    stamped = stream.select(
        F.col(key), F.col(event_time).alias("_t"), row.alias("row"), F.current_timestamp().alias("_batch")
    )
    groups = [F.col(key)]
    if horizon_seconds is not None:
        stamped = stamped.withWatermark("_t", f"{horizon_seconds} seconds")
        groups.append(F.window("_t", f"{2 * horizon_seconds} seconds", f"{horizon_seconds} seconds").alias("_w"))
    return stamped.groupBy(*groups).agg(
        F.min_by("row", "_t").alias("row"),
        F.min("_t").alias("_t"),
        F.min("_batch").alias("first_batch"),
        F.max("_batch").alias("last_batch"),
    )


def new_arrivals(batch: DataFrame) -> DataFrame:
    """The rows of :func:`first_arrivals` output that are new in this micro-batch, as the original columns.

    With a horizon a key arrives in several windows; it is new only when every window it touched is new, and
    its earliest copy across those windows is kept.
    """
    new = F.col("first_batch") == F.col("last_batch")
    if "_w" not in batch.columns:
        return batch.filter(new).select("row.*")
    key = [c for c in batch.columns if c not in ("_w", "row", "_t", "first_batch", "last_batch")]
    per_key = batch.groupBy(*key).agg(F.min(new).alias("_new"), F.min_by("row", "_t").alias("row"))
    return per_key.filter("_new").select("row.*")


def start_dedup_sink(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    key: str = "Transaction_ID",
    event_time: str = "received_at",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    horizon_seconds: int | None = None,
) -> StreamingQuery:
    """Stream files from ``source`` into ``target``, keeping each key's earliest copy and dropping the rest.

    The stream must deliver a key's earliest copy no later than its other copies (for example, files in
    arrival order).  Redeliveries arriving in any later batch are dropped, however much later, or within
    ``horizon_seconds`` when a horizon bounds the state (see :func:`first_arrivals`).  Each batch's new rows
    go to ``target/batch_id=<n>`` with overwrite, so a replayed batch replaces its own output.
    """
    stream = read_file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_arrivals(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = (
        first_arrivals(stream, key, event_time, horizon_seconds)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return _trigger(writer, available_now).start()


def start_fraud_counts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    flags: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    horizon_seconds: int | None = None,
) -> StreamingQuery:
    """Running per-segment totals over the transaction stream, each transaction counted once (first copy).

    Every micro-batch joins its newly seen transactions to the fixed fraud flags and writes that batch's
    per-segment increments to ``output/batch_id=<n>``; :func:`running_totals` adds the increments up.  The
    keyed state of :func:`first_arrivals` carries what was seen across batches.
    """
    stream = read_file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    flagged_ids = flags.select("Transaction_ID").distinct().withColumn("_flag", F.lit(1))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        txns = new_arrivals(batch).join(flagged_ids, "Transaction_ID", "left")
        increments = txns.groupBy("Transaction_Segment").agg(
            F.count(F.lit(1)).alias("txns"),
            F.count("_flag").alias("flagged"),
            F.sum(decimal_value("Transaction_Value")).alias("value_sum"),
        )
        increments.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (
        first_arrivals(stream, "Transaction_ID", "received_at", horizon_seconds)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return _trigger(writer, available_now).start()


def running_totals(spark: SparkSession, output: str) -> DataFrame:
    """The per-segment totals so far: the sum of every batch's increments."""
    return read_batches(spark, output).groupBy("Transaction_Segment").agg(
        F.sum("txns").alias("txns"), F.sum("flagged").alias("flagged"), F.sum("value_sum").alias("value_sum")
    )


def start_word_counts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    text: str = "Text",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running corpus word counts (non-stop words of cleaned text) as reviews arrive.

    Update mode: each micro-batch writes only the words it changed, with their new totals, to
    ``output/batch_id=<n>`` (overwrite, so a replayed batch replaces its own output); the full table is never
    rewritten per batch.  :func:`latest_word_counts` reads the current counts.
    """
    reviews = read_file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    words = with_tokens(reviews.select(text), text).select(F.explode("filtered_words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}"))
    )
    return _trigger(writer, available_now).start()


def latest_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current running counts: totals only grow, so each word's largest written total is its latest."""
    return read_batches(spark, output).groupBy("word").agg(F.max("count").alias("count"))


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    quarantine: str,
    checkpoint: str,
    corrupt_column: str = "raw",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse JSON messages against ``schema``; good rows go to ``target``, unparsable ones to ``quarantine``.

    Each batch is written to ``batch_id=<n>`` folders under both outputs with overwrite, so a batch replayed
    after a restart replaces its own files and no message is lost or repeated.
    """
    full = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    messages = read_file_stream(
        spark, source, full, "json", max_files_per_trigger, mode="PERMISSIVE", columnNameOfCorruptRecord=corrupt_column
    )
    names = schema.fieldNames()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        try:
            good = parsed.filter(F.col(corrupt_column).isNull()).select(*names)
            bad = parsed.filter(F.col(corrupt_column).isNotNull()).select(corrupt_column)
            good.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by a ``foreachBatch`` job (the batch-id folder column dropped)."""
    return spark.read.parquet(path).drop("batch_id")


def start_daily_windows(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    lateness: str = "3 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily transaction counts and value totals by transaction date, each transaction counted once.

    Each micro-batch writes what it adds to each day to ``output/batch_id=<n>``, so open days show at once;
    :func:`daily_totals` adds the increments up.  The watermark trails the latest transaction date of earlier batches by
    ``lateness``: rows of older days are dropped as late, and the state that tells redeliveries of a day is then freed.
    A transaction counts with the value of its first-received copy, which must not arrive after the others.
    """
    txns = read_file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    dated = txns.select(
        "Transaction_ID",
        "received_at",
        utc_midnight(parse_short_date("Transaction_Date")).alias("event_time"),
        decimal_value("Transaction_Value").alias("value"),
        F.current_timestamp().alias("_batch"),
    ).filter(F.col("event_time").isNotNull())
    firsts = (
        dated.withWatermark("event_time", lateness)
        .groupBy("Transaction_ID", "event_time")
        .agg(F.min_by("value", "received_at").alias("value"), F.min("_batch").alias("first"), F.max("_batch").alias("last"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first") == F.col("last")).groupBy(utc_date("event_time").alias("txn_date"))
        increments = new.agg(F.count(F.lit(1)).alias("txns"), F.sum("value").alias("total"))
        increments.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


def daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals per day so far: the sum of every batch's increments."""
    return read_batches(spark, output).groupBy("txn_date").agg(F.sum("txns").alias("txns"), F.sum("total").alias("total"))


def start_view_clicks(
    spark: SparkSession,
    views: str,
    clicks: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    within: str = "10 minutes",
    lateness: str = "1 hour",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Join a stream of views with one of clicks: each view with the same user's later clicks ``within`` a time.

    Both folders hold events (event_id, user_id, ts).  Rows may arrive up to ``lateness`` after later ones of their own stream.
    The watermark follows the stream that is behind, so neither loses rows when the other runs ahead; views and clicks too old
    to match what can still come leave the state.  Each batch's pairs go to ``target/batch_id=<n>`` with overwrite.
    """
    def side(path: str, name: str) -> DataFrame:
        events = read_file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
        return events.select(
            F.col("user_id").alias(f"{name}_user"), F.col("event_id").alias(f"{name}_id"),
            F.timestamp_micros(wall_micros("ts")).alias(f"{name}_at"),
        ).where(F.col(f"{name}_user").isNotNull() & F.col(f"{name}_at").isNotNull()).withWatermark(f"{name}_at", lateness)

    pairs = side(views, "view").join(side(clicks, "click"), F.expr(
        f"view_user = click_user AND click_at > view_at AND click_at <= view_at + INTERVAL {within}"))
    seconds = (F.unix_micros("click_at") - F.unix_micros("view_at")) / 1_000_000
    found = pairs.select(F.col("view_user").alias("user_id"), "view_id", "click_id", seconds.alias("seconds"))
    writer = (
        found.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}"))
    )
    return _trigger(writer, available_now).start()
