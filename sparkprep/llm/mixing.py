"""Mix sources to target weights by Efraimidis-Spirakis sampling: whole epochs first, then a weighted sample.

Every document draws an exponential key whose rate is its quality weight.  Sorted by key, a source's documents are a
weighted sample without replacement at every length, so taking them in that order until a word budget is reached
samples in proportion to quality.  Keys come from a hash of the document id: reruns agree.

No source is sorted in one task.  Keys are first summed in slices of their range; only the slice in which the budget
runs out is sorted, and it holds about ``SLICE_ROWS`` rows however large the source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkprep.sources.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Shares of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source counts for more than this many times its own size.
MAX_EPOCHS = 3
SLICE_ROWS = 10_000
#: Up to so many sources, what is known about each is sent to all tasks, so that no task gets a whole source to join.
SENT_SOURCES = 50_000


def n_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """Rate between 1 and 2: higher the closer a text's words are to a usual length of about six characters."""
    mean = F.char_length(text) / F.greatest(size, F.lit(1))
    return 1 + F.exp(-F.abs(F.coalesce(mean, F.lit(0.0)) - 6.5) / 4)


def sampling_key(doc_id: Column, weight: Column) -> Column:
    """Exponential variate with the given rate, fixed by the document id."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def source_targets(sources: DataFrame) -> DataFrame:
    """``sources`` (source, source_size, ...; a row each) with ``target``: words that each contributes to the mix.

    All targets together are the size of all sources.  They are in proportion to the sources' weights, except that a
    source stops at ``MAX_EPOCHS`` times its size and the excess goes to the others by weight.  Sources are ranked by
    name, null last, to get their weights.

    The targets that solve this are ``min(cap, level * weight)`` for one common level.  In order of ``cap / weight`` the
    capped sources come first, so the level follows from running sums.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    ranked = ranked.withColumn("weight", weights[F.col("rank") % len(WEIGHTS)].cast("double")).withColumn(
        "cap", F.col("source_size") * float(MAX_EPOCHS))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    total, weight = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        weight - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    # The running estimate rises until the last capped source is behind, then falls.
    fits = ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return fits.withColumn("target", F.least("cap", F.col("level") * F.col("weight"))).drop("rank", "weight", "cap", "level")


def key_slice() -> Column:
    """Slice of the key range: keys are exponential with rates between 1 and 2, so slices have about equal rows."""
    return F.floor((1 - F.exp(-1.5 * F.col("key"))) * F.ceil(F.col("n") / SLICE_ROWS))


def plan_mix(keyed: DataFrame) -> DataFrame:
    """Per source: source_size, target, whole ``epochs`` and the key and id up to which one more copy is taken.

    ``keyed`` has doc_id, source, size and key.  Sources match null with null.  The sample ends with the document that
    brings the source nearest to its target.
    """
    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = source_targets(sources).withColumn(
        "epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    sources = materialize(sources)
    send = few(sources)
    sliced = join_source(keyed, sources.select("source", "rest", "n"), send=send).withColumn("slice", key_slice())
    order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("source", "slice", "rest").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(order), F.lit(0)))
    last = slices.where("before <= rest and rest < before + words").select("source", "slice", "before")
    within = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("before") + F.sum("size").over(within)
    cut = (
        join_source(sliced, last, "slice", send=send).withColumn("upto", upto)
        .where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source").agg(F.max(F.struct("key", "doc_id")).alias("cut"))
    )
    whole = last.select("source", F.col("slice").alias("last_slice"))
    plan = join_source(join_source(sources, whole, how="left"), cut, how="left")
    return materialize(plan.select("source", "source_size", "target", "epochs", "n", "last_slice", "cut"))


def few(sources: DataFrame) -> bool:
    """Whether a table of sources is small enough to be sent to all tasks."""
    return sources.count() <= SENT_SOURCES


def join_source(left: DataFrame, right: DataFrame, *also: str, how: str = "inner", send: bool = False) -> DataFrame:
    """Join on source, where null equals null, and on the columns ``also``; keeps the columns of ``left`` first.

    ``right`` has a row for each source at most.  With ``send`` all tasks get it; else Spark splits large sources as it joins.
    """
    right = F.broadcast(right) if send else right
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in ("source", *also)})
    match = F.col("source").eqNullSafe(F.col("_source"))
    for c in also:
        match &= F.col(c) == F.col(f"_{c}")
    return left.join(renamed, match, how).drop("_source", *(f"_{c}" for c in also))


def copies() -> Column:
    """How often the mix holds a document, given its key and the columns of ``plan_mix``."""
    sliced = key_slice()
    more = (sliced < F.col("last_slice")) | (
        (sliced == F.col("last_slice")) & (F.struct("key", "doc_id") <= F.col("cut")))
    return (F.col("epochs") + F.when(more, 1).otherwise(0)).cast("long")


def keyed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``size`` (words) and ``key``."""
    return docs.withColumn("size", n_words(F.col("text"))).withColumn(
        "key", sampling_key(F.col("doc_id"), quality_weight(F.col("text"), F.col("size"))))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words of it that the mix takes, copies counted.

    ``docs`` needs doc_id, text and source.  Null texts have size 0; null is a source of its own; rows with the same id
    share a key and stay or go together.  A document is taken ``MAX_EPOCHS`` times at most.
    """
    keyed = materialize(keyed_documents(docs.select("doc_id", "text", "source")).drop("text"))
    plan = plan_mix(keyed)
    return join_source(keyed, plan, send=few(plan)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix holds them, with all their columns unchanged."""
    columns = [F.col(f"doc.{c}").alias(c) for c in docs.columns]
    keyed = materialize(keyed_documents(docs.select("doc_id", "text", "source")).drop("text"))
    whole = keyed_documents(docs.select("doc_id", "text", "source", F.struct("*").alias("doc")))
    plan = plan_mix(keyed)
    held = join_source(whole, plan, send=few(plan)).withColumn("copies", copies())
    return held.where("copies > 0").select(F.explode(F.sequence(F.lit(1), "copies")), *columns).drop("col")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole corpus and report what each document contributes."""
    return mix_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
