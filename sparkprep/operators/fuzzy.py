"""Pairs of texts that few edits turn into each other, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts up to this many characters are found by what is left of them, longer ones by their thirds.
SHORT = 40


def _remains(name: Column) -> Column:
    """Hashes of a text and of all that is left of it without any one or two of its characters."""
    n = F.length(name)

    def without(i: Column, j: Column) -> Column:
        between = F.substring(name, i + 1, j - i - 1)
        return F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), between, F.substring(name, j + 1, n)))

    shorter = F.flatten(F.transform(F.sequence(F.lit(1), n), lambda i: F.transform(F.sequence(i, n), lambda j: without(i, j))))
    return F.array_distinct(F.array_append(shorter, F.xxhash64(name)))


def _third(name: Column, n: Column, k: int, shift: int = 0) -> Column:
    """Hash of the ``k``-th third of a text of ``n`` characters, read ``shift`` characters further on."""
    start, end = F.floor(n * k / 3), F.floor(n * (k + 1) / 3)
    return F.xxhash64(n, F.lit(k), F.substring(name, (start + shift + 1).cast("int"), (end - start).cast("int")))


def within_two_edits(names: DataFrame, name: str) -> DataFrame:
    """All pairs of different texts in ``name`` that at most two edits turn into each other: ``name_a`` (the smaller by code
    points), ``name_b`` and ``edits`` (1 or 2).

    An edit inserts, deletes or replaces one character.  Nulls are left out and repeated texts are one.  Two such texts are
    equal once the right two characters at most are taken from each, so short ones meet under what is left of them; a
    common ending or word alone brings none together.  Long texts, which have too many such remains, meet where a third of
    the shorter one is found in the other: two edits leave at least one of three thirds as it was.

    A text has hundreds of keys, so the keyed rows are far larger than the texts that their size is estimated from.  They
    are therefore always joined by sorting, never sent whole to the driver and every executor.
    """
    texts = names.select(F.col(name).alias("name")).where("name is not null").distinct()
    # Spark would leave so few bytes to one task, which would then write all their keys.
    texts = texts.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("name"))
    n = F.length("name")
    remains = texts.where((n > 0) & (n <= SHORT)).select("name", F.explode(_remains(F.col("name"))).alias("key"))
    thirds = texts.where(n > SHORT - 2).select(
        "name", F.explode(F.array(*[_third(F.col("name"), n, k) for k in range(3)])).alias("key"))
    places = texts.where(n > SHORT).select("name", F.explode(F.array_distinct(F.array(*[
        _third(F.col("name"), n - less, k, shift) for less in range(3) for k in range(3) for shift in range(-2, 3)
    ]))).alias("key"))
    # The empty text is no key of its own: it is at most two edits from texts of one or two characters.
    empty = texts.where(n == 0).select("name", F.xxhash64("name").alias("key"))
    remains = remains.unionByName(empty)

    def met(some: DataFrame, others: DataFrame) -> DataFrame:
        both = some.alias("a").join(others.alias("b").hint("merge"), "key").where("a.name != b.name")
        return both.select(F.least("a.name", "b.name").alias("name_a"), F.greatest("a.name", "b.name").alias("name_b"))

    pairs = met(remains, remains).unionByName(met(thirds, places)).distinct()
    edits = F.levenshtein("name_a", "name_b", 2)
    return pairs.withColumn("edits", edits).where("edits between 1 and 2")
