"""Merkle manifest of a corpus: one digest for all documents, and for each document a proof that it is part of it.

Documents are the leaves of one tree for each source, and the sources' subroots those of a tree above them.  A parent is
the digest of its children's digests, ``FANOUT`` at a time.  Aggregates on the slot of a child spread the children of a
parent into columns: all columns in a row are hashed into the parent, and without a child's own column they are its
siblings, which is what a proof holds.

A tree is climbed ``LEVELS`` levels at a time.  All nodes below one node so many levels higher are shuffled into one
partition and sorted once; every level then is a window over the same order.  The next pass has one row for each of those
upper nodes, so a source of any size is spread evenly and takes few passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkprep.sources.storage import materialize

FANOUT = 3
#: Levels in one pass: a partition holds whole groups of ``FANOUT ** LEVELS`` nodes.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    """SHA-256 of texts one after the other as lowercase hex; nulls are skipped."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value that can't run into the next one: its number of UTF-8 bytes, a colon and itself; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def record_digest(**changed: Column) -> Column:
    """Digest of a document's ``FIELDS``, some of them ``changed``."""
    return digest(*(field(changed.get(name, F.col(name))) for name in FIELDS))


def number_nodes(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``number`` (from 0 in ``order`` within each ``tree``) and ``n`` (nodes of the tree).

    Nodes are sorted over all partitions.  Where a tree begins in each partition follows from counts alone, so no task
    sorts a whole tree.
    """
    keys = ["tree", *order]
    placed = materialize(
        nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    parts = placed.groupBy("tree", part.alias("part")).agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("n"))
    return (
        placed.withColumn("part", part).join(parts, ["tree", "part"])
        .withColumn("number", F.col("place") + F.col("shift")).drop("part", "place", "shift")
    )


def climb(nodes: DataFrame, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """``nodes`` (tree, number, n, hash, ...) with ``upper`` (number of the node ``levels`` levels higher), ``steps`` (its
    siblings on each level up to there) and ``top`` (the digest of that node, or of the tree's root if it lies lower)."""
    above = [f"above_{level}" for level in range(levels, 0, -1)]
    rows = nodes.withColumns({f"above_{k}": F.expr(f"number div {fanout**k}") for k in range(1, levels + 1)})
    rows = rows.repartition("tree", above[0]).sortWithinPartitions("tree", *above).withColumn("top", F.col("hash"))
    steps = []
    for level in range(levels):
        family = Window.partitionBy("tree", *above[: levels - level])
        slot = F.col(f"above_{level}" if level else "number") % fanout
        children = [f"child_{k}" for k in range(fanout)]
        rows = rows.withColumns({c: F.max(F.when(slot == k, F.col("top"))).over(family) for k, c in enumerate(children)})
        siblings = [F.concat_ws("", *(F.when(side(slot, k), F.col(c)) for k, c in enumerate(children)))
                    for side in (lambda s, k: s > k, lambda s, k: s < k)]
        unfinished = F.col("n") > fanout**level  # more than one node is left on this level
        steps.append(f"step_{level}")
        rows = rows.withColumns({
            steps[-1]: F.when(unfinished, F.struct(siblings[0].alias("before"), siblings[1].alias("after"))),
            "top": F.when(unfinished, digest(*map(F.col, children))).otherwise(F.col("top")),
        }).drop(*children)
    return rows.withColumn("steps", F.filter(F.array(*steps), lambda s: s.isNotNull())).withColumnRenamed(
        above[0], "upper").drop(*above[1:], *steps)


def proofs(nodes: DataFrame, beyond: Callable[[DataFrame], DataFrame], fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """``nodes`` (tree, number, n, hash, ...) with ``subroot`` (of their tree), ``steps`` and ``root``.

    ``beyond`` gets each tree's root (tree, hash) and returns tree, ``more`` steps from there on, and the ``root``.
    """
    low = climb(nodes, fanout, levels)
    width = fanout**levels
    tops = materialize(low.where(F.col("number") % width == 0).select(
        "tree", F.col("upper").alias("number"), F.ceil(F.col("n") / width).alias("n"), F.col("top").alias("hash")))
    if tops.where("n > 1").isEmpty():
        high = tops.withColumn("subroot", F.col("hash")).join(beyond(tops.select("tree", "hash")), "tree")
    else:
        high = proofs(tops, beyond, fanout, levels).withColumnRenamed("steps", "more")
    high = high.select("tree", F.col("number").alias("upper"), "subroot", "more", "root")
    return low.join(high, ["tree", "upper"]).withColumn("steps", F.concat("steps", "more")).drop("upper", "top", "more")


def fold(hash: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(steps, hash, lambda node, step: digest(step["before"], node, step["after"]))


def build_manifest(leaves: DataFrame, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """``leaves`` (doc_id, source, hash, ...) with ``subroot``, ``root`` and ``steps``: siblings before and after the own node,
    level by level up to the root.

    Leaves of a source are in order of id, then digest, nulls first.  Sources are in order of their names' bytes, null first.
    Repeated rows are leaves of their own.
    """
    # Names get a sign in front, so that null can be an empty one and joins compare plain values.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))

    def whole(tops: DataFrame) -> DataFrame:
        return tops.select("tree", F.array().cast(f"array<{STEP}>").alias("more"), F.col("hash").alias("root"))

    def sources(tops: DataFrame) -> DataFrame:
        subroots = number_nodes(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), "name")
        return proofs(subroots, whole, fanout, levels).select(F.col("name").alias("tree"), F.col("steps").alias("more"), "root")

    return proofs(number_nodes(leaves.withColumn("tree", tree), "doc_id", "hash"), sources, fanout, levels).drop("tree", "number", "n")


def verify_documents(docs: DataFrame, received: Column) -> DataFrame:
    """Proofs of all documents, each held against the digest of what was ``received`` for it.

    ``docs`` has doc_id, source, lang, n_chars and text; ``received`` is the digest of a document's record as it arrived, or
    null where it is unchanged.  Returns doc_id, leaf, subroot, root, proof_sha256 (of all siblings from left to right, level
    by level), folded_root (from the received record) and verified (whether it is the root).  Nulls count as values of their
    own; other columns are not read.
    """
    leaves = materialize(docs.select("doc_id", "source", record_digest().alias("hash"), received.alias("received")))
    siblings = F.transform("steps", lambda s: F.concat(s["before"], s["after"]))
    return build_manifest(leaves).select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", digest(siblings).alias("proof_sha256"),
        fold(F.coalesce("received", "hash"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def without_line_breaks() -> Column:
    """Digest of a record whose text lost its line breaks on the way, for every other document (by the CRC-32 of its id)."""
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    return F.when(changed, record_digest(text=F.replace("text", F.lit("\n"), F.lit(""))))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the whole corpus, checked against a copy in which every other document lost its line breaks."""
    return verify_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), without_line_breaks())
