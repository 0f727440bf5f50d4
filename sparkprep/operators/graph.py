"""Connected components of an undirected graph given as an edge DataFrame.

Implements the alternating large-star / small-star algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014).  Every round is a few grouped
aggregates and joins over the edge list, so no vertex's neighbourhood is gathered in one place, and the number
of rounds grows logarithmically with the graph size.  Each round's edges are checkpointed to the shared
checkpoint folder to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.sources.storage import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(low, "u").filter(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).filter(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    to_neighbours = oriented.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    to_self = low.select("u", F.col("m").alias("v"))
    out = to_neighbours.unionByName(to_self).filter(F.col("u") != F.col("v"))
    return out.distinct()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Map every vertex that has an edge to the smallest vertex of its component: ``(vertex, component)``.

    ``edges`` has columns ``u`` and ``v`` of one comparable type; direction and repeats do not matter.
    Vertices without edges are not in the output (each is its own component).
    """
    current = materialize(
        edges.select("u", "v").filter(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(current)))
        # Every edge points from a larger vertex to a smaller one.  The edges are stars around the smallest vertices
        # when no vertex has two targets and no target has one itself.
        roles = nxt.groupBy("u").agg(F.count("*").alias("targets"), F.lit(0).alias("pointed_at")).unionByName(
            nxt.groupBy(F.col("v").alias("u")).agg(F.lit(0).alias("targets"), F.lit(1).alias("pointed_at")))
        unresolved = roles.groupBy("u").agg(F.sum("targets").alias("targets"), F.max("pointed_at").alias("pointed_at")).where(
            "targets > 1 or (targets = 1 and pointed_at = 1)")
        current = nxt
        if unresolved.isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("vertex"), F.col("v").alias("component"))
    return labels.unionByName(roots).distinct()
