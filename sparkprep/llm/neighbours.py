"""Approximate nearest neighbours by inner product, on robust-pruned directed graphs, one for each shard.

A graph is built by searching it for each vector in turn: the nodes that a greedy search meets are proposed as
neighbours, and pruning keeps a near one only if no kept neighbour is much closer to it, so edges point in all
directions.  A beam search in every shard answers a query, and the results are ranked together by exact scores.

Largest inner product becomes smallest distance when each vector gets one more component that brings all to one length.
This works where lengths are similar, so every shard holds vectors whose lengths differ by a factor of two at most.  Equal
vectors are one node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkprep.sources.storage import materialize

#: Vectors in one graph, and queries that search it at once in one task.
SHARD_ROWS, QUERY_ROWS = 10_000, 20_000
DEGREE, BUILD_BEAM, SEARCH_BEAM = 32, 64, 120
#: A candidate goes when a kept neighbour is closer to it by this factor (on distances).
RELAXATION = 1.2
BATCH, STEP = 256, 4


class Graph:
    """Nodes with their vectors and up to ``degree`` outgoing edges each (-1: none)."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, edges: np.ndarray | None = None):
        square = (vectors.astype(np.float64) ** 2).sum(axis=1)
        extra = np.sqrt(np.maximum(square.max() - square, 0))
        self.points = np.column_stack([vectors, extra]).astype(np.float32)
        self.square = (self.points**2).sum(axis=1)
        self.edges = np.full((len(vectors), degree), -1, np.int32) if edges is None else edges
        self.entry = int(np.argmin(((self.points - self.points.mean(axis=0)) ** 2).sum(axis=1)))

    def search(self, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(nodes in the beam, nearest first; nodes that were expanded) for each target; -1 pads both.

        Each step expands the ``STEP`` nearest nodes that are not yet expanded, until a beam has none.
        """
        n = len(targets)
        rows = np.arange(n)[:, None]
        seen = np.zeros((n, len(self.points) + 1), bool)
        seen[:, [self.entry, -1]] = True
        nodes = np.full((n, beam), -1, np.int32)
        nodes[:, 0] = self.entry
        far = np.full((n, beam), np.inf, np.float32)
        far[:, 0] = self.square[self.entry] - 2 * targets @ self.points[self.entry]
        todo = far < np.inf
        expanded = []
        while True:
            live = np.flatnonzero(todo.any(axis=1))
            if not len(live):
                return nodes, np.column_stack(expanded)
            pick = np.argsort(np.where(todo[live], far[live], np.inf), axis=1)[:, :STEP]
            some = np.take_along_axis(todo[live], pick, axis=1)
            chosen = np.where(some, np.take_along_axis(nodes[live], pick, axis=1), -1)
            todo[live[:, None], pick] = False
            step = np.full((n, pick.shape[1]), -1, np.int32)
            step[live] = chosen
            expanded.append(step)
            near = np.where(chosen[:, :, None] >= 0, self.edges[chosen], -1).reshape(len(live), -1)
            near.sort(axis=1)
            fresh = ~seen[live[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[live[:, None], near] = True
            distance = self.square[near] - 2 * np.matmul(self.points[near], targets[live][:, :, None])[:, :, 0]
            all_far = np.concatenate([far[live], np.where(fresh, distance, np.inf)], axis=1)
            all_nodes = np.concatenate([nodes[live], near], axis=1)
            all_todo = np.concatenate([todo[live], fresh], axis=1)
            best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
            best = np.take_along_axis(best, np.argsort(np.take_along_axis(all_far, best, axis=1), axis=1), axis=1)
            far[live] = np.take_along_axis(all_far, best, axis=1)
            nodes[live] = np.where(far[live] < np.inf, np.take_along_axis(all_nodes, best, axis=1), -1)
            todo[live] = np.take_along_axis(all_todo, best, axis=1)

    def prune(self, nodes: np.ndarray, proposed: np.ndarray) -> None:
        """Choose the edges of ``nodes`` among the ``proposed`` ones (a row each, -1 pads)."""
        proposed = np.sort(proposed, axis=1)
        valid = (proposed >= 0) & (proposed != nodes[:, None])
        valid[:, 1:] &= proposed[:, 1:] != proposed[:, :-1]
        points = self.points[proposed]
        square = self.square[proposed]
        own = self.square[nodes][:, None] + square - 2 * np.matmul(points, self.points[nodes][:, :, None])[:, :, 0]
        between = square[:, :, None] + square[:, None, :] - 2 * np.matmul(points, points.transpose(0, 2, 1))
        own = np.where(valid, own, np.inf)
        row = np.arange(len(nodes))
        edges = np.full((len(nodes), self.edges.shape[1]), -1, np.int32)
        for k in range(edges.shape[1]):
            nearest = np.argmin(own, axis=1)
            some = own[row, nearest] < np.inf
            if not some.any():
                break
            edges[some, k] = proposed[row, nearest][some]
            own[row, nearest] = np.inf
            own[RELAXATION**2 * between[row, nearest] <= own] = np.inf
        self.edges[nodes] = edges

    def build(self) -> Graph:
        """Connect all nodes, starting from random edges; the order is fixed, so reruns agree."""
        n = len(self.points)
        random = np.random.default_rng(n)
        self.edges[:] = random.integers(0, n, self.edges.shape)
        order = random.permutation(n)
        for at in range(0, n, BATCH):
            nodes = order[at : at + BATCH]
            beam, expanded = self.search(self.points[nodes], BUILD_BEAM)
            self.prune(nodes, np.concatenate([beam, expanded, self.edges[nodes]], axis=1))
            self._link_back(nodes)
        return self

    def _link_back(self, nodes: np.ndarray) -> None:
        """Offer each of ``nodes`` as a neighbour to those it points to."""
        to, source = self.edges[nodes].ravel(), np.repeat(nodes, self.edges.shape[1])
        order = np.argsort(to, kind="stable")
        order = order[to[order] >= 0]
        to, source = to[order], source[order]
        where, start, count = np.unique(to, return_index=True, return_counts=True)
        for size in np.unique(1 << np.ceil(np.log2(count)).astype(int)):  # rows of similar width together
            some = np.flatnonzero((count <= size) & (2 * count > size))
            for part in np.array_split(some, 1 + len(some) * int(size + self.edges.shape[1]) ** 2 // 4_000_000):
                offered = np.arange(size)[None, :] < count[part][:, None]
                at = np.minimum(start[part][:, None] + np.arange(size)[None, :], len(source) - 1)
                self.prune(where[part], np.concatenate([self.edges[where[part]], np.where(offered, source[at], -1)], axis=1))


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), -1)


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("first_id")
    edges = Graph(_matrix(table["vector"], np.float32)).build().edges
    flat = pa.array(edges.ravel(), pa.int32())
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(edges) + 1) * edges.shape[1], pa.int32()), flat)
    return pa.table({
        "dimension": table["dimension"], "shard": table["shard"], "node": pa.array(np.arange(len(edges)), pa.int32()),
        "vector": table["vector"].cast(pa.list_(pa.float64())), "ids": table["ids"].cast(pa.list_(pa.int64())), "edges": lists})


def _length_class() -> Column:
    """Power of two below a vector's length."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return F.floor(F.log2(F.greatest(F.least(square, F.lit(1e300)), F.lit(1e-300))) / 2).cast("int")


def build_index(vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A table of nodes (dimension, shard, node, vector, ids, edges) over all usable ``vectors`` (vec_id, vector).

    Equal vectors share a node with the ``k`` + 1 smallest of their ids, as a query never needs more.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    nodes = materialize(
        vectors.select("vec_id", "vector").distinct().withColumn("rank", F.row_number().over(copies)).where(F.col("rank") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .select(F.size("vector").alias("dimension"), "vector", "ids", F.col("ids")[0].alias("first_id"))
    )
    # A row for each class of lengths: the number of its first shard, and how many it has.
    nodes = nodes.withColumn("length", _length_class())
    classes = nodes.groupBy("length").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    earlier = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.withColumn("first", F.coalesce(F.sum("shards").over(earlier), F.lit(0)))
    placed = nodes.join(F.broadcast(classes), "length").withColumn(
        "shard", (F.col("first") + F.pmod(F.xxhash64("first_id"), F.col("shards"))).cast("int")).select(*nodes.columns, "shard").drop("length")
    schema = "dimension int, shard int, node int, vector array<double>, ids array<long>, edges array<int>"
    return materialize(placed.groupBy("dimension", "shard").applyInArrow(_build, schema))


def _search(k: int):
    def run(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        found = {"query_id": [], "ids": [], "score": []}
        if len(queries) and len(nodes):
            nodes = nodes.sort_by("node")
            exact = _matrix(nodes["vector"], np.float64)
            graph = Graph(exact.astype(np.float32), edges=_matrix(nodes["edges"], np.int32))
            ids, wanted = nodes["ids"].to_pylist(), _matrix(queries["vector"], np.float64)
            names = queries["query_id"].to_pylist()
            for at in range(0, len(names), BATCH):
                part = wanted[at : at + BATCH]
                beam, _ = graph.search(np.column_stack([part, np.zeros(len(part))]).astype(np.float32), max(SEARCH_BEAM, 2 * k))
                for name, query, near in zip(names[at : at + BATCH], part, beam):
                    near = near[near >= 0]
                    score = (exact[near] * query).sum(axis=1)
                    # One more than asked for, as the query itself may be among them; equal scores stay together.
                    best = score >= np.sort(score)[::-1][min(k, len(score) - 1)]
                    found["query_id"] += [name] * int(best.sum())
                    found["ids"] += [ids[i] for i in near[best].tolist()]
                    found["score"] += score[best].tolist()
        return pa.table({"query_id": pa.array(found["query_id"], pa.int64()),
                         "ids": pa.array(found["ids"], pa.list_(pa.int64())), "score": pa.array(found["score"], pa.float64())})

    return run


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors (query_id, rank, vec_id, score) to each of ``queries`` (query_id, vector) in the index.

    A query's own id is left out.  Equal scores are ranked by id.  Every shard is searched, for blocks of queries at a
    time.
    """
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    asked = queries.select("query_id", F.size("vector").alias("dimension"), "vector",
                           F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    nodes = index.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    group = ("dimension", "shard", "block")
    found = asked.groupBy(*group).cogroup(nodes.groupBy(*group)).applyInArrow(
        _search(k), "query_id long, ids array<long>, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (array<double>) of the rows with finite components, not all of them zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", vector.alias("vector")).where("vec_id is not null").where(
        F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest embeddings to each one whose id is divisible by ``every``."""
    vectors = usable(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    queries = vectors.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    return search_index(build_index(vectors, k), queries, k)
