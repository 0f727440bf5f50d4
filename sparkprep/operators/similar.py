"""The most similar rows by shared features, rare ones counting most, found without comparing all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.sources.storage import materialize

#: Rows that are compared with each other at a time.  Features of more rows bring them together in several such groups.
GROUP_ROWS = 256

#: Rows of all groups that are handed to Python together, on average.
BATCH_ROWS = 4096


def feature_vectors(items: DataFrame, item: str, features: str) -> DataFrame:
    """``item``, ``keys`` and ``weights``: hashed features with ln(N / d), where d of all N items have the feature, and
    ``rows``, the d of each.

    ``items`` has one row for each item, whose array ``features`` holds none twice.
    """
    hashed = materialize(items.select(F.col(item).alias("item"), F.transform(features, lambda x: F.xxhash64(x)).alias("keys")))
    n = hashed.count()
    each = hashed.select("item", F.explode("keys").alias("key"))
    spread = each.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    entry = F.struct("key", F.log(F.lit(float(n)) / F.col("rows")).alias("weight"), "rows")
    vectors = each.join(spread.where(F.col("rows") < n), "key").groupBy("item").agg(F.collect_list(entry).alias("entries"))
    return vectors.select("item", *[F.col(f"entries.{name}").alias(to) for name, to in
                                    [("key", "keys"), ("weight", "weights"), ("rows", "rows")]])


def _nearest(k: int):
    def similar(keys: np.ndarray, weights: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows of one group, their ``k`` most similar others and the similarities."""
        row = np.repeat(np.arange(len(keys)), [len(own) for own in keys])
        weight = np.concatenate(weights)
        _, column, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        shared = count > 1
        place, keep = np.cumsum(shared) - 1, shared[column]
        matrix = np.zeros((len(keys), int(shared.sum())))
        matrix[row[keep], place[column[keep]]] = weight[keep]
        similarity = matrix @ matrix.T / np.outer(length, length)
        np.fill_diagonal(similarity, -1)
        best = np.argpartition(-similarity, min(k, len(keys)) - 1, axis=1)[:, :k]
        found = np.take_along_axis(similarity, best, axis=1)
        one, rank = np.nonzero(found > 0)
        return one, best[one, rank], np.minimum(found[one, rank], 1.0)

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        """Each row's ``k`` most similar others in each group of a batch."""
        batch = batch.sort_values(["feature", "part"])
        group = batch[["feature", "part"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(axis=1)])
        name, keys, weights, length = (batch[c].to_numpy() for c in ("item", "keys", "weights", "length"))
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for start, end in zip(starts, np.r_[starts[1:], len(batch)], strict=True):
            if end - start > 1:
                one, other, similarity = similar(keys[start:end], weights[start:end], length[start:end])
                found.append((one + start, other + start, similarity))
        one, other, similarity = (np.concatenate(part) for part in zip(*found, strict=True))
        return pd.DataFrame({"item": name[one], "other": name[other], "similarity": similarity})

    return run


def most_similar(items: DataFrame, item: str, features: str, k: int = 10) -> DataFrame:
    """``item``, ``rank`` (from 1), ``other`` and ``similarity``: up to ``k`` other items of highest cosine similarity.

    Items meet in a group for each feature they share.  A feature of more than ``GROUP_ROWS`` items has several groups, to
    which chance assigns them, so work grows with the number of items.  Similarities are exact, over all features.  A
    neighbour can be missed only where all that two items share is so common.  Items that share nothing get no row; nulls
    in ``item`` are left out.
    """
    vectors = materialize(feature_vectors(items.where(F.col(item).isNotNull()), item, features))
    # What only one item has counts for its length alone.
    length = F.sqrt(F.aggregate("weights", F.lit(0.0), lambda total, w: total + w * w))
    entries = F.filter(F.arrays_zip("keys", "weights", F.col("rows").alias("held")), lambda e: e["held"] > 1)
    shared = vectors.select("item", length.alias("length"), entries.alias("entries"))
    met = shared.agg(F.sum(F.size("entries"))).first()[0] or 0
    part = F.pmod(F.xxhash64("item", "by.keys"), F.ceil(F.col("by.held") / GROUP_ROWS))
    groups = shared.select("*", F.explode("entries").alias("by")).select(
        "item", "length", F.col("entries.keys").alias("keys"), F.col("entries.weights").alias("weights"),
        F.col("by.keys").alias("feature"), part.alias("part"))
    # Most groups are tiny, so each call gets many of them.
    batch = F.pmod(F.xxhash64("feature", "part"), F.lit(met // BATCH_ROWS + 1)).alias("batch")
    kind = items.schema[item].dataType.simpleString()
    found = groups.groupBy(batch).applyInPandas(_nearest(k), f"item {kind}, other {kind}, similarity double")
    pairs = found.groupBy("item", "other").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item), "rank", "other", "similarity")
