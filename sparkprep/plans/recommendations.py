"""Recommendations: titles like a given one, and products that a reviewer may turn to next."""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.functions.nested import split_list
from sparkprep.functions.values import integer_value
from sparkprep.operators.similar import most_similar
from sparkprep.plans.reviews import with_tokens
from sparkprep.sources.parquet import read_table
from sparkprep.sources.storage import materialize


def title_features(titles: DataFrame) -> DataFrame:
    """``show_id`` and ``features`` of each title once: its genres, people (cast and directors) and description words."""
    def kind(name: str, values) -> Column:
        return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda x: F.concat(F.lit(name), x))

    people = F.array_union(*[F.coalesce(split_list(c), F.array().cast("array<string>")) for c in ("cast", "director")])
    once = with_tokens(titles.dropDuplicates(["show_id"]), "description")
    return once.select("show_id", F.concat(
        kind("genre ", split_list("listed_in")), kind("person ", people), kind("word ", F.array_distinct("filtered_words")),
    ).alias("features"))


def title_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each title, the ``k`` titles most like it by genre, people and description."""
    titles = read_table(spark, data_dir, "titles").select("show_id", "listed_in", "cast", "director", "description")
    return most_similar(title_features(titles), "show_id", "features", k).withColumnRenamed("other", "similar_id")


def _numbered(df: DataFrame, col: str, out: str) -> DataFrame:
    """Distinct values of ``col`` with a 32-bit number each, given out in 1,024 parts side by side."""
    part = F.pmod(F.xxhash64(col), F.lit(1024))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1
    return df.select(col).distinct().withColumn("_part", part).select(
        col, (within * 1024 + F.col("_part")).cast("int").alias(out))


#: Factors of users and items.  Of 1 to 8, two kept nearly all hits of the most reviewed products in 2010, learned from the
#: years before, and still tell users apart; more only fitted chance.  With two, a user's best items depend on one angle.
FACTORS = 2

#: Parts of the full circle.  Items are ranked once for each part that users' factors point to.
DIRECTIONS = 64


def _rankings(traits: DataFrame, ways: DataFrame, step: float) -> DataFrame:
    """Items in the order of the most they can suit anyone in each direction, as far as its ``_deepest`` user needs.

    An item has two rows for a direction: one at the highest score that it has within ``step`` (``_can`` is 1), one at the
    lowest.  ``_place`` counts the first kind so far and ``_sure`` the second.  So where ``_sure`` reaches d, the best d items
    of every user in this direction are among the first ``_place``.
    """
    angle = F.col("_way") * step
    ahead = F.col("_item0") * F.cos(angle) + F.col("_item1") * F.sin(angle)
    aside = F.col("_item1") * F.cos(angle) - F.col("_item0") * F.sin(angle)
    size, off, half = F.hypot("_item0", "_item1"), F.abs(F.atan2(aside, ahead)), 0.51 * step  # a little over half, for rounding
    most = size * F.cos(F.greatest(off - half, F.lit(0.0)))
    least = size * F.cos(F.least(off + half, F.lit(math.pi)))
    bounds = traits.crossJoin(F.broadcast(ways)).select("*", F.posexplode(F.array(least, most)).alias("_can", "_score"))
    so_far = Window.partitionBy("_way").orderBy(F.desc("_score"), F.desc("_can")).rowsBetween(Window.unboundedPreceding, 0)
    counted = bounds.select("*", F.sum("_can").over(so_far).alias("_place"), F.sum(1 - F.col("_can")).over(so_far).alias("_sure"))
    return counted.where("_sure + _can <= _deepest").select("_way", "_item", "_item0", "_item1", "_can", "_place", "_sure")


def recommend_unseen(pairs: DataFrame, user: str, item: str, k: int = 10) -> DataFrame:
    """``user``, ``rank`` and ``item``: for every user the ``k`` items that suit them best among those they have not had.

    ``pairs`` has each user's items once.  Users and items get factors by alternating least squares.  Users whose factors
    point the same way share one ranking of all items, so work grows with users and items, not with their product.  A user
    of m items takes all of it that may be among their best k + m, to be left with k, and has these ordered by their own
    factors.  Users get fewer than ``k`` only where they have had nearly all items.
    """
    users, items = (materialize(_numbered(pairs, c, f"_{n}")) for c, n in ((user, "user"), (item, "item")))
    known = materialize(pairs.join(users, user).join(items, item).select("_user", "_item", F.lit(1.0).alias("_had")))
    if known.isEmpty():
        return pairs.select(user, F.lit(0).alias("rank"), item).limit(0)
    model = ALS(userCol="_user", itemCol="_item", ratingCol="_had", implicitPrefs=True, rank=FACTORS, maxIter=8, regParam=0.1,
                alpha=1.0, seed=1, checkpointInterval=4).fit(known)
    tastes, traits = (f.select(F.col("id").alias(f"_{n}"), *[F.col("features")[i].alias(f"_{n}{i}") for i in (0, 1)])
                      for f, n in ((model.userFactors, "user"), (model.itemFactors, "item")))
    step = 2 * math.pi / DIRECTIONS
    depth = known.groupBy("_user").agg(F.least(F.count(F.lit(1)) + k, F.lit(items.count())).alias("_depth"))
    served = materialize(tastes.join(depth, "_user").withColumn("_way", F.round(F.atan2("_user1", "_user0") / step).cast("int")))
    rankings = materialize(_rankings(traits, served.groupBy("_way").agg(F.max("_depth").alias("_deepest")), step))
    reach = rankings.where("_can = 0").select("_way", F.col("_sure").alias("_depth"), F.col("_place").alias("_reach"))
    wanted = served.join(reach, ["_way", "_depth"]).withColumn("_place", F.explode(F.sequence(F.lit(1).cast("long"), "_reach")))
    rating = F.col("_user0") * F.col("_item0") + F.col("_user1") * F.col("_item1")
    found = wanted.join(rankings.where("_can = 1").drop("_sure"), ["_way", "_place"]).select("_user", "_item", rating.alias("_rating"))
    unseen = found.join(known.select("_user", "_item"), ["_user", "_item"], "left_anti")
    order = Window.partitionBy("_user").orderBy(F.desc("_rating"), "_item")
    ranked = unseen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(users, "_user").join(items, "_item").select(user, "rank", item)


def reviewer_product_picks(spark: SparkSession, data_dir: str, cutoff: int = 1293840000, k: int = 10) -> DataFrame:
    """For everyone who wrote a review before ``cutoff`` (epoch seconds, 2011 by default), ``k`` products to review next.

    Only reviews before it are learned from; those without a whole number as their time are left out.
    """
    earlier = read_table(spark, data_dir, "reviews").where(integer_value("Time") < cutoff)
    return recommend_unseen(earlier.select("UserId", "ProductId").distinct(), "UserId", "ProductId", k)
