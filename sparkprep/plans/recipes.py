"""Recipe jobs over ``recipes``: ingredient membership and counts, array sizes and per-author keywords.

Ingredient and keyword values compare exactly: case, spaces, plurals and accents matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.nested import size_or_null
from sparkprep.operators.aggregates import collect_ordered
from sparkprep.operators.relational import where_contains
from sparkprep.sources.parquet import read_table


def _recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recipes")


def recipes_with_ingredient(spark: SparkSession, data_dir: str, ingredient: str = "apple") -> DataFrame:
    """Recipes whose ingredient list holds ``ingredient`` exactly."""
    return where_contains(_recipes(spark, data_dir), "RecipeIngredientParts", ingredient)


RECIPES_WITH_INGREDIENT_SQL = "SELECT * FROM recipes WHERE list_contains(RecipeIngredientParts, 'apple')"


def recipe_ingredient_flag(spark: SparkSession, data_dir: str, ingredient: str = "apple") -> DataFrame:
    """Whether each recipe's ingredient list holds ``ingredient`` (null for a null list, or a miss beside nulls)."""
    r = _recipes(spark, data_dir)
    return r.select(
        "RecipeId",
        "RecipeIngredientParts",
        F.array_contains("RecipeIngredientParts", ingredient).alias("has_ingredient"),
    )


RECIPE_INGREDIENT_FLAG_SQL = """
SELECT RecipeId, RecipeIngredientParts,
  CASE WHEN RecipeIngredientParts IS NULL THEN NULL
       WHEN list_contains(RecipeIngredientParts, 'apple') THEN TRUE
       WHEN list_count(RecipeIngredientParts) < len(RecipeIngredientParts) THEN NULL
       ELSE FALSE END AS has_ingredient
FROM recipes
"""


def recipes_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe id and name with the sizes of both ingredient arrays (null elements counted)."""
    r = _recipes(spark, data_dir)
    return r.select(
        "RecipeId",
        "Name",
        size_or_null("RecipeIngredientParts").alias("n_parts"),
        size_or_null("RecipeIngredientQuantities").alias("n_quantities"),
    )


RECIPES_PARQUET_SCAN_SQL = """
SELECT RecipeId, Name, CAST(len(RecipeIngredientParts) AS INTEGER) AS n_parts,
       CAST(len(RecipeIngredientQuantities) AS INTEGER) AS n_quantities
FROM recipes
"""


def recipe_ingredient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes using each ingredient, most used first (ties by ingredient)."""
    r = _recipes(spark, data_dir).select("RecipeId", F.explode(F.array_distinct("RecipeIngredientParts")).alias("ingredient"))
    # Distinct (ingredient, recipe) pairs first, then partial counts per ingredient: a very common ingredient
    # is counted by many tasks instead of one.
    pairs = r.filter(F.col("ingredient").isNotNull()).distinct()
    counts = pairs.groupBy("ingredient").agg(F.count(F.lit(1)).alias("recipes"))
    return counts.orderBy(F.desc("recipes"), F.asc("ingredient"))


RECIPE_INGREDIENT_COUNTS_SQL = """
SELECT ingredient, count(DISTINCT RecipeId) AS recipes
FROM (SELECT RecipeId, unnest(RecipeIngredientParts) AS ingredient FROM recipes)
WHERE ingredient IS NOT NULL GROUP BY ingredient ORDER BY recipes DESC, ingredient ASC
"""


def author_keyword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, the keyword arrays of their recipes in RecipeId order (null arrays skipped)."""
    r = _recipes(spark, data_dir)
    return r.groupBy("AuthorId").agg(
        collect_ordered(F.col("Keywords"), F.col("RecipeId")).alias("keyword_lists"),
        F.count(F.lit(1)).alias("n_recipes"),
    )


AUTHOR_KEYWORD_LISTS_SQL = """
SELECT AuthorId,
       coalesce(list(Keywords ORDER BY RecipeId) FILTER (WHERE Keywords IS NOT NULL), []) AS keyword_lists,
       count(*) AS n_recipes
FROM recipes GROUP BY AuthorId
"""


def author_keywords_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, all keywords of their recipes in one array (RecipeId order, repeats kept)."""
    lists = author_keyword_lists(spark, data_dir)
    return lists.select("AuthorId", F.flatten("keyword_lists").alias("keywords"))


AUTHOR_KEYWORDS_FLAT_SQL = f"""
SELECT AuthorId, flatten(keyword_lists) AS keywords FROM ({AUTHOR_KEYWORD_LISTS_SQL})
"""


# ISO 8601 time durations as recipes carry them: 'PT1H30M', 'PT45M', 'PT2H', 'PT0S'.
ISO_DURATION = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?\z"


def recipe_cook_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recipe's cook time in whole minutes, from its ISO duration text; null when missing or not a duration."""
    r = _recipes(spark, data_dir)
    ok = F.col("CookTime").rlike(ISO_DURATION) & (F.col("CookTime") != "PT")
    hours, minutes, seconds = (
        F.coalesce(F.nullif(F.regexp_extract("CookTime", ISO_DURATION, k), F.lit("")).try_cast("bigint"), F.lit(0))
        for k in (1, 2, 3)
    )
    total = hours * 60 + minutes + F.floor(seconds / 60)
    return r.select("RecipeId", "CookTime", F.when(ok, total).alias("cook_minutes"))


_PART_SQL = """coalesce(TRY_CAST(NULLIF(regexp_extract(
    CookTime, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?$', {k}), '') AS BIGINT), 0)"""
RECIPE_COOK_MINUTES_SQL = f"""
SELECT RecipeId, CookTime,
  CASE WHEN regexp_full_match(CookTime, 'PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?') AND CookTime <> 'PT' THEN
    {_PART_SQL.format(k=1)} * 60 + {_PART_SQL.format(k=2)} + {_PART_SQL.format(k=3)} // 60
  END AS cook_minutes
FROM recipes
"""


def recipe_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipe category (null its own group): recipes, rated recipes and their mean aggregated rating."""
    r = _recipes(spark, data_dir)
    return r.groupBy("RecipeCategory").agg(
        F.count(F.lit(1)).alias("recipes"),
        F.count("AggregatedRating").alias("rated"),
        F.avg("AggregatedRating").alias("mean_rating"),
    )


RECIPE_CATEGORY_RATINGS_SQL = """
SELECT RecipeCategory, count(*) AS recipes, count(AggregatedRating) AS rated, avg(AggregatedRating) AS mean_rating
FROM recipes GROUP BY RecipeCategory
"""


def recipe_ingredient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes that use two ingredients together, and how much more often they do than by chance (lift).

    Pairs are listed within each recipe, so their number grows with recipes and not with an ingredient's popularity.
    """
    r = _recipes(spark, data_dir)
    parts = F.array_sort(F.array_distinct(F.filter("RecipeIngredientParts", lambda x: x.isNotNull())))
    lists = r.select(parts.alias("parts"))
    uses = lists.select(F.explode("parts").alias("ingredient")).groupBy("ingredient").agg(F.count(F.lit(1)).alias("n"))
    later = F.transform("parts", lambda a, i: F.transform(
        F.slice("parts", i + 2, F.size("parts")), lambda b: F.struct(a.alias("ingredient_a"), b.alias("ingredient_b"))))
    pairs = lists.select(F.inline(F.flatten(later))).groupBy("ingredient_a", "ingredient_b").agg(F.count(F.lit(1)).alias("recipes"))
    total = r.count()
    return (
        pairs.join(uses.toDF("ingredient_a", "_a"), "ingredient_a").join(uses.toDF("ingredient_b", "_b"), "ingredient_b")
        .select("ingredient_a", "ingredient_b", "recipes", (F.col("recipes") * F.lit(total) / (F.col("_a") * F.col("_b"))).alias("lift"))
    )


RECIPE_INGREDIENT_PAIRS_SQL = """
WITH r AS (SELECT row_number() OVER () AS RecipeId, RecipeIngredientParts FROM recipes),
i AS (SELECT DISTINCT RecipeId, unnest(RecipeIngredientParts) AS p FROM r), k AS (SELECT * FROM i WHERE p IS NOT NULL),
u AS (SELECT p, count(*) AS n FROM k GROUP BY p)
SELECT a.p AS ingredient_a, b.p AS ingredient_b, count(*) AS recipes,
       count(*) * (SELECT count(*) FROM recipes) / (any_value(ua.n) * any_value(ub.n)) AS lift
FROM k a JOIN k b ON a.RecipeId = b.RecipeId AND a.p < b.p JOIN u ua ON ua.p = a.p JOIN u ub ON ub.p = b.p GROUP BY 1, 2
"""
