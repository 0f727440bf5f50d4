"""Food-review jobs over ``reviews``: text features, deduplication, per-product and per-reviewer reports.

Rows equal in ``Id`` are exact copies.  A review reposted under a sibling product has a new ``Id`` and
``ProductId`` but the same ``UserId``, ``Time`` and ``Text``.  One product holds a large share of all rows, so
every per-product aggregate here is decomposable (combined per partition before the shuffle).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.functions.dates import utc_date
from sparkprep.functions.stopwords import ENGLISH_STOP_WORDS
from sparkprep.functions.text import clean_text, tokenize
from sparkprep.functions.values import integer_value
from sparkprep.operators.aggregates import dedup, quantiles
from sparkprep.operators.graph import connected_components
from sparkprep.operators.text import (
    DEFAULT_VOCAB_SIZE,
    count_vectors,
    fit_vocabulary,
    remove_stopwords,
    sparse_entries,
    top_words,
    vector_struct,
    vocabulary_terms,
    word_counts,
)
from sparkprep.sources.parquet import read_table
from sparkprep.sources.sinks import file_row_counts, write_json
from sparkprep.sources.storage import scratch_path

log = logging.getLogger(__name__)

REVIEW_COLUMNS = [
    "Id", "ProductId", "UserId", "ProfileName", "HelpfulnessNumerator", "HelpfulnessDenominator",
    "Score", "Time", "Summary", "Text",
]


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def with_tokens(df: DataFrame, text: str = "Text") -> DataFrame:
    """Add ``words`` (cleaned, lower-cased tokens) and ``filtered_words`` (less English stop words)."""
    tokens = df.withColumn("words", tokenize(clean_text(text)))
    return remove_stopwords(tokens, "words", "filtered_words")


# DuckDB spelling of the cleaning, tokenising and stop-word steps.
_STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_CLEAN_SQL = (
    "regexp_replace(regexp_replace(regexp_replace(Text, '<[^>]*>|\\r|\\n', ' ', 'g'), "
    "'[^A-Za-z ]', '', 'g'), ' +', ' ', 'g')"
)
_WORDS_SQL = f"list_filter(regexp_split_to_array(lower(coalesce({_CLEAN_SQL}, '')), '\\s+'), lambda x: x <> '')"
_FILTERED_SQL = f"list_filter({_WORDS_SQL}, lambda x: NOT list_contains({_STOP_LIST_SQL}, lower(x)))"
_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_FILTERED_SQL}) AS word FROM reviews) GROUP BY word
"""


def review_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text with markup, line breaks and non-letters removed and space runs collapsed."""
    return _reviews(spark, data_dir).select("Id", "Text").select("Id", clean_text("Text").alias("clean"))


REVIEW_TEXT_CLEAN_SQL = f"SELECT Id, {_CLEAN_SQL} AS clean FROM reviews"


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of each review's cleaned text."""
    reviews = _reviews(spark, data_dir).select("Id", "Text")
    return reviews.select("Id", tokenize(clean_text("Text")).alias("words"))


REVIEW_TOKENS_SQL = f"SELECT Id, {_WORDS_SQL} AS words FROM reviews"


def review_filtered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review tokens without English stop words."""
    return with_tokens(_reviews(spark, data_dir).select("Id", "Text")).select("Id", "filtered_words")


REVIEW_FILTERED_TOKENS_SQL = f"SELECT Id, {_FILTERED_SQL} AS filtered_words FROM reviews"


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide occurrences of each non-stop word, highest first."""
    tokens = with_tokens(_reviews(spark, data_dir).select("Text"))
    return word_counts(tokens, "filtered_words").orderBy(F.desc("count"))


REVIEW_WORD_COUNTS_SQL = _WORD_COUNTS_SQL


def review_top_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent non-stop words, ties by word."""
    tokens = with_tokens(_reviews(spark, data_dir).select("Text"))
    return top_words(word_counts(tokens, "filtered_words"), k)


REVIEW_TOP_WORDS_SQL = f"SELECT * FROM ({_WORD_COUNTS_SQL}) ORDER BY count DESC, word ASC LIMIT 50"


def review_vocabulary(spark: SparkSession, data_dir: str, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Term vocabulary fitted on all review tokens: ``(term, index, frequency)``."""
    tokens = with_tokens(_reviews(spark, data_dir).select("Text"))
    return fit_vocabulary(tokens, "filtered_words", vocab_size)


REVIEW_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY frequency DESC, term ASC) - 1 AS INTEGER) AS index, frequency
FROM (SELECT word AS term, count AS frequency FROM ({_WORD_COUNTS_SQL}))
ORDER BY frequency DESC, term ASC LIMIT {DEFAULT_VOCAB_SIZE}
"""


def vectorize_reviews(
    reviews: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE, tokens: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Cleaned text, tokens, filtered tokens and term-count vectors for every review row.

    Returns ``(vectors, vocabulary)``.  The vocabulary is fitted on all rows; its capped term list is the only
    thing collected to the driver, and it is broadcast inside the vectoriser, so the vectors themselves need no
    shuffle.  Pass ``tokens`` (``with_tokens(reviews)``, possibly persisted) to reuse one tokenisation for the
    fit and the vectors.
    """
    tokens = tokens if tokens is not None else with_tokens(reviews)
    vocabulary = fit_vocabulary(tokens, "filtered_words", vocab_size)
    terms = vocabulary_terms(vocabulary)
    vectors = count_vectors(tokens, "filtered_words", "features", terms)
    return vectors.withColumn("Text", clean_text("Text")), vocabulary


def review_text_vectors(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    num_files: int = 1,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    top_k: int = 50,
) -> DataFrame:
    """The full review-text job: top words, vocabulary, count vectors, and a JSON Lines export.

    Runs :func:`export_review_vectors` and returns every review with cleaned text, tokens, filtered tokens
    and its sparse count vector as a ``(type, size, indices, values)`` struct.
    """
    return export_review_vectors(spark, data_dir, out_path, num_files, vocab_size, top_k).vectors


def review_count_vectors(spark: SparkSession, data_dir: str, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Non-zero entries of each review row's count vector: ``(Id, index, count)``."""
    vectors, _ = vectorize_reviews(_reviews(spark, data_dir).select("Id", "Text"), vocab_size)
    return sparse_entries(vectors, "features", ["Id"])


REVIEW_COUNT_VECTORS_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS rid, Id, {_FILTERED_SQL} AS fw FROM reviews),
vocab AS ({REVIEW_VOCABULARY_SQL}),
tokens AS (SELECT rid, Id, unnest(fw) AS term FROM rows)
SELECT Id, index, CAST(count(*) AS DOUBLE) AS count
FROM tokens JOIN vocab USING (term) GROUP BY rid, Id, index
"""


@dataclass
class ReviewVectorsExport:
    """What :func:`export_review_vectors` produced."""

    top_words: list[tuple[str, int]]
    vocabulary: DataFrame
    vectors: DataFrame
    path: str


def export_review_vectors(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    num_files: int = 1,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    top_k: int = 50,
) -> ReviewVectorsExport:
    """Tokenise and count every review once, fit the vocabulary, list its ``top_k`` most frequent words, and
    write every row with its count vector as JSON Lines into ``num_files`` files, replacing earlier output.

    Vectors are written as objects with type, size, indices and values.  The tokens are persisted for the
    two passes and released after the write.  Without ``out_path`` a fresh folder under the session's
    checkpoint folder is used.  ``num_files=1`` writes a single output file, produced by
    one task; for large corpora choose a count that makes files of a few hundred megabytes.  The returned vectors are read
    from these files, so they last as long as the files do.
    """
    out_path = out_path or scratch_path(spark, "review-vectors")
    reviews = _reviews(spark, data_dir)
    tokens = with_tokens(reviews).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors, vocabulary = vectorize_reviews(reviews, vocab_size, tokens=tokens)
        first = vocabulary.where(F.col("index") < top_k).orderBy("index").collect()
        top = [(r["term"], r["frequency"]) for r in first]
        log.info("most frequent filtered words: %s", top)
        write_json(vectors, out_path, mode="overwrite", num_files=num_files)
    finally:
        tokens.unpersist()
    written = vectors.select(*REVIEW_COLUMNS, "words", "filtered_words", vector_struct("features").alias("features")).schema
    return ReviewVectorsExport(top, vocabulary, spark.read.schema(written).json(out_path), out_path)


def review_vectors_export(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    num_files: int = 1,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
) -> DataFrame:
    """Run :func:`export_review_vectors` and return the written folder read back: rows per data file."""
    result = export_review_vectors(spark, data_dir, out_path, num_files, vocab_size)
    return file_row_counts(spark, result.path, "json")


def review_word_counts_by_score(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-stop words of each score, ties by word, ranked 1..k.

    The top-k filter on ``row_number`` is planned as a group limit before the shuffle, so each partition sends
    at most k words per score.
    """
    tokens = with_tokens(_reviews(spark, data_dir).select("Score", "Text"))
    counts = tokens.select("Score", F.explode("filtered_words").alias("word")).groupBy("Score", "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy("Score").orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("Score", "word", "count", "rank")


REVIEW_WORD_COUNTS_BY_SCORE_SQL = f"""
SELECT Score, word, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT Score, word, count, row_number() OVER (PARTITION BY Score ORDER BY count DESC, word ASC) AS rank
  FROM (SELECT Score, word, count(*) AS count
        FROM (SELECT Score, unnest({_FILTERED_SQL}) AS word FROM reviews) GROUP BY Score, word)
) WHERE rank <= 20
"""


def review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review per (UserId, Time, Text) copy group: the row with the smallest Id (nulls equal)."""
    return dedup(_reviews(spark, data_dir), ["UserId", "Time", "Text"], order_by=[F.asc("Id")])


REVIEW_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY UserId, Time, Text ORDER BY Id) AS rn FROM reviews
) WHERE rn = 1
"""


def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: distinct reviews, distinct reviewers, mean score and helpfulness ratio over distinct Ids.

    Three aggregation levels, each shuffled on keys that spread a hot product over many tasks: reviews are
    deduplicated by Id, summarised per (product, reviewer), then combined per product from partial results.
    A single distinct count would instead send every (product, reviewer) pair of the largest product to one
    task.
    """
    num = integer_value("HelpfulnessNumerator")
    den = integer_value("HelpfulnessDenominator")
    both = num.isNotNull() & den.isNotNull()
    # Rows equal in Id are exact copies, so a distinct over the projected columns removes them (a hash
    # aggregate on the columns themselves, where a keyed first-row choice would need a sort).
    r = _reviews(spark, data_dir).select(
        "Id", "ProductId", "UserId", "Score",
        F.when(both, num).alias("_num"), F.when(both, den).alias("_den"),
    ).distinct()
    per_reviewer = r.groupBy("ProductId", "UserId").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.sum("Score").alias("_score_sum"),
        F.count("Score").alias("_scores"),
        F.sum("_num").alias("_num"),
        F.sum("_den").alias("_den"),
    )
    stats = per_reviewer.groupBy("ProductId").agg(
        F.sum("_reviews").alias("reviews"),
        F.count("UserId").alias("reviewers"),
        (F.sum("_score_sum") / F.sum("_scores")).alias("avg_score"),
        F.sum("_num").alias("_num"),
        F.sum("_den").alias("_den"),
    )
    ratio = F.when(F.col("_den") != 0, F.col("_num") / F.col("_den"))
    return stats.select("ProductId", "reviews", "reviewers", "avg_score", ratio.alias("helpful_ratio"))


_INT_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
_NUM_SQL = _INT_SQL.format(c="HelpfulnessNumerator")
_DEN_SQL = _INT_SQL.format(c="HelpfulnessDenominator")
PRODUCT_REVIEW_STATS_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id) AS rn FROM reviews) WHERE rn = 1),
p AS (SELECT ProductId, count(*) AS reviews, count(DISTINCT UserId) AS reviewers, avg(Score) AS avg_score,
             sum(CASE WHEN {_NUM_SQL} IS NOT NULL AND {_DEN_SQL} IS NOT NULL THEN {_NUM_SQL} END) AS n,
             sum(CASE WHEN {_NUM_SQL} IS NOT NULL AND {_DEN_SQL} IS NOT NULL THEN {_DEN_SQL} END) AS dd
      FROM d GROUP BY ProductId)
SELECT ProductId, reviews, reviewers, avg_score,
       CASE WHEN dd <> 0 THEN CAST(n AS DOUBLE) / CAST(dd AS DOUBLE) END AS helpful_ratio FROM p
"""


def product_reviewer_count_approx(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct reviewers per product, from sketches of 2**``lg_k`` buckets (12: about 1.6 % error).

    Small counts are exact, and a sketch is no larger than its product needs.  Sketches are merged from partial ones of
    each partition, so the largest product costs no more than any other.
    """
    sketches = _reviews(spark, data_dir).groupBy("ProductId").agg(F.hll_sketch_agg("UserId", lg_k).alias("_sketch"))
    return sketches.select("ProductId", F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).alias("reviewers_approx"))


def product_top_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's most helpful review (helpfulness descending, nulls last, then smallest Id)."""
    r = _reviews(spark, data_dir).select(
        "ProductId", "Id", integer_value("HelpfulnessNumerator").alias("helpful"), "Score", "Summary"
    )
    return dedup(r, ["ProductId"], order_by=[F.desc_nulls_last("helpful"), F.asc("Id")])


PRODUCT_TOP_REVIEW_SQL = f"""
SELECT ProductId, Id, helpful, Score, Summary FROM (
  SELECT ProductId, Id, {_INT_SQL.format(c="HelpfulnessNumerator")} AS helpful, Score, Summary,
         row_number() OVER (PARTITION BY ProductId
           ORDER BY {_INT_SQL.format(c="HelpfulnessNumerator")} DESC NULLS LAST, Id ASC) AS rn
  FROM reviews
) WHERE rn = 1
"""


def reviewer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer, the products reviewed in time order (then Id), one element per distinct review.

    Copies share every column, so gathering a set of (time, Id, product) removes them inside the same
    aggregate (partially, before the shuffle) instead of in a separate deduplication pass.
    """
    r = _reviews(spark, data_dir).filter(F.col("UserId").isNotNull())
    t = integer_value("Time").alias("t")
    per_user = r.select("UserId", t, "Id", "ProductId").groupBy("UserId").agg(
        F.array_sort(F.collect_set(F.struct("t", "Id", "ProductId"))).alias("_h"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )
    products = F.transform("_h", lambda s: s["ProductId"])
    return per_user.select(
        "UserId",
        products.alias("products"),
        F.size("_h").alias("n_reviews"),
        "first_time",
        "last_time",
    )


REVIEWER_HISTORIES_SQL = """
WITH d AS (SELECT DISTINCT UserId, CASE WHEN regexp_full_match(Time, '[+-]?[0-9]+') THEN TRY_CAST(Time AS BIGINT) END AS t,
                  Id, ProductId FROM reviews WHERE UserId IS NOT NULL)
SELECT UserId, list(ProductId ORDER BY t ASC NULLS FIRST, Id ASC) AS products, CAST(count(*) AS INTEGER) AS n_reviews,
       min(t) AS first_time, max(t) AS last_time
FROM d GROUP BY UserId
"""


def review_score_quartiles(spark: SparkSession, data_dir: str, rel_error: float = 0.1) -> DataFrame:
    """Approximate quartiles of review scores with rank error ``rel_error`` (nulls ignored)."""
    q = quantiles(_reviews(spark, data_dir).select("Score"), "Score", [0.25, 0.5, 0.75], rel_error, value_name="score")
    return q.select("p", F.col("score").cast("double").alias("score"))


def product_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that share copied reviews (equal UserId, Time and Text) into variant families.

    Each copy group links its products to the group's smallest product (a star, never all pairs), and the
    families are the connected components of those links.  ``group_id`` is the smallest ProductId of the
    family; a product with no link is its own family.
    """
    r = _reviews(spark, data_dir)
    keys = ["UserId", "Time", "Text"]
    copies = r.filter(F.col("UserId").isNotNull() & F.col("Time").isNotNull() & F.col("Text").isNotNull())
    # A digest stands for the text, which would otherwise be shuffled again and again.
    members = copies.select("UserId", "Time", F.sha2("Text", 256).alias("Text"), "ProductId").distinct()
    # Nearly all reviews belong to one product; only the texts of copied ones go on.
    roots = members.groupBy(*keys).agg(F.min("ProductId").alias("root"), F.max("ProductId").alias("_last")).where(
        "root != _last").drop("_last")
    edges = members.join(roots, keys).filter(F.col("ProductId") != F.col("root")).select(
        F.col("ProductId").alias("u"), F.col("root").alias("v")
    )
    components = connected_components(edges)
    products = r.select("ProductId").distinct()
    joined = products.join(components, products["ProductId"] == components["vertex"], "left")
    return joined.select("ProductId", F.coalesce("component", "ProductId").alias("group_id"))


def review_helpfulness_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score (null its own group): distinct reviews and the helpfulness ratio of their votes.

    The ratio is the sum of helpful votes over the sum of all votes, over reviews whose two counts are both
    integers; null when no votes were cast.  Shows whether well-rated reviews are also found helpful.
    """
    num = integer_value("HelpfulnessNumerator")
    den = integer_value("HelpfulnessDenominator")
    both = num.isNotNull() & den.isNotNull()
    r = _reviews(spark, data_dir).select(
        "Id", "Score", F.when(both, num).alias("_num"), F.when(both, den).alias("_den")
    ).distinct()
    per_score = r.groupBy("Score").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("_num").alias("_num"), F.sum("_den").alias("_den")
    )
    ratio = F.when(F.col("_den") != 0, F.col("_num") / F.col("_den"))
    return per_score.select("Score", "reviews", ratio.alias("helpful_ratio"))


REVIEW_HELPFULNESS_BY_SCORE_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id) AS rn FROM reviews) WHERE rn = 1),
s AS (SELECT Score, count(*) AS reviews,
             sum(CASE WHEN {_NUM_SQL} IS NOT NULL AND {_DEN_SQL} IS NOT NULL THEN {_NUM_SQL} END) AS n,
             sum(CASE WHEN {_NUM_SQL} IS NOT NULL AND {_DEN_SQL} IS NOT NULL THEN {_DEN_SQL} END) AS dd
      FROM d GROUP BY Score)
SELECT Score, reviews, CASE WHEN dd <> 0 THEN CAST(n AS DOUBLE) / CAST(dd AS DOUBLE) END AS helpful_ratio FROM s
"""


def product_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and UTC review year: distinct reviews and their mean score (null when none is scored).

    The year comes from ``Time`` read as whole epoch seconds; reviews whose time is not a number form the null
    year.  Copies (same Id) count once; partial aggregates keep the largest product spread over tasks.
    """
    r = _reviews(spark, data_dir).select("Id", "ProductId", "Score", integer_value("Time").alias("t")).distinct()
    year = F.year(utc_date(F.timestamp_seconds("t")))
    return r.groupBy("ProductId", year.alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("Score").alias("avg_score")
    )


PRODUCT_SCORE_TREND_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id) AS rn FROM reviews) WHERE rn = 1)
SELECT ProductId,
       CAST(year(to_timestamp(CASE WHEN regexp_full_match(Time, '[+-]?[0-9]+') THEN TRY_CAST(Time AS BIGINT) END)
                 AT TIME ZONE 'UTC') AS INTEGER) AS year,
       count(*) AS reviews, avg(Score) AS avg_score
FROM d GROUP BY 1, 2
"""


def review_length_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score (null its own group): distinct reviews and their mean number of non-stop-word tokens."""
    tokens = with_tokens(_reviews(spark, data_dir).select("Id", "Score", "Text"))
    per_review = tokens.select("Id", "Score", F.size("filtered_words").alias("_n")).distinct()
    return per_review.groupBy("Score").agg(F.count(F.lit(1)).alias("reviews"), F.avg("_n").alias("mean_tokens"))


REVIEW_LENGTH_BY_SCORE_SQL = f"""
SELECT Score, count(*) AS reviews, avg(n) AS mean_tokens
FROM (SELECT DISTINCT Id, Score, len({_FILTERED_SQL}) AS n FROM reviews) GROUP BY Score
"""


def product_distinctive_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that weigh most in each product's reviews: their count times how few products use them.

    Ties are ranked by word.  Copies of a review (same Id) count once.
    """
    reviews = _reviews(spark, data_dir)
    tokens = with_tokens(reviews.select("Id", "ProductId", "Text").distinct())
    counts = tokens.select("ProductId", F.explode("filtered_words").alias("word")).groupBy("ProductId", "word").agg(
        F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_products"))
    total = reviews.select("ProductId").where("ProductId is not null").distinct().count()
    weight = F.col("count") * F.log(F.lit(total + 1) / (F.col("_products") + 1))
    order = Window.partitionBy("ProductId").orderBy(F.desc("weight"), "word")
    return (
        counts.join(spread, "word").withColumn("weight", weight)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("ProductId", "word", "count", "weight", "rank")
    )


PRODUCT_DISTINCTIVE_WORDS_SQL = f"""
WITH w AS (SELECT ProductId, unnest({_FILTERED_SQL}) AS word FROM (SELECT DISTINCT Id, ProductId, Text FROM reviews)),
c AS (SELECT ProductId, word, count(*) AS count FROM w GROUP BY 1, 2),
d AS (SELECT word, count(*) AS products FROM c GROUP BY word),
x AS (SELECT ProductId, word, count,
             count * ln(((SELECT count(DISTINCT ProductId) FROM reviews) + 1) / (products + 1)) AS weight FROM c JOIN d USING (word))
SELECT ProductId, word, count, weight, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY ProductId ORDER BY weight DESC, word) AS rank FROM x) WHERE rank <= 10
"""


def review_heavy_words(spark: SparkSession, data_dir: str, share: float = 0.1) -> DataFrame:
    """Per product, the words that at least ``share`` of its reviews use, with their exact share.

    A word counts once per review, and copies of a review (same Id) are one.
    """
    reviews = _reviews(spark, data_dir).select("Id", "ProductId", "Text").distinct()
    total = reviews.groupBy("ProductId").agg(F.count(F.lit(1)).alias("_reviews"))
    words = with_tokens(reviews).select("ProductId", F.explode(F.array_distinct("filtered_words")).alias("word"))
    counts = words.groupBy("ProductId", "word").agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(total, "ProductId").select("ProductId", "word", (F.col("_n") / F.col("_reviews")).alias("share")).where(
        F.col("share") >= share)


REVIEW_HEAVY_WORDS_SQL = f"""
WITH r AS (SELECT DISTINCT Id, ProductId, Text FROM reviews), t AS (SELECT ProductId, count(*) AS n FROM r GROUP BY ProductId),
w AS (SELECT ProductId, unnest(list_distinct({_FILTERED_SQL})) AS word FROM r)
SELECT ProductId, word, count(*) / any_value(n) AS share FROM w JOIN t USING (ProductId)
GROUP BY ProductId, word HAVING count(*) / any_value(n) >= 0.1
"""
