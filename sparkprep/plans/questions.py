"""Reading-comprehension jobs over ``questions``: title -> paragraphs -> questions -> answers.

Unnesting uses chained generators; counting per title uses higher-order array functions on each document so
nothing is exploded just to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.nested import count_present, element
from sparkprep.sources.parquet import read_table


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def question_rows(df: DataFrame) -> DataFrame:
    """One row per question element: title, context, question_id, question_text and the raw answers.

    Null or empty paragraph and question arrays give no row.
    """
    paragraphs = df.select("title", F.explode("paragraphs").alias("p"))
    qas = paragraphs.select("title", F.col("p.context").alias("context"), F.explode("p.qas").alias("q"))
    return qas.select(
        "title",
        "context",
        F.col("q.id").alias("question_id"),
        F.col("q.question").alias("question_text"),
        F.col("q.is_impossible").alias("is_impossible"),
        F.col("q.answers").alias("answers"),
    )


_QUESTION_ROWS_SQL = """
SELECT title, p.context AS context, q.id AS question_id, q.question AS question_text,
       q.is_impossible AS is_impossible, q.answers AS answers
FROM (SELECT title, p, unnest(p.qas) AS q FROM (SELECT title, unnest(paragraphs) AS p FROM questions))
"""
_DISTINCT_ANSWERS_SQL = "list_filter(answers, lambda x, i: list_position(answers, x) = i)"


def question_answers_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per question with its paragraph text and its distinct answers in first-seen order."""
    q = question_rows(_questions(spark, data_dir))
    return q.select(
        "title", "context", "question_id", "question_text", F.array_distinct("answers").alias("answers")
    )


QUESTION_ANSWERS_FLAT_SQL = f"""
SELECT title, context, question_id, question_text, {_DISTINCT_ANSWERS_SQL} AS answers
FROM ({_QUESTION_ROWS_SQL})
"""


def questions_with_first_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened questions whose first distinct answer exists and has a non-null text."""
    flat = question_answers_flat(spark, data_dir)
    return flat.filter(element("answers", 0)["text"].isNotNull())


QUESTIONS_WITH_FIRST_ANSWER_SQL = f"""
SELECT * FROM ({QUESTION_ANSWERS_FLAT_SQL}) WHERE answers[1].text IS NOT NULL
"""


def question_first_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of each question's answers at positions 0 and 1 (null when missing, never an error)."""
    q = question_rows(_questions(spark, data_dir))
    return q.select(
        "question_id",
        element("answers", 0)["text"].alias("first_answer"),
        element("answers", 1)["text"].alias("second_answer"),
    )


QUESTION_FIRST_ANSWER_SQL = f"""
SELECT question_id, answers[1].text AS first_answer, answers[2].text AS second_answer
FROM ({_QUESTION_ROWS_SQL})
"""


def question_answers_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per answer element (repeats kept); a question without answers gives one null-answer row."""
    q = question_rows(_questions(spark, data_dir))
    a = q.select(
        "title", "context", "question_id", "question_text", "is_impossible", F.explode_outer("answers").alias("a")
    )
    return a.select(
        "title", "context", "question_id", "question_text", "is_impossible",
        F.col("a.answer_start").alias("answer_start"), F.col("a.text").alias("answer_text"),
    )


QUESTION_ANSWERS_EXPLODED_SQL = f"""
SELECT title, context, question_id, question_text, is_impossible, a.answer_start AS answer_start,
       a.text AS answer_text
FROM (SELECT *, unnest(answers) AS a FROM ({_QUESTION_ROWS_SQL}) WHERE len(answers) > 0)
UNION ALL
SELECT title, context, question_id, question_text, is_impossible, NULL, NULL
FROM ({_QUESTION_ROWS_SQL}) WHERE answers IS NULL OR len(answers) = 0
"""


def question_counts_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: non-null paragraphs and questions, unanswerable questions and answer elements."""
    d = _questions(spark, data_dir)
    paras = F.filter(F.coalesce("paragraphs", F.array()), lambda p: p.isNotNull())
    qs = F.flatten(F.transform(paras, lambda p: F.filter(F.coalesce(p["qas"], F.array()), lambda q: q.isNotNull())))
    per_doc = d.select(
        "title",
        F.size(paras).alias("paragraphs"),
        F.size(qs).alias("questions"),
        F.size(F.filter(qs, lambda q: q["is_impossible"])).alias("impossible"),
        F.aggregate(
            qs, F.lit(0), lambda acc, q: acc + F.when(q["answers"].isNull(), F.lit(0)).otherwise(F.size(q["answers"]))
        ).alias("answers"),
    )
    return per_doc.groupBy("title").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["paragraphs", "questions", "impossible", "answers"]]
    )


QUESTION_COUNTS_PER_TITLE_SQL = """
WITH p AS (SELECT title, unnest(paragraphs) AS p FROM questions),
q AS (SELECT title, unnest(p.qas) AS q FROM p WHERE p IS NOT NULL),
t AS (SELECT DISTINCT title FROM questions)
SELECT t.title,
  coalesce((SELECT count(*) FROM p WHERE p.title IS NOT DISTINCT FROM t.title AND p.p IS NOT NULL), 0) AS paragraphs,
  coalesce((SELECT count(*) FROM q WHERE q.title IS NOT DISTINCT FROM t.title AND q.q IS NOT NULL), 0) AS questions,
  coalesce((SELECT count(*) FROM q WHERE q.title IS NOT DISTINCT FROM t.title AND q.q.is_impossible), 0) AS impossible,
  CAST(coalesce((SELECT sum(coalesce(len(q.q.answers), 0)) FROM q
            WHERE q.title IS NOT DISTINCT FROM t.title AND q.q IS NOT NULL), 0) AS BIGINT) AS answers
FROM t
"""


def question_answer_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every answer against its paragraph: is the answer text the context span at answer_start?

    One row per answer element with a non-null text and start.  ``matches`` is true when the context, read
    from character ``answer_start`` (zero-based) for the length of the text, equals the text.
    """
    q = question_rows(_questions(spark, data_dir))
    a = q.select("question_id", "context", F.explode("answers").alias("a")).filter(
        F.col("a.text").isNotNull() & F.col("a.answer_start").isNotNull()
    )
    span = F.col("context").substr(F.col("a.answer_start") + 1, F.length("a.text"))
    return a.select(
        "question_id",
        F.col("a.answer_start").alias("answer_start"),
        F.col("a.text").alias("answer_text"),
        (span == F.col("a.text")).alias("matches"),
    )


QUESTION_ANSWER_SPANS_SQL = f"""
SELECT question_id, a.answer_start AS answer_start, a.text AS answer_text,
       substring(context, CAST(a.answer_start + 1 AS BIGINT), length(a.text)) = a.text AS matches
FROM (SELECT question_id, context, unnest(answers) AS a FROM ({_QUESTION_ROWS_SQL}))
WHERE a.text IS NOT NULL AND a.answer_start IS NOT NULL
"""


def question_title_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that at least two released documents share: how many copies there are, and paragraphs in all of them."""
    documents = read_table(spark, data_dir, "question_releases").where(F.col("title").isNotNull())
    return documents.groupBy("title").agg(
        F.count(F.lit(1)).alias("copies"), F.sum(count_present("paragraphs")).cast("bigint").alias("paragraphs")
    ).where(F.col("copies") > 1)


QUESTION_TITLE_COPIES_SQL = """
SELECT title, count(*) AS copies,
       CAST(sum(coalesce(len(list_filter(paragraphs, lambda p: p IS NOT NULL)), 0)) AS BIGINT) AS paragraphs
FROM question_releases WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1
"""
