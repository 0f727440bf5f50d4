"""From raw documents to token ids: filter by quality and toxicity, drop near-copies, mix the sources, encode.

Each stage takes the session, the documents that the stage before it kept, and the folder with the tables; it returns a
DataFrame that is written as Parquet before the next stage reads it.  All but the last return the columns of the
documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.llm import jaccard, mixing, pieces, quality, toxicity
from sparkprep.sources.storage import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on words and compression ratios."""
    return quality.keep_good(docs)


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not take for toxic."""
    every = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return toxicity.keep_harmless(docs, toxicity.fit(every, toxicity.training_labels(spark, sf_dir)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: at least 80 % of their 5-word shingles are common."""
    return jaccard.keep_first(docs, width=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources holds them."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", harmless),
    ("near-duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; results between stages lie in the session's checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
