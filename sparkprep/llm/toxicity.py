"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-Proximal.

FTRL-Proximal gives every coordinate its own learning rate and keeps weights at exactly zero until enough evidence
passes the L1 threshold.  Out of a million buckets a few thousand weights remain, which are broadcast to score all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkprep.llm.words import NON_LETTER, blocks, chain, distinct, find_words, mix, text_buffer

BUCKETS = 1 << 20
#: Rows of each label that training reads at most; those with the smallest hash of their id are taken.
MAX_EXAMPLES = 10_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 2.5, 1.0


class Weights(NamedTuple):
    """Non-zero weights of a model: sorted buckets, their weights, and the bias."""

    bucket: np.ndarray
    weight: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of each word, pair of neighbours and pair around one word, with repeats."""
    words = find_words(*text_buffer(texts), NON_LETTER, lower=True)
    doc, bucket = [words.doc], [mix(words.hash)]
    for gap, salt in ((1, 0x51), (2, 0xA7)):
        left, right = words.hash[:-gap], words.hash[gap:]
        same = words.doc[:-gap] == words.doc[gap:]
        doc.append(words.doc[:-gap][same])
        bucket.append(chain(left[same], right[same] ^ np.uint64(salt)))
    return np.concatenate(doc), (np.concatenate(bucket) & np.uint64(BUCKETS - 1)).astype(np.int64)


def train(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> Weights:
    """Weights from (distinct buckets, label 0 or 1) of each example, visited in the given order in every epoch."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    l1 = np.full(BUCKETS + 1, L1)
    l1[BUCKETS] = 0  # the bias

    def weight(at: np.ndarray) -> np.ndarray:
        over = np.maximum(np.abs(z[at]) - l1[at], 0)
        return -np.sign(z[at]) * over / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(epochs):
        for buckets, label in examples:
            at = np.append(buckets, BUCKETS)
            w = weight(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            before = n[at]
            n[at] += gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - np.sqrt(before)) / ALPHA * w
    w = weight(np.arange(BUCKETS + 1))
    used = np.flatnonzero(w[:BUCKETS])
    return Weights(used, w[used], float(w[BUCKETS]))


def score(texts: pa.Array, model: Weights) -> np.ndarray:
    """Probability of label 1 for each text; a null or empty text gets that of the bias alone."""
    doc, bucket = features(texts)
    total = np.full(len(texts), model.bias)
    if len(model.bucket):
        at = np.minimum(np.searchsorted(model.bucket, bucket), len(model.bucket) - 1)
        hit = model.bucket[at] == bucket
        pairs = distinct(doc[hit] * len(model.bucket) + at[hit])
        np.add.at(total, pairs // len(model.bucket), model.weight[pairs % len(model.bucket)])
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        doc, bucket = features(batch.column("text"))
        pairs = distinct(doc * BUCKETS + bucket)
        cuts = np.searchsorted(pairs, np.arange(1, batch.num_rows) * BUCKETS)
        found = [(x % BUCKETS).astype(np.int32).tobytes() for x in np.split(pairs, cuts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("order"), batch.column("label"), pa.array(found, pa.binary())], ["order", "label", "buckets"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    rows.sort()
    model = train([(np.frombuffer(buckets, np.int32), label) for _, label, buckets in rows])
    yield pa.RecordBatch.from_pydict({
        "bucket": pa.array(np.append(model.bucket, -1), pa.int64()),
        "weight": pa.array(np.append(model.weight, model.bias)),
    })


def _leading(rows: DataFrame, most: int) -> DataFrame:
    """Those of ``rows`` (label, order) that may be among the ``most`` of their label with the smallest ``order``.

    Counts of hashes by their first 12 bits tell where to cut, so few more than ``most`` rows of a label are left to rank.
    """
    first = F.shiftright("order", 52)
    counts = rows.groupBy("label", first.alias("first")).agg(F.count("*").alias("n")).collect()
    kept, seen = F.lit(False), {}
    for r in sorted(counts):
        if seen.get(r.label, 0) < most <= seen.get(r.label, 0) + r.n:
            kept |= (F.col("label") == r.label) & (first <= r["first"])
        seen[r.label] = seen.get(r.label, 0) + r.n
    return rows.where(kept | F.col("label").isin([label for label, n in seen.items() if n < most]))


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Weights:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) marks with 0 or 1.

    At most ``max_examples`` rows of each label are used.  Null labels are skipped, and null texts are examples without
    words.  Without any examples every text scores one half.
    """
    labelled = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    sample = (
        _leading(labelled.withColumn("order", F.xxhash64("doc_id")), max_examples)
        .withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("order")))
        .where(F.col("rank") <= max_examples)
        .drop("rank")
        # Visited in a new order: the rarer label reaches further up the first one, and would come last.
        .withColumn("order", F.xxhash64("order"))
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")  # no more than 2 * max_examples short rows
        .select("order", "label", "text")
        .mapInArrow(_examples, "order long, label int, buckets binary")
    )
    rows = examples.repartition(1).mapInArrow(_train, "bucket long, weight double").orderBy("bucket").collect()
    return Weights(np.array([r.bucket for r in rows[1:]], np.int64), np.array([r.weight for r in rows[1:]]),
                   rows[0].weight)


def score_documents(docs: DataFrame, model: Weights) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``; other columns are not read, repeated rows each get a row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score(batch.column("text"), shared.value))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_harmless(docs: DataFrame, model: Weights, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield batch.filter(pa.array(score(batch.column("text"), shared.value) < threshold))

    return docs.mapInArrow(run, docs.schema)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity labels of four fifths of the corpus; the rest stays unseen, to measure the model."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.where(~held_out(5)).select("doc_id", F.col("toxic").alias("label"))


def held_out(folds: int, fold: int = 0):
    """Whether a document's id falls in the given one of ``folds`` parts."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the corpus with a model trained on its labelled rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = score_documents(docs, fit(docs, training_labels(spark, data_dir)))
    return scores.select("doc_id", held_out(5).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
