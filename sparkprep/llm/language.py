"""Language identification by compression: a text belongs to the language whose dictionary makes it smallest.

Each language has a Zstandard raw-content dictionary, made of text in that language.  A text is compressed in chunks
with every dictionary in turn, so the dictionary, not the text's own repeats, decides about long texts too.  Case is
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkprep.llm.toxicity import held_out
from sparkprep.llm.words import blocks

#: Documents per language that the dictionaries are made of, and bytes of one dictionary.
MAX_EXAMPLES = 300
DICTIONARY_BYTES = 96 * 1024
CHUNK_BYTES = 2048
LEVEL = 5
#: A text is rejected as uncertain when the runner-up is larger by less than this share.
MIN_MARGIN = 0.01
#: Steepness of the score: how fast confidence grows with the margin over the runner-up.
STEEPNESS = 60.0


def build_dictionary(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """Raw dictionary content: an equal share of each text from its middle, no more than ``size`` bytes in all."""
    encoded = sorted((t.lower().encode() for t in texts if t), key=len)
    parts, left = [], size
    for k, text in enumerate(encoded):
        share = left // (len(encoded) - k)
        at = max(0, (len(text) - share) // 2)
        parts.append(text[at : at + share])
        left -= len(parts[-1])
    return b"\n".join(parts)[:size]


class Classifier:
    """Compresses with one dictionary per language; a plain compressor per language is reused for all chunks."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = []
        for name in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False))

    def sizes(self, text: str) -> list[int]:
        """Compressed bytes of the whole text per language."""
        data = text.lower().encode()
        chunks = [data[at : at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]
        return [sum(len(c.compress(chunk)) for chunk in chunks) for c in self.compressors]

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, certain); ``und`` for a text without letters or when nothing was learned."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0, False
        sizes = np.array(self.sizes(text), float)
        best = int(np.argmin(sizes))
        others = np.delete(sizes, best)
        margin = (others.min() - sizes[best]) / others.min() if len(others) else 1.0
        return self.languages[best], float(1 / (1 + np.exp(-STEEPNESS * margin))), bool(margin >= MIN_MARGIN)


def fit(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> dict[str, bytes]:
    """One dictionary per language of ``docs`` (doc_id, text, lang), from ``max_examples`` documents of each.

    Rows without text or language are not learned from.  Documents are chosen by a hash of their id, so reruns agree.
    """
    order = Window.partitionBy("lang").orderBy("order", "doc_id")
    chosen = (
        docs.where("lang is not null and text is not null")
        .select("doc_id", "lang", F.xxhash64("doc_id").alias("order"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= max_examples)
        .select("doc_id", "lang")
        .distinct()
    )
    texts = (
        docs.select("doc_id", "lang", "text").where("text is not null")
        .join(F.broadcast(chosen), ["doc_id", "lang"])  # max_examples ids for each language
        .groupBy("lang").applyInArrow(_dictionary, "lang string, content binary")
    )
    return {row.lang: bytes(row.content) for row in texts.collect()}


def _dictionary(table: pa.Table) -> pa.Table:
    rows = sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    return pa.table({"lang": table["lang"][:1], "content": pa.array([build_dictionary([t for _, t in rows])], pa.binary())})


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``certain`` for every row of ``docs``, from its text alone.

    A null text or one without a letter is ``und``.  Texts whose margin is narrow keep their best guess and are marked
    as not certain.  Repeated rows each get a row; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(shared.value)
        for batch in blocks(batches):
            found = [classifier.classify(text.as_py()) for text in batch.column("text")]
            lang, score, certain = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(certain)],
                ["doc_id", "lang_pred", "score", "certain"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, certain boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, fit(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "certain")
