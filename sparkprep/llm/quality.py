"""Quality rules: word statistics, and Zstandard compression ratios held against bands for the text's length.

Repetitive text compresses far better than prose of its length, and random characters hardly compress at all.  The
ratio (compressed bytes / bytes) is taken over the whole text and over fixed-size chunks, since a long text can hide a
bad part in its average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkprep.llm.words import SPACE, blocks, find_words, mix, per_text, repeats, text_buffer, windows

#: (bytes up to, lowest ratio, highest ratio): the longer a text, the more matches it finds in itself.
BANDS = ((550, 0.48, 0.90), (1000, 0.47, 0.80), (1400, 0.465, 0.72), (2000, 0.45, 0.68), (2800, 0.435, 0.65),
         (4000, 0.425, 0.63), (5600, 0.42, 0.61), (8000, 0.41, 0.60), (16_000, 0.40, 0.58), (32_000, 0.388, 0.56),
         (64_000, 0.375, 0.55), (256_000, 0.33, 0.55), (1 << 62, 0.28, 0.55))
CHUNK_BYTES = 4096
#: Ratio band of one full chunk, and the share of chunks that may lie outside it.
CHUNK_BAND = (0.42, 0.61)
BAD_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "zstd_ratio",
           "bad_chunk_share", "kept")
_TYPES = (*(pa.int64(),) * 5, pa.bool_(), pa.float64(), pa.float64(), pa.bool_())


def _repeated(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: is there another with its group and key; is there an earlier one."""
    at, first = repeats(mix(key + mix(group.astype(np.uint64))))
    later, any_other = np.zeros(len(key), bool), np.zeros(len(key), bool)
    any_other[at] = True
    later[at[~first]] = True
    return any_other, later


def word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbol characters, repeated lines and repeated words."""
    data, offsets = text_buffer(texts)
    n = len(offsets) - 1
    words = find_words(data, offsets)
    counted = np.zeros(len(data) + 1, np.int64)
    np.cumsum(((data & 0xC0) != 0x80) & ~SPACE[data], out=counted[1:])
    symbols = np.zeros(len(data) + 1, np.int64)
    np.cumsum(SYMBOLS[data], out=symbols[1:])
    # Lines keep their spaces, so they are hashed with the line break as the only separator.
    lines = find_words(data, offsets, np.arange(256) == 0x0A)
    with_word = counted[lines.end] > counted[lines.start]
    _, earlier = _repeated(lines.doc[with_word], lines.hash[with_word])
    first, hashed = windows(words, 3)
    twice, _ = _repeated(words.doc[first], hashed)
    covered = np.zeros(len(words.doc), bool)
    for k in range(3):
        covered[first[twice] + k] = True
    return {
        "n_words": per_text(words.doc, None, n),
        "word_chars": counted[offsets[1:]] - counted[offsets[:-1]],
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": per_text(lines.doc[with_word][earlier], None, n),
        "n_repeat_words": per_text(words.doc[covered], None, n),
    }


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """(ratio of the whole text, share of bytes in chunks outside the band, accepted); an empty text is accepted."""
    if not text:
        return 1.0, 0.0, True
    ratio = len(compressor.compress(text)) / len(text)
    low, high = next((low, high) for limit, low, high in BANDS if len(text) <= limit)
    full = range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES) if len(text) >= 2 * CHUNK_BYTES else ()
    bad = sum(
        not CHUNK_BAND[0] <= len(compressor.compress(text[at : at + CHUNK_BYTES])) / CHUNK_BYTES <= CHUNK_BAND[1]
        for at in full
    )
    share = bad / len(full) if len(full) else 0.0
    return ratio, share, low <= ratio <= high and share <= BAD_SHARE


def _rate(batches: Iterator[pa.RecordBatch], keep_rejected: bool) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in blocks(batches):
        texts = batch.column("text")
        stats = word_statistics(texts)
        ratio, share, accepted = zip(*(compression_verdict((t.as_py() or "").encode(), compressor) for t in texts))
        failed = (stats["n_words"] < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
        )
        kept = ~failed & np.array(accepted)
        if keep_rejected:
            values = [*stats.values(), failed, ratio, share, kept]
            found = [pa.array(np.asarray(v)).cast(t) for v, t in zip(values, _TYPES)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", *COLUMNS])
        else:
            yield batch.filter(pa.array(kept))


def rate_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` with its word statistics, compression ratios and verdict, for every row of ``docs``.

    A null text counts as empty and fails for want of words.  Repeated rows are rated each by itself; other columns
    of ``docs`` are not read.
    """
    schema = T.StructType([docs.schema["doc_id"], *(
        T.StructField(c, {pa.int64(): T.LongType(), pa.bool_(): T.BooleanType()}.get(t, T.DoubleType()))
        for c, t in zip(COLUMNS, _TYPES))])
    return docs.select("doc_id", "text").mapInArrow(lambda it: _rate(it, True), schema)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns unchanged."""
    return docs.mapInArrow(lambda it: _rate(it, False), docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document of the corpus."""
    return rate_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
