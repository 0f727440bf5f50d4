"""Vectorised words of Arrow text columns: positions, document numbers and 64-bit hashes, without a Python loop per word.

Arrow keeps the texts of a batch as one UTF-8 buffer with offsets.  Words are found on that buffer with NumPy, in
blocks of about ``BLOCK`` bytes cut at separators, so memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20

#: Space and the control characters from tab to carriage return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything but ASCII letters and the bytes of longer UTF-8 sequences.
NON_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, size=256, dtype=np.uint64)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """Words in order of appearance: number of the text they are in, byte range in ``data``, and hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the sequence ``left`` then ``right``, of two hashes."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (a plain sort, much faster than hashing for large integer arrays)."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def repeats(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all entries that share their 64-bit key with another, by key and position, and which start a key."""
    shift = np.uint64(max(1, len(key)).bit_length())
    packed = np.sort((key >> shift << shift) | np.arange(len(key), dtype=np.uint64))
    near = packed[1:] >> shift == packed[:-1] >> shift
    some = np.zeros(len(key), bool)
    some[1:] |= near
    some[:-1] |= near
    at = (packed[some] & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    at = at[np.lexsort((at, key[at]))]  # few entries are left; the packed keys lack some bits
    start = np.ones(len(at), bool)
    start[1:] = key[at[1:]] != key[at[:-1]]
    alone = start & np.append(start[1:], True)
    return at[~alone], start[~alone]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of text at most, or one longer text."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            end = min(end, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    room = 1 << max(10, int(size).bit_length())
    if room not in _powers:
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(room, factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if room > 4 * BLOCK:
            return tables[0], tables[1]
        _powers[room] = (tables[0], tables[1])
    return _powers[room]


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]`` of 64-bit values: a polynomial modulo 2**64, then mixed."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def _cuts(data: np.ndarray, separator: np.ndarray) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(data):
        end = min(len(data), at + BLOCK)
        while end < len(data):
            gaps = np.flatnonzero(separator[data[end : end + 4096]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(len(data), end + 4096)
        yield at, end
        at = end


def find_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACE, lower: bool = False) -> Words:
    """All maximal runs of non-separator bytes that lie within one text.

    Hashes are polynomials over the bytes modulo 2**64, then mixed; ``lower`` folds A-Z before hashing.  Equal words
    have equal hashes in every process; different words share one with a chance of about 2**-60.
    """
    table = (_RANDOM[_LOWER] if lower else _RANDOM).copy()
    begins = distinct(offsets[:-1])
    parts = []
    for a, b in _cuts(data, separator):
        block = data[a:b]
        inside = ~separator[block]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        own = begins[np.searchsorted(begins, a) : np.searchsorted(begins, b)] - a
        starts[own] = inside[own]
        start = np.flatnonzero(starts)
        if not len(start):
            continue
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | starts[1:]
        end = np.flatnonzero(ends) + 1
        parts.append((start + a, end + a, run_hashes(table[block], start, end)))
    if not parts:
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    start, end, hashed = (np.concatenate(x) for x in zip(*parts))
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(doc, start, end, hashed)


def per_text(doc: np.ndarray, values: np.ndarray | None, n: int) -> np.ndarray:
    """Sum of ``values`` (or number of entries) for each of ``n`` texts."""
    return np.bincount(doc, weights=values, minlength=n)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word, and hash, of every run of ``size`` words within one text."""
    n = len(words.doc) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashed = words.hash[:n]
    for k in range(1, size):
        hashed = chain(hashed, words.hash[k : n + k])
    first = np.flatnonzero(words.doc[:n] == words.doc[size - 1 :])
    return first, hashed[first]
