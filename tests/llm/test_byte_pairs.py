"""Byte-level BPE against the library that defines it."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from sparkprep.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.Ranks(byte_pairs.default_ranks())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks.rank, special_tokens={})


def odd_texts():
    random.seed(8)
    texts = [None, "", " ", "  ", "\n", " \n x", "'s", "''s", " 's", "x'sy'll've'r", "don't", "'", "a'", "<|endoftext|>", "\x00"]
    texts += ["a" * 3000, "=" * 5000, " " * 3000, "ab " * 1000, "\n \n" * 99 + "x"]
    bits = ["'", "s", "t", "re", "ve", "ll", "l", " ", " ", "\n", "\t", "　", "\xa0", "é", "7", "½", "!", "-", "日", "😀", "the", "՘", "ẞ"]
    texts += ["".join(random.choices(bits, k=random.randint(1, 40))) for _ in range(3000)]
    every = [*range(0xD800), *range(0xE000, 0x110000)]
    return texts + [chr(k) + "a 1" for k in random.choices(every, k=3000)]


def test_ids_equal_those_of_the_library(ranks, library):
    texts = odd_texts()
    ids, offsets = byte_pairs.encode(texts, ranks)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text or ""), text
        assert byte_pairs.decode(ids[a:b], ranks) == (text or "").encode()


def test_long_runs_are_merged_in_the_right_order(ranks):
    random.seed(2)
    few = {bytes([b]): b for b in range(256)} | {t: 256 + k for k, t in enumerate([b"ab", b"ba", b"aba", b"bb", b"abab", b"aa"])}
    for _ in range(500):
        data = bytes(random.choices(b"ab", k=random.randint(2, 30)))
        parts = [data[i : i + 1] for i in range(len(data))]
        while pairs := [(few[x + y], i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in few]:
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if data not in few:
            assert byte_pairs.merge(data, few) == [few[p] for p in parts]


def test_chunks_give_the_ids_of_the_whole_text(spark, library):
    random.seed(3)
    texts = [t for t in odd_texts() if t and len(t) > 30][:300]
    texts += ["w" * 70 + " " + "a b's " * 20, "a b " * 20 + "1" * 200 + " it's" * 30, None, "", "x" * 20, "x" * 21]
    rows = [(k // 2, text, 1.5) for k, text in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids double").repartition(4)
    path = byte_pairs.default_ranks()
    encoded = byte_pairs.encode_documents(docs, path, chunk=20, overlap=9).cache()
    expected = sorted((k, library.encode_ordinary(text or "")) for k, text, _ in rows)
    assert sorted((r.doc_id, list(r.ids)) for r in encoded.collect()) == expected
    assert sorted((r.doc_id, bytes(r.data)) for r in byte_pairs.decode_documents(encoded, path).collect()) == sorted(
        (k, (text or "").encode()) for k, text, _ in rows)
    digests = sorted((k, len(library.encode_ordinary(text or "")),
                      sha256(np.array(library.encode_ordinary(text or ""), "<u4").tobytes()).hexdigest(),
                      sha256((text or "").encode()).hexdigest()) for k, text, _ in rows)
    assert sorted(map(tuple, byte_pairs.encoding_digests(encoded, path).collect())) == digests


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encode_documents(docs, byte_pairs.default_ranks()).count() == 0
