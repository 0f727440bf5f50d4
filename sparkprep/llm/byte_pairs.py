"""Byte-level BPE encoding in overlapping chunks, and decoding by joining the tokens' bytes.

Text is first split into pre-tokens: words, numbers or signs with the space before them, white space, and English
contractions.  No merge crosses their bounds, so each distinct one is encoded once.

Long texts are cut into chunks that overlap, and all chunks of all texts are pre-tokenised in parallel.  A chunk may begin
inside a pre-token, but as soon as one of its bounds is also one of the chunk before it, the two agree from there on.  The
texts between such places are encoded as if they were texts of their own, and their ids joined in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkprep.llm.words import blocks, distinct, mix, run_hashes
from sparkprep.sources.storage import materialize

#: Characters in a chunk, and those of the next one that it also holds.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Characters at a chunk's end whose bounds depend on what follows.
LOOKAHEAD = 3
#: Distinct pre-tokens whose ids a task remembers.
REMEMBERED = 1 << 18
SIGN, LETTER, NUMBER, WHITE = range(4)
#: Contractions by length: they are pre-tokens even where more letters follow.
CONTRACTIONS = {2: ("'s", "'t", "'m", "'d"), 3: ("'re", "'ve", "'ll")}


class Ranks:
    """Tokens with their ranks, which are their ids, and the kind of every character."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.rank.items()}
        # The library says which characters are letters, as Unicode versions differ in that.
        every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
        single = {bytes([b]): b for b in range(256)}
        self.kind = np.full(0x110000, SIGN, np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
            library = tiktoken.Encoding("characters", pat_str=pattern, mergeable_ranks=single, special_tokens={})
            self.kind[_points(bytes(library.encode_ordinary(every)).decode())] = kind
        self.remembered: dict[str, list[int]] = {}

    def ids(self, pretoken: str) -> list[int]:
        """Ids of a pre-token."""
        found = self.remembered.get(pretoken)
        if found is None:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            found = merge(pretoken.encode(), self.rank)
            if len(pretoken) < 64:
                self.remembered[pretoken] = found
        return found


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def merge(data: bytes, rank: dict[bytes, int]) -> list[int]:
    """Ranks of the tokens that are left when the neighbours of lowest rank have been merged, from the left, until none
    are a token together.  A queue of pairs keeps this fast for very long runs."""
    if data in rank:
        return [rank[data]]
    size = len(data)
    end, before = list(range(1, size + 1)), list(range(-1, size))  # of the token that starts here, and of its neighbour
    queue = [(r, at, at + 2) for at in range(size - 1) if (r := rank.get(data[at : at + 2])) is not None]
    heapify(queue)
    while queue:
        _, at, to = heappop(queue)
        middle = end[at]
        if middle < 0 or middle >= size or end[middle] != to:  # one of the two was merged since
            continue
        end[at], end[middle] = to, -1
        if to < size:
            before[to] = at
            if (r := rank.get(data[at : end[to]])) is not None:
                heappush(queue, (r, at, end[to]))
        if at and (r := rank.get(data[before[at] : to])) is not None:
            heappush(queue, (r, before[at], to))
    found, at = [], 0
    while at < size:
        found.append(rank[data[at : end[at]]])
        at = end[at]
    return found


def pretokens(points: np.ndarray, begins: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in texts that stand in a row and begin at ``begins``."""
    if not len(points):
        return np.zeros(0, np.int64)
    kind = kinds[points]
    first = np.zeros(len(points) + LOOKAHEAD, bool)
    first[begins] = first[len(points) :] = True
    start = first[: len(points)].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last character of white space before something else stands alone, and a plain space joins what follows.
    after = np.flatnonzero((kind[1:] != WHITE) & (kind[:-1] == WHITE) & ~first[1 : len(points)]) + 1
    start[after - 1] = True
    start[after[points[after - 1] == ord(" ")]] = False
    quote = np.flatnonzero(start & (points == ord("'")))
    padded = np.append(points, np.zeros(LOOKAHEAD, points.dtype))
    for size, forms in CONTRACTIONS.items():
        for form in forms:
            at = quote
            for k in range(1, size):
                at = at[(padded[at + k] == ord(form[k])) & ~first[at + k]]
            start[at + 1] = False
            more = at + size
            start[more[more < len(points)]] = True
    return np.flatnonzero(start)


def encode(texts: list[str | None], ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts in a row, offsets of the texts in them); null and empty texts have none."""
    length = np.array([len(t or "") for t in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(length)])
    whole = "".join(t for t in texts if t)
    points = _points(whole)
    start = pretokens(points, bounds[:-1][length > 0], ranks.kind)
    end = np.append(start[1:], len(points)) if len(start) else start
    hashed = run_hashes(mix(points.astype(np.uint64) + np.uint64(1)), start, end)
    known = distinct(hashed)
    which = np.searchsorted(known, hashed)
    example = np.empty(len(known), np.int64)
    example[which] = np.arange(len(start))
    found = [ranks.ids(whole[a:b]) for a, b in zip(start[example].tolist(), end[example].tolist())]
    count = np.array([len(x) for x in found], np.int64)
    ids = np.fromiter(chain.from_iterable(found), np.int32, int(count.sum()))
    n = count[which]
    before = np.cumsum(n) - n
    flat = ids[np.repeat((np.cumsum(count) - count)[which] - before, n) + np.arange(int(n.sum()))]
    return flat, np.concatenate([[0], np.cumsum(n)])[np.searchsorted(start, bounds)]


def decode(ids: np.ndarray, ranks: Ranks) -> bytes:
    """The bytes of all tokens in a row."""
    return b"".join(map(ranks.token.__getitem__, ids.tolist()))


def _lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def cut(texts: DataFrame, kind: str, chunk: int, overlap: int) -> DataFrame:
    """(row, part, doc_id, text): overlapping chunks of each row (row, doc_id, text), numbered from 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            for k, text in enumerate(batch.column("text").to_pylist()):
                parts = [text[at : at + chunk + overlap] for at in range(0, len(text), chunk)]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("row")[k], len(parts)), pa.array(range(len(parts)), pa.int32()),
                     pa.repeat(batch.column("doc_id")[k], len(parts)), pa.array(parts, pa.string())],
                    ["row", "part", "doc_id", "text"])

    return texts.mapInArrow(run, f"row long, part int, doc_id {kind}, text string").repartition("row", "part")


def stitch(chunks: DataFrame, shared, chunk: int, overlap: int) -> DataFrame:
    """(row, part, segment, start, end): where each chunk begins and ends as part of a segment that is encoded alone.

    A chunk starts a segment at its first bound that the chunk before it also has; that one ends there.  Where two have
    none in common, as inside a very long word, what follows in the text stays in one segment.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            edges = []
            for text in batch.column("text").to_pylist():
                points, kinds = _points(text), shared.value.kind
                start = pretokens(points, np.zeros(1, np.int64), kinds)
                if len(text) == chunk + overlap:
                    start = start[start < len(text) - LOOKAHEAD]
                tail = start[start >= chunk]
                # How white space splits depends on what follows, so no segment ends with it.
                tail = tail[kinds[points[tail - 1]] != WHITE] - chunk
                edges.append((start[start < overlap], tail))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("part"), *(pa.array(x, pa.list_(pa.int32())) for x in zip(*edges))],
                ["row", "part", "head", "tail"])

    order = Window.partitionBy("row").orderBy("part")
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    edges = chunks.select("row", "part", "text").mapInArrow(run, "row long, part int, head array<int>, tail array<int>")
    met = edges.withColumn("start", common).withColumn("lost", F.count_if(F.expr("part > 0 AND start IS NULL")).over(order))
    met = met.withColumn("start", F.when(F.col("lost") == 0, F.col("start")))
    return met.select("row", "part", F.count("start").over(order).alias("segment"), "start",
                      (F.lead("start").over(order) + chunk).alias("end"))


def _encode_long(texts: DataFrame, shared, kind: str, chunk: int, overlap: int) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        parts, start, end = (table[c].to_pylist() for c in ("text", "start", "end"))
        parts = [part[:chunk] for part in parts[:-1]] + [parts[-1][: end[-1]]]
        parts[0] = parts[0][start[0] or 0 :]
        ids, offsets = encode(["".join(parts)], shared.value)
        return pa.table({"row": table["row"][:1], "doc_id": table["doc_id"][:1], "segment": table["segment"][:1],
                         "ids": _lists(ids, offsets)})

    chunks = materialize(cut(texts, kind, chunk, overlap))
    segments = chunks.join(stitch(chunks, shared, chunk, overlap), ["row", "part"]).groupBy("row", "segment").applyInArrow(
        run, f"row long, doc_id {kind}, segment long, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("segment", "ids")))
    return segments.groupBy("row", "doc_id").agg(F.flatten(F.transform(ordered, lambda s: s["ids"])).alias("ids")).drop("row")


def encode_documents(docs: DataFrame, ranks_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every row of ``docs`` (doc_id, text); other columns are not read.

    ``ranks_path`` names a file of tokens and ranks, which is read here and sent to the tasks.  No special tokens: their
    strings are ordinary text.  A null or empty text has no ids.  Texts longer than ``chunk`` characters are cut.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Ranks(ranks_path))
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text").withColumn("size", F.coalesce(F.char_length("text"), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids = _lists(*encode(batch.column("text").to_pylist(), shared.value))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    short = docs.where(F.col("size") <= chunk).select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")
    long = docs.where(F.col("size") > chunk).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return short.unionByName(_encode_long(long, shared, kind, chunk, overlap))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``data`` (the text's bytes) for every row of ``encoded`` (doc_id, ids); null ids are none."""
    shared = encoded.sparkSession.sparkContext.broadcast(Ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [decode(ids.values.to_numpy(), shared.value) if ids.is_valid else b"" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary())], ["doc_id", "data"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, data binary")


def encoding_digests(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 of the ids (32 bits each, lowest byte first) and of the bytes decoded from them."""
    shared = encoded.sparkSession.sparkContext.broadcast(Ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [ids.values.to_numpy() for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(ids) for ids in each], pa.int64()),
                 pa.array([hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in each], pa.string()),
                 pa.array([hashlib.sha256(decode(ids, shared.value)).hexdigest() for ids in each], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_byte_pairs(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document of the corpus."""
    path = ranks_path or default_ranks()
    return encoding_digests(encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path), path)
