"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

No merge crosses the start of a word, so each distinct word of a block is encoded once.  All those words lie in one flat
array of symbols.  A round finds the best-ranked pair of neighbours in every word, merges its occurrences from the left,
and closes the gaps; rounds go on until no word has a pair left that the vocabulary knows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkprep.llm.words import blocks, distinct, mix, run_hashes

SPACE_MARK = "▁"
NO_PAIR = np.iinfo(np.int32).max
_SLOT_BITS = 19
#: Text that is held as symbols at a time.
BLOCK_BYTES = 1 << 19


class Vocabulary:
    """Pieces of a SentencePiece BPE model as arrays: symbols, and for each known pair its rank and result.

    Symbols are numbered: piece ids first, then characters that occur in pieces without being one, then code points of
    no piece at all (``unknown`` + code point), which never merge.
    """

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        pieces = {}
        self.bytes_id = np.full(256, -1, np.int64)
        self.content: list[bytes] = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_id[int(piece[1:-1], 16)] = i
                self.content.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.content.append(" ⁇ ".encode() if model.is_unknown(i) else b"")
            else:
                pieces[piece] = i
                self.content.append(piece.replace(SPACE_MARK, " ").encode())
        self.end_id = model.eos_id()
        self.unknown_id = model.unk_id()
        symbols = dict(pieces)
        for char in sorted({c for piece in pieces for c in piece} - pieces.keys()):
            symbols[char] = size + len(symbols) - len(pieces)
        self.unknown = size + len(symbols) - len(pieces)
        single = {ord(s): i for s, i in symbols.items() if len(s) == 1}
        self.char = np.arange(0x110000, dtype=np.int32) + self.unknown
        self.char[list(single)] = list(single.values())
        self.point = {i: ord(s) for s, i in symbols.items() if len(s) == 1 and i >= size}

        scores = {piece: model.get_score(i) for piece, i in pieces.items() if len(piece) > 1}
        rank_of = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = []
        #: Ranks whose merges can create a pair of the same or a better rank, and so go one at a time.
        self.careful = np.zeros(len(rank_of) + 1, bool)
        for piece, score in scores.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbols and right in symbols:
                    pairs.append((symbols[left] * self.unknown + symbols[right], rank_of[score], pieces[piece]))
                    for part in (left, right):
                        if part in scores and rank_of[scores[part]] >= rank_of[score]:
                            self.careful[rank_of[scores[part]]] = True
        pairs.sort()
        key, rank, result = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 3
        # The last entry stands for pairs that are not known.
        self.key = np.append(key, -1)
        self.rank = np.append(rank, NO_PAIR).astype(np.int32)
        self.result = np.append(result, 0).astype(np.int32)
        self.slots = []
        left = np.arange(len(key))
        while len(left):  # keys that share a slot with an earlier one go to the next table
            slot = _slot(key[left], len(self.slots))
            table = np.full(1 << _SLOT_BITS, len(key), np.int32)
            table[slot[::-1]] = left[::-1]
            self.slots.append(table)
            left = left[table[slot] != left]
        self.mark = int(self.char[ord(SPACE_MARK)])
        self.longest_mark = max((len(p) for p in pieces if not p.strip(SPACE_MARK)), default=1)
        # Lone characters that start no pair and end none split words further, which makes more of them equal.
        self.alone = np.array([c for c in b"\n\t\r" if not any(chr(c) in p for p in scores)], np.int64)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair of symbols; ``NO_PAIR`` where the vocabulary has no such piece."""
        key = left.astype(np.int64) * self.unknown + right
        key[(left >= self.unknown) | (right >= self.unknown)] = -2
        none = len(self.key) - 1
        found = np.full(len(key), none, np.int32)
        rest = np.arange(len(key))
        for number, table in enumerate(self.slots):
            at = table[_slot(key[rest], number)]
            same = self.key[at] == key[rest]
            found[rest[same]] = at[same]
            rest = rest[~same & (at != none)]
        return self.rank[found], self.result[found]


def _slot(key: np.ndarray, number: int) -> np.ndarray:
    factor = np.uint64(0x9E3779B97F4A7C15 + 2 * number * 0x5851F42D4C957F2D & (1 << 64) - 1)
    return (key.astype(np.uint64) * factor >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def merge(symbols: np.ndarray, word: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to words (``word`` numbers them, ascending); returns the remaining symbols and their words."""
    done: list[tuple[np.ndarray, np.ndarray]] = []
    rank = np.full(len(symbols), NO_PAIR, np.int32)  # of the pair that starts here
    result = np.zeros(len(symbols), np.int32)

    def look(at: np.ndarray) -> None:
        at = at[at < len(symbols) - 1]
        rank[at], result[at] = vocabulary.pairs(symbols[at], symbols[at + 1])
        rank[at[word[at] != word[at + 1]]] = NO_PAIR

    look(np.arange(len(symbols)))
    while len(symbols):
        first = np.ones(len(symbols), bool)
        first[1:] = word[1:] != word[:-1]
        start = np.flatnonzero(first)
        length = np.diff(np.append(start, len(symbols)))
        best = np.repeat(np.minimum.reduceat(rank, start), length)
        active = best != NO_PAIR
        if not active.all():
            done.append((symbols[~active], word[~active]))
            symbols, word, rank, result, best = (x[active] for x in (symbols, word, rank, result, best))
            if not len(symbols):
                break
        hit = np.flatnonzero(rank == best)
        # Of overlapping pairs (a run of hits), every second one merges.
        new_run = np.ones(len(hit), bool)
        new_run[1:] = hit[1:] != hit[:-1] + 1
        run = np.maximum.accumulate(np.where(new_run, hit, 0))
        new_word = np.ones(len(hit), bool)
        new_word[1:] = word[hit[1:]] != word[hit[:-1]]
        hit = hit[np.where(vocabulary.careful[best[hit]], new_word, (hit - run) % 2 == 0)]
        symbols[hit] = result[hit]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        moved = hit - np.arange(len(hit))  # where the merged symbols are after closing the gaps
        symbols, word, rank, result = (x[keep] for x in (symbols, word, rank, result))
        rank[moved] = NO_PAIR
        look(distinct(np.concatenate([moved, np.maximum(moved - 1, 0)])))
    if not done:
        return symbols, word
    symbols, word = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def _to_ids(symbols: np.ndarray, word: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of final symbols; a character that is no piece becomes its UTF-8 bytes."""
    size = len(vocabulary.content)
    unknown = np.flatnonzero(symbols >= size)
    if not len(unknown):
        return symbols, word
    spelt = {}
    for symbol in distinct(symbols[unknown]).tolist():
        char = chr(vocabulary.point.get(symbol, symbol - vocabulary.unknown))
        ids = vocabulary.bytes_id[list(char.encode())]
        spelt[symbol] = ids if (ids >= 0).all() else np.array([vocabulary.unknown_id])
    length = np.ones(len(symbols), np.int64)
    found = [spelt[s] for s in symbols[unknown].tolist()]
    length[unknown] = [len(x) for x in found]
    ids = np.repeat(symbols, length)
    begin = (np.cumsum(length) - length)[unknown]
    within = np.arange(int(length[unknown].sum())) - np.repeat(np.cumsum(length[unknown]) - length[unknown], length[unknown])
    ids[np.repeat(begin, length[unknown]) + within] = np.concatenate(found)
    return ids, np.repeat(word, length)


def encode(texts: list[str | None], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts in a row, offsets of the texts): pieces, then an end id; null and empty texts have that alone."""
    texts = [f" {text}" if text else "" for text in texts]
    length = np.array([len(t) for t in texts], np.int64)
    offsets = np.concatenate([[0], np.cumsum(length)])
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    points[points == 0x20] = ord(SPACE_MARK)
    if not len(points):
        return np.full(len(texts), vocabulary.end_id), np.arange(len(texts) + 1)
    space = points == ord(SPACE_MARK)
    begin = space.copy()
    begin[1:] &= ~space[:-1]
    begin[offsets[:-1][length > 0]] = True
    # A run of marks longer than the longest such piece is cut into pieces of that length from its left.
    at = np.arange(len(points))
    run_start = np.maximum.accumulate(np.where(begin, at, 0))
    begin |= space & ((at - run_start) % vocabulary.longest_mark == 0)
    if len(vocabulary.alone):
        alone = np.isin(points, vocabulary.alone)
        begin |= alone
        begin[1:] |= alone[:-1]
    start = np.flatnonzero(begin)
    end = np.append(start[1:], len(points))
    hashed = run_hashes(mix(points.astype(np.uint64) + np.uint64(1)), start, end)
    known = distinct(hashed)
    which = np.searchsorted(known, hashed)
    example = np.empty(len(known), np.int64)
    example[which] = np.arange(len(start))
    size = (end - start)[example]
    where = np.repeat(start[example] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    symbols, word = merge(vocabulary.char[points[where]], np.repeat(np.arange(len(known)), size), vocabulary)
    ids, word = _to_ids(symbols, word, vocabulary)
    count = np.bincount(word, minlength=len(known))
    first = np.cumsum(count) - count
    # Lay the words' ids out in text order, leaving room for one end id after each text.
    of_text = np.searchsorted(offsets, start, side="right") - 1
    n = count[which]
    total = np.bincount(of_text, weights=n, minlength=len(texts)).astype(np.int64) + 1
    bounds = np.concatenate([[0], np.cumsum(total)])
    flat = np.full(int(bounds[-1]), vocabulary.end_id, np.int64)
    before = np.cumsum(n) - n
    step = np.arange(int(n.sum())) - np.repeat(before, n)
    flat[np.repeat(before + of_text, n) + step] = ids[np.repeat(first[which], n) + step]
    return flat, bounds


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """UTF-8 text of piece ids: marks become spaces, the one before the first word goes, invalid bytes become U+FFFD."""
    text = b"".join(map(vocabulary.content.__getitem__, ids.tolist())).removeprefix(b" ")
    try:
        text.decode()
    except UnicodeDecodeError:
        return "".join("�" if "\udc80" <= c <= "\udcff" else c for c in text.decode(errors="surrogateescape")).encode()
    return text


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every row of ``docs``; other columns are not read.

    ``model_path`` is read here and its vocabulary sent to the tasks.  A null or empty text has the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=BLOCK_BYTES):
            ids, bounds = encode(batch.column("text").to_pylist(), shared.value)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def encode_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 of the ids (as decimal text) and of the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        names = [b"%d" % i for i in range(len(vocabulary.content))]
        for batch in blocks(batches, size=BLOCK_BYTES):
            flat, bounds = encode(batch.column("text").to_pylist(), vocabulary)
            of_ids, of_text = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                of_ids.append(hashlib.sha256(b" ".join(map(names.__getitem__, flat[a:b].tolist()))).hexdigest())
                of_text.append(hashlib.sha256(decode(flat[a:b], vocabulary)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_text, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_model() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every document of the corpus."""
    return encode_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path or default_model())
