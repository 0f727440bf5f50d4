"""Katz backoff language model over words: Good-Turing discounted n-gram counts, exactly normalised backoff weights.

The probability of a word after a context is its discounted relative frequency where the n-gram was seen in training, and
otherwise the backoff weight of the context times the word's probability after the context without its first word, down to
single words; words never seen share one place in the vocabulary.

The tables of word and n-gram counts are partitioned by hash into slices.  Texts stay in blocks, and only distinct words
and n-grams of a block travel, one length after the other: each slice adds up what all blocks send it and answers every
block with the counts that it asked for.  A frequent context is spread over several slices, and its few sums go through
the driver.
"""

from __future__ import annotations

import gc
import pickle
import time
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.toxicity import held_out
from sparkprep.llm.words import SPACE, blocks, distinct, find_words, mix, text_buffer
from sparkprep.sources.storage import materialize

BLOCK_BYTES = 8 << 20
#: Counts up to this are discounted by Good-Turing; larger ones are reliable.
RELIABLE = 5
#: At most so many contexts of one length count as frequent; each has at least this share of all tokens.
FREQUENT = 4096
END = np.uint64(0x9D2C5680F00DBA11)
#: Words in the longest n-grams, unless told otherwise.
ORDER = 3
#: What rows hold: the texts of a block, questions to a slice, sums over a slice, answers about n-grams of n words (+ n).
TEXTS, QUESTIONS, SUMS, ANSWERS = range(4)
#: Rows go to the slice or block ``key``; ``part`` is where they come from.
MESSAGE = "key long, kind int, part long, data binary"


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; bytes of equal significance stand together, so small numbers take little room."""
    parts = [(a.dtype.str, np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.dtype.itemsize).T.tobytes()) for a in arrays]
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(parts))


def unpack(data: bytes) -> list[np.ndarray]:
    """The arrays that ``pack`` was given."""
    parts = pickle.loads(zstandard.ZstdDecompressor().decompress(data))
    return [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(np.dtype(t).itemsize, -1).T).view(t).ravel()
            for t, b in parts]


def _messages(rows: list[tuple[int, int, int, bytes]]) -> pa.Table:
    key, kind, part, data = zip(*rows) if rows else ((),) * 4
    return pa.table({"key": pa.array(key, pa.int64()), "kind": pa.array(kind, pa.int32()),
                     "part": pa.array(part, pa.int64()), "data": pa.array(data, pa.binary())})


class Discounts(NamedTuple):
    """Factor for each count up to ``RELIABLE``, by Katz's form of Good-Turing estimates."""

    factor: np.ndarray

    @classmethod
    def fit(cls, having: np.ndarray) -> Discounts:
        """``having[r]`` is how many n-grams occur r times.  Where these numbers are too few or uneven for Good-Turing,
        a constant is taken off each count instead."""
        r = np.arange(1, RELIABLE + 1)
        n, after = having[1 : RELIABLE + 1].astype(float), having[2 : RELIABLE + 2].astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            tail = (RELIABLE + 1) * having[RELIABLE + 1] / n[0]
            factor = ((r + 1) * after / (n * r) - tail) / (1 - tail)
        constant = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        good = (factor > 0) & (factor < 1)
        return cls(np.concatenate([[0.0], np.where(good, factor, (r - min(max(constant, 0.1), 0.9)) / r), [1.0]]))

    def __call__(self, count: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return count * self.factor[np.minimum(count, RELIABLE + 1)]


class WordModel(NamedTuple):
    """Sums over all training words."""

    tokens: int
    types: int
    discounts: Discounts
    freed: float

    @classmethod
    def fit(cls, tokens: int, types: int, having: np.ndarray) -> WordModel:
        discounts = Discounts.fit(having)
        r = np.arange(1, RELIABLE + 1)
        return cls(tokens, types, discounts, float((having[1 : RELIABLE + 1] * (r - discounts(r))).sum()))

    def probability(self, count: np.ndarray) -> np.ndarray:
        """Of a word with this count; with 0, of all unseen words together.  They get one token if nothing was freed."""
        freed, total = (self.freed, self.tokens) if self.freed else (1.0, self.tokens + 1)
        return np.where(count > 0, self.discounts(count), freed) / total


def _by_use(uses: np.ndarray) -> np.ndarray:
    """Positions of words, the most used first.  Numbered in this order, texts compress well."""
    return np.argsort(-uses, kind="stable")


def _places(order: np.ndarray) -> np.ndarray:
    """Where each position stands in ``order``."""
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return places


def _read(slices: int):
    """Texts to blocks: document ids and flags, and the words of all texts, each text closed by an end.  The words' hashes
    and counts go to the word slices."""
    edges = np.array([-(-k * (1 << 64) // slices) for k in range(1, slices)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in blocks(batches, size=BLOCK_BYTES):
            words = find_words(*text_buffer(batch.column("text")), SPACE, lower=True)
            size = np.bincount(words.doc, minlength=batch.num_rows) + 1
            hashed = np.full(int(size.sum()), END, np.uint64)
            hashed[np.arange(len(words.doc)) + words.doc] = words.hash
            known = distinct(hashed)
            word = np.searchsorted(known, hashed)
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(np.uint8)
            count = np.bincount(word[np.repeat(held, size) == 0], minlength=len(known))
            cuts = np.concatenate([[0], np.searchsorted(known, edges), [len(known)]])
            rows = [(k, QUESTIONS, number, pack(np.diff(known[a:b], prepend=np.uint64(0)), count[a:b]))
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            uses = np.bincount(word, minlength=len(known))
            texts = pack(size, held, uses, _places(_by_use(uses))[word].astype(np.uint32))
            sent = _messages([(number, TEXTS, 0, texts), *rows])
            ids = pa.array([batch.column("doc_id").to_pylist(), *[None] * len(rows)], pa.list_(pa.int64()))
            yield from sent.append_column("ids", ids).combine_chunks().to_batches()
            number += 1

    return run


def _having(count: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(count, RELIABLE + 2), minlength=RELIABLE + 3)


def _count_words(slices: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        number = table["key"][0].as_py()
        asked = [unpack(d.as_py()) for d in table["data"]]
        hashed = [np.cumsum(gap, dtype=np.uint64) for gap, _ in asked]
        known = distinct(np.concatenate(hashed))
        at = [np.searchsorted(known, h) for h in hashed]
        total = np.zeros(len(known), np.int64)
        for where, (_, count) in zip(at, asked):
            total[where] += count
        # Number words from 1, frequent ones first, so that small numbers go to all slices alike.
        place = _places(_by_use(total))
        rows = [(block, ANSWERS + 1, number, pack((place[where] * slices + number + 1).astype(np.uint64), total[where]))
                for block, where in zip(table["part"].to_pylist(), at)]
        sums = pack(np.concatenate([[total.sum(), (total > 0).sum()], _having(total)]).astype(np.int64))
        return _messages([*rows, (-1, SUMS, number, sums)])

    return run


class Level(NamedTuple):
    """What all blocks need to know about n-grams of one length: discounts, and the ``_sums`` of frequent contexts."""

    discounts: Discounts
    often: np.ndarray
    sums: np.ndarray


class Tokens(NamedTuple):
    """A block's tokens and, for the n-gram that ends at each: its number within the block, its name in all blocks, its
    count, the total of its context, and the token's probability.  N-grams don't reach beyond the start of a text."""

    word: np.ndarray
    place: np.ndarray
    trained: np.ndarray
    number: np.ndarray
    name: np.ndarray
    count: np.ndarray
    total: np.ndarray
    probability: np.ndarray


class Grams(NamedTuple):
    """A block's distinct n-grams of one length in the order of asking: context, last word, their counts, the count and
    context total of the n-gram without its first word, and which one ends at each of the tokens ``end``."""

    end: np.ndarray
    at: np.ndarray
    sample: np.ndarray
    number: np.ndarray
    context: np.ndarray
    last: np.ndarray
    context_count: np.ndarray
    trained: np.ndarray
    slice: np.ndarray
    frequent: np.ndarray


def _tokens(size: np.ndarray, held: np.ndarray, uses: np.ndarray, word: np.ndarray, rows: dict[tuple[int, int], bytes],
            model: WordModel) -> Tokens:
    answers = [unpack(rows[key]) for key in sorted(rows) if key[0] == ANSWERS + 1]
    name, count = (np.concatenate(x)[_by_use(uses)] for x in zip(*answers))
    if name.max(initial=0) >= 1 << 32:
        raise OverflowError("more than 2**32 distinct words")
    place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    token = name[word]
    return Tokens(token, place, np.repeat(held, size) == 0, token, token, count[word], np.zeros(len(word), np.int64),
                  model.probability(count)[word])


def _grams(n: int, t: Tokens, slices: int, tokens: int) -> Grams:
    """The n-grams of ``n`` words, from tokens with those of one word less.  Number and name 0 are the start of a text."""
    end = np.flatnonzero(t.place >= n - 2)
    before, start = np.maximum(end - 1, 0), t.place[end] == 0
    number = np.where(start, np.uint64(0), t.number[before]) << np.uint64(32) | t.word[end]
    known = distinct(number)
    at = np.searchsorted(known, number)
    trained = np.bincount(at[t.trained[end]], minlength=len(known))
    sample = np.empty(len(known), np.int64)
    sample[at] = np.arange(len(end))
    before, start = before[sample], start[sample]
    context, last = np.where(start, np.uint64(0), t.name[before]), known & np.uint64(0xFFFFFFFF)
    context_count = np.where(start, tokens, t.count[before])
    frequent = context_count * min(slices, FREQUENT) >= tokens
    where = ((mix(context) + np.where(frequent, last, 0).astype(np.uint64)) % np.uint64(slices)).astype(np.uint32)
    order = np.argsort(where, kind="stable")
    return Grams(end, _places(order)[at], end[sample][order], order, context[order], last[order], context_count[order],
                 trained[order], where[order], frequent[order])


def _longer(n: int, t: Tokens, g: Grams, rows: dict[tuple[int, int], bytes], level: Level) -> Tokens:
    """Tokens with n-grams of ``n`` words, from those with one word less and the answers about the longer ones."""
    answers = [unpack(rows[key]) for key in sorted(rows) if key[0] == ANSWERS + n]
    if not answers:
        return t
    count, frees, whole, mass = (np.concatenate(x) for x in zip(*answers))
    new = np.ones(len(g.context), bool)  # a context's sums come once from each slice
    new[1:] = (g.context[1:] != g.context[:-1]) | (g.slice[1:] != g.slice[:-1])
    start = np.flatnonzero(new)
    sums = np.zeros((len(start), RELIABLE + 2))
    sums[:, 0], sums[:, 1] = g.context_count[start], frees  # enough for seen n-grams
    sums[np.minimum.reduceat(count, start) == 0] = np.column_stack([whole.reshape(len(mass), RELIABLE + 1), mass])
    sums = sums[np.cumsum(new) - 1]
    if g.frequent.any():
        sums[g.frequent] = level.sums[np.searchsorted(level.often, g.context[g.frequent])]
    found, total = gram_probability(count, sums, t.probability[g.sample], level.discounts)
    # Two words have a name of their own; longer n-grams are told apart by a hash.
    name = g.context << np.uint64(32) | g.last if n == 2 else mix(mix(g.context) + g.last)

    def put(old: np.ndarray, values: np.ndarray) -> np.ndarray:
        old = old.copy()
        old[g.end] = values[g.at]
        return old

    return t._replace(number=put(t.number, g.number.astype(np.uint64)), name=put(t.name, name), count=put(t.count, count),
                      total=put(t.total, total.astype(np.int64)), probability=put(t.probability, found))


def _follow(texts: pa.Table, rows: dict[tuple[int, int], bytes], slices: int, model: WordModel, levels: list[Level]) -> Tokens:
    """A block's tokens with the longest n-grams that there are answers about."""
    t = _tokens(*unpack(texts["data"][0].as_py()), rows, model)
    for n, level in enumerate(levels, 2):
        t = _longer(n, t, _grams(n, t, slices, model.tokens), rows, level)
    return t


def _rows(table: pa.Table) -> dict[tuple[int, int], bytes]:
    return {(kind, part): data for kind, part, data in zip(*(table[c].to_pylist() for c in ("kind", "part", "data")))}


def _of_distinct(names: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each distinct name, ascending."""
    known = distinct(names)
    found = np.empty(len(known), counts.dtype)
    found[np.searchsorted(known, names)] = counts
    return found


def _ask(slices: int, model: WordModel, levels: list[Level]):
    n = len(levels) + 2

    def run(texts: pa.Table, table: pa.Table) -> pa.Table:
        t = _follow(texts, _rows(table), slices, model, levels)
        g = _grams(n, t, slices, model.tokens)
        count, total = t.count[g.sample], t.total[g.sample]
        cuts = np.flatnonzero(np.diff(g.slice.astype(np.int64), prepend=-1, append=-1)) if len(g.slice) else []
        return _messages([
            (int(g.slice[i]), QUESTIONS, texts["key"][0].as_py(),
             pack(np.diff(g.context[i:j], prepend=np.uint64(0)), g.last[i:j],
                  _of_distinct(g.last[i:j], count[i:j]) if n == 2 else count[i:j], total[i:j],
                  g.trained[i:j], g.frequent[i:j].astype(np.uint8)))
            for i, j in zip(cuts, cuts[1:])])

    return run


def _sums(first: np.ndarray, count: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(contexts, their sums) over seen n-grams sorted by context: tokens, n-grams seen 1 to ``RELIABLE`` times, and the
    probability that the last words have after the context without its first word."""
    start = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]])) if len(first) else np.zeros(0, np.int64)
    columns = [count, *(count == r for r in range(1, RELIABLE + 1)), np.where(count > 0, mass, 0)]
    sums = [np.add.reduceat(c.astype(np.float64), start) if len(start) else np.zeros(0) for c in columns]
    return first[start], np.column_stack(sums)


def _count_grams(model: WordModel, levels: list[Level]):
    n = len(levels) + 2

    def lower(last: np.ndarray, count: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Probability of the last words of seen n-grams after one word less."""
        if n == 2:
            return model.probability(count)[np.searchsorted(distinct(last), last)]
        return levels[-1].discounts(count) / np.maximum(total, 1)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        number = table["key"][0].as_py()
        asked = [unpack(d.as_py()) for d in table["data"]]
        own = [np.cumsum(gap, dtype=np.uint64) for gap, *_ in asked]
        contexts = distinct(np.concatenate(own))
        grams = [np.searchsorted(contexts, c).astype(np.uint64) << np.uint64(32) | last for c, (_, last, *_) in zip(own, asked)]
        known = distinct(np.concatenate(grams))
        total, mass, frequent = np.zeros(len(known), np.int64), np.zeros(len(known)), np.zeros(len(known), bool)
        at = [np.searchsorted(known, g) for g in grams]
        for where, (_, last, count, context_total, trained, often) in zip(at, asked):
            total[where] += trained
            mass[where] = lower(last, count, context_total)
            frequent[where] = often == 1
        context = contexts[known >> np.uint64(32)]
        names, sums = _sums(context, total, mass)
        rows = []
        for block, mine, where in zip(table["part"].to_pylist(), own, at):
            start = np.flatnonzero(np.diff(mine, prepend=mine[0] + np.uint64(1)))
            of_own = sums[np.searchsorted(names, mine[start])]
            # A block knows how often a context occurs; it needs the other sums only for those with an unseen n-gram.
            unseen = np.minimum.reduceat(total[where], start) == 0
            frees = (of_own[:, 1:-1] > 0).any(axis=1)
            rows.append((block, ANSWERS + n, number, pack(total[where], frees.astype(np.uint8),
                                                          of_own[unseen, :-1].astype(np.int64).ravel(), of_own[unseen, -1])))
        often = distinct(context[frequent])
        summed = pack(_having(total), often, sums[np.searchsorted(names, often)].ravel())
        return _messages([*rows, (-1, SUMS, number, summed)])

    return run


def gram_probability(count, sums, lower, discounts: Discounts):
    """(Katz probability, total of the context) of n-grams from their count, the ``_sums`` of their context, and the last
    word's probability after one word less."""
    r = np.arange(1, RELIABLE + 1)
    total = sums[:, 0]
    freed = sums[:, 1:-1] @ (r - discounts(r))
    # A context whose n-grams are all frequent frees nothing; one more token is set aside for unseen ones.
    extra = (freed <= 0) & (total > 0)
    total, freed = total + extra, np.where(extra, 1.0, freed)
    with np.errstate(divide="ignore", invalid="ignore"):
        backoff = np.where(total > 0, freed / total / np.maximum(1 - sums[:, -1], 1e-12), 1.0)
        return np.where(count > 0, discounts(count) / total, backoff * lower), total


def _score(slices: int, model: WordModel, levels: list[Level]):
    def run(texts: pa.Table, table: pa.Table) -> pa.Table:
        rows = _rows(table)
        size, held, *_ = packed = unpack(texts["data"][0].as_py())
        count = _tokens(*packed, rows, model).count
        log = np.log10(_follow(texts, rows, slices, model, levels).probability)
        doc = np.repeat(np.arange(len(size)), size)
        base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
        n = len(size)
        return pa.table({
            "doc_id": pa.array(texts["ids"][0].as_py(), pa.int64()), "held_out": pa.array(held == 1),
            "n_tokens": pa.array(size, pa.int64()),
            "n_known": pa.array(np.bincount(doc, weights=count > 0, minlength=n).astype(np.int64)),
            "train_tokens": pa.array(np.full(n, model.tokens), pa.int64()),
            "base_score": pa.array(np.bincount(doc, weights=base, minlength=n)),
            "score": pa.array(np.bincount(doc, weights=log, minlength=n)),
        })

    return run


def _free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the files of finished shuffles: it does so once the driver finds that nothing refers to them.  The
    queues of Spark's listeners still do for a moment, so the driver looks again."""
    for _ in range(4):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text, held_out) under a model of those not held out.

    The model has n-grams of up to ``order`` words.
    A null or empty text is an end alone.  Returns doc_id, held_out, n_tokens, n_known (seen in training), train_tokens,
    base_score (smoothed word frequencies alone) and score.  Repeated rows each get a row and each count in training;
    other columns are not read.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = 2 * parts

    def deliver(messages: DataFrame) -> DataFrame:
        """Send rows to their slice or block for good: what is stored by ``key`` needs no shuffle when it is grouped.

        Spark forgets how stored rows are partitioned where it may adapt the plan that made them, so here it may not.
        """
        adaptive = spark.conf.get("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return materialize(messages.repartition(parts, "key"))
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)

    sent = deliver(docs.select(F.col("doc_id").cast("long"), "text", "held_out")
                   .mapInArrow(_read(slices), f"{MESSAGE}, ids array<long>"))
    texts = sent.where(F.col("kind") == TEXTS).groupBy("key")
    questions = sent.where(F.col("kind") == QUESTIONS).drop("ids")
    words = deliver(questions.groupBy("key").applyInArrow(_count_words(slices), MESSAGE))
    sums = sum((unpack(r.data)[0] for r in words.where(F.col("kind") == SUMS).select("data").toLocalIterator()),
               np.zeros(RELIABLE + 5, np.int64))
    model = WordModel.fit(int(sums[0]), int(sums[1]), sums[2:])
    _free_shuffles(spark)
    answers, levels = words.where(F.col("kind") == ANSWERS + 1), []
    for n in range(2, order + 1):
        grams = deliver(
            texts.cogroup(answers.groupBy("key")).applyInArrow(_ask(slices, model, list(levels)), MESSAGE)
            .groupBy("key").applyInArrow(_count_grams(model, list(levels)), MESSAGE))
        having, often = np.zeros(RELIABLE + 3, np.int64), {}
        for row in grams.where(F.col("kind") == SUMS).select("data").toLocalIterator():
            some, names, values = unpack(row.data)
            having += some
            for name, value in zip(names.tolist(), values.reshape(-1, RELIABLE + 2)):
                often[name] = often.get(name, 0) + value
        names = np.array(sorted(often), np.uint64)
        sums = np.array([often[k] for k in sorted(often)]).reshape(len(names), RELIABLE + 2)
        levels.append(Level(Discounts.fit(having), names, sums))
        answers = answers.unionByName(grams.where(F.col("kind") == ANSWERS + n))
        _free_shuffles(spark)
    return texts.cogroup(answers.groupBy("key")).applyInArrow(
        _score(slices, model, levels),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole corpus with a model of nine tenths of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs.select("doc_id", "text", held_out(10).alias("held_out")))
