"""Encoding, chat formatting, document groups, language model and neighbours against plain versions on small rows."""

from __future__ import annotations

import functools
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from sparkprep.llm import chat, jaccard, katz, neighbours, pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_pieces_equal_those_of_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    vocabulary = pieces.Vocabulary(pieces.default_model())
    random.seed(5)
    texts = [None, "", " ", "\n", "▁", "a" * 500, "<s></s><0x41>", "\x00", "the cat " * 3000]
    texts += [" " * k + "the cat" + " " * k for k in range(50)]
    texts += ["".join(random.choices(" ▁\n\tabethi  nrs1234.\x00\r日é😀Ⅷ", k=random.randint(0, 60))) for _ in range(2000)]
    ids, bounds = pieces.encode(texts, vocabulary)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        expected = library.encode(text or "", add_eos=True)
        assert ids[a:b].tolist() == expected
        assert pieces.decode(ids[a:b], vocabulary).decode() == library.decode(expected)


def test_encoding_keeps_every_row(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (2, None, 0)], "doc_id long, text string, ids int")
    found = [(r.doc_id, r.ids[-1]) for r in pieces.encode_documents(docs, pieces.default_model()).collect()]
    assert sorted(found) == [(1, 2), (1, 2), (2, 2)]
    assert pieces.encode_digests(docs.limit(0), pieces.default_model()).count() == 0


def test_chat_events_fold_into_final_messages(spark):
    # A made-up log with streamed parts, a regenerated answer and an edited question.
    log = [
        (1, 1, 0, "delta", "user", "he"), (1, 2, 0, "delta", None, "llo <"), (1, 3, 0, "delta", None, "/s>"),
        (1, 4, 1, "delta", "assistant", "bad"), (1, 5, 2, "delta", "user", "why?"), (1, 6, 1, "regenerate", "assistant", None),
        (1, 7, 1, "delta", "assistant", "go"), (1, 8, 1, "delta", "assistant", "od"),
        (2, 1, 0, "delta", "user", "a"), (2, 2, 1, "delta", "assistant", "b"), (2, 3, 0, "edit", "user", "c"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message int, kind string, role string, text string")
    back = chat.read_back(chat.render(chat.fold_events(events))).collect()
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in back}
    assert turns == {1: [("user", "hello </s>"), ("assistant", "good")], 2: [("user", "c")]}
    assert {r.conv_id: r.loss_text for r in back} == {1: "good", 2: ""}


def test_chat_texts_come_back_whatever_they_hold(spark):
    # Made-up turns full of control strings.
    random.seed(4)
    bits = [*chat.CONTROL, "\\", "<\\", "[\\", "/s>", "<", "[", "x\n", "é", ""]
    rows = [(c, t, random.choice(["user", "assistant", "<s>", None]), "".join(random.choices(bits, k=8)) or None)
            for c in range(60) for t in range(5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = chat.read_back(chat.render(chat.fold_events(chat.turn_events(turns)))).collect()
    for r in back:
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.loss_text == "".join(text for role, text in own if role == "assistant")
        inside = r.formatted.replace(chat.START, "").replace(chat.SEPARATOR, "").replace(chat.END, "")
        assert not any(c in inside for c in ("</s>", "[INST]", "<|user|>"))
    assert chat.format_digests(turns.limit(0)).count() == 0


def document_groups(rows, width=4, percent=85):
    sets = {}
    for i, text in rows:
        w = words(text)
        sets[i] = frozenset(tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))) if w else frozenset()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def near_copies():
    random.seed(2)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a  B"), (6, "a b c d"), (7, "A B c d")]
    for _ in range(50):
        text = random.choices(vocabulary, k=random.choice([5, 8, 12, 15, 16, 17, 18, 20, 25, 40, 60, 120, 300]))
        for _ in range(random.randint(1, 12)):
            copy = list(text)
            for _ in range(random.randint(0, max(1, len(text) // 40))):
                at = random.randrange(len(copy))
                copy[at : at + random.randint(0, 1)] = random.choices(vocabulary, k=random.randint(0, 1))
                copy = copy or ["w0"]
            rows.append((len(rows) + 1, " ".join(copy)))
    return rows


def test_document_groups_equal_those_of_all_pairs(spark):
    rows = near_copies()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(docs).collect()}
    expected = document_groups(rows)
    assert found == expected
    kept = jaccard.keep_first(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in expected.values()})


def test_document_groups_with_wider_shingles_and_a_lower_threshold(spark):
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(docs, width=5, percent=80).collect()}
    assert found == document_groups(rows, 5, 80)


def test_corpus_drops_a_copy_with_a_fifth_of_text_appended(spark):
    text = [f"w{i}" for i in range(120)]
    docs = spark.createDataFrame([(1, " ".join(text[:100])), (2, " ".join(text))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()] == [1]
    assert jaccard.keep_first(docs).count() == 2


def test_sets_with_a_common_template_are_not_paired(spark):
    sets = [(i, 100, [*range(88), *range(1000 * (i + 1), 1000 * (i + 1) + 12)]) for i in range(40)]
    lists = jaccard.inverted_lists(spark.createDataFrame(sets, "print long, size long, shingles array<long>"), 85)
    assert lists.count() >= 40
    assert lists.where(jaccard._may_be_centre(85)).isEmpty()


def test_document_groups_where_ids_repeat_or_are_null(spark):
    one, two = ([f"{c}{i}" for i in range(100)] for c in "ab")
    rows = [(1, one), (2, one[1:]), (2, two), (None, two[1:])]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id long, text string")
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.link_documents(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, 97, 1), (2, 96, 1), (2, 97, 2), (None, 96, 2)], key=str)


def test_one_document_of_each_group_stays_where_ids_repeat(spark):
    one, two = ([f"{c}{i}" for i in range(100)] for c in "ab")
    rows = [(1, one), (2, one[1:]), (2, two), (3, two[1:]), (2, two), (4, []), (4, []), (None, ["alone"])]
    docs = spark.createDataFrame([(i, " ".join(text), k) for k, (i, text) in enumerate(rows)], "doc_id long, text string, mark int")
    found = sorted((r.doc_id, r.text) for r in jaccard.keep_first(docs).where("doc_id is not null").collect())
    assert found == [(1, " ".join(one)), (2, " ".join(two)), (4, "")]
    assert jaccard.keep_first(docs).columns == docs.columns and jaccard.keep_first(docs).count() == 4


def test_comparisons_of_linked_variants_grow_with_their_number(spark, monkeypatch):
    # Copies of one text with a few words changed meet in many lists.
    def compared(n):
        random.seed(1)
        rows = [(k, [f"x{random.randint(0, 40)}" if random.random() < 0.008 else f"w{i}" for i in range(300)]) for k in range(n)]
        pairs = []
        compare = jaccard.compare

        def count(some, *rest):
            pairs.append((some.count(), some.distinct().count()))
            return compare(some, *rest)

        with monkeypatch.context() as patch:
            patch.setattr(jaccard, "compare", count)
            jaccard.link_documents(spark.createDataFrame([(k, " ".join(t)) for k, t in rows], "doc_id long, text string")).count()
        assert all(a == b for a, b in pairs)
        return sum(a for a, _ in pairs)

    assert compared(400) < 6 * compared(100)


def test_document_groups_of_an_empty_table(spark):
    assert jaccard.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_katz(rows, order):
    """Scores by dictionaries, from (id, text, held out); checks that probabilities add up to one."""
    texts = {i: [None, *words(text), "\n"] for i, text, _ in rows}
    counts = [Counter() for _ in range(order + 1)]
    for i, _, held in rows:
        for n in range(1, order + 1) if not held else ():
            counts[n].update(tuple(texts[i][k : k + n]) for k in range(n == 1, len(texts[i]) - n + 1))
    having = [np.bincount(np.minimum([*c.values()], katz.RELIABLE + 2), minlength=katz.RELIABLE + 3) for c in counts[1:]]
    model = katz.WordModel.fit(sum(counts[1].values()), len(counts[1]), having[0])
    single = {w: float(model.probability(np.array([counts[1][w,]]))[0]) for w in {*(w for w, in counts[1]), "\nunseen"}}
    after = defaultdict(dict)
    for n in range(2, order + 1):
        discounts = katz.Discounts.fit(having[n - 1])
        for (*h, w), c in counts[n].items():
            after[tuple(h)][w] = (c, float(discounts(np.array([c]))[0]))
    assert sum(single.values()) == pytest.approx(1)

    @functools.cache
    def context(h):
        total = sum(c for c, _ in after[h].values())
        freed = total - sum(d for _, d in after[h].values())
        total, freed = (total, freed) if freed > 1e-9 else (total + 1, 1)
        return total, freed / total / (1 - sum(probability(h[1:], x) for x in after[h]))

    def probability(h, w):
        if not h:
            return single.get(w, single["\nunseen"])
        if h not in after:
            return probability(h[1:], w)
        total, backoff = context(h)
        return after[h][w][1] / total if w in after[h] else backoff * probability(h[1:], w)

    for h in [*list(after)[:20], *list(after)[-20:]]:
        assert sum(probability(h, w) for w in single) == pytest.approx(1)
    return {i: sum(math.log10(probability(tuple(t[max(0, k - order + 1) : k]), t[k])) for k in range(1, len(t)))
            for i, t in texts.items()}


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_a_plain_one(spark, order):
    random.seed(6)
    vocabulary = [f"w{i}" for i in range(200)]
    weights = [1 / (i + 1) for i in range(200)]
    rows = [(i, " ".join(random.choices(vocabulary, weights, k=random.randint(0, 60))) or None, i % 5 == 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r for r in katz.score_documents(docs, order).collect()}
    assert {i: r.score for i, r in found.items()} == pytest.approx(plain_katz(rows, order))
    counts = Counter(w for _, text, held in rows if not held for w in [*words(text), "\n"])
    n, v = counts.total(), len(counts)
    for i, text, held in rows:
        own = [counts[w] for w in [*words(text), "\n"]]
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, len(own), sum(c > 0 for c in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((c + 0.1) / (n + 0.1 * (v + 1))) for c in own))


@pytest.mark.parametrize("held_out", [False, True])
@pytest.mark.parametrize("texts", [[], [None], ["a", "a"], ["one word repeated " * 20_000]])
def test_language_model_takes_tiny_tables(spark, texts, held_out):
    docs = spark.createDataFrame([(i, t, held_out) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    found = katz.score_documents(docs).collect()
    assert len(found) == len(texts) and all(r.score <= 0 and math.isfinite(r.score) for r in found)


def test_neighbours_recall_and_exact_scores(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(1500, 16))
    vectors[100:160] = vectors[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [float("inf")] * 16)]
    table = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    queries = table.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    index = neighbours.build_index(table, 10, shard_rows=500)
    found = defaultdict(dict)
    for r in neighbours.search_index(index, queries, 10).orderBy("query_id", "rank").collect():
        found[r.query_id][r.vec_id] = r.score
    hits = 0
    for q, near in found.items():
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != q][:10]
        assert len(near) == 10 and all(abs(scores[i] - s) < 1e-9 for i, s in near.items())
        hits += len(set(order) & near.keys())
    assert len(found) == 75 and hits / 750 > 0.95
    assert list(found[100]) == list(range(101, 111))
    nothing = table.limit(0)
    assert neighbours.search_index(neighbours.build_index(nothing, 5), nothing.select(F.col("vec_id").alias("query_id"), "vector"), 5).count() == 0


@pytest.mark.parametrize("longer", [300, 10_000])
def test_neighbours_where_one_vector_is_much_longer(spark, longer):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(2000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[1] *= longer
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, vector array<double>")
    queries = frame.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    found = neighbours.search_index(neighbours.build_index(frame, 20), queries, 20).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    true = {(20 * q, v) for q, best in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist()) for v in best}
    assert len({(r.query_id, r.vec_id) for r in found} & true) >= 0.95 * len(true)
