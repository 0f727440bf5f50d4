"""Word statistics, language, toxicity, page text and mixing, on small made-up rows and against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkprep.llm import extraction, language, mixing, quality, toxicity

#: Extra columns whose names the operators use themselves.
CLASH = "score double, size long, key string"
LONG = " ".join(f"word{i % 977}x{i}" for i in range(60_000))
ODD_TEXTS = [None, "", " ", "\n \t", "a", "a a a a a a", LONG, "é ü ß 日本", "a\x00b", "same text here", "same text here"]


def documents(spark, texts, source="s"):
    rows = [(i, t, source, "en", 0.5, 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, lang string, {CLASH}")


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_word_statistics_match_a_plain_count():
    random.seed(1)
    texts = ["".join(random.choice("ab# é\n\t|") for _ in range(random.randint(0, 200))) for _ in range(300)]
    found = quality.word_statistics(pa.array([*texts, None, LONG]))
    expected = [plain_statistics(t) for t in [*texts, "", LONG]]
    assert list(zip(*(v.tolist() for v in found.values()))) == expected


def test_quality_rejects_repetition_and_noise_but_keeps_prose(spark):
    random.seed(2)
    vocabulary = ["".join(random.choice("abcdefghiklmnoprstuvwy") for _ in range(random.randint(2, 9))) for _ in range(300)]
    prose = " ".join(random.choices(vocabulary, [1 / (k + 5) for k in range(300)], k=300))
    repeated = " ".join(f"row {i % 7} of table" for i in range(300))
    noise = " ".join("".join(chr(random.randint(0x4E00, 0x9FFF)) for _ in range(5)) for _ in range(300))
    docs = documents(spark, [prose, repeated, noise, None])
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert [r.doc_id for r in kept.collect()] == [0]
    rated = {r.doc_id: r for r in quality.rate_documents(docs).collect()}
    assert not rated[2].base_failed and not rated[2].kept and rated[3].base_failed


@pytest.mark.parametrize("texts", [[], ODD_TEXTS])
def test_operators_take_empty_tables_and_odd_rows(spark, texts):
    docs = documents(spark, texts)
    assert quality.rate_documents(docs).count() == len(texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = toxicity.fit(docs, labels)
    assert toxicity.score_documents(docs, model).where("score between 0 and 1").count() == len(texts)
    found = language.identify(docs, language.fit(docs)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {i for i, t in enumerate(texts) if not t or not t.strip()}
    assert mixing.mix_report(docs).count() == len(texts)
    assert mixing.mix(docs).schema == docs.schema


def test_toxicity_learns_marked_words_and_pairs(spark):
    # Made-up texts: the word "zonk" or the pair "blue fish" marks label 1.
    random.seed(3)
    rows = []
    for i in range(900):
        words = random.choices(["red", "blue", "fish", "bird", "tree", "sky", "sea", "sun"], k=12)
        words = [w for k, w in enumerate(words) if not (w == "fish" and k and words[k - 1] == "blue")]
        if i % 3 == 0:
            words[2:2] = ["zonk"] if i % 2 else ["blue", "fish"]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 600").select("doc_id", "label"))
    scored = toxicity.score_documents(docs, model).join(docs, "doc_id").where("doc_id >= 600").collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in scored) / len(scored) > 0.9
    assert len(model.bucket) < 2000


def test_few_rows_are_ranked_to_choose_examples(spark):
    rows = spark.range(50_000).select((F.col("id") % 50 == 0).cast("int").alias("label"), F.xxhash64("id").alias("order"))
    for most in (100, 2000):
        left = toxicity._leading(rows, most).collect()
        for label in (0, 1):
            every = sorted(r.order for r in rows.where(F.col("label") == label).collect())
            found = sorted(r.order for r in left if r.label == label)
            assert found[:most] == every[:most] and len(found) < most + 50


def test_languages_on_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.95


#: Made-up pages.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-menu"><nav><a href="/">Home</a></nav>
<div class="ad">Buy now</div>%s<h1>Head &amp; line</h1><p>First <b>bold</b>
 text.<script>var a = "</p>";</script><p>Second&nbsp;one<br>goes on.</p><aside>See also</aside><p>End.</p>%s
<div id="comments"><p>I disagree.</p></div><footer><p>Imprint</p></footer></body></html>"""
MAIN_TEXT = "Head & line\nFirst bold text.\nSecond one goes on.\nEnd."


def test_page_text_is_the_article_with_and_without_its_mark(spark):
    marked, bare = PAGE % ("<article>", "</article>"), PAGE % ("<div>", "</div>")
    rows = [(1, "u", marked), (2, "u", bare), (3, "u", None), (4, None, ""), (5, "u", "<p"), (6, "u", "<!-- open"), (7, "u", marked[:-60])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.extract_text(pages, extraction.fit(pages)).collect()}
    assert found == {1: MAIN_TEXT, 2: MAIN_TEXT, 3: "", 4: "", 5: "", 6: "", 7: MAIN_TEXT}
    assert extraction.extract_text(pages.limit(0), extraction.fit(pages.limit(0))).count() == 0


@pytest.mark.parametrize("start, end", [
    ('<div class="content with-sidebar">', "</div>"), ('<div class="post-with-comments"><div>', "</div></div>"),
    ('<form action="/">', "</form>"), ('<form><div class="has-sidebar">', "</div></form>"), ("<aside>", ""),
    ('<div><aside class="ad">Buy</div>', ""), ('<p class="ad">Buy', ""), ('<div class="comment-list">Nice</div>', ""),
    ('<section id="comments"><p>First!</p></section>', ""), ('<div class="newsletter-signup">Join</div>', ""),
])
def test_page_text_inside_wrappers_and_after_unclosed_elements(start, end):
    last = "A last paragraph of some more words."
    template = PAGE.replace("End.", last)
    marked = template % ("<article>", "</article>")
    counts = defaultdict(lambda: (0, 0))
    for t in extraction.labelled_tokens(marked):
        if t.kind:
            a, b = counts[t.kind]
            counts[t.kind] = (a + t.words, b) if t.main else (a, b + t.words)
    weights = extraction.learn(counts)
    assert extraction.extract(template % (start, end), weights) == MAIN_TEXT.replace("End.", last)


@pytest.mark.parametrize("start, end", [
    ('<div class="related-work"><p>', "</p></div>"), ('<section id="search"><p>', "</p></section>"),
    ('<p class="social-policy">', "</p>"), ('<p id="share-of-votes">', "</p>"), ("<x-note><p>", "</p></x-note>"),
])
@pytest.mark.parametrize("outer", ["article", "div"])
def test_paragraphs_stay_whatever_their_names_mention(outer, start, end):
    weights = {"word p": 1.0, "word body": -1.0, "tag p": 0.5, "tag div": -1.0, "tag section": -1.0}
    page = f"<body><{outer}><p>Some words go before it.</p>{start}Much is said on this here.{end}<p>Some words follow it.</p></{outer}></body>"
    assert extraction.extract(page, weights) == "Some words go before it.\nMuch is said on this here.\nSome words follow it."


def test_best_run_equals_that_of_all_runs():
    random.seed(6)
    for _ in range(300):
        kinds = random.choices(["word a", "tag b", "word c"], k=random.randint(0, 12))
        found = [extraction.Token(k, random.randint(0, 3), "", False) for k in kinds]
        weights = {"word a": 1.5, "tag b": -2.0, "word c": -0.5}
        score = [t.words * weights[t.kind] for t in found]
        best = max((sum(score[i:j]) for i in range(len(found)) for j in range(i, len(found) + 1)), default=0)
        value, start, end = extraction.best_run(found, weights)
        assert value == pytest.approx(max(best, 0)) == sum(score[start:end])


def water_level(sizes, weights):
    """Targets by resharing the excess of capped sources until none is above its cap."""
    caps, target, free, open_ = [3 * s for s in sizes], [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        level = free / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > caps[i]}
        for i in full or open_:
            target[i] = caps[i] if full else level * weights[i]
        free -= sum(caps[i] for i in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_meets_its_targets(spark):
    sizes = {"a": 3, "b": 200, "c": 40, "d": 900, None: 10}
    rows = [(i, " ".join(["w"] * (i % 5 + 1)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixing.mix_report(docs).join(docs, "doc_id").toPandas()
    by = report.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by.target.tolist() == pytest.approx(water_level(by["size"].tolist(), [5, 2, 1, 5, 2]))
    assert ((by.taken - by.target).abs() <= 5).all()
    assert (report.taken <= 3 * report["size"]).all()
    copies = mixing.mix(docs).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    expected = (report.set_index("doc_id").taken / report.set_index("doc_id")["size"]).astype(int)
    assert copies.sort_index().to_dict() == expected[expected > 0].sort_index().to_dict()


def test_mix_takes_the_same_documents_from_many_slices(spark, monkeypatch):
    rows = [(i, " ".join(["w"] * (i % 9 + 1)), "ab"[i % 7 == 0]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    whole = {tuple(r) for r in mixing.mix_report(docs).collect()}
    monkeypatch.setattr(mixing, "SLICE_ROWS", 20)
    assert {tuple(r) for r in mixing.mix_report(docs).collect()} == whole
    monkeypatch.setattr(mixing, "SENT_SOURCES", 0)
    assert {tuple(r) for r in mixing.mix_report(docs).collect()} == whole


def test_toxicity_keeps_harmless_texts_when_the_label_is_rare(spark):
    # Made-up texts: "zonk" marks the rarer label, of which all examples are used but only some of the other.
    random.seed(9)
    rows = [(i, " ".join([*random.choices(["red", "bird", "tree", "sky", "sea"], k=9), "zonk" if i % 10 == 0 else "sun"])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("label")), max_examples=400)
    kept = toxicity.keep_harmless(docs, model)
    assert kept.schema == docs.schema and kept.count() == kept.where("doc_id % 10 != 0").count() == 2700
