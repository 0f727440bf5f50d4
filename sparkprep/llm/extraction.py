"""Main text of web pages: the maximum-scoring run of tokens, with weights learned from pages that mark their article.

Every word and every tag gets a weight: the log-odds of finding it inside rather than outside the main text, given the
element it stands in.  Words of paragraphs come out positive and the tags of menus and layout negative, so one linear
scan for the contiguous run with the largest sum finds the content region, whether or not a page marks it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.words import blocks

_ATTRIBUTES = r"""((?:[^>"']|"[^"]*"|'[^']*')*+)"""
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:script|style|noscript|template|textarea|svg|iframe|title)\b(?:[^>]*>.*?</(?:script|style|noscript|template|textarea|svg|iframe|title)\s*>|.*\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*){_ATTRIBUTES}(?:>|\Z)"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
HINTS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+")
_SPACES = re.compile(r"\s+")

#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of their kind begins.
SIBLINGS = frozenset("li dt dd tr td th option".split())
#: Elements that end an open paragraph.
BLOCKS = frozenset("address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
                   "h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements that mark the main text, and those that never belong to it.
MAIN = frozenset(("article", "main"))
ASIDE = frozenset("nav footer aside button select dialog menu head".split())
#: Elements that have a kind of their own; all others, such as custom ones, share one.
KNOWN = INLINE | VOID | SIBLINGS | BLOCKS | MAIN | ASIDE | frozenset(
    "body html caption tbody thead tfoot colgroup picture video audio object label legend optgroup summary center".split())
#: Words that name menus, notices, adverts and reader comments in a class, id or role.
ASIDE_HINTS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer menu modal nav navbar navigation newsletter notice popup promo related search "
    "share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Words that may stand beside those in one name.  With any other word the name is about something else: "comment-list" holds
#: comments, "social-policy" does not hold links to share.
PLACES = frozenset("area bar block body box button buttons container content form group icons inner item items link links list "
                   "message overlay panel post posts section signup site slot thread top unit widget wrap wrapper".split())
#: Elements of a text that have ids for links to them, and the only ids that count there.
ANCHORED = frozenset("section p h1 h2 h3 h4 h5 h6".split())
ANCHOR_HINTS = frozenset("ad ads advert adverts advertisement comment comments".split())
#: Factor on the score of text in forms and in elements with such words, when it is held against the text around them.
LOWERED = 0.1
#: Weights for kinds that no labelled page shows.
WORD, OTHER_TAG = 0.5, -3.0


class Token(NamedTuple):
    """A tag, or a run of text between tags; ``kind`` is what weights are learned for."""

    kind: str
    words: int
    text: str
    main: bool


class Part:
    """An element that may lie beside the main text, or the whole page: its tokens, with such elements in it as parts."""

    def __init__(self, main: bool = False, certain: bool = False):
        self.main, self.certain = main, certain
        self.inside: list[Token | Part] = []
        self.words = self.marks = 0
        self.score = 0.0
        self.kept = False

    def blank(self) -> Token:
        """What stands for the part when it is left out."""
        return Token("aside", self.words, "\n", self.main)

    def tokens(self) -> list[Token]:
        """Tokens in order; parts that are not kept are blank."""
        found, todo = [], [iter(self.inside)]
        while todo:
            for x in todo[-1]:
                if isinstance(x, Part) and x.kept:
                    todo.append(iter(x.inside))
                    break
                found.append(x.blank() if isinstance(x, Part) else x)
            else:
                todo.pop()
        return found


def is_beside(name: str, attributes: str) -> bool:
    """Whether a class, id or role says that an element is a menu, notice, advert or holds comments."""
    for attribute, value in HINTS.findall(attributes):
        for one in value.strip("\"'").lower().split():
            words = set(WORDS.findall(one))
            hints = words & (ANCHOR_HINTS if attribute.lower() == "id" and name in ANCHORED else ASIDE_HINTS)
            if hints and words <= hints | ASIDE_HINTS | PLACES:
                return True
    return False


def parse(page: str) -> list[Part]:
    """All parts of a page, inner ones before those around them; the last one is the page.

    An element without an end tag ends with the one around it.  It may hold the main text, whatever its name.
    """
    parts, path = [], [Part()]
    opened: list[tuple[str, Part | None, int, str]] = []  # with what held before: depth of main elements, block
    where: dict[str, list[int]] = defaultdict(list)  # places in ``opened`` by name; "" has those that are not inline
    main, block, at = 0, "body", 0

    def add(token: Token) -> None:
        path[-1].inside.append(token)
        path[-1].words += token.words

    def close() -> None:
        nonlocal main, block
        name, part, before, outer = opened.pop()
        where[name].pop()
        if name not in INLINE:
            where[""].pop()
        if part:
            main, block = before, outer
            parts.append(path.pop())
            path[-1].inside.append(part)
            path[-1].words += part.words
            path[-1].marks += part.marks

    def text(to: int) -> None:
        if to > at:
            words = _SPACES.sub(" ", html.unescape(page[at:to]))
            add(Token(f"word {block}", len(words.split()), words, main > 0))

    for match in TAG.finditer(page):
        text(match.start())
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        closing = bool(match[1])
        if not closing and opened and (name in BLOCKS if opened[-1][0] == "p" else name in SIBLINGS and opened[-1][0] == name):
            close()
        # The end of an inline element doesn't end blocks within it.
        ends = closing and where[name] and (name not in INLINE or not where[""] or where[name][-1] > where[""][-1])
        while ends and len(opened) - 1 > where[name][-1]:
            if opened[-1][1]:
                opened[-1][1].certain = False
            close()
        opening, part, before = not closing and name not in VOID, None, (main, block)
        if name in MAIN:
            main = max(0, main + (-1 if closing else 1))
            path[-1].marks += opening
            add(Token("", 0, "\n", main > 0))
        else:
            certain = name in ASIDE or name == "header" and not main
            if opening and name not in ("html", "body") and (certain or name == "form" or is_beside(name, match[3] or "")):
                part = Part(main > 0, certain)
                path.append(part)
            if name not in INLINE:
                block = "body" if closing else name if name in KNOWN else "other"
            add(Token(f"tag {name if name in KNOWN else 'other'}", 1, " " if name == "br" else "" if name in INLINE else "\n", main > 0))
        if opening:
            where[name].append(len(opened))
            if name not in INLINE:
                where[""].append(len(opened))
            opened.append((name, part, *before))
        elif ends:
            close()
    text(len(page))
    while opened:
        if opened[-1][1]:
            opened[-1][1].certain = False
        close()
    return [*parts, path[0]]


def labelled_tokens(page: str) -> list[Token]:
    """Tokens of a page for learning: parts are left out unless they hold all elements that mark the main text."""
    parts = parse(page)
    for part in parts:
        part.kept = not part.certain and part.marks == parts[-1].marks > 0
    return parts[-1].tokens()


def learn(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Log-odds of each kind from how often it was seen (inside, outside) the main text."""
    inside = sum(a for a, _ in counts.values()) + len(counts) + 1
    outside = sum(b for _, b in counts.values()) + len(counts) + 1
    return {kind: math.log((a + 1) / inside * outside / (b + 1)) for kind, (a, b) in counts.items()}


def best_run(found: list[Token], weights: dict[str, float]) -> tuple[float, int, int]:
    """(score, start, end) of the run of tokens with the largest sum of weights."""
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for k, token in enumerate(found):
        total += token.words * weights.get(token.kind, WORD if token.kind.startswith("word") else OTHER_TAG)
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, region = total, (start, k + 1)
    return best, *region


def extract(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best-scoring run of tokens: blocks on lines of their own, white space within them as one space.

    Parts that may lie beside the main text are left out, unless their lowered score still exceeds that of the text
    around them: then they hold the main text.
    """
    parts = parse(page or "")
    for part in parts:
        part.score = best_run(part.tokens(), weights)[0]
        doubtful = [x for x in part.inside if isinstance(x, Part) and not x.certain]
        for inner in sorted(doubtful, key=lambda x: -x.score):
            if LOWERED * inner.score > part.score:
                inner.kept, part.score = True, inner.score
    found = parts[-1].tokens()
    _, start, end = best_run(found, weights)
    text = "".join(t.text for t in found[start:end])  # line breaks come from block tags alone
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in blocks(batches, "html"):
        for page in batch.column("html").to_pylist():
            found = labelled_tokens(page or "")
            if any(t.main for t in found):
                for t in found:
                    if t.kind:
                        (inside if t.main else outside)[t.kind] += t.words
    kinds = sorted(inside | outside)
    yield pa.RecordBatch.from_pydict({
        "kind": pa.array(kinds, pa.string()),
        "inside": pa.array([inside[k] for k in kinds], pa.int64()),
        "outside": pa.array([outside[k] for k in kinds], pa.int64()),
    })


def fit(pages: DataFrame) -> dict[str, float]:
    """Weights from all ``pages`` (html) that mark their main text with an ``article`` or ``main`` element.

    Kinds are the names of ``KNOWN`` elements, and one for all others.  They keep the defaults when no page marks its text.
    """
    counts = (
        pages.select("html").mapInArrow(_count, "kind string, inside long, outside long")
        .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .collect()
    )
    return learn({r.kind: (r.inside, r.outside) for r in counts})


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``; a null or empty page has empty text.

    Repeated rows each get a row; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "html"):
            texts = [extract(page, weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages, fit(pages))
