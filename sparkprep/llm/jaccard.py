"""Documents linked by the Jaccard similarity of their word shingles: a size-aware join of light and heavy sets.

Equal sets are one class from the start.  Two sets link when they share most of their elements, and how many a set can
lack follows from its size:

* Light sets are small enough to list all subsets that a partner could share with them.  A subset that two sets have in
  common proves the link, so no pair has to be compared.
* Heavy sets go through inverted lists.  A sample of their elements, those with the smallest hashes, tells early which
  sets have too many elements that no other set has.  The others only need the lists of their rarest shared elements, as
  partners can't all meet in the frequent ones.  Pairs from those lists are then compared exactly.

The boundary between the two is where listing subsets begins to cost more than scanning lists.

The aim is the groups that links connect, so members of a list are not paired with each other.  Each is compared with
one centre; then only members still in different groups are compared, with more centres each time, until no list spans
two groups that could still be linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkprep.llm.words import SPACE, blocks, find_words, mix, text_buffer, windows
from sparkprep.operators.graph import connected_components
from sparkprep.sources.storage import materialize

#: Words in a shingle, unless told otherwise.
WIDTH = 4
#: Similarity in percent from which two documents link, unless told otherwise.
PERCENT = 85
#: The sample that tells which sets may have partners holds this many times the elements that a set can lack.
SCREEN = 2
#: Rows that the inverted lists take per element of a set, for the choice of the boundary.
LIST_COST = 4
#: Text that is held as shingles at a time.
BLOCK_BYTES = 1 << 18
#: Bits for each candidate, and for all together at most, of the filter that tells which documents to read again.  It lets a
#: few others pass, more so beyond some ten million candidates, which costs time alone.
CANDIDATE_BITS, FILTER_BITS = 16, 1 << 27


def least_shared(size: int, percent: int) -> int:
    """Fewest elements that a set of this size shares with any partner."""
    return -(-percent * size // 100)


def subset_sizes(size: int, light: int, percent: int) -> range:
    """Sizes of the subsets that a set lists, when sets up to ``light`` are light."""
    return range(least_shared(size, percent), min(size, light) + 1)


def light_boundary(percent: int) -> int:
    """Largest size up to which listing subsets costs no more than scanning lists."""
    size = 1
    while sum(comb(size + 1, k) for k in subset_sizes(size + 1, size + 1, percent)) <= LIST_COST * (size + 1):
        size += 1
    return size


def sample_size(size: np.ndarray, percent: int) -> np.ndarray:
    """Elements in the samples of sets of these sizes."""
    return np.minimum(size, SCREEN * (size - -(-percent * size // 100)) + 1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the distinct shingles of each text, ascending; a shorter text is one shingle, an empty none."""
    words = find_words(*text_buffer(texts), SPACE, lower=True)
    count = np.bincount(words.doc, minlength=len(texts))
    docs, hashes = [], []
    for size in range(1, width + 1):
        first, hashed = windows(words, size)
        doc = words.doc[first]
        fits = count[doc] == size if size < width else np.ones(len(doc), bool)
        docs.append(doc[fits])
        hashes.append(mix(hashed[fits] + np.uint64(size)))
    doc, hashed = np.concatenate(docs), np.concatenate(hashes)
    # Sorting by document and then hash is one sort, as each document's number replaces the top bits of a rotated hash.
    order = np.lexsort((hashed, doc)) if len(texts) > 1 else np.argsort(hashed)
    doc, hashed = doc[order], hashed[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (doc[1:] != doc[:-1])
    doc, hashed = doc[new], hashed[new]
    return hashed, np.searchsorted(doc, np.arange(len(texts) + 1))


def set_prints(hashed: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each set; equal sets have equal ones, and an empty set has 0."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashed ^ np.uint64(0x5BD1E995)), dtype=np.uint64)])
    size = np.diff(offsets).astype(np.uint64)
    return np.where(size > 0, mix(total[offsets[1:]] - total[offsets[:-1]] + size), 0).view(np.int64)


def _prints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, size=BLOCK_BYTES):
        hashed, offsets = shingle_sets(batch.column("text"), width)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("mark"), pa.array(np.diff(offsets), pa.int64()),
             pa.array(set_prints(hashed, offsets))], ["doc_id", "mark", "n_shingles", "print"])


def _sampled(hashed: np.ndarray, offsets: np.ndarray, above: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the sampled elements of sets larger than ``above``, and the number of the set of each."""
    size = np.diff(offsets)
    take = np.where(size > above, sample_size(size, percent), 0)
    owner = np.repeat(np.arange(len(size)), take)
    return np.arange(int(take.sum())) - np.repeat(np.cumsum(take) - take, take) + offsets[owner], owner


def _postings(batches: Iterator[pa.RecordBatch], above: int, width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, size=BLOCK_BYTES):
        hashed, offsets = shingle_sets(batch.column("text"), width)
        at, owner = _sampled(hashed, offsets, above, percent)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashed[at].view(np.int64)), pa.array(set_prints(hashed, offsets)[owner])], ["shingle", "print"])


def _subsets(hashed: np.ndarray, offsets: np.ndarray, light: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(number of the set, size of the subset, hash of the subset) for all subsets that sets near the boundary list."""
    size = np.diff(offsets)
    for k in np.flatnonzero((size > 0) & (size * percent <= light * 100)).tolist():
        elements = [int(x) for x in hashed[offsets[k] : offsets[k + 1]]]
        for kept in subset_sizes(len(elements), light, percent):
            for left_out in combinations(elements, len(elements) - kept):
                yield k, kept, (sum(elements) - sum(left_out)) % (1 << 64)


def _light(batches: Iterator[pa.RecordBatch], light: int, width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, size=BLOCK_BYTES):
        hashed, offsets = shingle_sets(batch.column("text"), width)
        found = list(_subsets(hashed, offsets, light, percent))
        owner = np.array([k for k, _, _ in found], np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(mix(np.array([h for _, _, h in found], np.uint64)).view(np.int64)),
             pa.array(np.array([kept for _, kept, _ in found], np.int64)),
             pa.array(np.diff(offsets)[owner], pa.int64()), pa.array(set_prints(hashed, offsets)[owner])],
            ["subset", "kept", "size", "print"])


def light_links(docs: DataFrame, light: int, width: int, percent: int) -> DataFrame:
    """Links (u, v) that connect all light sets with their partners, light or not.

    Sets with a common subset link when its size suffices for their sizes.  If any two of them do, both also link to the
    smallest of them, so a star around that one connects the same sets.
    """
    listed = docs.select("text").mapInArrow(
        lambda it: _light(it, light, width, percent), "subset long, kept long, size long, print long").distinct()
    least = listed.groupBy("subset", "kept").agg(F.min(F.struct("size", "print")).alias("least"))
    return (
        listed.join(least, ["subset", "kept"])
        .where(F.col("print") != F.col("least.print"))
        .where(100 * F.col("kept") >= percent * (F.col("size") + F.col("least.size") - F.col("kept")))
        .select(F.col("least.print").alias("u"), F.col("print").alias("v")).distinct()
    )


def _filter(ids: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Size in bits, and bytes, of a filter with the values of ``column``; it comes to the driver as 64-bit words."""
    size = min(FILTER_BITS, 64 << (CANDIDATE_BITS * ids.count() // 64).bit_length())
    place = F.pmod(F.xxhash64(column), F.lit(size))
    rows = ids.select(F.floor(place / 64).cast("int").alias("word"), (place % 64).cast("int").alias("bit")).groupBy(
        "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    words = np.zeros(size // 64, np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return size, words.view(np.uint8)


def heavy_sets(docs: DataFrame, prints: DataFrame, light: int, width: int, percent: int) -> DataFrame:
    """(print, size, shingles) of each distinct heavy set that may have a partner.

    A shingle in the samples of two different sets is shared.  Sets are left out when their sample shares less than any
    partner would.
    """
    postings = docs.select("text").mapInArrow(lambda it: _postings(it, light, width, percent), "shingle long, print long")
    alone = (
        postings.groupBy("shingle").agg(F.min("print").alias("print"), F.max("print").alias("other"))
        .where("print = other").groupBy("print").agg(F.count("*").alias("alone"))
    )
    size = F.col("n_shingles")
    candidates = (
        prints.where(size > light).groupBy("print", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
        .join(alone, "print", "left")
        .where(F.coalesce("alone", F.lit(0)) <= _sample(size, percent) - _least_in_sample(size, percent))
    )
    candidates = materialize(candidates.select("doc_id", "print"))
    size, wanted = _filter(candidates, "doc_id")
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            chosen = batch.filter(pa.array(wanted.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1))
            for part in blocks(iter([chosen]), size=BLOCK_BYTES):
                hashed, offsets = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_prints(hashed, offsets)), pa.array(np.diff(offsets), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashed.view(np.int64)))],
                    ["print", "size", "shingles"])

    sets = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(size)).alias("place")).mapInArrow(
        read, "print long, size long, shingles array<long>")
    return materialize(sets.join(candidates.select("print"), "print").dropDuplicates(["print"]))


def _shared(size: Column, percent: int) -> Column:
    """``least_shared`` as a column."""
    return F.ceil(percent * size / 100)


def _sample(size: Column, percent: int) -> Column:
    """``sample_size`` as a column."""
    return F.least(size, SCREEN * (size - _shared(size, percent)) + 1)


def _least_in_sample(size: Column, percent: int) -> Column:
    """Fewest elements of a set's sample that any partner has in its own sample.

    Of two partners, take the one whose sample ends first in hash order.  Elements that it shares lie within the other's
    sample too, and it can lack no more than its size allows.  The smaller the set, the smaller this number.
    """
    smallest = _shared(size, percent)
    return F.least(*(_sample(s, percent) - (s - _shared(s, percent)) for s in (smallest, size)))


def inverted_lists(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, print, size, before, rank): sets by their rarest shared elements, ranked within each list.

    ``before`` is how many elements of the set are rarer.

    Partners meet in at least one list: they share so many elements that these can't all be among the most frequent ones
    that are left out.
    """
    elements = sets.select("print", "size", F.explode("shingles").alias("shingle"))
    shared = elements.join(elements.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "shingle")
    rarest = Window.partitionBy("print").orderBy("sets", "shingle")
    all_of_set = Window.partitionBy("print")
    lists = (
        shared.withColumn("place", F.row_number().over(rarest)).withColumn("shared", F.count("*").over(all_of_set))
        .withColumn("before", F.col("size") - F.col("shared") + F.col("place") - 1)
        .where(F.col("before") <= F.col("size") - _shared(F.col("size"), percent))
        .select("shingle", "print", "size", "before")
    )
    return materialize(lists.withColumn("rank", F.row_number().over(
        Window.partitionBy("shingle").orderBy("size", "print"))))


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (u, v) of sets that link."""
    left = sets.select(F.col("print").alias("u"), F.col("size").alias("u_size"), F.col("shingles").alias("u_set"))
    right = sets.select(F.col("print").alias("v"), F.col("size").alias("v_size"), F.col("shingles").alias("v_set"))
    common = F.size(F.array_intersect("u_set", "v_set"))
    return (
        pairs.distinct().join(left, "u").join(right, "v")
        .withColumn("common", common)
        .where(100 * F.col("common") >= percent * (F.col("u_size") + F.col("v_size") - F.col("common")))
        .select("u", "v")
    )


def heavy_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect all heavy sets that are linked directly or through others."""
    lists = inverted_lists(sets, percent)
    # First every set is compared with the set that heads most of its lists.
    heads = lists.where("rank = 1").select("shingle", F.col("print").alias("u"), F.col("size").alias("u_size"),
                                           F.col("before").alias("u_before"))
    often = (
        lists.where("rank > 1").join(heads, "shingle").where(_may_link(percent, F.col("u_size"), F.col("u_before")))
        .groupBy("print", "u").agg(F.count("*").alias("n"))
        .groupBy("print").agg(F.max_by("u", F.struct("n", "u")).alias("u"))
    )
    links = materialize(compare(often.select("u", F.col("print").alias("v")), sets, percent))
    done, upto = 0, 16
    while True:
        labelled = lists.join(_labels(links), "print", "left").withColumn(
            "component", F.coalesce("component", "print"))
        spans = labelled.groupBy("shingle").agg(
            F.min("component").alias("a"), F.max("component").alias("b"), F.max("rank").alias("last"))
        left = materialize(labelled.join(spans.where((F.col("a") != F.col("b")) & (F.col("last") > done)), "shingle")
                           .select("shingle", "print", "size", "before", "rank", "component"))
        if left.isEmpty():
            return links
        # Every list has one row of centres, and a set's partners from all its lists are made distinct before they are paired.
        centre = F.struct(F.col("print").alias("u"), F.col("size").alias("u_size"), F.col("before").alias("u_before"),
                          F.col("rank").alias("u_rank"), F.col("component").alias("u_component"))
        centres = left.where((F.col("rank") > done) & (F.col("rank") <= upto)).where(_may_be_centre(percent)).groupBy(
            "shingle").agg(F.collect_list(centre).alias("centres"))
        partners = F.filter("centres", lambda c: (F.col("rank") > c.u_rank) & (F.col("component") != c.u_component)
                            & _may_link(percent, c.u_size, c.u_before))
        pairs = left.join(centres, "shingle").select("print", F.transform(partners, lambda c: c.u).alias("partners")).where(
            F.size("partners") > 0).groupBy("print").agg(F.flatten(F.collect_set("partners")).alias("partners")).select(
            F.explode(F.array_distinct("partners")).alias("u"), "print")
        links = materialize(links.unionByName(compare(pairs.select("u", F.col("print").alias("v")), sets, percent)))
        done, upto = upto, 16 * upto


def _labels(links: DataFrame) -> DataFrame:
    """(print, component): the smallest set within two links of each linked one.

    Equal labels prove that sets are connected.  Connected sets may differ, which costs comparisons but loses no link.
    """
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return (
        both.join(near.withColumnRenamed("u", "v"), "v").groupBy(F.col("u").alias("print"))
        .agg(F.min("component").alias("component"))
    )


def _may_link(percent: int, u_size: Column, u_before: Column) -> Column:
    """Whether a set can link with another one that it meets in a list, if no rarer element is common to them.

    Linked sets pass in the list of their rarest common element: neither has more elements before it than it can lack.
    """
    needed = F.ceil(percent * (F.col("size") + u_size) / (100 + percent))
    return (F.col("before") + needed <= F.col("size")) & (u_before + needed <= u_size)


def _may_be_centre(percent: int) -> Column:
    """Whether a set can link at all with those after it in a list, which are as large or larger.

    Sets that share a template but too little else fail this, so their long lists are not paired.
    """
    return F.col("before") + F.ceil(2 * percent * F.col("size") / (100 + percent)) <= F.col("size")


def _group(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, mark, n_shingles, component_id, first) for every row of ``docs``.

    ``mark`` is a hash of the text, as ids may repeat; ``first`` is the smallest pair of both in the group, or null for a
    document without words.
    """
    docs = docs.select("doc_id", "text", _mark())
    kind = docs.schema["doc_id"].dataType.simpleString()
    light = light_boundary(percent)
    prints = materialize(
        docs.mapInArrow(lambda it: _prints(it, width), f"doc_id {kind}, mark long, n_shingles long, print long"))
    sets = heavy_sets(docs, prints, light, width, percent)
    links = light_links(docs, light, width, percent).unionByName(heavy_links(sets, percent))
    groups = connected_components(links).withColumnRenamed("vertex", "print")
    classes = prints.where("n_shingles > 0").groupBy("print").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "mark")).alias("first"))
    classes = classes.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"), F.min("first").alias("first"))
    found = classes.drop("first").join(least, "component").select("print", "component_id", "first")
    return prints.join(found, "print", "left").select(
        "doc_id", "mark", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "first")


def _mark() -> Column:
    return F.xxhash64("text").alias("mark")


def link_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Documents link when they have ``percent`` of their shingles of ``width`` words in common.
    Words are lower-cased (A-Z); a text of fewer than ``width`` words is one shingle.  A null text or one without words
    has none and links with nothing.  ``component_id`` is the smallest id that links lead to, the document's own
    included.  Repeated rows each get a row; other columns are not read.
    """
    return _group(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def keep_first(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest id (null first) of each group of linked ones, with all columns of ``docs`` unchanged.

    Rows that share an id are different documents if their texts differ; if not, one of them stays.  Documents without words
    link with nothing and stay.
    """
    groups = materialize(_group(docs, width, percent).select("doc_id", "mark", "first"))
    dropped = groups.where(F.col("first") != F.struct("doc_id", "mark")).select("doc_id", "mark").distinct()
    repeated = materialize(groups.groupBy("doc_id", "mark").agg(F.count("*").alias("n")).where("n > 1").select("doc_id", "mark"))

    def match(rows: DataFrame, how: str) -> tuple[DataFrame, Column, str]:
        other = rows.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"))
        return other, F.col("doc_id").eqNullSafe(F.col("_id")) & (_mark() == F.col("_mark")), how

    kept = docs.join(*match(dropped, "left_anti"))
    if repeated.isEmpty():
        return kept
    once = kept.join(*match(repeated, "left_semi")).withColumn("_mark", _mark()).dropDuplicates(["doc_id", "_mark"])
    return kept.join(*match(repeated, "left_anti")).unionByName(once.drop("_mark"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents in the corpus."""
    return link_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
