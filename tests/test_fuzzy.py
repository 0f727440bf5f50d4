"""Pairs at most two edits apart against the edit distance of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from sparkprep.operators.fuzzy import SHORT, within_two_edits
from sparkprep.plans import catalogue
from sparkprep.sources.parquet import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def pairs(names) -> set:
    found = ((a, b, edits(a, b)) for a, b in combinations(sorted(set(names)), 2) if abs(len(a) - len(b)) <= 2)
    return {p for p in found if p[2] <= 2}


def varied(name: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(name))
        name = name[:at] + rng.choice(["", "é", "a", "𝒳"]) + name[at + rng.randint(0, 1):]
    return name


def test_pairs_equal_those_of_all_names(spark):
    rng = random.Random(4)
    names = ["", "a", "é", "ab", "ba", "abc", "Ann Lee", "ann lee", "AnnLee", "𝒳𝒳", "𝒳"]
    for length in (3, 12, SHORT - 2, SHORT - 1, SHORT, SHORT + 1, SHORT + 2, 90):
        base = "".join(rng.choice("abcdé ") for _ in range(length))
        names += [base] + [varied(base, rng) for _ in range(12)]
    rows = [(n,) for n in [*names, *names[:5], None]]
    found = within_two_edits(spark.createDataFrame(rows, "name string"), "name").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == pairs(names)


def test_no_names_give_no_pairs(spark):
    assert within_two_edits(spark.createDataFrame([], "name string"), "name").collect() == []


def test_director_name_variants(spark, sf001):
    lists = [r[0] for r in read_table(spark, sf001, "titles").select("director").where(F.col("director").isNotNull()).collect()]
    names = {piece.strip(" ") for text in lists for piece in text.split(",")} - {""}
    assert {tuple(r) for r in catalogue.director_name_variants(spark, sf001).collect()} == pairs(names)
