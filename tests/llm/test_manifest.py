"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from sparkprep.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return h(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def tree(hashes):
    """(root, siblings of each leaf from the lowest level up) by the plain rule."""
    proofs, nodes, below = [[] for _ in hashes], list(hashes), [[i] for i in range(len(hashes))]
    while len(nodes) > 1:
        parents, members = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for k in range(len(run)):
                for i in below[at + k]:
                    proofs[i].append((run[:k], run[k + 1 :]))
            parents.append(h(*run))
            members.append([i for b in below[at : at + 3] for i in b])
        nodes, below = parents, members
    return nodes[0], proofs


def plain_manifest(rows):
    found, subroots, sources = [], [], {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        sources.setdefault(row[3], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(*r) for r in sources[s]]) for s in names]
    root, above = tree([t[0] for t in trees])
    for name, (subroot, proofs), top in zip(names, trees, above):
        for row, steps in zip(sources[name], proofs):
            own = leaf(*row)
            steps = steps + top
            changed = row[0] is not None and crc32(str(row[0]).encode()) % 2 == 0 and row[1] is not None
            node = leaf(row[0], row[1].replace("\n", ""), *row[2:]) if changed else own
            for before, after in steps:
                node = h(*before, node, *after)
            found.append((row[0], own, subroot, root, h(*(x for b, a in steps for x in b + a)), node, node == root))
    return found


def made_up_rows(n):
    random.seed(n)
    pick = lambda: random.choices([None, "a", "b", "B", "é", "", "=", "z"], [1, n, 1, 1, 1, 1, 1, 1])[0]
    rows = [(i * 7 - 50, random.choice([None, "", "one\ntwo", "x" * random.randint(0, 99), "é\n\n"]), pick(), pick(),
             random.choice([None, 0, 12])) for i in range(n)]
    return rows + rows[:3] + [(None, "no\nid", "en", "a", 5)]


@pytest.mark.parametrize("n", [1, 4, 30, 800])
def test_manifest_equals_the_plain_rule(spark, n):
    rows = made_up_rows(n)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("hash", F.lit("other")).repartition(5)
    found = manifest.verify_documents(docs, manifest.without_line_breaks()).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_manifest(rows), key=str)


def test_several_passes_give_the_same_tree(spark):
    rows = made_up_rows(100)
    leaves = spark.createDataFrame(rows, SCHEMA).select("doc_id", "source", manifest.record_digest().alias("hash"))
    found = manifest.build_manifest(leaves, levels=1).select("doc_id", "hash", "subroot", "root").collect()
    assert sorted(map(tuple, found), key=str) == sorted((r[:4] for r in plain_manifest(rows)), key=str)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.verify_documents(docs, manifest.without_line_breaks()).count() == 0


def test_levels_of_a_pass_need_no_shuffle_of_their_own(spark):
    nodes = spark.range(5000).selectExpr("concat('=', id % 2) AS tree", "id div 2 AS number", "2500 + id * 0 AS n", "'' || id AS hash")
    plan = manifest.climb(nodes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1 and plan.count("Window [") == manifest.LEVELS
