"""Whitening against an eigendecomposition of the plain covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sparkprep.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def plain(rows, components=4):
    """{(vec_id, component): (n, deviation, |whitened|, explained)}"""
    usable = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows
              if v and all(c is not None and math.isfinite(c) for c in v)]
    fitted = np.array(sorted({tuple(x) for _, x in usable}), dtype=object)
    n, total = len(fitted), fitted.sum(axis=0)
    centred = (n * fitted - total).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    found = {}
    for i, x in usable:
        scaled = n * np.array(x, dtype=object) - total
        for k in range(1, min(components, len(values)) + 1):
            along = abs(float(scaled.astype(float) @ axes[:, -k]) / n)
            found.setdefault((i, k), []).append(
                (n, int((scaled**2).sum()), along / math.sqrt(values[-k]) if values[-k] > 1e-6 else None, values[-k] / values.sum()))
    return found


def check(spark, rows):
    frame = spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA).repartition(3)
    found = {}
    for r in whitening.whitened_components(frame).collect():
        assert r.identity_error < 1e-9
        found.setdefault((r.vec_id, r.component), []).append((r.n, r.deviation, r.whitened, r.explained))
    expected = plain(rows)
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert len(found[key]) == len(values)
        for (n, deviation, whitened, explained), own in zip(sorted(values, key=lambda v: v[1]), sorted(found[key], key=lambda v: v[1])):
            assert own[:2] == (n, deviation)
            assert (own[2] is None) == (whitened is None)
            assert whitened is None or abs(abs(own[2]) - whitened) < 1e-8
            assert own[3] == pytest.approx(explained, rel=1e-8, abs=1e-12)


def test_components_equal_those_of_the_covariance(spark):
    random = np.random.default_rng(1)
    scale = np.array([1000, 30, 5, 4, 1, 0.1, 3, 2])  # variances far apart
    vectors = (random.normal(size=(500, 8)) * scale @ np.linalg.qr(random.normal(size=(8, 8)))[0] + 5).astype(np.float32).tolist()
    rows = list(enumerate(vectors)) + [(1000 + k, vectors[0]) for k in range(300)] + [(7, vectors[7]), (7, vectors[8])]
    rows += [(2000, None), (2001, []), (2002, [None] * 8), (2003, [float("nan")] * 8), (2004, [float("inf")] + [0.0] * 7)]
    check(spark, rows)


def test_dependent_dimensions_have_no_variance_of_their_own(spark):
    random = np.random.default_rng(2)
    rows = [(k, [float(a), float(b), float(a), 3.0, float(a + b)]) for k, (a, b) in enumerate(random.integers(-9, 9, (60, 2)))]
    check(spark, rows)


def test_few_vectors(spark):
    assert whitening.whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(1, [0.5, 0.25], ""), (2, [0.5, 0.25], "")], SCHEMA)
    rows = [tuple(r) for r in whitening.whitened_components(one).orderBy("vec_id", "component").collect()]
    assert rows == [(i, k, 1, 0, None, None, None) for i in (1, 2) for k in (1, 2)]


def test_integers_beyond_64_bits_stay_exact():
    mean = whitening.Mean(10**17, np.array([5, -7]))
    assert mean.scaled(np.array([[1000, 1]]))[0].tolist() == [10**20 - 5, 10**17 + 7]
