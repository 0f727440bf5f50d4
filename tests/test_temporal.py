"""Sessions, as-of matches and overlaps against plain loops; one key holds most rows and spans many slices."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from sparkprep.operators import temporal


def rows(n=400, span=300):
    random.seed(n)
    return [(random.choice([1, 1, 1, 2, 3]), random.randint(-span, span), k, random.random() < 0.3) for k in range(n)]


def test_sessions_split_where_no_event_follows(spark):
    data = rows(120, 900) + [(4, 0, 0, True), (4, 10, 0, True), (4, 19, 0, True), (None, 1, 0, True), (5, None, 0, True)]
    events = spark.createDataFrame(data, "user long, at long, id long, flag boolean")
    expected, times = [], defaultdict(list)
    for user, at, *_ in data:
        if user is not None and at is not None:
            times[user].append(at)
    for user, every in times.items():
        every.sort()
        start = 0
        for k in range(1, len(every) + 1):
            if k == len(every) or every[k] - every[k - 1] >= 10:
                expected.append((user, every[start], every[k - 1], every[k - 1] - every[start], k - start))
                start = k
    found = temporal.sessions(events, "user", "at", F.col("at"), idle=10).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_nearest_matches_are_found_over_slices(spark):
    data = rows()
    frame = spark.createDataFrame(data, "user long, at long, id long, flag boolean")
    candidate = F.when(F.col("flag"), F.struct("at", "id"))
    for later in (False, True):
        found = temporal.nearest(frame, "user", "at", candidate, "match", later=later, width=7).collect()
        assert len(found) == len(data)
        for r in found:
            others = [(at, k) for user, at, k, flag in data if flag and user == r.user and (at > r.at if later else at < r.at)]
            expected = (min if later else max)(others, default=None)
            assert (tuple(r.match) if r.match else None) == expected


def test_most_spans_at_once(spark):
    spans = [(user, at, at + random.Random(k).choice([0, 0, 3, 40, 200])) for user, at, k, _ in rows(150)]
    frame = spark.createDataFrame(spans, "user long, start long, end long")
    expected = set()
    for user in {u for u, *_ in spans}:
        own = [(a, b) for u, a, b in spans if u == user]
        less, first = min((-sum(a <= t <= b for a, b in own), t) for t, _ in own)
        expected.add((user, -less, first))
    assert {tuple(r) for r in temporal.most_at_once(frame, "user", "start", "end", width=11).collect()} == expected
