"""Property tests: text written by Spark's CSV and JSON writers reads back unchanged."""

from __future__ import annotations

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparkprep.sources.csv import read_csv
from sparkprep.sources.json import read_json

# Field text drawn to stress quoting: separators, quotes, line breaks, spaces at either end, accents.
FIELD = st.one_of(
    st.none(),
    st.just(""),
    st.text(alphabet=st.sampled_from(list('ab ,"\n\r;éü\'\t<>')), min_size=1, max_size=12),
)
ROWS = st.lists(st.tuples(st.integers(0, 10**6).map(str), FIELD, FIELD), min_size=1, max_size=25)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=ROWS)
def test_csv_round_trip(spark, scratch_dir, rows):
    rows = [(f"{i}-{k}", a, b) for i, (k, a, b) in enumerate(rows)]
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    df = spark.createDataFrame(rows, "id string, a string, b string")
    df.coalesce(2).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
    back = {r["id"]: (r["a"], r["b"]) for r in read_csv(spark, path).collect()}
    assert back == {i: (a, b) for i, a, b in rows}


@SLOW
@given(rows=ROWS)
def test_json_round_trip(spark, scratch_dir, rows):
    rows = [(f"{i}-{k}", a, b) for i, (k, a, b) in enumerate(rows)]
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    spark.createDataFrame(rows, "id string, a string, b string").coalesce(2).write.option(
        "ignoreNullFields", "false"
    ).json(path)
    back = {r["id"]: (r["a"], r["b"]) for r in read_json(spark, path).collect()}
    assert back == {i: (a, b) for i, a, b in rows}
