"""Property tests: current state ignores row order and repeats; status normalization."""

import datetime as dt
import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.functions.columns import normalize_status
from ledgerlens.operators.current_state import latest_versions

STATUS = st.one_of(st.none(), st.text(alphabet=" \tabcPAIDdraftVoid_", max_size=12))
ROW = st.tuples(
    st.integers(min_value=1, max_value=6),
    st.integers(min_value=0, max_value=4),
    st.sampled_from(["sent", " Paid", "partially  Paid", None]),
)


def py_normalize(s):
    if s is None:
        return None
    return re.sub(r"\s+", "_", s.lower().strip(" \t\n\r\f\v"))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(STATUS, max_size=8))
def test_normalize_status_matches_text_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(normalize_status("s")).collect()]
    assert got == [py_normalize(v) for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=20), repeats=st.integers(min_value=1, max_value=3), seed=st.integers(0, 10**6))
def test_latest_version_ignores_order_and_repeats(spark, rows, repeats, seed):
    # Versions are unique per (id, time) as the feed promises: the later write wins.
    versions = {}
    for doc_id, minute, status in rows:
        versions[(doc_id, minute)] = status
    data = [(k[0], dt.datetime(2025, 1, 1, 0, k[1]), v) for k, v in versions.items()]
    shuffled = data * repeats
    random.Random(seed).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "doc_id long, t timestamp, status string").repartition(3)
    got = sorted((r["doc_id"], r["t"], r["status"]) for r in latest_versions(df, "doc_id", "t").collect())
    want = {}
    for doc_id, t, status in data:
        if doc_id not in want or t > want[doc_id][0]:
            want[doc_id] = (t, status)
    assert got == sorted((k, t, s) for k, (t, s) in want.items())
