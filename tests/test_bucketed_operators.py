"""Bucketed sequence operators equal their one-window-per-key definitions.

Small buckets force many seams, and one key holds most rows, as a hot
listener would.
"""

import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.operators.history import value_runs

events = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3]), st.integers(0, 400), st.sampled_from("ab")),
    min_size=1, max_size=60)


def _sessions(rows, gap):
    by_key = defaultdict(list)
    for k, t, _ in rows:
        by_key[k].append(t)
    out = []
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return sorted(out)


@settings(max_examples=15, deadline=None)
@given(rows=events, bucket=st.integers(1, 50))
def test_value_runs(spark, rows, bucket):
    rows = sorted(set(rows))
    df = spark.createDataFrame(rows, "k int, t long, v string")
    got = sorted(tuple(r) for r in value_runs(df, "k", "t", ["v"], "v",
                                             bucket_seconds=bucket).collect())
    expected = []
    for k in {r[0] for r in rows}:
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        starts = [(t, v) for i, (t, v) in enumerate(seq) if i == 0 or seq[i - 1][1] != v]
        for i, (t, v) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            expected.append((k, v, t, nxt, nxt is None))
    assert got == sorted(expected)
