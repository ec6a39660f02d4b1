"""Co-occurring pairs equal a brute-force count, however groups split into light and heavy.

A tiny ``heavy_size`` sends most groups down the lookup path; one group
holds most items, as a session left open for days would.
"""

import re
from collections import Counter
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.operators import co_occurrence
from playmart.operators.co_occurrence import co_occurring_pairs
from playmart.plans.activity import song_co_play_pairs

members = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3, 4, 5, None]),
              st.sampled_from(["a", "b", "c", "d", "e", "B", "é", "", None])),
    min_size=0, max_size=60)


def _brute(rows, min_groups):
    sets = {}
    for g, i in rows:
        if g is not None and i is not None:
            sets.setdefault(g, set()).add(i)
    counts = Counter(p for s in sets.values() for p in combinations(sorted(s), 2))
    return sorted((a, b, n) for (a, b), n in counts.items() if n >= min_groups)


@settings(max_examples=25, deadline=None)
@given(rows=members, heavy_size=st.integers(1, 6), min_groups=st.integers(2, 3))
def test_matches_brute_force(spark, rows, heavy_size, min_groups):
    df = spark.createDataFrame(rows, "g int, i string")
    got = sorted(tuple(r) for r in co_occurring_pairs(
        df, "g", "i", min_groups, heavy_size).collect())
    assert got == _brute(rows, min_groups)


def test_song_pairs_from_plays_only(spark):
    # Made-up log rows: only NextSong plays count, repeats count once per session.
    rows = [
        (1, "NextSong", "x"), (1, "NextSong", "y"), (1, "NextSong", "y"), (1, "Home", "z"),
        (2, "NextSong", "x"), (2, "NextSong", "y"), (2, "NextSong", "z"),
        (3, "NextSong", "z"), (3, "NextSong", None), (3, "nextsong", "x"),
        (4, "NextSong", "y"), (4, "NextSong", "z"),
    ]
    log = spark.createDataFrame(rows, "sessionId int, page string, song string")
    for heavy_size in (1, 2, 1000):
        got = sorted(tuple(r) for r in song_co_play_pairs(log, heavy_size).collect())
        assert got == [("x", "y", 2), ("y", "z", 2)]


def test_many_pairs_are_dealt_to_more_tasks(spark, monkeypatch):
    groups = {g: {(g * 7 + i * i) % 40 for i in range(12)} for g in range(60)}
    members = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g int, i int")
    monkeypatch.setattr(co_occurrence, "TASK_PAIRS", 100)
    found = co_occurrence.co_occurring_pairs(members, "g", "i")
    n_pairs = sum(len(items) * (len(items) - 1) // 2 for items in groups.values())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    dealt = {int(n) for n in re.findall(r"RepartitionByExpression \[item_a#\d+L, item_b#\d+L\], (\d+)", plan)}
    assert dealt == {n_pairs // 100 + 1}
    both = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    assert {(r.item_a, r.item_b): r.n_groups for r in found.collect()} == {p: n for p, n in both.items() if n > 1}
