"""Sketches, samples and similarity joins checked against exact brute force."""

import itertools
import math

import pytest
from playmart.jobs.inputs import listen_log


def _plays(spark, folder):
    return [r for r in listen_log(spark, folder).collect() if r.page == "NextSong"]


def _check_pairs(got, sets, low, high):
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        exact[(a, b)] = j
    assert all(exact[k] >= low and abs(v - exact[k]) <= 0.1 for k, v in got.items())
    strong = [k for k, j in exact.items() if j >= high]
    if strong:
        assert sum(1 for k in strong if k in got) >= 0.9 * len(strong)


def test_heavy_hitters_exact_on_skewed_rows(spark):
    # Made-up rows: one dominant pair, NULL members, and a long tail.
    from playmart.operators.heavy_hitters import heavy_hitters

    rows = [("hit", "a")] * 400 + [(None, "b")] * 60 + [("x", None)] * 30
    rows += [(f"tail{i}", "t") for i in range(510)]
    df = spark.createDataFrame(rows, "song string, artist string").repartition(4)
    found = heavy_hitters(df, ["song", "artist"], 0.02, "n").collect()
    got = {(r.song, r.artist): r.n for r in found}
    assert got == {("hit", "a"): 400, (None, "b"): 60, ("x", None): 30}


def test_crowded_buckets_keep_all_their_pairs(spark):
    # Made-up sets: a crowd of identical sets, a crowd sharing hit items, and random ones.
    import random

    from playmart.operators.minhash import similar_pairs

    rng = random.Random(7)
    sets = {f"same{i}": {1, 2, 3, 4, 5} for i in range(12)}
    sets.update({f"hit{i}": {1, 2, rng.randrange(100, 400)} for i in range(20)})
    sets.update({f"rand{i}": set(rng.sample(range(50, 90), 6)) for i in range(20)})
    rows = [(e, i) for e, items in sets.items() for i in items]
    members = spark.createDataFrame(rows, "e string, item int")
    got = {(r.a, r.b): r.jaccard for r in similar_pairs(
        members, "e", ["item"], bands=8, rows=2, min_jaccard=0.3,).collect()}
    for (a, b), j in got.items():
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert a < b and j == exact and exact >= 0.3
    same = [k for k in itertools.combinations(sorted(e for e in sets if e.startswith("same")), 2)]
    assert all(k in got for k in same)
