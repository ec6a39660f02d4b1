"""Artist PageRank and communities against a direct computation in Python."""

from collections import defaultdict

import numpy as np
import pytest

from playmart.jobs import graph
from playmart.jobs.inputs import listen_log


def _transitions(spark, folder):
    rows = {(r.sessionId, r.ts, r.itemInSession, r.artist)
            for r in listen_log(spark, folder).collect()
            if r.page == "NextSong" and r.ts is not None and r.artist is not None}
    nodes = {r.artist for r in listen_log(spark, folder).collect()
             if r.page == "NextSong" and r.artist is not None}
    by_session = defaultdict(list)
    for s, ts, item, artist in rows:
        by_session[s].append((ts, item, artist))
    weights = defaultdict(int)
    for seq in by_session.values():
        seq.sort()
        for (_, _, a), (_, _, b) in zip(seq, seq[1:]):
            if a != b:
                weights[(a, b)] += 1
    return sorted(nodes), weights


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pagerank_matches_power_iteration(spark, data_root, scale):
    folder = str(data_root / scale)
    nodes, weights = _transitions(spark, folder)
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        new = 0.15 / n + 0.85 * (m @ spread + r[out == 0].sum() / n)
        if np.abs(new - r).sum() < 1e-14:
            break
        r = new
    got = {row.artist: row.score for row in graph.artist_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[a] - r[idx[a]]) < 1e-8 for a in nodes)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_communities_match_union_find(spark, data_root, scale):
    folder = str(data_root / scale)
    nodes, weights = _transitions(spark, folder)
    both = defaultdict(int)
    for (a, b), w in weights.items():
        both[tuple(sorted((a, b)))] += w
    parent = {a: a for a in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), w in both.items():
        if w >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {a: find(a) for a in nodes}
    got = {row.artist: row.component for row in graph.artist_communities(spark, folder).collect()}
    assert got == expected


def test_long_chains_reach_one_component(spark):
    from playmart.operators.components import connected_components

    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (5000, 5000)]
    found = dict(connected_components(spark.createDataFrame(edges, "u int, v int")).collect())
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000, 5000: 5000}


def test_a_round_of_pagerank_moves_scores_not_edges(spark, monkeypatch):
    """With nodes too many to broadcast, only the first steps shuffle the edge table."""
    from pyspark.sql import functions as F

    from playmart.plans.graph import pagerank

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []
    kept = type(spark.range(0)).checkpoint

    def checkpoint(df, *args, **named):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept(df, *args, **named)

    try:
        monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint)
        edges = spark.range(40).select((F.col("id") % 7).cast("string").alias("src"),
                                       (F.col("id") % 5).cast("string").alias("dst"), F.lit(1).alias("weight"))
        nodes = edges.select(F.col("src").alias("node")).distinct()
        scores = pagerank(nodes, edges).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert abs(sum(row.score for row in scores) - 1) < 1e-8
    last = plans[-1].splitlines()
    above = [line for line in last[:next(i for i, line in enumerate(last) if "InMemoryTableScan" in line)] if "Exchange" in line]
    assert len(above) <= 3, plans[-1]
