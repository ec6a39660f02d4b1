"""Laws of the fact and the stored star: fan-out, ids, strictness, reruns, plans."""

import re

import pytest
from pyspark.sql import functions as F

from playmart.jobs import catalog, star
from playmart.jobs.inputs import listen_log, song_catalog
from playmart.plans import star as plans


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fanout_sums_to_fact_rows(spark, data_root, scale):
    folder = str(data_root / scale)
    audit = catalog.songplay_fanout_audit(spark, folder)
    assert audit.agg(F.sum("n_rows")).first()[0] == star.songplay_rows(spark, folder).count()


@pytest.mark.parametrize("job", [star.build_songplays, star.build_songplays_strict])
def test_ids_are_one_to_n(spark, sf001, job):
    ids = sorted(r.songplay_id for r in job(spark, sf001).select("songplay_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_strict_fact_has_one_row_per_play(spark, data_root):
    folder = str(data_root / "odd")
    n_plays = listen_log(spark, folder).filter(F.col("page") == "NextSong").count()
    assert star.build_songplays_strict(spark, folder).count() == n_plays


def test_strict_users_one_row_per_listener(spark, sf001):
    users = star.build_users_strict(spark, sf001)
    assert users.count() == users.select("user_id").distinct().count()


@pytest.mark.parametrize("job", ["songplay_rows", "weighted_songplays"])
def test_fact_plan_has_no_python_cartesian_or_single_partition(spark, sf001, job):
    plan = getattr(star, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weighted_counts_equal_fact_counts(spark, data_root, scale):
    folder = str(data_root / scale)
    fact = star.songplay_rows(spark, folder)
    weighted = star.weighted_songplays(spark, folder, F.col("user_id"))
    expected = {tuple(r[:-1]): r[-1] for r in
                fact.groupBy("user_id", "song_id", "artist_id").count().collect()}
    got = {tuple(r[:-1]): r[-1] for r in weighted.collect()}
    assert got == expected


@pytest.mark.parametrize("max_rows", [1, 100])
def test_lookup_dimension_row_check(spark, max_rows):
    from playmart.operators.relational import lookup_dimension

    fact = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "k int, v string")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    out = lookup_dimension(fact, dim, "k", "left", max_rows=max_rows, check_rows=True)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", "one"), (2, "y", "two"),
                                                       (3, None, None)]


def test_plays_are_not_sorted_to_find_their_songs(spark, sf001):
    events, catalog = listen_log(spark, sf001), song_catalog(spark, sf001)
    strict = plans.songplay_rows_strict(events, plans.build_songs(catalog), plans.build_artists_strict(catalog))
    for fact in (star.songplay_rows(spark, sf001), strict):
        plan = fact._jdf.queryExecution().executedPlan().toString()
        # The first join listed is the one that the fact's rows come from.
        assert re.search(r"\w+Join", plan).group() == "ShuffledHashJoin"
