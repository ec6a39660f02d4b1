"""What the log's analyses shuffle: each row once, and only the columns they need."""

import pytest
from pyspark.sql import functions as F

from playmart.operators.ids import with_row_ids
from playmart.operators.relational import distinct_parts
from playmart.plans import activity, corrections, listening, star
from playmart.schemas import STG_EVENTS, STG_SONGS


def _exchanges(node):
    children = [node.children().apply(i) for i in range(node.children().size())]
    return [node] * (node.nodeName() == "Exchange") + [found for child in children for found in _exchanges(child)]


def _shuffles(df):
    return _exchanges(df._jdf.queryExecution().executedPlan().initialPlan())


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame([], STG_EVENTS)


@pytest.mark.parametrize("plan", [
    activity.session_summary, activity.inactivity_sessions, activity.user_activity_summary, activity.churned_users,
    listening.song_feedback, listening.listener_year_review])
def test_columns_that_are_not_asked_for_stay_where_they_are(events, plan):
    shuffled = [node.output().mkString(",") for node in _shuffles(plan(events))]
    assert shuffled and not any("userAgent" in columns for columns in shuffled)


@pytest.mark.parametrize("plan", [activity.dedupe_event_log, activity.rule_violations])
def test_whole_rows_are_not_gathered_before_their_shuffle(events, plan):
    below = [node.children().apply(0).nodeName() for node in _shuffles(plan(events))]
    assert len(below) == 1 and "Aggregate" not in below[0]


def test_overlaps_are_looked_for_in_partitions_that_stay_apart(events):
    assert "REPARTITION_BY_NUM" in listening.shared_accounts(events)._jdf.queryExecution().executedPlan().toString()


def test_distinct_parts_keeps_rows_that_differ_elsewhere(spark):
    rows = [(1, "x", None), (1, None, "x"), (1, "x", None), (2, None, None), (2, None, None)]
    found = distinct_parts(spark.createDataFrame(rows, "k int, a string, b string"), ["k"], ["k"])
    assert sorted(row.k for row in found.collect()) == [1, 1, 2]


def test_titles_are_never_broadcast_to_find_corrections(spark):
    # Tables that look small enough to broadcast.
    played, catalog = (spark.range(1).select(*[F.col("id").cast(field.dataType).alias(field.name) for field in schema])
                       for schema in (STG_EVENTS, STG_SONGS))
    found = corrections.suggest_song_corrections(played, catalog)
    assert "Broadcast" not in found._jdf.queryExecution().sparkPlan().toString()


def test_plays_are_shuffled_once_to_be_matched(spark, events):
    catalog = spark.createDataFrame([], STG_SONGS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = star.songplay_rows(events, star.build_songs(catalog), star.build_artists(catalog))
        assert sum("userAgent" in node.output().mkString(",") for node in _shuffles(rows)) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_numbered_rows_are_stored_as_columns(spark):
    numbered = with_row_ids(spark.range(100, numPartitions=4).select(F.lit("same").alias("text"), "id"), "n", start=5)
    assert sorted(row.n for row in numbered.collect()) == list(range(5, 105))
    assert numbered.inputFiles() and all(".parquet" in path for path in numbered.inputFiles())
