"""Concurrency, payouts, corrections, erasure and similar songs against plain computations on made-up rows."""

import datetime as dt
import math
import random
import unicodedata
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playmart.jobs import listeners
from playmart.jobs.loading import fresh_warehouse
from playmart.plans import corrections, listening, privacy
from playmart.plans.activity_sql import LISTENER_YEAR_REVIEW, SHARED_ACCOUNTS, SONG_FEEDBACK
from tests.compare import assert_same_rows

RNG = random.Random(11)
DAY = 86_400


@pytest.mark.parametrize("block", [3, 1024])
def test_feedback_goes_to_the_song_last_started(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(listening, "BLOCK", block)
    for scale in ["sf0.01", "odd"]:
        folder = str(data_root / scale)
        assert_same_rows(listeners.song_feedback(spark, folder), folder, SONG_FEEDBACK)


@pytest.mark.parametrize("job,sql", [(listeners.shared_accounts, SHARED_ACCOUNTS),
                                     (listeners.listener_year_review, LISTENER_YEAR_REVIEW)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listener_reports_match_reference_sql(spark, data_root, job, sql, scale):
    folder = str(data_root / scale)
    assert assert_same_rows(job(spark, folder), folder, sql)


def test_sharing_counts_sessions_not_plays_and_crosses_midnight(spark):
    midnight = 20_000 * DAY
    rows = [(1, 1, midnight - 10, 20.0), (1, 2, midnight - 5, 10.5), (1, 2, midnight - 5, 10.5), (1, 3, midnight + 2, 1.0),
            # One session that overlaps itself, sessions that only touch, and rows that don't count.
            (2, 1, midnight, 9.0), (2, 1, midnight + 3, 9.0), (3, 1, midnight, 2.0), (3, 2, midnight + 2, 2.0),
            (None, 1, midnight, 9.0), (None, 2, midnight, 9.0), (4, 1, 0, 9.0), (4, 2, 0, 9.0),
            (5, 1, midnight, float("nan")), (5, 2, midnight, float("inf")), (5, 3, midnight, 5.0), (5, 4, midnight, None)]
    rows += [(6, session, midnight + RNG.randint(0, 3 * DAY), RNG.choice([0.2, 7.0, 500.5, 90_000.0]))
             for session in range(6) for _ in range(5)]
    events = spark.createDataFrame(rows, "userId bigint, sessionId bigint, ts bigint, length double").withColumn(
        "page", F.lit("NextSong"))
    playing = defaultdict(set)
    for user, session, ts, length in rows:
        if user == 6:
            for second in range(ts, ts + math.ceil(length)):
                playing[second].add(session)
    shared = [second for second, sessions in playing.items() if len(sessions) > 1]
    start = dt.datetime(1970, 1, 1)
    assert {tuple(row) for row in listening.shared_accounts(events).collect()} == {
        (1, 20, 11, 3, start + dt.timedelta(seconds=midnight - 5)),
        (6, len(playing), len(shared), max(map(len, playing.values())), start + dt.timedelta(seconds=min(shared)))}
    assert listening.shared_accounts(events.limit(0)).count() == 0


def test_streaks_stay_within_a_year(spark):
    # Leap year: 2024 has 366 days. Listener 1 plays daily from 2023-12-30 to the end of 2024.
    first = dt.date(2023, 12, 30)
    rows = [(1, (first - dt.date(1970, 1, 1)).days * DAY + n * DAY + 1, None, "a", None) for n in range(368)]
    rows += [(2, 1, None, None, 1.5), (2, 64 * DAY, "s", None, 2.0), (2, 63 * DAY, "s", "b", None), (3, 5 * DAY, "t", "b", None)]
    events = spark.createDataFrame(rows, "userId bigint, ts bigint, song string, artist string, length double").withColumn(
        "page", F.lit("NextSong"))
    assert {tuple(row) for row in listening.listener_year_review(events).collect()} == {
        (1, 2023, 2, 0.0, 0, 2, "a", 2, 1), (1, 2024, 366, 0.0, 0, 366, "a", 366, 1),
        (2, 1970, 3, 3.5, 2, 2, "b", 1, 1), (3, 1970, 1, 0.0, 1, 1, "b", 1, 1)}
    assert listening.listener_year_review(events.limit(0)).count() == 0


def plays_of(spark, rows):
    return spark.createDataFrame(rows, "userId bigint, ts bigint, length double").withColumn("page", F.lit("NextSong"))


def test_peaks_count_each_listener_once_and_cross_midnight(spark):
    rows = [(user, 20_000 * DAY + RNG.randint(0, 2 * DAY), RNG.choice([0.5, 1.0, 200.25, 40_000.0]))
            for user in range(25) for _ in range(12)]
    # Over midnight, repeated, overlapping, and rows that don't count.
    rows += [(1, 20_003 * DAY - 5, 100.0)] * 2 + [(1, 20_003 * DAY - 3, 4.0), (2, 20_003 * DAY + 2, 1.5)]
    rows += [(None, 20_003 * DAY, 9.0), (3, 0, 9.0), (3, 20_009 * DAY, 0.0), (3, None, 9.0), (4, 20_004 * DAY, None)]
    listening_at = defaultdict(set)
    for user, ts, length in set(rows):
        if user is not None and ts and length:
            second = ts
            while second < ts + length:
                listening_at[second].add(user)
                second += 1
    days = {ts // DAY for user, ts, length in rows if user is not None and ts and length}
    expected = {}
    for day in days:
        peak = max(range(day * DAY, (day + 1) * DAY), key=lambda second: (len(listening_at[second]), -second))
        expected[dt.date(1970, 1, 1) + dt.timedelta(day)] = (
            len(listening_at[peak]), dt.datetime(1970, 1, 1) + dt.timedelta(seconds=peak))
    found = listening.peak_concurrent_listeners(plays_of(spark, rows)).collect()
    assert {row.day: (row.peak_listeners, row.peak_time) for row in found} == expected
    assert listening.peak_concurrent_listeners(plays_of(spark, rows).limit(0)).count() == 0


def test_units_of_a_month_add_up_to_its_listeners(spark):
    march, april = dt.datetime(2026, 3, 31, 23), dt.datetime(2026, 4, 1)
    rows = [(1, march, "A", "paid")] * 3 + [(1, march, "B", "paid"), (2, march, "B", "paid"), (1, april, "B", "paid"),
            (3, march, "A", "free"), (None, march, "A", "paid"), (4, None, "A", "paid"), (4, march, None, "paid")]
    songplays = spark.createDataFrame(rows, "user_id bigint, start_time timestamp_ntz, artist_id string, level string")
    artists = spark.createDataFrame([("A", "Ann"), ("B", None)], "artist_id string, name string")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in listening.artist_payout_shares(songplays, artists).collect()}
    assert found == {(dt.date(2026, 3, 1), "A"): ("Ann", 3, 1, 0.75), (dt.date(2026, 3, 1), "B"): (None, 2, 2, 1.25),
                     (dt.date(2026, 4, 1), "B"): (None, 1, 1, 1.0)}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_corrections_equal_brute_force(spark):
    titles = ["", "a", "É", "Hum", "hum", "Über", "日本の歌", "Sea Song", *(
        "".join(RNG.choices("abc ", k=RNG.randint(1, 9))) for _ in range(60))]
    songs = [*titles[:8], None, "é", " HUN ", "Ueber", "日本歌", "See Sonk", "zzzzzzzzzzzz", *(
        "".join(RNG.choices("abcd ", k=RNG.randint(0, 10))) for _ in range(120))]
    events = spark.createDataFrame([(song, "NextSong") for song in songs] + [("Hun", "Home")], "song string, page string")
    catalog = spark.createDataFrame([(title,) for title in titles + [None]], "title string")

    def plain(text):
        return unicodedata.normalize("NFC", text).strip().lower()

    expected = {}
    for song, times in Counter(songs).items():
        if song is not None and song not in titles:
            distance, title = min((edit_distance(plain(song), plain(title)), title) for title in titles)
            if distance <= 2:
                expected[song] = (title, distance, times)
    found = corrections.suggest_song_corrections(events, catalog).collect()
    assert {row.song: tuple(row)[1:] for row in found} == expected and len(found) == len(expected)


def test_erased_listeners_leave_no_trace(spark, tmp_path, sf001):
    wh = fresh_warehouse(spark)
    wh.root = str(tmp_path)
    # Made-up listeners: one is to be erased, one shares a table with nobody.
    events = spark.createDataFrame(
        [(7, "Erna", "Erased", "F", "Oslo, NO", 1.0, "agent-erna", "free"), (8, "Kai", "Kept", "M", "Bonn, DE", 2.0, "agent-kai", "free"),
         (None, None, None, None, None, None, "agent-guest", "free")],
        "userId bigint, firstName string, lastName string, gender string, location string, registration double, "
        "userAgent string, level string")
    fact = events.selectExpr("1L songplay_id", "userId user_id", "level", "location", "userAgent user_agent")
    wh.replace(events, "stg_events")
    wh.replace(events.selectExpr("userId user_id", "firstName first_name"), "users", bucket_by="user_id")
    wh.replace(fact, "songplays")
    for _ in range(2):
        privacy.erase_listeners(wh, spark.createDataFrame([(7,), (None,)], "user_id bigint"))
        assert {row.first_name for row in wh.table("users").collect()} == {"Kai", None}
        assert {(row.user_id, row.user_agent) for row in wh.table("songplays").collect()} == {
            (None, None), (8, "agent-kai"), (None, "agent-guest")}
        assert wh.table("stg_events").where("level = 'free'").count() == 3
    stored = b"".join(path.read_bytes() for path in Path(tmp_path).rglob("*") if path.is_file())
    assert b"Kai" in stored and b"Erna" not in stored and b"agent-erna" not in stored
    assert all(len(wh.versions(name)) == 1 for name in ["users", "songplays", "stg_events"])


def test_erasing_keeps_the_counts_of_the_fact(spark, sf001):
    erased = listeners.erase_cancelled_listeners(spark, sf001)
    from playmart.jobs import star

    keys = ["song_id", "artist_id", "level", "start_time"]
    before = Counter(map(tuple, star.songplay_rows(spark, sf001).select(*keys).collect()))
    assert Counter(map(tuple, erased.select(*keys).collect())) == before
