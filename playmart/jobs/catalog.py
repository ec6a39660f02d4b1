"""Catalog reports, join audits and integrity checks over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs.inputs import listen_log, listener_state, log_json, song_catalog
from playmart.jobs.loading import load_event_log_quarantine
from playmart.jobs.star import weighted_songplays
from playmart.plans import audits, catalog, star


def artist_catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog size and span per artist."""
    return catalog.artist_catalog_summary(star.build_songs(song_catalog(spark, folder)))


def catalog_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog songs and mean length per release decade."""
    return catalog.catalog_by_decade(star.build_songs(song_catalog(spark, folder)))


def conflicting_song_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Song ids listed with more than one set of attributes."""
    return catalog.conflicting_song_versions(song_catalog(spark, folder))


def title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Titles shared by several songs, with the plays they multiply."""
    return catalog.title_collisions(listen_log(spark, folder),
                                    star.build_songs(song_catalog(spark, folder)))


def artist_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Names shared by several artists, with the plays they repeat."""
    return catalog.artist_name_collisions(listen_log(spark, folder),
                                          star.build_artists(song_catalog(spark, folder)))


def songplay_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and fact rows per fan-out of the title and name joins."""
    cat = song_catalog(spark, folder)
    return catalog.songplay_fanout_audit(listen_log(spark, folder), star.build_songs(cat),
                                         star.build_artists(cat))


def unmatched_plays_report(spark: SparkSession, folder: str) -> DataFrame:
    """Plays matching no catalog title, and whether a normalized title would."""
    return catalog.unmatched_plays_report(listen_log(spark, folder), song_catalog(spark, folder))


def rolling_7day_song_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and trailing seven-day fact rows per catalog song."""
    day = F.to_date("start_time").alias("day")
    return catalog.rolling_7day_song_plays(weighted_songplays(spark, folder, day))


def trending_songs_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's ten songs that grew most over the week before."""
    week = F.trunc(F.col("start_time").cast("date"), "week").alias("week_start")
    return catalog.trending_songs_weekly(weighted_songplays(spark, folder, week))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated key values of the built star tables."""
    events, cat = listen_log(spark, folder), song_catalog(spark, folder)
    songs, artists = star.build_songs(cat), star.build_artists(cat)
    return audits.key_violations({
        "users": (star.build_users(events), "user_id"),
        "songs": (songs, "song_id"),
        "artists": (artists, "artist_id"),
        "time": (star.build_time(events), "start_time"),
        "songplays": (star.build_songplays(events, songs, artists), "songplay_id"),
    })


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact listener ids and start times missing from their dimensions."""
    events = listen_log(spark, folder)
    fact = weighted_songplays(spark, folder, F.col("user_id"), F.col("start_time"))
    return audits.orphan_keys(fact, {
        "user_id": listener_state(spark, folder),
        "start_time": star.build_time(events),
    })


def listener_state_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners whose stored level differs from their newest logged level."""
    return audits.listener_state_drift(listener_state(spark, folder), listen_log(spark, folder))


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines filed under a later day than their event."""
    return audits.late_log_lines(load_event_log_quarantine(spark, folder))


def duplicate_file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log files delivered again with identical content."""
    return audits.duplicate_file_deliveries(log_json(spark, folder))


def nearest_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Each located artist's nearest other artist by great-circle distance."""
    from playmart.plans import geo

    return geo.nearest_artist(star.build_artists_strict(song_catalog(spark, folder)))
