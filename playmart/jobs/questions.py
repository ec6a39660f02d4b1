"""Listening questions over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs.inputs import listen_log, song_catalog
from playmart.jobs.star import weighted_songplays
from playmart.plans import analytics, star


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per song, most played first."""
    return analytics.top_songs(weighted_songplays(spark, folder))


def top_song_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per artist and song, most played first."""
    return analytics.top_song_artists(weighted_songplays(spark, folder))


def top_matched_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played catalog songs with their titles."""
    return analytics.top_matched_songs(weighted_songplays(spark, folder),
                                       star.build_songs(song_catalog(spark, folder)))


def user_year_favorites(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's most played songs per year, ties kept."""
    by = [F.col("user_id"), F.year("start_time").alias("year")]
    return analytics.user_year_favorites(weighted_songplays(spark, folder, *by))


def most_played_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per artist across its songs, with its name."""
    return analytics.most_played_artists(weighted_songplays(spark, folder),
                                         star.build_artists(song_catalog(spark, folder)))


def artist_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's three most played songs, ties sharing ranks."""
    return analytics.artist_top_songs(weighted_songplays(spark, folder))


def users_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners per current level."""
    return analytics.users_by_level(star.build_users(listen_log(spark, folder)))


def user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listener ids in the users dimension."""
    return analytics.user_count(star.build_users(listen_log(spark, folder)))


def gender_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Male and female listeners and their ratio."""
    return analytics.gender_ratio(star.build_users(listen_log(spark, folder)))


def plays_by_iso_week(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and listeners per calendar year and ISO week."""
    events = listen_log(spark, folder)
    rows = weighted_songplays(spark, folder, F.col("start_time"), F.col("user_id"))
    return analytics.plays_by_iso_week(rows, star.build_time(events))


def plays_by_gender_level(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and listeners per gender and level at play time."""
    events = listen_log(spark, folder)
    rows = weighted_songplays(spark, folder, F.col("user_id"), F.col("level"))
    return analytics.plays_by_gender_level(rows, star.build_users_strict(events))


def top_song_award(spark: SparkSession, folder: str) -> DataFrame:
    """The artist of the most played catalog song, to award."""
    catalog = song_catalog(spark, folder)
    return analytics.top_song_award(weighted_songplays(spark, folder), star.build_songs(catalog),
                                    star.build_artists(catalog))
