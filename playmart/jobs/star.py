"""Star-schema jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.inputs import listen_log, song_catalog
from playmart.plans import star


def stage_users(spark: SparkSession, folder: str) -> DataFrame:
    """Staged listeners: distinct names per listener with the newest play's level."""
    return star.stage_users(listen_log(spark, folder))


def stage_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Staged artists placed by their newest song of known year."""
    return star.stage_artists(song_catalog(spark, folder))


def build_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The songs dimension: each distinct catalog version."""
    return star.build_songs(song_catalog(spark, folder))


def build_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The artists dimension."""
    return star.build_artists(song_catalog(spark, folder))


def build_time(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension: each distinct play instant with calendar parts."""
    return star.build_time(listen_log(spark, folder))


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """The users dimension."""
    return star.build_users(listen_log(spark, folder))


def build_users_strict(spark: SparkSession, folder: str) -> DataFrame:
    """A users dimension with one row per listener."""
    return star.build_users_strict(listen_log(spark, folder))


def build_artists_strict(spark: SparkSession, folder: str) -> DataFrame:
    """An artists dimension with every artist placed by its newest song."""
    return star.build_artists_strict(song_catalog(spark, folder))


def songplay_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unnumbered fact rows, for questions that only count them."""
    catalog = song_catalog(spark, folder)
    return star.songplay_rows(listen_log(spark, folder), star.build_songs(catalog),
                              star.build_artists(catalog))


def weighted_songplays(spark: SparkSession, folder: str, *by) -> DataFrame:
    """Fact rows counted per ``by`` and (song_id, artist_id), without building the fact."""
    catalog = song_catalog(spark, folder)
    return star.weighted_songplays(listen_log(spark, folder), star.build_songs(catalog),
                                   star.build_artists(catalog), by)


def build_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """The songplays fact, numbered 1 to n."""
    catalog = song_catalog(spark, folder)
    return star.build_songplays(listen_log(spark, folder), star.build_songs(catalog),
                                star.build_artists(catalog))


def build_songplays_strict(spark: SparkSession, folder: str) -> DataFrame:
    """A songplays fact with exactly one row per play, numbered 1 to n."""
    return star.build_songplays_strict(listen_log(spark, folder), song_catalog(spark, folder))
