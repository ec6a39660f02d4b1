"""Jobs about listeners over a folder of input tables: when they listen, whom they pay, and how they are forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.inputs import listen_log, log_bulk, song_bulk, song_catalog
from playmart.jobs.loading import fresh_warehouse
from playmart.plans import activity, corrections, listening, loading, privacy, star


def peak_concurrent_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """The most listeners at one moment of each day, and when that was."""
    return listening.peak_concurrent_listeners(listen_log(spark, folder))


def artist_payout_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's paid subscriptions shared among the artists that were played."""
    catalog = song_catalog(spark, folder)
    artists = star.build_artists_strict(catalog)
    songplays = star.songplay_rows_strict(listen_log(spark, folder), star.build_songs(catalog), artists)
    return listening.artist_payout_shares(songplays, artists)


def suggest_song_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog titles for played titles that the catalog lacks by a few typing mistakes."""
    wh = fresh_warehouse(spark)
    return corrections.suggest_song_corrections(loading.load_events(wh, log_bulk(spark, folder)),
                                                loading.load_songs(wh, song_bulk(spark, folder)))


def erase_cancelled_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Store events, users and songplays, then erase the listeners who cancelled; the songplays left."""
    wh = fresh_warehouse(spark)
    events, catalog = listen_log(spark, folder), song_catalog(spark, folder)
    wh.replace(events, "stg_events")
    wh.replace(star.build_users(events), "users", bucket_by="user_id", sort_by=["first_name"])
    wh.replace(star.build_songplays(events, star.build_songs(catalog), star.build_artists(catalog)), "songplays")
    privacy.erase_listeners(wh, activity.churned_users(wh.table("stg_events")))
    return wh.table("songplays")


def song_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """What listeners thought of each song: likes, dislikes and playlist additions beside its plays."""
    return listening.song_feedback(listen_log(spark, folder))


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners who played music in several sessions at once: shared accounts or automated use."""
    return listening.shared_accounts(listen_log(spark, folder))


def listener_year_review(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's year in review, with their rank among their favourite artist's listeners."""
    return listening.listener_year_review(listen_log(spark, folder))
