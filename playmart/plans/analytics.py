"""Listening questions answered from the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.relational import (
    count_by, lookup_dimension, order_by_count, row_weight, top_k_per_group)

# Every question takes fact rows: the stored ``songplays`` table, or fact
# rows pre-aggregated with an ``n_rows`` count (see ``star.weighted_songplays``);
# counts of fact rows sum ``n_rows`` when it is there.


def top_songs(songplays: DataFrame) -> DataFrame:
    """Fact rows per song, most played first; unmatched plays form the NULL group."""
    return order_by_count(count_by(songplays, ["song_id"]))


def top_song_artists(songplays: DataFrame) -> DataFrame:
    """Fact rows per (artist, song), most played first."""
    return order_by_count(count_by(songplays, ["artist_id", "song_id"]))


def top_matched_songs(songplays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played catalog songs (ties by song id), with their title."""
    counts = count_by(songplays.filter(F.col("song_id").isNotNull()), ["song_id"])
    top = counts.orderBy(F.col("total_played").desc(), F.col("song_id").asc()).limit(k)
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    ranked = top.join(titles, "song_id", "left")
    # The window spans only the k rows left after the limit.
    order = Window.orderBy(F.col("total_played").desc(), F.col("song_id").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "song_id", "title", "total_played")


def user_year_favorites(songplays: DataFrame, k: int = 1) -> DataFrame:
    """Each listener's most played songs per calendar year of play, ties kept."""
    year = F.col("year") if "year" in songplays.columns else F.year("start_time")
    rows = songplays.filter(F.col("user_id").isNotNull() & year.isNotNull()
                            & F.col("song_id").isNotNull())
    counts = rows.groupBy("user_id", year.cast("int").alias("year"), "song_id").agg(
        F.sum(row_weight(songplays)).cast("long").alias("total_played"))
    best = top_k_per_group(counts, ["user_id", "year"], [F.col("total_played").desc()], k)
    return best.select("user_id", "year", "song_id", "total_played",
                       F.col("rank").cast("int").alias("rank"))


def most_played_artists(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Fact rows per artist id across all its songs, with the artist's name."""
    counts = count_by(songplays.filter(F.col("artist_id").isNotNull()), ["artist_id"])
    names = artists.select("artist_id", "name")
    return order_by_count(lookup_dimension(counts, names, "artist_id", "left").select(
        "artist_id", "name", "total_played"))


def artist_top_songs(songplays: DataFrame, k: int = 3) -> DataFrame:
    """Each artist's ``k`` most played songs, equal counts sharing a rank (1, 1, 3)."""
    rows = songplays.filter(F.col("artist_id").isNotNull() & F.col("song_id").isNotNull())
    counts = count_by(rows, ["artist_id", "song_id"])
    best = top_k_per_group(counts, ["artist_id"], [F.col("total_played").desc()], k)
    return best.select("artist_id", "song_id", "total_played",
                       F.col("rank").cast("int").alias("rank"))


def users_by_level(users: DataFrame) -> DataFrame:
    """Distinct listener ids per current level; NULL level is its own group."""
    return (users.filter(F.col("user_id").isNotNull()).groupBy("level")
            .agg(F.count_distinct("user_id").alias("n_users")))


def user_count(users: DataFrame) -> DataFrame:
    """Distinct non-NULL listener ids."""
    return users.agg(F.count_distinct("user_id").alias("n_users"))


def gender_ratio(users: DataFrame, male: str = "M", female: str = "F") -> DataFrame:
    """Distinct male and female listeners and their ratio (NULL without females)."""
    u = users.filter(F.col("user_id").isNotNull())
    out = u.agg(
        F.count_distinct(F.when(F.col("gender") == male, F.col("user_id"))).alias("n_male"),
        F.count_distinct(F.when(F.col("gender") == female, F.col("user_id"))).alias("n_female"))
    return out.select("n_male", "n_female",
                      F.try_divide(F.col("n_male").cast("double"),
                                   F.col("n_female").cast("double")).alias("ratio"))


def plays_by_iso_week(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows and listeners per (calendar year, ISO week) read through ``time``."""
    t = time.filter(F.col("start_time").isNotNull()).select("start_time", "year", "week")
    rows = songplays.filter(F.col("start_time").isNotNull()).select(
        "start_time", "user_id", row_weight(songplays).alias("_w"))
    joined = lookup_dimension(rows, t, "start_time", "inner")
    return joined.groupBy("year", "week").agg(
        F.sum("_w").cast("long").alias("n_rows"), F.count_distinct("user_id").alias("n_users"))


def plays_by_gender_level(songplays: DataFrame, users_strict: DataFrame) -> DataFrame:
    """Fact rows and listeners by listener gender and level at play time."""
    u = users_strict.select("user_id", "gender")
    rows = songplays.select("user_id", "level", row_weight(songplays).alias("_w"))
    joined = lookup_dimension(rows, u, "user_id", "left")
    return joined.groupBy("gender", "level").agg(
        F.sum("_w").cast("long").alias("n_rows"), F.count_distinct("user_id").alias("n_users"))


def top_song_award(songplays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """The artist to award: the artist of the most played catalog song.

    One row per (song, artist) pair reaching the greatest fact-row count
    (ties all kept), with the song's smallest title and the artist's name.
    """
    rows = songplays.filter(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    counts = count_by(rows, ["song_id", "artist_id"])
    placed = counts.withColumn("_place", F.rank().over(Window.orderBy(F.desc("total_played"))))
    winners = placed.filter("_place = 1").drop("_place")
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    named = lookup_dimension(winners, titles, "song_id", "left")
    named = lookup_dimension(named, artists.select("artist_id", "name"), "artist_id", "left")
    return named.select("artist_id", F.col("name").alias("artist_name"), "song_id", "title",
                        "total_played")
