"""A star in which no play goes uncounted: songs and artists missing from the catalog get provisional rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.ids import with_row_ids
from playmart.operators.relational import plays
from playmart.plans import star
from playmart.warehouse import Warehouse


def _provisional_id(kind: str, *texts: str) -> Column:
    """An id made of the texts themselves, so every run gives the same one; null differs from any text."""
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), F.col(text)), F.lit("-")) for text in texts]
    return F.concat(F.lit(f"provisional-{kind}-"), F.sha2(F.concat(*parts), 256))


def missing_songs(events: DataFrame, matches: DataFrame, artists: DataFrame) -> DataFrame:
    """The played (``title``, ``name``) texts that no catalog song matches, with ids for both.

    A song belongs to the first catalog artist of that name, else to a
    provisional one (``new_artist``); without an artist text, to nobody.
    """
    played = (plays(events).where("song IS NOT NULL").select(F.col("song").alias("title"), F.col("artist").alias("name"))
              .distinct().join(matches, ["title", "name"], "left_anti"))
    known = artists.where("name IS NOT NULL").groupBy("name").agg(F.min("artist_id").alias("known_id"))
    invented = F.when(F.col("name").isNotNull(), _provisional_id("artist", "name"))
    return played.join(known, "name", "left").select(
        "title", "name", _provisional_id("song", "title", "name").alias("song_id"),
        F.coalesce("known_id", invented).alias("artist_id"),
        (F.col("name").isNotNull() & F.col("known_id").isNull()).alias("new_artist"))


def build_complete_star(warehouse: Warehouse, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store the five star tables, one fact row per play, with provisional songs and artists; count plays per song text.

    ``songs`` and ``artists`` say in ``is_provisional`` which rows the catalog
    lacks. Each table is replaced whole, and provisional ids depend on the
    played texts alone, so a rerun stores the same star.

    Returns one row per played (``song``, ``artist``) text pair with its ids
    in the fact, ``is_provisional`` and ``total_played``.
    """
    songs, artists = star.build_songs(catalog), star.build_artists_strict(catalog)
    matches = star.song_matches(songs, artists)
    warehouse.replace(missing_songs(events, matches, artists), "missing_songs")
    missing = warehouse.table("missing_songs")

    new_artists = missing.where("new_artist").select("artist_id", "name").distinct()
    for name, known, new in [("songs", songs, missing.select("song_id", "title", "artist_id")),
                             ("artists", artists, new_artists)]:
        rows = known.withColumn("is_provisional", F.lit(False)).unionByName(
            new.withColumn("is_provisional", F.lit(True)), allowMissingColumns=True)
        warehouse.replace(rows, name, sort_by=["title" if name == "songs" else "name"])
    warehouse.replace(star.build_users_strict(events), "users", bucket_by="user_id", sort_by=["first_name"])
    warehouse.replace(star.build_time(events), "time", sort_by=["start_time"])

    every_match = matches.unionByName(missing.select(*matches.columns))
    warehouse.replace(with_row_ids(star.texted_songplays(events, every_match), "songplay_id"), "songplays")
    counts = warehouse.table("songplays").groupBy("song", "artist", "song_id", "artist_id").agg(
        F.count("*").alias("total_played"))
    provisional = missing.select("song_id", F.lit(True).alias("is_provisional"))
    return counts.join(provisional, "song_id", "left").select(
        "song", "artist", "song_id", "artist_id", F.coalesce("is_provisional", F.lit(False)).alias("is_provisional"),
        "total_played")
