"""Catalog reports and the join audits behind the songplays fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import normalized_title
from playmart.operators.relational import plays, row_weight


def artist_catalog_summary(songs: DataFrame) -> DataFrame:
    """Per artist id: distinct songs, versions, first/last known year, mean length."""
    known = F.when(F.col("year") > 0, F.col("year"))
    return songs.filter(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("n_songs"), F.count(F.lit(1)).alias("n_versions"),
        F.min(known).alias("first_year"), F.max(known).alias("last_year"),
        F.avg("duration").alias("avg_duration"))


def catalog_by_decade(songs: DataFrame) -> DataFrame:
    """Distinct songs and mean length per release decade (NULL: unknown year)."""
    decade = F.when(F.col("year") > 0, F.col("year") - F.col("year") % 10)
    return songs.groupBy(decade.cast("int").alias("decade")).agg(
        F.count_distinct("song_id").alias("n_songs"), F.avg("duration").alias("avg_duration"))


def conflicting_song_versions(catalog: DataFrame) -> DataFrame:
    """Song ids listed with more than one (title, artist, year, duration)."""
    version = F.struct("title", "artist_id", "year", "duration")
    out = catalog.groupBy("song_id").agg(
        F.count_distinct(version).alias("n_versions"),
        F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"))
    return out.filter(F.col("n_versions") > 1)


def _plays_per_text(events: DataFrame, column: str, alias: str) -> DataFrame:
    return plays(events).filter(F.col(column).isNotNull()).groupBy(
        F.col(column).alias(alias)).agg(F.count(F.lit(1)).alias("n_plays"))


def title_collisions(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Titles shared by several song ids, with the plays each multiplies."""
    shared = songs.groupBy("title").agg(
        F.count_distinct("song_id").alias("n_songs"), F.count(F.lit(1)).alias("n_song_rows")
    ).filter(F.col("n_songs") > 1)
    counts = _plays_per_text(events, "song", "title")
    out = shared.join(counts, "title", "left")
    return out.select("title", "n_songs", "n_song_rows",
                      F.coalesce("n_plays", F.lit(0)).alias("n_plays"))


def artist_name_collisions(events: DataFrame, artists: DataFrame) -> DataFrame:
    """Artist names held by several artist ids, with the plays the name join repeats."""
    shared = artists.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_artists")).filter(F.col("n_artists") > 1)
    counts = _plays_per_text(events, "artist", "name")
    out = shared.join(counts, "name", "left")
    return out.select("name", "n_artists", F.coalesce("n_plays", F.lit(0)).alias("n_plays"))


def songplay_fanout_audit(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays and fact rows per fanout max(1, title matches) x max(1, name matches).

    Both match counts are joined as one row per text, so no join fans out.
    """
    s = songs.groupBy(F.col("title").alias("_t")).agg(F.count(F.lit(1)).alias("_s"))
    a = artists.filter(F.col("name").isNotNull()).groupBy(F.col("name").alias("_n")).agg(
        F.count(F.lit(1)).alias("_a"))
    p = plays(events).select("song", "artist")
    p = p.join(s, p["song"] == s["_t"], "left").join(a, p["artist"] == a["_n"], "left")
    fanout = (F.greatest(F.coalesce("_s", F.lit(0)), F.lit(1))
              * F.greatest(F.coalesce("_a", F.lit(0)), F.lit(1))).cast("long")
    out = p.groupBy(fanout.alias("fanout")).agg(F.count(F.lit(1)).alias("n_plays"))
    return out.withColumn("n_rows", F.col("fanout") * F.col("n_plays"))


def unmatched_plays_report(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays whose title matches no catalog title, and whether a normalized one would.

    Normalization (NFC, trimmed, lower-cased) runs on distinct texts only:
    the unmatched play titles and the catalog titles.
    """
    titles = catalog.select(F.col("title").alias("song")).distinct()
    unmatched = plays(events).filter(F.col("song").isNotNull()).join(titles, "song", "left_anti")
    report = unmatched.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("n_plays"), F.count_distinct("userId").alias("n_users"))
    norm_catalog = titles.select(normalized_title("song").alias("_norm")).distinct()
    songs = report.select("song").distinct().withColumn("_norm", normalized_title("song"))
    flagged = songs.join(norm_catalog.withColumn("_hit", F.lit(True)), "_norm", "left")
    flagged = flagged.select("song", F.coalesce("_hit", F.lit(False)).alias("norm_match"))
    return report.join(flagged, "song", "left").select(
        "song", "artist", "n_plays", "n_users", "norm_match")


def rolling_7day_song_plays(songplays: DataFrame) -> DataFrame:
    """Per catalog song and day played: that day's rows and the trailing 7 days'."""
    day = F.col("day") if "day" in songplays.columns else F.to_date("start_time")
    rows = songplays.filter(F.col("song_id").isNotNull() & day.isNotNull())
    daily = rows.groupBy("song_id", day.alias("day")).agg(
        F.sum(row_weight(songplays)).cast("long").alias("plays_day"))
    # After the daily count a song has at most one row per calendar day.
    w = (Window.partitionBy("song_id").orderBy(F.unix_date("day"))
         .rangeBetween(-6, Window.currentRow))
    return daily.withColumn("plays_7d", F.sum("plays_day").over(w))


def trending_songs_weekly(songplays: DataFrame, k: int = 10) -> DataFrame:
    """Each Monday-based week's ``k`` songs with the largest growth over the week before."""
    week = F.col("week_start") if "week_start" in songplays.columns else F.trunc(
        F.col("start_time").cast("date"), "week")
    rows = songplays.filter(F.col("song_id").isNotNull() & week.isNotNull())
    weekly = rows.groupBy(week.alias("week_start"), "song_id").agg(
        F.sum(row_weight(songplays)).cast("long").alias("plays"))
    prev = weekly.select(F.date_add("week_start", 7).alias("week_start"), "song_id",
                         F.col("plays").alias("prev_plays"))
    joined = weekly.join(prev, ["week_start", "song_id"], "left").fillna(0, ["prev_plays"])
    w = Window.partitionBy("week_start").orderBy(
        (F.col("plays") - F.col("prev_plays")).desc(), F.col("song_id").asc())
    ranked = joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("week_start", F.col("rank").cast("int").alias("rank"), "song_id",
                         "plays", "prev_plays")
