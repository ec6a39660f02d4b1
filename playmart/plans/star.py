"""Staging and star-schema builders: users, artists, songs, time, songplays.

``events`` is the activity log (``stg_events`` layout) and ``catalog`` the
song catalog (``stg_songs`` layout).  Text is always compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.timeparts import calendar_parts, from_epoch
from playmart.operators.ids import with_row_ids
from playmart.operators.relational import distinct_rows, newest_per_key, plays

USER_KEY = ["userId", "firstName", "lastName", "gender"]


def _newest_play_struct() -> F.Column:
    # Newest play: greatest ts, then sessionId, itemInSession, level.
    return F.struct(F.col("ts").alias("ts"), F.col("sessionId").alias("s"),
                    F.col("itemInSession").alias("i"), F.col("level").alias("level"))


def stage_users(events: DataFrame) -> DataFrame:
    """One row per distinct (user, names, gender) among plays, with the newest level.

    Candidates are plays with a listener id and ``ts > 0``; all rows of one
    listener share the level and ``last_updated`` of that listener's newest
    play.  Without a candidate, level is NULL and ``last_updated`` 0.

    Plan: one partial aggregate per seed row (map-side combine shrinks a hot
    listener to one row per task), then a window over the few seed rows of
    each listener to spread the listener-wide maximum.
    """
    p = plays(events)
    candidate = F.when(F.col("userId").isNotNull() & (F.col("ts") > 0), _newest_play_struct())
    seeds = p.groupBy(*USER_KEY).agg(F.max(candidate).alias("_best"))
    per_user = F.max("_best").over(Window.partitionBy("userId"))
    seeds = seeds.withColumn("_best", per_user)
    return seeds.select(
        F.col("userId").cast("long").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("_best.level").alias("level"),
        F.coalesce(F.col("_best.ts"), F.lit(0)).cast("long").alias("last_updated"),
    )


def build_users(events: DataFrame) -> DataFrame:
    """The users dimension: staged listeners without the version column."""
    return stage_users(events).drop("last_updated")


LISTENER_ORDER = ["ts", "sessionId", "itemInSession", "level", "lastName", "firstName", "gender"]


def newest_listener_rows(events: DataFrame) -> DataFrame:
    """Per listener id the fields of its newest play (any ts), in the order that decides which is newest."""
    p = plays(events).filter(F.col("userId").isNotNull()).withColumn("userId", F.col("userId").cast("long"))
    return merge_listener_rows(p)


def merge_listener_rows(rows: DataFrame) -> DataFrame:
    """The newest of several such rows per listener."""
    best = F.struct(*[F.col(c).alias(c) for c in LISTENER_ORDER])
    return rows.groupBy("userId").agg(F.max(best).alias("_b")).select("userId", "_b.*")


def users_of(newest: DataFrame) -> DataFrame:
    """The users dimension from the listeners' newest rows."""
    return newest.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level")


def build_users_strict(events: DataFrame) -> DataFrame:
    """One row per listener id, every field from its newest play (any ts)."""
    return users_of(newest_listener_rows(events))


def with_artist(catalog: DataFrame) -> DataFrame:
    """Catalog rows that carry an artist id."""
    return catalog.filter(F.col("artist_id").isNotNull())


_ARTIST_ORDER = ["year", "song_id", "artist_name", "artist_location",
                 "artist_latitude", "artist_longitude"]


def stage_artists(catalog: DataFrame) -> DataFrame:
    """One row per catalog artist id, placed by its newest song with a known year.

    The chosen row has the greatest year (> 0), then song id, name, location
    and coordinates, descending with NULLs last.  Artists without such a
    song keep NULL text and 0.0 coordinates, and the staged year stays 0.
    """
    picked = newest_per_key(
        with_artist(catalog), ["artist_id"], _ARTIST_ORDER,
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude", "year"],
        where=F.col("year") > 0)
    matched = F.col("year").isNotNull()
    return picked.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.when(matched, F.col("artist_latitude")).otherwise(F.lit(0.0)).alias("latitude"),
        F.when(matched, F.col("artist_longitude")).otherwise(F.lit(0.0)).alias("longitude"),
        F.lit(0).cast("int").alias("year"),
    )


def build_artists(catalog: DataFrame) -> DataFrame:
    """The artists dimension: staged artists without the version column.

    Staging already yields one row per artist id, so no further
    deduplication (and no extra shuffle) is needed.
    """
    return stage_artists(catalog).drop("year")


def build_artists_strict(catalog: DataFrame) -> DataFrame:
    """Every artist from its newest catalog row, year 0 included; keeps the year."""
    picked = newest_per_key(
        with_artist(catalog), ["artist_id"], _ARTIST_ORDER,
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude", "year"])
    return picked.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        F.col("year").cast("int").alias("year"),
    )


def build_songs(catalog: DataFrame) -> DataFrame:
    """Each distinct catalog version of a song; conflicting versions all stay."""
    return distinct_rows(catalog, ["song_id", "title", "artist_id", "year", "duration"])


def build_time(events: DataFrame, unit: str = "s") -> DataFrame:
    """One row per distinct play instant with hour, day, ISO week, month, year, weekday.

    Distinct epoch values are found first (a partial aggregate on a single
    long column); the calendar parts are computed once per instant after.
    """
    instants = plays(events).select("ts").distinct()
    start = from_epoch("ts", unit).alias("start_time")
    return instants.select(start).select("start_time", *calendar_parts("start_time"))


def _fact_columns(p: DataFrame, unit: str) -> list:
    return [
        from_epoch("ts", unit).alias("start_time"),
        F.col("userId").cast("long").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def match_songs(plays_df: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join of plays to songs on title alone: adds ``song_id`` and ``artist_id``.

    A title shared by s songs repeats the play s times; an unmatched play
    keeps NULLs.  Hot titles (hit songs) are split by adaptive execution's
    skew-join handling.
    """
    by_title = songs.select(F.col("title").alias("_title"), "song_id", "artist_id")
    return plays_df.join(by_title, plays_df["song"] == by_title["_title"], "left").drop("_title")


def match_artists(plays_df: DataFrame, artists: DataFrame) -> DataFrame:
    """Repeat each play once per artist whose name equals its artist text.

    The name join supplies no column, only repetition, so artists are
    reduced to one count per name (a many-to-one join that cannot fan out
    in the shuffle) and each row is repeated in place by a narrow
    ``explode``.
    """
    name_counts = (artists.filter(F.col("name").isNotNull())
                   .groupBy(F.col("name").alias("_name")).agg(F.count(F.lit(1)).alias("_a")))
    joined = plays_df.join(name_counts, plays_df["artist"] == name_counts["_name"], "left")
    repeats = F.coalesce(F.col("_a"), F.lit(1)).cast("int")
    return joined.withColumn("_rep", F.explode(F.sequence(F.lit(1), repeats))).drop(
        "_name", "_a", "_rep")


def songplay_rows(events: DataFrame, songs: DataFrame, artists: DataFrame,
                  unit: str = "s") -> DataFrame:
    """Fact rows before numbering: each play times its title and name matches.

    A play gives max(1, s) x max(1, a) rows, s being the songs whose title
    equals its song and a the artists whose name equals its artist.  Each
    distinct pair of texts is matched once, so the plays are shuffled once,
    before they multiply. The matches are looked up in a hash table, since
    sorting the plays of hit songs would spill them to disk.
    """
    p = plays(events).select("song", "artist", "ts", "userId", "level", "sessionId",
                             "location", "userAgent")
    texts = p.select("song", "artist").distinct()
    matches = match_artists(match_songs(texts, songs), artists).withColumnsRenamed(
        {"song": "_song", "artist": "_artist"}).hint("shuffle_hash")
    matched = p.join(matches, p["song"].eqNullSafe(matches["_song"]) & p["artist"].eqNullSafe(matches["_artist"]))
    return matched.select(*_fact_columns(matched, unit))


def weighted_songplays(events: DataFrame, songs: DataFrame, artists: DataFrame,
                       by: list | tuple = (), unit: str = "s") -> DataFrame:
    """Fact rows counted per ``by`` and (``song_id``, ``artist_id``), as ``n_rows``.

    ``by`` holds play-level column expressions (``user_id``, ``level``, a
    year or day of ``start_time``...).  Plays are first reduced to one row
    per (song text, artist text, *by) -- a partial aggregate that collapses
    hot songs and listeners on every map task -- and the title and name
    matches then multiply counts instead of rows, so the fan-out of the fact
    is never materialized.  Summing ``n_rows`` over any grouping of the
    result equals counting the fact's rows.
    """
    p = plays(events).withColumn("start_time", from_epoch("ts", unit)) \
        .withColumn("user_id", F.col("userId").cast("long"))
    by = list(by)
    grouped = p.groupBy("song", "artist", *by).agg(F.count(F.lit(1)).alias("_c"))
    by_names = [c for c in grouped.columns if c not in ("song", "artist", "_c")]
    name_counts = (artists.filter(F.col("name").isNotNull())
                   .groupBy(F.col("name").alias("_name")).agg(F.count(F.lit(1)).alias("_a")))
    weighted = grouped.join(name_counts, grouped["artist"] == name_counts["_name"], "left")
    weighted = weighted.withColumn("_w", F.col("_c") * F.coalesce(F.col("_a"), F.lit(1)))
    matched = match_songs(weighted, songs)
    return matched.groupBy(*by_names, "song_id", "artist_id").agg(
        F.sum("_w").cast("long").alias("n_rows"))


def build_songplays(events: DataFrame, songs: DataFrame, artists: DataFrame,
                    unit: str = "s") -> DataFrame:
    """The songplays fact, numbered 1..n by ``songplay_id``."""
    return with_row_ids(songplay_rows(events, songs, artists, unit), "songplay_id")


def songplay_rows_strict(events: DataFrame, songs: DataFrame, artists_strict: DataFrame,
                         unit: str = "s") -> DataFrame:
    """Exactly one fact row per play, matched on title and artist name together.

    Candidates are songs whose title equals the play's song and whose
    artist's name equals its artist; the lowest song id, then artist id,
    wins.  The candidate table is reduced to one row per (title, name)
    before it meets the plays, so the join is many-to-one.
    """
    matched = match_exactly(events, song_matches(songs, artists_strict))
    return matched.select(*_fact_columns(matched, unit))


def song_matches(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """The song that a play of each (``title``, ``name``) stands for: lowest song id, then artist id."""
    named = songs.select("title", "song_id", "artist_id").join(artists.select("artist_id", "name"), "artist_id")
    best = (named.filter(F.col("name").isNotNull() & F.col("title").isNotNull())
            .groupBy("title", "name").agg(F.min(F.struct("song_id", "artist_id")).alias("_m")))
    return best.select("title", "name", "_m.song_id", "_m.artist_id")


def match_exactly(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Every play once, with the song and artist id of its (title, name) in ``song_matches``.

    A match without a name is for plays without an artist text.
    """
    p = plays(events).select("song", "artist", "ts", "userId", "level", "sessionId", "location", "userAgent")
    # Sorting the plays of hit songs would spill them to disk; the matches fit a hash table.
    return p.join(matches.hint("shuffle_hash"), (p["song"] == matches["title"]) & p["artist"].eqNullSafe(matches["name"]), "left")


def texted_songplays(events: DataFrame, matches: DataFrame, unit: str = "s") -> DataFrame:
    """One fact row per play, before numbering, with the played ``song`` and ``artist`` texts for later rematching."""
    matched = match_exactly(events, matches)
    return matched.select(*_fact_columns(matched, unit), "song", "artist")


def build_songplays_strict(events: DataFrame, catalog: DataFrame, unit: str = "s") -> DataFrame:
    """The one-row-per-play fact, numbered 1..n."""
    rows = songplay_rows_strict(events, build_songs(catalog), build_artists_strict(catalog), unit)
    return with_row_ids(rows, "songplay_id")


def stage(events: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The four staging tables as lazy DataFrames."""
    return {"stg_events": events, "stg_songs": catalog,
            "stg_users": stage_users(events), "stg_artists": stage_artists(catalog)}


def build_star(events: DataFrame, catalog: DataFrame, unit: str = "s") -> dict[str, DataFrame]:
    """The five star tables as DataFrames (the fact is numbered when built)."""
    songs, artists = build_songs(catalog), build_artists(catalog)
    return {"songs": songs, "artists": artists, "users": build_users(events),
            "time": build_time(events, unit),
            "songplays": build_songplays(events, songs, artists, unit)}
