"""Who listens when, to what and from how many places, and whom their subscriptions pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.timeparts import SECONDS_PER_DAY, epoch_date, from_epoch
from playmart.operators.relational import distinct_parts, plays

DAY = SECONDS_PER_DAY


def peak_concurrent_listeners(events: DataFrame) -> DataFrame:
    """Per day a play starts on, the most listeners at one second and the first such second.

    A play covers every whole second from its start until its length is
    over; a listener's overlapping plays count once. Plays are cut at
    midnight, so each day stands for itself: no task holds more than one
    listener's day, or one change per second of a day.
    """
    used = (plays(events).where("userId IS NOT NULL AND ts > 0 AND length > 0")
            .select("userId", "ts", F.ceil(F.col("ts") + F.col("length")).alias("end")).distinct())
    first, last = F.floor(F.col("ts") / DAY), F.floor((F.col("end") - 1) / DAY)
    days = used.select(first.alias("day")).distinct()
    pieces = (used.select("*", F.explode(F.sequence(first, last)).alias("day")).join(days, "day", "left_semi")
              .select("userId", "day", F.greatest("ts", F.col("day") * DAY).alias("start"),
                      F.least("end", (F.col("day") + 1) * DAY).alias("end")))
    earlier = Window.partitionBy("userId", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = pieces.withColumn("reached", F.max("end").over(earlier))
    # What a piece adds to the time its listener has covered so far that day.
    start = F.greatest("start", F.coalesce("reached", "start"))
    added = reached.select("day", start.alias("start"), "end").where("start < end")
    steps = added.select("day", F.explode(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("second"), F.lit(-1).alias("change")))).alias("s")).select("day", "s.*")
    changes = steps.groupBy("day", "second").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    peaks = changes.withColumn("listeners", running).groupBy("day").agg(
        F.max(F.struct("listeners", (-F.col("second")).alias("before"))).alias("peak"))
    return peaks.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                        F.col("peak.listeners").alias("peak_listeners"),
                        from_epoch(-F.col("peak.before")).alias("peak_time"))


def artist_payout_shares(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Each month's paid subscriptions shared among artists by what each listener played.

    Every paying listener has one unit a month, split by plays; a month's
    units add up to its listeners, however much one of them plays.
    """
    counted = (songplays.where("level = 'paid' AND user_id IS NOT NULL AND start_time IS NOT NULL "
                               "AND artist_id IS NOT NULL")
               .groupBy(F.trunc(F.col("start_time").cast("date"), "month").alias("month_start"), "user_id", "artist_id")
               .agg(F.count("*").alias("n")))
    totals = counted.groupBy("month_start", "user_id").agg(F.sum("n").alias("total"))
    shares = (counted.join(totals, ["month_start", "user_id"]).groupBy("month_start", "artist_id")
              .agg(F.sum("n").alias("n_plays"), F.count("*").alias("n_listeners"),
                   F.sum(F.col("n") / F.col("total")).alias("units")))
    return shares.join(artists.select("artist_id", "name"), "artist_id", "left").select(
        "month_start", "artist_id", "name", "n_plays", "n_listeners", "units")


def shared_accounts(events: DataFrame) -> DataFrame:
    """Listeners whose plays of different sessions cover the same second, and for how long.

    A play covers every whole second from its start until its length is over;
    plays of one session that overlap count once. Plays are cut at midnight
    and shuffled once, by listener and day: a task never holds more than the
    seconds at which a listener's sessions start and stop playing that day.
    Small partitions are not merged, since overlaps take far more memory to
    find than the plays take on their way.
    """
    used = plays(events).where("userId IS NOT NULL AND ts > 0 AND length > 0 AND length < double('Infinity')")
    end = F.col("ts") + F.ceil("length")
    pieces = (used.select("userId", "sessionId", "ts", end.alias("end"),
                          F.explode(F.sequence(F.floor(F.col("ts") / DAY), F.floor((end - 1) / DAY))).alias("day"))
              .select("userId", "day", "sessionId", F.greatest("ts", F.col("day") * DAY).alias("start"),
                      F.least("end", (F.col("day") + 1) * DAY).alias("end"))
              .repartition(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), "userId", "day")
              .groupBy("userId", "day", "sessionId", "start").agg(F.max("end").alias("end")))
    earlier = Window.partitionBy("userId", "day", "sessionId").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = pieces.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")
    changes = (added.select("userId", "day", F.explode(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("second"), F.lit(-1).alias("change")))).alias("step"))
        .groupBy("userId", "day", "step.second").agg(F.sum("step.change").alias("change")))
    order = Window.partitionBy("userId", "day").orderBy("second")
    # From each change to the next, the same number of sessions plays.
    spans = changes.select("userId", "second", F.sum("change").over(order).alias("sessions"),
                           (F.lead("second").over(order) - F.col("second")).alias("seconds"))
    shared = F.col("sessions") > 1
    return (spans.where("sessions > 0").groupBy(F.col("userId").cast("long").alias("user_id"))
            .agg(F.sum("seconds").alias("listening_seconds"), F.sum(F.when(shared, F.col("seconds"))).alias("shared_seconds"),
                 F.max("sessions").alias("max_sessions"), from_epoch(F.min(F.when(shared, F.col("second")))).alias("first_shared"))
            .where("max_sessions > 1"))


def _longest_run(days: list[str]) -> Column:
    """The most consecutive ones in the given columns of 64 bits, read one after the other."""
    bits = F.concat(*(F.lpad(F.bin(F.col(name)), 64, "0") for name in days))
    return F.array_max(F.transform(F.split(bits, "0+"), F.length))


def listener_year_review(events: DataFrame) -> DataFrame:
    """Each listener's calendar year: plays, time, songs, longest daily streak, and how big a fan of whom.

    The days of a year are bits of six numbers, so they add up through the
    same partial aggregates as the plays, from songs to artists to listeners.
    An artist's fans are ranked by how many of them have each number of
    plays, a table that stays small however many fans there are.
    """
    # Shuffled once: what a listener played of an artist stays in one task up to the artist's totals.
    rows = distinct_parts(plays(events).where("userId IS NOT NULL AND ts > 0").withColumn("user_id", F.col("userId").cast("long")),
                          ["user_id", "ts", "artist", "song", "length"], ["user_id", "artist"])
    date = epoch_date("ts")
    place = F.dayofyear(date) - 1
    days = [f"days_{n}" for n in range(6)]
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), 63 - place % 64)
    songs = (rows.select("user_id", F.coalesce(F.year(date), F.lit(0)).alias("year"), "artist", "song", "length",
                         *(F.when(F.floor(place / 64) == n, bit).otherwise(0).alias(name) for n, name in enumerate(days)))
             .groupBy("user_id", "year", "artist", "song")
             .agg(F.count("*").alias("n_plays"), F.sum("length").alias("seconds"), *(F.bit_or(name).alias(name) for name in days)))
    artists = songs.groupBy("user_id", "year", "artist").agg(
        F.sum("n_plays").alias("n_plays"), F.sum("seconds").alias("seconds"), F.count("song").alias("n_songs"),
        *(F.bit_or(name).alias(name) for name in days))
    favourite = F.min(F.when(F.col("artist").isNotNull(), F.struct((-F.col("n_plays")).alias("fewer"), F.struct("artist").alias("artist"))))
    years = artists.groupBy("user_id", "year").agg(
        F.sum("n_plays").alias("n_plays"), F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("listen_seconds"),
        F.sum("n_songs").alias("n_songs"), *(F.bit_or(name).alias(name) for name in days), favourite.alias("favourite")
    ).select("user_id", "year", "n_plays", "listen_seconds", "n_songs", _longest_run(days).alias("longest_streak"),
             F.col("favourite.artist").alias("top_artist"), (-F.col("favourite.fewer")).alias("top_artist_plays"))
    bigger = Window.partitionBy("year", "artist").orderBy(F.desc("n_plays")).rowsBetween(Window.unboundedPreceding, -1)
    # Years and wrapped artists are never NULL, so the join adds no filter and both sides read one shuffle.
    ranks = (artists.groupBy("year", F.struct("artist").alias("artist"), "n_plays").agg(F.count("*").alias("fans"))
             .select("year", F.col("artist").alias("top_artist"), F.col("n_plays").alias("top_artist_plays"),
                     (1 + F.coalesce(F.sum("fans").over(bigger), F.lit(0))).alias("fan_rank")))
    return years.join(ranks, ["year", "top_artist", "top_artist_plays"], "left").select(
        *years.columns, "fan_rank").withColumn("top_artist", F.col("top_artist.artist"))


#: Pages by which a listener judges the song last started, and the column that counts each.
FEEDBACK = {"Like": "n_likes", "Dislike": "n_dislikes", "AddToPlaylist": "n_playlist_adds"}
#: Positions of a session that one task looks through at once.
BLOCK = 1024


def song_feedback(events: DataFrame) -> DataFrame:
    """Plays, likes, dislikes and playlist additions per (song, artist) text, repeated rows counted once.

    Feedback names no song: it goes to the last play at an earlier position
    of its session. Sessions are cut into blocks of positions, and each block
    learns from a small table which play came last before it, so no task
    holds a whole session. Rows are shuffled once, by session and block.
    """
    judging = events.where(F.col("page").isin("NextSong", *FEEDBACK)).withColumn("block", F.floor(F.col("itemInSession") / BLOCK))
    rows = distinct_parts(
        judging, ["sessionId", "block", "itemInSession", "page", "ts", "song", "artist"], ["sessionId", "block"])
    # The later play is the greater one: by position, then ts, song and artist, with NULLs last.
    play = F.when(F.col("page") == "NextSong", F.struct("itemInSession", "ts", "song", "artist"))
    before = Window.partitionBy("sessionId", "block").orderBy("itemInSession").rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("found", F.max(play).over(before))
    earlier = Window.partitionBy("sessionId").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = judging.groupBy("sessionId", "block").agg(F.max(play).alias("last")).select(
        "sessionId", "block", F.max("last").over(earlier).alias("carried"))
    judged = inside.join(carried, ["sessionId", "block"], "left").withColumn("play", F.coalesce(play, "found", "carried"))
    return (judged.groupBy("play.song", "play.artist")
            .agg(*(F.count_if(F.col("page") == page).alias(name) for page, name in {"NextSong": "n_plays", **FEEDBACK}.items())))
