"""Activity-log analytics: quality checks, profiles, engagement and cohorts.

``events`` is the typed activity log.  Times are epoch seconds turned into
zone-free timestamps; dates are whole days since the epoch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import platform_of
from playmart.functions.timeparts import epoch_date, from_epoch, month_start, sunday_weekday
from playmart.operators.co_occurrence import DEFAULT_HEAVY_SIZE, co_occurring_pairs
from playmart.operators.relational import PLAY_PAGE, distinct_parts, plays
from playmart.operators.sessions import prefix_max_before, sessionize



def _is_play():
    return F.col("page") == F.lit(PLAY_PAGE)


def _known_listener(events: DataFrame) -> DataFrame:
    return events.filter(F.col("userId").isNotNull() & (F.col("ts") > 0))


#: Rows equal in these meet in one task. Neighbours of a session repeat most of their text and shrink
#: well on their way, and blocks of positions spread a session of any length over tasks.
NEIGHBOURS = ["sessionId", "block"]


def _in_blocks(events: DataFrame) -> DataFrame:
    return events.withColumn("block", F.floor(F.col("itemInSession") / 1024))


# Quality -----------------------------------------------------------------

def dedupe_event_log(events: DataFrame) -> DataFrame:
    """One row per distinct event over all columns, NULLs equal."""
    return _in_blocks(events).repartition(*NEIGHBOURS).distinct().drop("block")


VALIDITY_RULES = ["ts_missing", "play_incomplete", "page_variant", "anonymous_login",
                  "repeated_row"]


def rule_violations(events: DataFrame) -> DataFrame:
    """Distinct rows breaking any validity rule, with ``n_copies`` and ``rules``.

    Rules: ``ts_missing`` (NULL or non-positive ts), ``play_incomplete`` (a
    play without song, artist or length), ``page_variant`` (not exactly
    ``NextSong`` but equal to it after trimming and ignoring case),
    ``anonymous_login`` (logged in without a listener id) and
    ``repeated_row`` (copies of a row beyond the first).
    """
    grouped = _in_blocks(events).repartition(*NEIGHBOURS).groupBy(*events.columns, "block").agg(
        F.count(F.lit(1)).alias("n_copies")).drop("block")
    flags = {
        "ts_missing": F.col("ts").isNull() | (F.col("ts") <= 0),
        "play_incomplete": _is_play() & (F.col("song").isNull() | F.col("artist").isNull()
                                      | F.col("length").isNull()),
        "page_variant": (F.col("page") != F.lit(PLAY_PAGE))
        & (F.lower(F.regexp_replace("page", r"^\s+|\s+$", "")) == F.lit(PLAY_PAGE.lower())),
        "anonymous_login": (F.col("auth") == F.lit("Logged In")) & F.col("userId").isNull(),
        "repeated_row": F.col("n_copies") > 1,
    }
    rules = F.filter(F.array(*[F.when(f, F.lit(n)) for n, f in flags.items()]),
                     lambda x: x.isNotNull())
    return grouped.withColumn("rules", rules).filter(F.size("rules") > 0)


def validation_counts(violations: DataFrame) -> DataFrame:
    """Rows breaking each rule (all five rules, zero when none)."""
    def count_for(rule):
        n = F.when(F.array_contains("rules", rule),
                   F.col("n_copies") - 1 if rule == "repeated_row" else F.col("n_copies"))
        return F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(rule)

    wide = violations.agg(*[count_for(r) for r in VALIDITY_RULES])
    pairs = ", ".join(f"'{r}', `{r}`" for r in VALIDITY_RULES)
    return wide.selectExpr(f"stack({len(VALIDITY_RULES)}, {pairs}) AS (rule, n_rows)")


def event_log_profile(events: DataFrame) -> DataFrame:
    """Per column: all rows, NULLs and exact distinct non-NULL values.

    Each column is read and counted on its own: its values shrink to one row
    each before they are shuffled, and no row is copied for another column.
    """
    def profile(name: str) -> DataFrame:
        values = events.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                          F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
                          F.count("value").alias("n_distinct")).select(F.lit(name).alias("column_name"), "*")

    return reduce(DataFrame.unionAll, map(profile, events.columns))


def out_of_order_events(events: DataFrame) -> DataFrame:
    """Events earlier than an event with a smaller position in the same session."""
    rows = (events.filter(F.col("ts").isNotNull() & F.col("itemInSession").isNotNull())
            .select("sessionId", "itemInSession", "ts").distinct())
    with_prior = prefix_max_before(rows, "sessionId", "itemInSession", "ts")
    late = with_prior.filter(F.col("max_prior") > F.col("ts"))
    return late.select(F.col("sessionId").alias("session_id"),
                       F.col("itemInSession").alias("item_in_session"), "ts",
                       F.col("max_prior").alias("max_prior_ts"))


# When and where people listen ------------------------------------------------

def plays_by_hour_weekday(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per (Sunday-0 weekday, hour) of play time."""
    p = plays(events).filter(F.col("ts").isNotNull())
    t = from_epoch("ts")
    return p.groupBy(sunday_weekday(t).alias("weekday"), F.hour(t).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_plays"), F.count_distinct("userId").alias("n_users"))


def plays_by_location(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per listener location (NULL its own group)."""
    return plays(events).groupBy("location").agg(
        F.count(F.lit(1)).alias("n_plays"), F.count_distinct("userId").alias("n_users"))


def plays_by_platform(events: DataFrame) -> DataFrame:
    """Plays and listeners per client platform (the text in the agent's parentheses)."""
    return plays(events).groupBy(platform_of("userAgent").alias("platform")).agg(
        F.count(F.lit(1)).alias("n_plays"), F.count_distinct("userId").alias("n_users"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct known listeners and their plays per calendar day."""
    p = _known_listener(plays(events))
    return p.groupBy(epoch_date("ts").alias("day")).agg(
        F.count_distinct("userId").alias("n_users"), F.count(F.lit(1)).alias("n_plays"))


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Distinct known listeners and their events (any page) per calendar month."""
    e = _known_listener(events)
    return e.groupBy(month_start(epoch_date("ts")).alias("month_start")).agg(
        F.count_distinct("userId").alias("n_users"), F.count(F.lit(1)).alias("n_events"))


def listening_time_by_level_month(events: DataFrame) -> DataFrame:
    """Plays, listeners and seconds listened per month and level at play time."""
    p = plays(events).filter(F.col("ts") > 0)
    return p.groupBy(month_start(epoch_date("ts")).alias("month_start"), "level").agg(
        F.count(F.lit(1)).alias("n_plays"), F.count_distinct("userId").alias("n_users"),
        F.sum("length").alias("listen_seconds"))


def error_rate_daily(events: DataFrame) -> DataFrame:
    """Events, errors (status 404 or page Error) and their share per day."""
    e = events.filter(F.col("ts") > 0)
    is_error = (F.col("status") == F.lit("404")) | (F.col("page") == F.lit("Error"))
    out = e.groupBy(epoch_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(is_error, 1)).alias("n_errors"))
    return out.withColumn("error_rate", F.col("n_errors") / F.col("n_events"))


# Sessions and listeners -----------------------------------------------------

def session_summary(events: DataFrame) -> DataFrame:
    """Per session id: listener, span, events, plays, listening time, songs."""
    track = F.xxhash64("song", "artist", F.col("song").isNull(), F.col("artist").isNull())
    e = distinct_parts(_in_blocks(events).withColumn("track", F.when(_is_play(), track)),
                       [*NEIGHBOURS, "userId", "ts", "page", "length", "track"], NEIGHBOURS)
    positive = F.col("ts") > 0
    out = e.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min("userId").alias("user_id"),
        F.min(F.when(positive, F.col("ts"))).alias("_first"),
        F.max(F.when(positive, F.col("ts"))).alias("_last"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(_is_play(), 1)).alias("n_plays"),
        F.coalesce(F.sum(F.when(_is_play(), F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.count_distinct("track").alias("n_songs"))
    return out.select("session_id", "user_id", from_epoch("_first").alias("first_time"),
                      from_epoch("_last").alias("last_time"), "n_events", "n_plays",
                      "listen_seconds", "n_songs")


SESSION_GAP_SECONDS = 1800


def inactivity_sessions(events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions split by more than ``gap`` seconds of silence per listener."""
    e = distinct_parts(_in_blocks(_known_listener(events)), [*NEIGHBOURS, "userId", "ts", "page"], NEIGHBOURS)
    s = sessionize(e, "userId", "ts", gap, {"n_plays": F.when(_is_play(), 1).otherwise(0)})
    return s.select(F.col("userId").alias("user_id"),
                    from_epoch("session_start").alias("session_start"),
                    from_epoch("session_end").alias("session_end"),
                    F.col("n_events").cast("long").alias("n_events"),
                    F.col("n_plays").cast("long").alias("n_plays"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per listener: first and last seen, events, plays, sessions and seconds listened."""
    e = distinct_parts(_in_blocks(events.filter(F.col("userId").isNotNull())),
                       [*NEIGHBOURS, "userId", "ts", "page", "length"], NEIGHBOURS)
    positive = F.col("ts") > 0
    out = e.groupBy("userId").agg(
        F.min(F.when(positive, F.col("ts"))).alias("_first"),
        F.max(F.when(positive, F.col("ts"))).alias("_last"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(_is_play(), 1)).alias("n_plays"),
        F.count_distinct("sessionId").alias("n_sessions"),
        F.coalesce(F.sum(F.when(_is_play(), F.col("length"))), F.lit(0.0)).alias("listen_seconds"))
    return out.select(F.col("userId").alias("user_id"), from_epoch("_first").alias("first_seen"),
                      from_epoch("_last").alias("last_seen"), "n_events", "n_plays",
                      "n_sessions", "listen_seconds")


def upgrade_conversion(events: DataFrame) -> DataFrame:
    """Free starters per month of first activity and how many upgraded."""
    e = _known_listener(events)
    first = F.min(F.struct("ts", "sessionId", "itemInSession", "level"))
    per_user = e.groupBy("userId").agg(
        first.alias("_first"),
        F.max(F.col("page") == F.lit("SubmitUpgrade")).alias("_upgraded"))
    base = per_user.filter(F.col("_first.level") == F.lit("free"))
    out = base.groupBy(month_start(epoch_date("_first.ts")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_free_start"),
        F.count(F.when(F.col("_upgraded"), 1)).alias("n_converted"))
    return out.withColumn("conversion_rate", F.col("n_converted") / F.col("n_free_start"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Listeners of each first-activity month active 0, 1, 2, ... months later."""
    months = (_known_listener(events)
              .select("userId", month_start(epoch_date("ts")).alias("month")).distinct())
    # One row per listener and active month: a handful per listener.
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("userId")))
    months = months.withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int"))
    sizes = months.filter(F.col("month_offset") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    active = months.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("n_active"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "n_active")


def churned_users(events: DataFrame) -> DataFrame:
    """Listeners who cancelled: when, their level then, prior plays, days active."""
    cancels = events.filter(F.col("userId").isNotNull() & (F.col("ts") > 0)
                            & (F.col("page") == F.lit("CancelConfirmed")))
    first_cancel = cancels.groupBy("userId").agg(F.min("ts").alias("churn_ts"))
    at_churn = cancels.join(first_cancel, "userId").filter(F.col("ts") == F.col("churn_ts"))
    churn = at_churn.groupBy("userId", "churn_ts").agg(
        F.max(F.struct("sessionId", "itemInSession", "level")).alias("_row"))
    churn = churn.select("userId", "churn_ts", F.col("_row.level").alias("last_level"))
    known = distinct_parts(_in_blocks(events.filter(F.col("userId").isNotNull())),
                           [*NEIGHBOURS, "userId", "ts", "page"], NEIGHBOURS)
    rows = known.join(churn, "userId")
    before = _is_play() & (F.col("ts") < F.col("churn_ts"))
    out = rows.groupBy("userId", "churn_ts", "last_level").agg(
        F.count(F.when(before, 1)).alias("n_plays"),
        F.min(F.when(F.col("ts") > 0, F.col("ts"))).alias("_first"))
    return out.select(
        F.col("userId").alias("user_id"), from_epoch("churn_ts").alias("churn_time"),
        "last_level", "n_plays",
        F.floor((F.col("churn_ts") - F.col("_first")) / F.lit(86400)).cast("int")
        .alias("days_active"))


def level_split_monthly(events: DataFrame) -> DataFrame:
    """Listeners per month by level at their last activity of the month."""
    e = _known_listener(events)
    last = e.groupBy("userId", month_start(epoch_date("ts")).alias("month_start")).agg(
        F.max(F.struct("ts", "sessionId", "itemInSession", "level")).alias("_last"))
    return last.groupBy("month_start", F.col("_last.level").alias("level")).agg(
        F.count(F.lit(1)).alias("n_users"))


def new_vs_returning_daily(events: DataFrame) -> DataFrame:
    """Per day, listeners active for the first time and returning listeners."""
    days = _known_listener(events).select("userId", epoch_date("ts").alias("day")).distinct()
    # One row per listener and active day, bounded by the calendar span.
    days = days.withColumn("_first", F.min("day").over(Window.partitionBy("userId")))
    return days.groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("_first"), 1)).alias("n_new"),
        F.count(F.when(F.col("day") > F.col("_first"), 1)).alias("n_returning"))


# What is played together ------------------------------------------------------

def song_co_play_pairs(events: DataFrame, heavy_size: int = DEFAULT_HEAVY_SIZE) -> DataFrame:
    """Pairs of song texts played in at least two of the same sessions.

    ``song_a`` is the smaller text by code point; ``n_sessions`` counts the
    sessions that played both.  Very long sessions are counted by lookup
    rather than by pairing their songs, so one of them cannot swamp a task.
    """
    pairs = co_occurring_pairs(plays(events), "sessionId", "song", 2, heavy_size)
    return pairs.select(F.col("item_a").alias("song_a"), F.col("item_b").alias("song_b"),
                        F.col("n_groups").alias("n_sessions"))
