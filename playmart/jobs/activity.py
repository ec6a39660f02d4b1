"""Activity-log analytics over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.inputs import listen_log
from playmart.jobs.loading import fresh_warehouse
from playmart.plans import activity


def dedupe_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The activity log with exact repeated rows removed."""
    return activity.dedupe_event_log(listen_log(spark, folder))


def validate_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per broken rule; the breaking rows are stored as ``event_log_quarantine`` first."""
    wh = fresh_warehouse(spark)
    wh.replace(activity.rule_violations(listen_log(spark, folder)), "event_log_quarantine")
    return activity.validation_counts(wh.table("event_log_quarantine"))


def event_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and exact distinct counts for every activity-log column."""
    return activity.event_log_profile(listen_log(spark, folder))


def out_of_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events earlier than an event placed before them in their session."""
    return activity.out_of_order_events(listen_log(spark, folder))


def plays_by_hour_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per weekday and hour."""
    return activity.plays_by_hour_weekday(listen_log(spark, folder))


def plays_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per listener location."""
    return activity.plays_by_location(listen_log(spark, folder))


def plays_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per client platform."""
    return activity.plays_by_platform(listen_log(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners who played music, per day."""
    return activity.daily_active_users(listen_log(spark, folder))


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners with any activity, per month."""
    return activity.monthly_active_users(listen_log(spark, folder))


def listening_time_by_level_month(spark: SparkSession, folder: str) -> DataFrame:
    """Listening time and plays per month and level."""
    return activity.listening_time_by_level_month(listen_log(spark, folder))


def error_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of events that were errors, per day."""
    return activity.error_rate_daily(listen_log(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per session id."""
    return activity.session_summary(listen_log(spark, folder))


def inactivity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions split by more than thirty minutes of silence."""
    return activity.inactivity_sessions(listen_log(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One activity profile per listener."""
    return activity.user_activity_summary(listen_log(spark, folder))


def upgrade_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Free starters per first-activity month and how many upgraded."""
    return activity.upgrade_conversion(listen_log(spark, folder))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of first-activity cohorts."""
    return activity.retention_cohorts(listen_log(spark, folder))


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners who cancelled, with when, level and prior activity."""
    return activity.churned_users(listen_log(spark, folder))


def level_split_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Paid and free listeners per month by their last level of the month."""
    return activity.level_split_monthly(listen_log(spark, folder))


def new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning listeners per day."""
    return activity.new_vs_returning_daily(listen_log(spark, folder))


def song_co_play_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Song pairs shared by at least two sessions, with how many sessions."""
    return activity.song_co_play_pairs(listen_log(spark, folder))
