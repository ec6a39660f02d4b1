"""Loading the delivered input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.tables import read_table


def listen_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed client activity log (``stg_events`` layout, 64-bit user ids)."""
    return read_table(spark, folder, "listen_log")


def song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The song catalog (``stg_songs`` layout)."""
    return read_table(spark, folder, "song_catalog")


def log_json(spark: SparkSession, folder: str) -> DataFrame:
    """Raw activity-log lines: source_file, line_no, body, arrived_at."""
    return read_table(spark, folder, "log_json")


def song_json(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog files: source_file, body, arrived_at."""
    return read_table(spark, folder, "song_json")


def log_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Raw activity-log lines for the load that accepts all lines or none, laid out as ``log_json``."""
    return read_table(spark, folder, "log_bulk")


def song_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog files for the load that accepts all files or none, laid out as ``song_json``."""
    return read_table(spark, folder, "song_bulk")


def listener_state(spark: SparkSession, folder: str) -> DataFrame:
    """The listener dimension as an earlier load left it (``stg_users`` layout)."""
    return read_table(spark, folder, "listener_state")
