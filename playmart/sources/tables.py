"""Reading the delivered Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``.

    Reads are lazy: Catalyst prunes the columns and pushes filters of the
    job that uses the result into the Parquet scan.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
