"""Load and warehouse jobs over a folder of input tables.

Each run works in a fresh warehouse under the session's shared checkpoint
folder, so runs never collide and nothing machine-local is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.inputs import listen_log, log_bulk, log_json, song_bulk, song_catalog, song_json
from playmart.plans import loading, provisional
from playmart.session import scratch_path
from playmart.warehouse import Warehouse


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    """A new warehouse under the shared checkpoint folder, with its own database."""
    return Warehouse(spark, scratch_path(spark, "warehouse"), f"playmart_{uuid.uuid4().hex[:12]}")


def load_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """All-or-nothing load of raw log lines into ``stg_events``."""
    return loading.load_events(fresh_warehouse(spark), log_bulk(spark, folder))


def load_song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """All-or-nothing load of raw catalog files into ``stg_songs``."""
    return loading.load_songs(fresh_warehouse(spark), song_json(spark, folder))


def load_event_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the well-formed log lines; malformed ones are quarantined."""
    rows, _ = loading.land_events(fresh_warehouse(spark), log_json(spark, folder))
    return rows


def load_song_catalog_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the well-formed catalog files; malformed ones are quarantined."""
    rows, _ = loading.land_songs(fresh_warehouse(spark), song_json(spark, folder))
    return rows


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store the five star tables built from the typed log and catalog; row counts."""
    return loading.build_star_schema(fresh_warehouse(spark), listen_log(spark, folder),
                                     song_catalog(spark, folder))


def build_complete_star(spark: SparkSession, folder: str) -> DataFrame:
    """Store a star in which songs missing from the catalog have rows too; plays per song and artist text."""
    return provisional.build_complete_star(fresh_warehouse(spark), listen_log(spark, folder), song_catalog(spark, folder))


def run_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reset, load raw JSON all or nothing, build and store the star; row counts."""
    return loading.run_warehouse_load(fresh_warehouse(spark), log_bulk(spark, folder),
                                      song_bulk(spark, folder))


def reset_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a warehouse from the typed log and catalog, reset it, and list the nine empty tables left."""
    wh = fresh_warehouse(spark)
    events, catalog = listen_log(spark, folder), song_catalog(spark, folder)
    wh.replace(events, "stg_events")
    wh.replace(catalog, "stg_songs")
    loading.build_star_schema(wh, wh.table("stg_events"), wh.table("stg_songs"))
    wh.reset()
    return wh.describe()
