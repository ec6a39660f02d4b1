"""Where artists are: nearest other artist by great-circle distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.nearest import nearest_neighbours
from playmart.session import checkpoint_dir


def nearest_artist(artists_strict: DataFrame) -> DataFrame:
    """Per located artist: the nearest other artist (ties to the smallest id) and km."""
    checkpoint_dir(artists_strict.sparkSession)
    located = artists_strict.filter(F.col("latitude").isNotNull()
                                    & F.col("longitude").isNotNull())
    out = nearest_neighbours(located, "artist_id", "latitude", "longitude")
    return out.select("artist_id", F.col("nearest_artist_id").alias("nearest_id"),
                      "distance_km")
