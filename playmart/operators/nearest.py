"""Exact nearest neighbour on the sphere without comparing every pair.

Points are placed in a 3-D grid over their unit vectors.  Any two points
whose chord is at most the cell side lie in neighbouring cells, so a
point's best candidate among the 27 cells around it is exact whenever its
chord is within the side.  Points left unresolved try again on a grid of
twice the side; at side 2 every point is a neighbour of every other, so the
loop ends.  Points sharing coordinates are resolved first, by aggregation,
so a crowd of artists on one spot never turns into pairs.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _unit(lat: Column, lon: Column) -> list[Column]:
    p, lmb = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(lmb), F.cos(p) * F.sin(lmb), F.sin(p)]


def nearest_neighbours(points: DataFrame, key: str, lat: str, lon: str,
                       radius: float = EARTH_RADIUS_KM, first_side: float = 0.005) -> DataFrame:
    """(``key``, ``nearest_key``, ``distance_km``) for every point with another point.

    Ties go to the smallest key.
    """
    pts = points.select(F.col(key).alias("_id"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"))
    spots = pts.groupBy("_lat", "_lon").agg(F.min("_id").alias("_id1"),
                                            F.count(F.lit(1)).alias("_n"))
    second = pts.join(spots, ["_lat", "_lon"]).filter(F.col("_id") > F.col("_id1")).groupBy(
        "_lat", "_lon").agg(F.min("_id").alias("_id2"))
    crowded = pts.join(spots.filter(F.col("_n") > 1), ["_lat", "_lon"]).join(
        second, ["_lat", "_lon"])
    shared = crowded.select(
        F.col("_id").alias(key),
        F.when(F.col("_id") == F.col("_id1"), F.col("_id2")).otherwise(F.col("_id1"))
        .alias("nearest_" + key), F.lit(0.0).alias("distance_km"))

    xyz = _unit(F.col("_lat"), F.col("_lon"))
    targets = spots.select("_lat", "_lon", "_id1", *[c.alias(n) for c, n in zip(xyz, "xyz")])
    queries = spots.filter(F.col("_n") == 1).select(
        F.col("_id1").alias("_qid"), F.col("_lat").alias("_qlat"), F.col("_lon").alias("_qlon"),
        *[c.alias(f"q{n}") for c, n in zip(_unit(F.col("_lat"), F.col("_lon")), "xyz")])
    found = []
    side = first_side
    offsets = F.array(*[F.array(*[F.lit(v) for v in o])
                        for o in itertools.product((-1, 0, 1), repeat=3)])
    while True:
        cell_t = targets.select("*", *[F.floor(F.col(n) / side).cast("long").alias(f"c{n}")
                                       for n in "xyz"])
        probe = queries.select("*", F.explode(offsets).alias("_o")).select(
            "*", *[(F.floor(F.col(f"q{n}") / side).cast("long") + F.col("_o")[i]).alias(f"c{n}")
                   for i, n in enumerate("xyz")])
        pairs = probe.join(cell_t, ["cx", "cy", "cz"]).filter(
            ~((F.col("_lat") == F.col("_qlat")) & (F.col("_lon") == F.col("_qlon"))))
        chord = F.sqrt(sum(F.pow(F.col(f"q{n}") - F.col(n), 2) for n in "xyz"))
        best = pairs.groupBy("_qid").agg(F.min(F.struct(
            haversine_km(F.col("_qlat"), F.col("_qlon"), F.col("_lat"), F.col("_lon"), radius)
            .alias("d"), F.col("_id1").alias("id"), chord.alias("chord"))).alias("_b"))
        done = best.filter((F.col("_b.chord") <= side) | F.lit(side >= 2.0)).checkpoint()
        found.append(done.select(F.col("_qid").alias(key), F.col("_b.id").alias("nearest_" + key),
                                 F.col("_b.d").alias("distance_km")))
        if side >= 2.0:
            break
        queries = queries.join(done.select("_qid"), "_qid", "left_anti").checkpoint()
        if queries.isEmpty():
            break
        side *= 2
    out = shared
    for part in found:
        out = out.unionByName(part)
    return out
