"""Connected components in a number of rounds that grows with the logarithm of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (``u``, ``v``, of any ordered type) its component's least node.

    Every round links each node's larger neighbours to its least neighbour and
    then its smaller ones (large-star and small-star), until each component is
    a star around its least node. A hub's neighbours are only ever reduced to
    their minimum and joined, never gathered. Each round is written to the
    shared checkpoint folder, so a lost executor costs one round at most.

    Returns ``node`` and ``component``. Loops give a node alone; edges with a
    null end are ignored.
    """
    spark = edges.sparkSession
    edges = edges.select("u", "v").where("u is not null and v is not null")
    alone = edges.where("u = v").select(F.col("u").alias("node"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def fingerprint(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    current = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                     .distinct(), "component-edges")
    before = fingerprint(current)
    while True:
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u"), F.col("m").alias("v")))).alias("edge")).select("edge.*")
            .where("u <> v").distinct())
        current = stored(small, "component-edges")
        after = fingerprint(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return (stars.unionAll(centres).unionAll(alone.select("node", F.col("node").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component")))
