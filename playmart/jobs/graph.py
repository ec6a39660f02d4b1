"""Artist graph jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.inputs import listen_log
from playmart.plans import graph


def artist_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of artists over within-session moves."""
    return graph.artist_pagerank(listen_log(spark, folder))


def artist_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Connected communities of artists joined by frequent moves."""
    return graph.artist_communities(listen_log(spark, folder))
