"""Joining texts that differ by a few typing mistakes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cut(length: Column, piece: Column, pieces: int) -> tuple[Column, Column]:
    """Where (from 1) and how long a piece of a text of that length is; the last one takes the rest."""
    size = F.floor(length / pieces)
    return piece * size + 1, F.when(piece < pieces - 1, size).otherwise(length - (pieces - 1) * size)


def near_texts(texts: DataFrame, known: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of ``text`` and ``known_text`` at an edit distance of at most ``distance``, with their ``distance``.

    Both inputs hold distinct texts of those names. Each known text is cut
    into one piece more than the mistakes allowed, so one piece is unharmed
    and moved by no more places than there are mistakes. Only texts that have
    such a piece in such a place are compared. Distances count code points.
    Neither side is broadcast, as the pieces are several times the texts.
    """
    pieces = F.explode(F.array(*map(F.lit, range(distance + 1)))).alias("piece")
    start, size = _cut(F.col("length"), F.col("piece"), distance + 1)
    indexed = (known.where("known_text IS NOT NULL").select("known_text", F.length("known_text").alias("length"), pieces)
               .select("known_text", "length", "piece", F.substring("known_text", start, size).alias("part")))
    own = F.length("text")
    asked = (texts.where("text IS NOT NULL")
             .select("text", F.explode(F.sequence(F.greatest(own - distance, F.lit(0)), own + distance)).alias("length"))
             .select("*", pieces).select("*", F.explode(F.array(*map(F.lit, range(-distance, distance + 1)))).alias("moved"))
             .where((start + F.col("moved") >= 1) & (start + F.col("moved") + size <= own + 1))
             .select("text", "length", "piece", F.substring("text", start + F.col("moved"), size).alias("part")).distinct())
    found = F.levenshtein("text", "known_text", distance)
    return (asked.join(indexed.hint("merge"), ["length", "piece", "part"]).select("text", "known_text").distinct()
            .withColumn("distance", found).where("distance >= 0"))
