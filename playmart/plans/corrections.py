"""Which catalog title a listener's client probably meant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normalized_title
from playmart.operators.near_text import near_texts
from playmart.operators.relational import plays


def suggest_song_corrections(events: DataFrame, catalog: DataFrame, distance: int = 2) -> DataFrame:
    """For played titles missing from the catalog, the nearest catalog title within a few mistakes.

    Titles are compared in Unicode normal form, without outer white space and
    in lower case. Ties go to the smallest title by code points.

    Every join is a merge join: stored titles are compressed so well that Spark
    would take millions of them for a table small enough to broadcast.
    """
    titles = catalog.select("title").where("title IS NOT NULL").distinct()
    played = plays(events).where("song IS NOT NULL").groupBy("song").agg(F.count("*").alias("n_plays"))
    missing = played.join(titles.hint("merge"), played["song"] == titles["title"], "left_anti").withColumn("text", normalized_title("song"))
    known = titles.withColumn("known_text", normalized_title("title"))
    pairs = near_texts(missing.select("text").distinct(), known.select("known_text").distinct(), distance)
    best = (pairs.join(known.hint("merge"), "known_text").groupBy("text")
            .agg(F.min(F.struct("distance", "title")).alias("best")))
    return missing.join(best.hint("merge"), "text").select(
        "song", F.col("best.title").alias("suggested_title"), F.col("best.distance").alias("distance"), "n_plays")
