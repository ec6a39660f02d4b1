"""Similar-set pairs by MinHash locality-sensitive hashing, verified exactly.

Each entity's MinHash signature is a set of ``bands * rows`` minima of
salted 64-bit hashes over its items -- a plain partial aggregate, so no
entity's items are ever gathered in one place.  Entities sharing any band
of the signature become candidate pairs; each candidate's Jaccard
similarity is then computed exactly from the memberships, so every pair
returned meets ``min_jaccard`` and carries its true similarity.  The
banding decides recall: a pair of similarity J is a candidate with
probability 1 - (1 - J**rows)**bands.

Every bucket is paired in full, since any limit would lose pairs; its pairs
are dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import checkpoint_dir

# Every bucket's pairs are dealt to this many tasks, whatever the bucket's size.
BLOCKS = 4


def minhash_signatures(members: DataFrame, entity: str, item_cols: list[str],
                       n_hashes: int) -> DataFrame:
    """One row per entity with columns ``_h0`` .. ``_h{n-1}`` (MinHash minima)."""
    items = [F.col(c) for c in item_cols]
    mins = [F.min(F.xxhash64(F.lit(i), *items)).alias(f"_h{i}") for i in range(n_hashes)]
    return members.groupBy(entity).agg(*mins)


def similar_pairs(members: DataFrame, entity: str, item_cols: list[str], bands: int, rows: int,
                  min_jaccard: float) -> DataFrame:
    """Pairs (``a`` < ``b``) of entities whose item sets have Jaccard >= ``min_jaccard``.

    ``members`` holds one row per distinct (entity, item).  All entities of a
    band bucket are paired; more ``rows`` per band keep buckets of unlike
    entities small, and more ``bands`` keep the share of pairs found.
    """
    checkpoint_dir(members.sparkSession)
    minima = [F.xxhash64(*[F.col(f"_h{band * rows + row}") for row in range(rows)]) for band in range(bands)]
    banded = minhash_signatures(members, entity, item_cols, bands * rows).select(
        F.col(entity).alias("_e"), F.posexplode(F.array(*minima)).alias("_b", "_key")).checkpoint()
    left = banded.select(F.col("_e").alias("a"), "_b", "_key", F.pmod(F.xxhash64("_e"), F.lit(BLOCKS)).alias("_block"))
    right = banded.select(F.col("_e").alias("b"), "_b", "_key",
                          F.explode(F.array(*[F.lit(n).cast("long") for n in range(BLOCKS)])).alias("_block"))
    candidates = left.join(right, ["_b", "_key", "_block"]).where("a < b").select("a", "b").distinct()
    item = F.struct(*[F.col(c) for c in item_cols]).alias("_item")
    m = members.select(F.col(entity).alias("_e"), item)
    sizes = m.groupBy("_e").agg(F.count(F.lit(1)).alias("_n"))
    ma = m.withColumnRenamed("_e", "a")
    mb = m.withColumnRenamed("_e", "b")
    shared = candidates.join(ma, "a").join(mb, ["b", "_item"]).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("_shared"))
    scored = shared.join(sizes.withColumnRenamed("_e", "a").withColumnRenamed("_n", "_na"), "a") \
        .join(sizes.withColumnRenamed("_e", "b").withColumnRenamed("_n", "_nb"), "b")
    jac = F.col("_shared") / (F.col("_na") + F.col("_nb") - F.col("_shared"))
    return scored.select("a", "b", jac.alias("jaccard")).filter(F.col("jaccard") >= min_jaccard)
