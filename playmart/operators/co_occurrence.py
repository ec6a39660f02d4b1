"""Exact counts of item pairs that occur together in at least a few groups.

Counting pairs by joining each group with itself costs the square of the
group's size, so one very large group (a session left open for days, a
bot) would dominate the whole job.  Here groups are split by size:

* a *light* group (at most ``heavy_size`` items) emits its pairs, so the
  work per group is bounded by ``heavy_size`` squared;
* a *heavy* group never emits its own pairs.  Its contribution to a pair is
  found by looking both items up in the heavy memberships, once per
  candidate pair.

A pair that reaches ``min_groups >= 2`` groups either occurs in some light
group (so it is a light candidate) or in at least two heavy groups.  The
second kind is found from pairs of heavy groups that share items: every
pair inside such a shared set really occurs in two groups, so that step
emits output pairs only.  Items present in fewer than ``min_groups`` groups
cannot be part of a counted pair and are dropped first.

Items are replaced by 64-bit ids before any pairing, so pairs are joined,
shuffled and counted as two longs whatever the items are; the items come
back only for the pairs kept.  The memberships and the id table are
checkpointed to the shared folder, so the input is read once, the ids stay
fixed, and a lost executor recomputes from the checkpoint.  When no
group is heavy (the usual case) the light pairs are the whole answer and
are counted in a single pass; otherwise they feed several branches and are
checkpointed too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import checkpoint_dir

DEFAULT_HEAVY_SIZE = 1000
#: Pairs that one task counts: at most about so many, and not fewer while there are cores to use.
TASK_PAIRS, MIN_TASK_PAIRS = 1 << 20, 1 << 16


def co_occurring_pairs(members: DataFrame, group: str, item: str, min_groups: int = 2,
                       heavy_size: int = DEFAULT_HEAVY_SIZE) -> DataFrame:
    """Pairs of distinct items found together in at least ``min_groups`` groups.

    ``members`` has one row per (``group``, ``item``) occurrence; repeats and
    NULLs are ignored.  Returns ``item_a``, ``item_b`` (``item_a < item_b``)
    and ``n_groups``, the number of groups holding both.
    """
    if min_groups < 2:
        raise ValueError("min_groups must be at least 2")
    checkpoint_dir(members.sparkSession)
    occurrences = members.select(F.col(group).alias("_g"), F.col(item).alias("_item")).where(
        F.col("_g").isNotNull() & F.col("_item").isNotNull()).distinct().checkpoint()

    items = (occurrences.groupBy("_item").agg(F.count(F.lit(1)).alias("_k"))
             .where(F.col("_k") >= min_groups)
             .select("_item", F.monotonically_increasing_id().alias("_i"))
             .checkpoint())
    m = occurrences.join(items, "_item").select("_g", "_i")
    sizes = m.groupBy("_g").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    m = m.join(sizes, "_g").checkpoint()
    light = m.where(F.col("_n") <= heavy_size)
    heavy = m.where(F.col("_n") > heavy_size).select("_g", "_i")

    # As many partitions as the pairs need, so a task's memory does not grow with the input.
    n_pairs = light.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).first()[0] // 2
    spread = min(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_pairs // MIN_TASK_PAIRS)
    partitions = max(n_pairs // TASK_PAIRS, spread) + 1
    dealt = light.repartition(partitions, "_g")
    light_pairs = (
        dealt.select("_g", F.col("_i").alias("item_a"))
        .join(dealt.select("_g", F.col("_i").alias("item_b")), "_g")
        .where(F.col("item_a") < F.col("item_b"))
        .select("item_a", "item_b").repartition(partitions, "item_a", "item_b")
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("_light")))
    if heavy.isEmpty():
        return _with_items(light_pairs.select(
            "item_a", "item_b", F.col("_light").alias("n_groups")).where(
            F.col("n_groups") >= min_groups), items)
    light_pairs = light_pairs.checkpoint()

    shared = heavy.select(F.col("_g").alias("_g1"), "_i").join(
        heavy.select(F.col("_g").alias("_g2"), "_i"), "_i").where(F.col("_g1") < F.col("_g2"))
    heavy_only = (
        shared.select("_g1", "_g2", F.col("_i").alias("item_a"))
        .join(shared.select("_g1", "_g2", F.col("_i").alias("item_b")), ["_g1", "_g2"])
        .where(F.col("item_a") < F.col("item_b"))
        .select("item_a", "item_b"))

    candidates = light_pairs.select("item_a", "item_b").unionByName(heavy_only).distinct()
    heavy_counts = (
        candidates.join(heavy.select(F.col("_g").alias("_h"), F.col("_i").alias("item_a")),
                        "item_a")
        .join(heavy.select(F.col("_g").alias("_h"), F.col("_i").alias("item_b")),
              ["_h", "item_b"])
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("_heavy")))

    n = F.coalesce(F.col("_light"), F.lit(0)) + F.coalesce(F.col("_heavy"), F.lit(0))
    return _with_items(light_pairs.join(heavy_counts, ["item_a", "item_b"], "full")
                       .select("item_a", "item_b", n.cast("bigint").alias("n_groups"))
                       .where(F.col("n_groups") >= min_groups), items)


def _with_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of item ids turned back into items, the smaller item first."""
    a = items.select(F.col("_i").alias("item_a"), F.col("_item").alias("_x"))
    b = items.select(F.col("_i").alias("item_b"), F.col("_item").alias("_y"))
    named = pairs.join(a, "item_a").join(b, "item_b")
    return named.select(F.least("_x", "_y").alias("item_a"),
                        F.greatest("_x", "_y").alias("item_b"), "n_groups")
