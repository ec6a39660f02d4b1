"""Artist graphs from within-session listening moves: PageRank and communities.

Both algorithms iterate DataFrame joins over an edge table.  The rank or
label table is checkpointed to the shared folder, which cuts the growing
lineage and lets a lost executor recompute only from the last checkpoint.
Only a number or two per round (the change) reach the driver, to decide
when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators import components
from playmart.operators.ids import with_row_ids
from playmart.operators.relational import plays
from playmart.operators.sequences import with_previous
from playmart.session import checkpoint_dir

DAMPING = 0.85


def artist_transitions(events: DataFrame) -> DataFrame:
    """(src, dst, weight): moves between different artists in consecutive session plays."""
    p = plays(events).filter(F.col("ts").isNotNull() & F.col("artist").isNotNull())
    rows = p.select("sessionId", "ts", "itemInSession", "artist")
    seq = with_previous(rows, "sessionId", "ts", ["itemInSession", "artist"], "artist")
    moves = seq.filter(F.col("prev_artist").isNotNull()
                       & (F.col("prev_artist") != F.col("artist")))
    return moves.groupBy(F.col("prev_artist").alias("src"), F.col("artist").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


def artist_nodes(events: DataFrame) -> DataFrame:
    """Every distinct artist text among plays."""
    return plays(events).filter(F.col("artist").isNotNull()).select(
        F.col("artist").alias("node")).distinct()


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = 1e-10) -> DataFrame:
    """PageRank with weighted edges; dangling nodes spread their score evenly.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst``, ``weight``.
    Iterates from the uniform vector until the L1 change is below ``tol``.
    A graph without nodes has no rows.

    Nodes are numbered first. The edges are dealt out by their source once and
    stay there, so a round moves only scores: one number per node and task.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    names = with_row_ids(nodes, "id").checkpoint()
    n = names.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("score"))
    sources, targets = (names.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")) for end in ("src", "dst"))
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("from"))
    links = (edges.join(sources, "src").join(targets, "dst")
             .select(F.col("src_id").alias("from"), F.col("dst_id").alias("id"), "weight")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "from")
             .select("from", "id", share.alias("share")).persist())
    has_out = links.select(F.col("from").alias("id")).distinct().withColumn("dangling", F.lit(False))
    ranks = names.select("id").join(has_out, "id", "left").select(
        "id", F.coalesce("dangling", F.lit(True)).alias("dangling"), F.lit(1.0 / n).alias("score")).checkpoint()
    dangling, delta = ranks.where("dangling").count() / n, tol
    while delta >= tol:
        base = (1.0 - damping) / n + damping * dangling / n
        passed = (ranks.select(F.col("id").alias("from"), "score").join(links, "from")
                  .groupBy("id").agg(F.sum(F.col("score") * F.col("share")).alias("passed")))
        ranks = ranks.join(passed, "id", "left").select(
            "id", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce("passed", F.lit(0.0))).alias("score"),
            F.col("score").alias("before")).checkpoint()
        # Two numbers a round: the L1 change and the next dangling mass.
        delta, dangling = ranks.agg(
            F.sum(F.abs(F.col("score") - F.col("before"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0))).first()
    links.unpersist()
    return names.join(ranks, "id").select("node", "score")


def artist_pagerank(events: DataFrame) -> DataFrame:
    """PageRank of artists over within-session moves between them."""
    ranks = pagerank(artist_nodes(events), artist_transitions(events))
    return ranks.select(F.col("node").alias("artist"), "score")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component (undirected edges)."""
    found = components.connected_components(edges.select(F.col("src").alias("u"), F.col("dst").alias("v")))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def artist_communities(events: DataFrame, min_moves: int = 3) -> DataFrame:
    """Components of artists joined by at least ``min_moves`` moves (both directions)."""
    t = artist_transitions(events)
    pair = t.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                    "weight")
    strong = pair.groupBy("a", "b").agg(F.sum("weight").alias("w")).filter(
        F.col("w") >= min_moves)
    edges = strong.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    labels = connected_components(artist_nodes(events), edges)
    return labels.select(F.col("node").alias("artist"), F.col("label").alias("component"))
