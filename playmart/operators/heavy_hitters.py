"""Frequent items found in bounded memory, with exact counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Below this share there are more candidates than the sketch can hold.
SMALLEST_SHARE = 5e-5


def heavy_hitters(df: DataFrame, cols: Sequence[str], share: float,
                  count_col: str = "count") -> DataFrame:
    """Every ``cols`` value holding more than ``share`` of the rows, with its exact count.

    A frequent-items sketch of fixed size names the candidates, at most four
    times as many as can reach the share; a second pass counts them exactly.
    """
    if share < SMALLEST_SHARE:
        raise ValueError(f"the sketch finds shares from {SMALLEST_SHARE} up, not {share}")
    key = F.xxhash64(*cols)
    wanted = int(4 / share) + 1
    sketch = df.select(key.alias("_key")).agg(
        F.expr(f"approx_top_k(_key, {wanted}, {min(16 * wanted, 1_000_000)})").alias("_top"), F.count("*").alias("_total"))
    # One row per candidate: a proven bound, so safe to broadcast.
    candidates = sketch.select(F.explode("_top.item").alias("_key"), "_total")
    counts = (df.select(*cols, key.alias("_key")).join(F.broadcast(candidates), "_key")
              .groupBy(*cols).agg(F.count("*").alias(count_col), F.first("_total").alias("_total")))
    return counts.filter(F.col(count_col) > share * F.col("_total")).drop("_total")
