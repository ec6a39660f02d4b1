"""Validity periods (slowly changing dimension, type 2) from ordered changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.sequences import with_previous


def value_runs(rows: DataFrame, key: str, ts: str, order: Sequence[str], value: str,
               bucket_seconds: int = 86400) -> DataFrame:
    """Start of each maximal run of equal ``value`` per ``key`` in (``ts``, *order) order.

    Returns ``key``, ``value``, ``ts`` (of the run's first row), ``next_ts``
    (first row of the next run, NULL for the last) and ``is_last``.  Each
    row's predecessor comes from the bucketed ``with_previous``; only run
    starts -- one row per change -- meet in a per-key window.
    """
    # Wrapping the value in a struct keeps a NULL value apart from "no
    # predecessor" (the key's first row).
    boxed = rows.withColumn("_box", F.struct(F.col(value).alias("v")))
    seq = with_previous(boxed, key, ts, order, "_box", bucket_seconds)
    prev = F.col("prev__box")
    starts = seq.filter(prev.isNull() | ~prev.eqNullSafe(F.col("_box")))
    ordering = [F.col(ts)] + [F.col(c) for c in order]
    ws = Window.partitionBy(key).orderBy(*ordering)
    starts = starts.select(key, value, ts, *order, F.lead(ts).over(ws).alias("next_ts"))
    return starts.withColumn("is_last", F.col("next_ts").isNull()).select(
        key, value, ts, "next_ts", "is_last")


def periods_from_sequence(rows: DataFrame, key: str, seq: str, attrs: Sequence[str]) -> DataFrame:
    """Periods of equal ``attrs`` (NULLs equal) over consecutive ``seq`` values per key.

    ``rows`` must already hold one row per (key, seq); each key has few rows.
    Returns key, attrs, ``valid_from`` and ``valid_to`` (next period's start).
    """
    w = Window.partitionBy(key).orderBy(seq)
    current = F.struct(*[F.col(a) for a in attrs])
    changed = F.lag(current).over(w)
    marked = rows.withColumn("_chg", changed.isNull() | ~changed.eqNullSafe(current))
    marked = marked.withColumn("_first", F.row_number().over(w) == 1)
    starts = marked.filter(F.col("_first") | F.col("_chg"))
    return starts.select(key, *attrs, F.col(seq).alias("valid_from"),
                         F.lead(seq).over(w).alias("valid_to"))
