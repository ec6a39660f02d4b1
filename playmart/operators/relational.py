"""Filters, deduplication, newest-row selection, grouped counts and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The page value of a song play; compared exactly (case and white space count).
PLAY_PAGE = "NextSong"


def plays(events: DataFrame) -> DataFrame:
    """Events whose page is exactly ``NextSong``; pushed down to the scan."""
    return events.filter(F.col("page") == F.lit(PLAY_PAGE))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all when omitted), NULLs equal.

    Spark plans this as a partial aggregate on each map task before the
    shuffle, so repeated rows collapse locally first.
    """
    return (df.select(*columns) if columns else df).distinct()


def distinct_parts(df: DataFrame, columns: Sequence[str], near: Sequence[str]) -> DataFrame:
    """``columns`` of the distinct rows of ``df``; rows that differ only elsewhere stay apart.

    Only ``columns`` are shuffled, with a 64-bit hash that stands for the
    whole row, and only once: rows equal in ``near``, some of ``columns``,
    meet in one task.
    """
    # The hash skips NULLs, so it is told where they stand.
    whole = F.xxhash64(*df.columns, F.array(*(F.col(c).isNull() for c in df.columns)))
    return df.select(*columns, whole.alias("_row")).repartition(*near).distinct().drop("_row")


def _order_struct(order: Sequence[str | Column], payload: Sequence[str]) -> Column:
    fields = []
    for i, c in enumerate(order):
        fields.append((F.col(c) if isinstance(c, str) else c).alias(f"_o{i}"))
    fields += [F.col(c).alias(f"_p_{c}") for c in payload]
    return F.struct(*fields)


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   payload: Sequence[str], where: Column | None = None,
                   prefix: str = "") -> DataFrame:
    """One row per ``keys`` holding ``payload`` from the greatest ``order`` row.

    ``order`` is compared left to right, all descending with NULLs last.  The
    choice is a single ``max`` over a struct, so it is a partial aggregate:
    each map task reduces a hot key to one row before the shuffle, and no
    group is ever gathered whole.  Rows failing ``where`` are not candidates;
    keys with no candidate get NULL payload.
    """
    best = _order_struct(order, payload)
    if where is not None:
        best = F.when(where, best)
    picked = df.groupBy(*keys).agg(F.max(best).alias("_best"))
    return picked.select(
        *keys, *[F.col(f"_best._p_{c}").alias(prefix + c) for c in payload])


def keep_newest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Whole rows of ``df``, one per ``keys``: the greatest by ``order``.

    Ties on ``order`` are broken by the remaining columns so the result is
    deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    return newest_per_key(df, keys, list(order) + rest, rest).select(*df.columns)


def row_weight(df: DataFrame) -> Column:
    """How many rows each row stands for: ``n_rows`` when present (a
    pre-aggregated input), else 1."""
    return F.col("n_rows") if "n_rows" in df.columns else F.lit(1).cast("long")


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "total_played") -> DataFrame:
    """Rows per value of ``keys``; a NULL key forms its own group.

    Rows of a pre-aggregated input (with ``n_rows``) count as many rows.
    """
    return df.groupBy(*keys).agg(F.sum(row_weight(df)).cast("long").alias(alias))


def order_by_count(df: DataFrame, count_col: str = "total_played",
                   tie_break: Sequence[str] = (), limit: int | None = None) -> DataFrame:
    """Most first; with ``limit`` Spark plans a distributed top-k."""
    ordered = df.orderBy(F.col(count_col).desc(), *[F.col(c).asc_nulls_first() for c in tie_break])
    return ordered.limit(limit) if limit is not None else ordered


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    method: str = "rank", rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (``rank`` keeps ties, ``row_number`` not).

    A rank filter over a window lets Spark insert a partial group limit on
    each map task, so at most about ``k`` rows per group cross the shuffle
    even when one group is huge.
    """
    fn = {"rank": F.rank, "row_number": F.row_number, "dense_rank": F.dense_rank}[method]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, fn().over(w)).filter(F.col(rank_col) <= k)


# Largest dimension joined by broadcast: small enough to ship to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def lookup_dimension(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str,
                     how: str = "left", max_rows: int = BROADCAST_MAX_ROWS,
                     check_rows: bool | None = None) -> DataFrame:
    """Join a fact to a dimension, broadcasting the dimension only when it is small.

    With adaptive execution on (the default), the join is planned plainly:
    the dimension side is materialized by its shuffle, its measured size is
    compared with ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and it
    is broadcast only below it -- a checked size with a shuffle join beyond
    it, at no extra pass.  Otherwise, or with ``check_rows``, at most
    ``max_rows + 1`` dimension rows are counted first (cheap for a stored
    table) and the dimension is broadcast only when within ``max_rows``.
    """
    spark = fact.sparkSession
    if check_rows is None:
        check_rows = spark.conf.get("spark.sql.adaptive.enabled", "true").lower() != "true"
    if not check_rows:
        return fact.join(dim, on, how)
    small = dim.limit(max_rows + 1).count() <= max_rows
    return fact.join(F.broadcast(dim) if small else dim, on, how)
