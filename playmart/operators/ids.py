"""Gap-free surrogate keys without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_row_ids(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows ``start`` .. ``start + n - 1`` without gaps.

    The rows are first written as Parquet under the shared checkpoint folder,
    each with its position: the ``monotonically_increasing_id`` of the writing
    task (partition index in the upper bits, position in the lower 33).  Every
    later read, after a lost executor say, thus finds the same rows at the same
    positions.  A running sum over the per-partition row counts gives each
    partition its offset.  That offset table has one row
    per partition -- bounded by the partition count, not the data -- so it
    is broadcast.  Which row gets which number is not specified.
    """
    from playmart.session import scratch_path

    path = scratch_path(df.sparkSession, "numbered-rows")
    positioned = df.withColumn("_rid", F.monotonically_increasing_id())
    positioned.write.option("compression", "zstd").parquet(path)
    tagged = df.sparkSession.read.schema(positioned.schema).parquet(path)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_rid"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    numbered = tagged.join(F.broadcast(offsets), "_part", "inner")
    ident = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))
             + F.lit(start)).cast("long")
    return numbered.select(ident.alias(name), *[F.col(c) for c in df.columns])
