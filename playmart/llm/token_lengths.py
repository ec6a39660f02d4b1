"""Exact histogram of document lengths in tokens, with sums for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.columns import text_slices
from playmart.llm.tokens import DEFAULT_TOKENIZER, encoder
from playmart.session import scratch_path

#: Lengths are summed in blocks of this width, so no task sorts all of them.
BLOCK = 1024


def token_lengths(documents: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """One row ``length`` (bigint) per document: its number of tokens; 0 without text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                lengths = [len(ids) // 4 for ids in map(encoder(tokenizer).encode, texts)]
                yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])

    return documents.select(F.col("text").cast("string")).mapInArrow(count, "length bigint")


def length_histogram(documents: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Count documents by encoded length and sum the tail beyond each length.

    One row per length that occurs, as a context limit:

    * ``length``, ``documents``: the limit and the documents of just that length;
    * ``longer_documents``, ``longer_tokens``: documents beyond it, and their tokens;
    * ``total_tokens``: tokens of the whole corpus;
    * ``truncated_tokens``: tokens left when every document is cut at the limit;
    * ``share_fitting``: share of documents that fit, whose first row at or
      above q holds the q-quantile.

    ``at_limits`` answers the limits in between. Null texts count as length 0,
    repeated rows count each time, and an empty table gives no rows.
    """
    # Stored, as both sums below read it: the documents are encoded once.
    path = scratch_path(documents.sparkSession, "token-lengths")
    token_lengths(documents, tokenizer).groupBy("length").agg(F.count("*").alias("documents")).write.parquet(path)
    counted = documents.sparkSession.read.parquet(path).withColumn("block", F.floor(F.col("length") / BLOCK))
    tokens = F.col("length") * F.col("documents")
    inside = Window.partitionBy("block").orderBy(F.desc("length"))
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    summed = counted.select(
        "*",
        F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum(tokens).over(before), F.lit(0)).alias("tokens_after"))
    # One row per block: the longest text's length / BLOCK rows at most.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = counted.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_docs"),
        F.sum("t").over(everything).alias("total_tokens"))
    longer = F.col("docs_after") + F.col("later_docs")
    longer_tokens = F.col("tokens_after") + F.col("later_tokens")
    return summed.join(blocks, "block").select(
        "length", "documents",
        longer.alias("longer_documents"),
        longer_tokens.alias("longer_tokens"),
        "total_tokens",
        (F.col("total_tokens") - longer_tokens + F.col("length") * longer).alias("truncated_tokens"),
        ((F.col("all_docs") - longer) / F.col("all_docs")).alias("share_fitting"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Documents that fit and tokens kept under each of some context limits.

    Returns ``context_limit``, ``fitting_documents`` and ``truncated_tokens``.
    """
    asked = histogram.sparkSession.createDataFrame([(n,) for n in limits], "context_limit bigint")
    kept = F.least("length", "context_limit") * F.col("documents")
    return (asked.join(histogram.select("length", "documents"), F.lit(True), "left")
            .groupBy("context_limit")
            .agg(F.coalesce(F.sum(F.when(F.col("length") <= F.col("context_limit"), F.col("documents"))),
                            F.lit(0)).alias("fitting_documents"),
                 F.coalesce(F.sum(kept), F.lit(0)).alias("truncated_tokens")))
