"""Draw the documents that best match a target distribution of words.

Words are hashed into buckets. A bucket's gain says how much more often the
target uses it than the corpus does, as a scaled log ratio, and a document's
weight is the sum of the gains of its words. Counts and gains are kept as bit
planes, so a weight is a sum of powers of two times the number of bits that a
plane of the counts and one of the gains share: whole numbers, equal in every
order of adding. Random noise on the weights turns the highest scores into a
sample drawn in proportion to them, without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import text_slices
from playmart.operators.ids import with_row_ids
from playmart.session import scratch_path

#: ASCII letters in lower case and digits stay, other ASCII becomes a space, all else stays.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Longer texts are split into words by parts of this many bytes.
PART_BYTES = 1 << 20
#: Documents whose counts lie side by side in memory.
ROWS_AT_ONCE = 64


class _Buckets(dict):
    """Word -> its bucket, found on demand."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        bucket = self[word] = zlib.crc32(word) % self.buckets
        return bucket


def _word_counts(text: str | None, known: _Buckets, part_bytes: int = PART_BYTES) -> np.ndarray:
    """How often a text's words fall into each bucket."""
    data = (text or "").encode().translate(WORD_BYTES)
    counts = np.zeros(known.buckets, np.int64)
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + part_bytes)
        stop = len(data) if stop < 0 else stop
        found = np.fromiter(map(known.__getitem__, data[start:stop].split()), np.int64)
        counts += np.bincount(found, minlength=known.buckets)
        start = stop
    if len(known) > 1_000_000:
        known.clear()
    return counts


def bucket_totals(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often the words of all texts fall into each bucket; brings one number per bucket to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                for text in part.column("text"):
                    totals += _word_counts(text.as_py(), known)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier a bucket is in the target, each count raised by one, rounded down."""
    size = len(corpus)
    in_corpus, in_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _plane(bits: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1 as 64-bit words."""
    packed = np.packbits(bits.astype(bool), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Bit planes of signed numbers with the value of each; the highest one counts as negative."""
    width = int(np.abs(gains).max(initial=0)).bit_length()
    values = [1 << n for n in range(width)] + [-(1 << width)]
    return [(value, _plane((gains[None] >> n) & 1)) for n, value in enumerate(values)]


def weigh(counts: np.ndarray, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The sum of counts times gains for each row of counts, from the bits that their planes share."""
    weights = np.zeros(len(counts), np.int64)
    highest = counts.max(axis=1, initial=0)
    for n in range(int(highest.max(initial=0)).bit_length()):
        rows = np.flatnonzero(highest >> n)
        own = _plane((counts[rows] >> n) & 1)
        for value, plane in planes:
            weights[rows] += np.bitwise_count(own & plane).sum(axis=1, dtype=np.int64) * (value << n)
    return weights


def document_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` (its words) and ``weight`` of every document."""
    planes, buckets = gain_planes(gains), len(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(buckets)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                counts = np.stack([_word_counts(text.as_py(), known) for text in part.column("text")])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts.sum(axis=1)), pa.array(weigh(counts, planes))],
                    ["doc_id", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id bigint, n_features bigint, weight bigint")


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                     buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more their words resemble the target's.

    Returns every document: ``doc_id``, ``n_features`` (its words), ``weight``
    (the sum of its words' gains), ``score`` (the weight plus noise drawn from
    ``seed`` and the id), and ``rank``, 1 for the highest score, null for
    documents not drawn. Only documents of ``min_words`` or more are drawn;
    the share is of their number, rounded down. Ties go to the smaller id, a
    null id first; repeated rows take ranks of their own. Null and empty texts
    have no words and weigh 0. An empty corpus gives no rows, and an empty
    target makes all gains about equal to the corpus's rarity.
    """
    spark = documents.sparkSession
    gains = bucket_gains(bucket_totals(documents, buckets), bucket_totals(target, buckets))
    # Written once: sorting reads its input twice.
    path = scratch_path(spark, "document-weights")
    document_weights(documents, gains).write.parquet(path)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = spark.read.parquet(path).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))
    eligible = F.col("n_features") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    # Ids follow the sorted partitions, so no task holds all documents.
    ranked = with_row_ids(scored.orderBy(eligible.desc(), F.desc("score"), "doc_id", "weight"), "place")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
