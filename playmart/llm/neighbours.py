"""Nearest vectors by cosine, found in inverted lists with an adaptive scan of dimensions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, or queries, that a task holds at once.
BLOCK = 4096
#: Queries that are compared with a block at once.
QUERIES = 128
#: How sure a partial distance must be before a candidate is dropped, in standard errors.
CONFIDENCE = 2.5
FOUND = "query_id bigint, vec_id bigint, score double"


def usable_vectors(table: DataFrame, identity: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose direction is defined."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(identity).cast("bigint").alias("vec_id"), values.alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares stay in range
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def spherical_centres(vectors: np.ndarray, lists: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Spherical k-means."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(vectors, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        filled = np.abs(sums).sum(axis=1) > 1e-9
        centres = np.where(filled[:, None], sums, centres)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return centres


def _probes_needed(vectors: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of the nearest lists hold that share of the sample's own k nearest.

    A sample's neighbours lie farther away than those among all vectors, so
    the number errs towards more lists.
    """
    asked = vectors[:512]
    near = asked @ vectors.T
    np.fill_diagonal(near, -2)
    k = min(k, len(vectors) - 1)
    if k < 1:
        return 1
    found = np.argpartition(-near, k - 1, axis=1)[:, :k]
    places = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    lists = (vectors @ centres.T).argmax(axis=1)
    return int(np.quantile(np.take_along_axis(places, lists[found], axis=1), recall)) + 1


def _scan(queries: np.ndarray, rotated: np.ndarray, k: int, columns: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a rotated unit query and a row that may be among its k nearest, as two arrays of places.

    Squared distances grow block of columns by block of columns. After d of D
    rotated columns a distance's share is close to d / D, so a row whose share
    is too large for the best k so far is abandoned unread. The first columns
    are compared for all pairs at once, the others only for the pairs left.
    """
    dims = rotated.shape[1]
    if len(rotated) <= 4 * k:
        return np.divmod(np.arange(len(queries) * len(rotated)), len(rotated))

    def squares(rows: np.ndarray) -> np.ndarray:
        return (rows * rows).sum(axis=-1)

    first = slice(0, columns)
    parts = (squares(queries[:, first])[:, None] + squares(rotated[:, first])
             - 2 * (queries[:, first] @ rotated[:, first].T))
    # The rows that look nearest so far give a true k-th distance to beat.
    likely = np.argpartition(parts, 4 * k, axis=1)[:, :4 * k]
    limits = np.partition(squares(rotated[likely] - queries[:, None]), k - 1, axis=1)[:, k - 1]

    def bound(done: int) -> np.ndarray:
        slack = (1 + CONFIDENCE / math.sqrt(done)) ** 2 if done < dims else 1
        return limits * (done / dims) * slack + 1e-12

    asked, near = np.nonzero(parts <= bound(min(columns, dims))[:, None])
    part = parts[asked, near]
    for done in range(columns, dims, columns):
        following = slice(done, min(done + columns, dims))
        part = part + squares(rotated[near, following] - queries[asked, following])
        kept = part <= bound(following.stop)[asked]
        asked, near, part = asked[kept], near[kept], part[kept]
    return asked, near


def _once_per_id(vectors: DataFrame) -> DataFrame:
    """One vector for each id and length, the greatest one. Only tables that repeat an id are shuffled whole."""
    ids = vectors.groupBy("vec_id", F.size("vector").alias("dims")).count()
    if ids.where("count > 1").isEmpty():
        return vectors
    return vectors.groupBy("vec_id", F.size("vector")).agg(F.max("vector").alias("vector")).select("vec_id", "vector")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97,
                    sample: int = 16_384) -> DataFrame:
    """The k vectors of greatest cosine for each query, among all others in the lists probed.

    Both tables have ``vec_id`` and ``vector`` as ``usable_vectors`` gives
    them; vectors of different lengths are searched apart. A bounded
    sample of about ``sample`` vectors places the centres of about sqrt(n)
    lists, and tells how many of them a query must scan to meet ``recall``:
    few where vectors cluster, many where they don't. Every vector is indexed,
    and a query scans more lists if its nearest hold too few vectors. Lists are
    cut into blocks, so one crowded list spreads over many tasks.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine in double precision; ties go to the smaller ``vec_id``. A query
    without any other vector of its length has no rows. Rows that repeat an id
    count once, with the greatest of their vectors.
    """
    spark = vectors.sparkSession
    vectors, queries = _once_per_id(vectors), _once_per_id(queries)
    found = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    for row in queries.select(F.size("vector").alias("dims")).distinct().collect():
        same_length = F.size("vector") == row.dims
        found = found.unionAll(_nearest(vectors.where(same_length), queries.where(same_length), k, recall, sample))
    return found


def _nearest(vectors: DataFrame, queries: DataFrame, k: int, recall: float, sample: int) -> DataFrame:
    """The search among vectors of one length."""
    spark = vectors.sparkSession
    count = vectors.count()
    chosen = (vectors.select("vector").where(F.rand(11) < min(1.0, 1.2 * sample / max(count, 1)))
              .limit(sample).toArrow().column("vector").combine_chunks())
    if not len(chosen):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dims = len(chosen[0])
    chosen = _unit(_matrix(chosen))
    centres = spherical_centres(chosen, max(1, min(math.isqrt(count), len(chosen) // 16)))
    probes = _probes_needed(chosen, centres, k, recall)
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(dims, dims)))[0]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = (_unit(_matrix(batch.column("vector"))) @ centres.T).argmax(axis=1)
                yield batch.append_column("list", pa.array(lists, pa.int32()))

    row = "vec_id bigint, vector array<double>"
    listed = vectors.mapInArrow(assign, f"{row}, list int")
    sizes = np.zeros(len(centres), np.int64)
    for found in listed.groupBy("list").count().collect():  # one row per list
        sizes[found["list"]] = found["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(_unit(_matrix(batch.column("vector"))) @ centres.T), axis=1, kind="stable")
                enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
                lists = [order[i, :max(probes, enough[i])].tolist() for i in range(len(order))]
                yield batch.append_column("lists", pa.array(lists, pa.list_(pa.int32())))

    asked = (queries.mapInArrow(probe, f"{row}, lists array<int>")
             .select("vec_id", "vector", F.explode("lists").alias("list")))
    asked_sizes = {found["list"]: found["count"] for found in asked.groupBy("list").count().collect()}
    blocks = spark.createDataFrame(
        [(n, -(-int(size) // BLOCK), -(-asked_sizes[n] // BLOCK)) for n, size in enumerate(sizes)
         if size and n in asked_sizes], "list int, blocks int, query_blocks int")
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    own_query = F.pmod(F.xxhash64("vec_id"), F.col("query_blocks")).cast("int")
    stored = (listed.join(F.broadcast(blocks), "list")
              .select("list", own.alias("block"), F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))
                      .alias("query_block"), "vec_id", "vector"))
    asked = (asked.join(F.broadcast(blocks), "list")
             .select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                     own_query.alias("query_block"), "vec_id", "vector"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            ids = right.column("vec_id").to_numpy()
            units = _unit(_matrix(right.column("vector").combine_chunks()))
            rotated = units @ rotation
            asking, asking_ids = _unit(_matrix(left.column("vector").combine_chunks())), left.column("vec_id").to_numpy()
            for start in range(0, len(asking), QUERIES):
                queries, query_ids = asking[start:start + QUERIES], asking_ids[start:start + QUERIES]
                asked, near = _scan(queries @ rotation, rotated, k + 1)
                other = ids[near] != query_ids[asked]
                asked, near = asked[other], near[other]
                scores = (units[near] * queries[asked]).sum(axis=1)
                order = np.lexsort((ids[near], -scores, asked))
                asked, near, scores = asked[order], near[order], scores[order]
                best = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
                rows.append((query_ids[asked[best]], ids[near[best]], scores[best]))
        return pa.table([np.concatenate(column) for column in zip(*rows)], ["query_id", "vec_id", "score"])

    key = ["list", "block", "query_block"]
    found = asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInArrow(search, FOUND)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
