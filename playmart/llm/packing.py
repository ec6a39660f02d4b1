"""Packing documents into training sequences beside their lexical neighbours."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import text_slices
from playmart.llm.neighbours import spherical_centres
from playmart.llm.tokens import DEFAULT_TOKENIZER, encoder
from playmart.session import scratch_path

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


#: A document's rarest terms, by which documents of the same topics are laid beside each other.
RAREST = 8
#: Topics, the nearest of them that place a document, and the documents that they are fitted on.
TOPICS, NEAREST_TOPICS, TOPIC_SAMPLE = 16, 3, 8192
#: Documents that are looked at for each partition to find its borders.
PER_PARTITION = 20
#: Numbers that stand for a document's weighted terms.
DIRECTIONS = 64


class TermCounts:
    """In how many documents of the whole corpus each token id occurs, and their mean length."""

    def __init__(self, encoded: DataFrame):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            df, documents, tokens = np.zeros(1, np.int64), 0, 0
            for batch in batches:
                for value in batch.column("ids"):
                    ids = np.frombuffer(value.as_buffer(), np.uint32)
                    distinct = np.unique(ids)
                    if distinct[-1] >= len(df):
                        df = np.pad(df, (0, int(distinct[-1]) + 1))
                    df[distinct] += 1
                    documents, tokens = documents + 1, tokens + len(ids)
            terms = np.flatnonzero(df)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(terms, [-1, -2])), pa.array(np.append(df[terms], [documents, tokens]))],
                ["term", "n"])

        counted = encoded.select("ids").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
        found = dict(map(tuple, counted.collect()))
        self.documents, tokens = found.pop(-1, 0), found.pop(-2, 0)
        self.mean_length = tokens / max(self.documents, 1)
        self.df = np.zeros(max(found, default=0) + 1, np.int64)
        self.df[list(found)] = list(found.values())
        # Places of the terms from rare to frequent.
        self.rank = np.empty(len(self.df), np.uint32)
        self.rank[np.argsort(self.df, kind="stable")] = np.arange(len(self.df))

        self.idf = np.log1p((self.documents - self.df + 0.5) / (self.df + 0.5)).astype(np.float32)


class Layout:
    """Where documents lie: beside those of the same topics, and among these beside those with the same rare terms.

    A document's terms, weighted by how rare they are in the corpus, are
    projected to a few numbers. Topics are the centres of such projections,
    fitted on a bounded sample; every document goes to its nearest ones.
    """

    def __init__(self, counts: TermCounts, sample: list[bytes]):
        self.counts = counts
        signs = np.random.default_rng(5).choice(np.array([-1, 1], np.float32), (len(counts.df), DIRECTIONS))
        self.projection = signs * counts.idf[:, None]
        points = np.stack([self._place(*self._terms(ids)) for ids in sample]) if sample else np.eye(DIRECTIONS)[:1]
        self.topics = spherical_centres(points.astype(np.float64), TOPICS).astype(np.float32)

    @staticmethod
    def _terms(ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.frombuffer(ids, np.uint32), return_counts=True)

    def _place(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        place = np.sqrt(times, dtype=np.float32) @ self.projection[terms]
        return place / (np.linalg.norm(place) or 1)

    def key(self, ids: bytes) -> bytes:
        """Documents are sorted by this: the nearest topics, then the rarest terms that another document holds too."""
        terms, times = self._terms(ids)
        near = np.argsort(-(self.topics @ self._place(terms, times)), kind="stable")[:NEAREST_TOPICS]
        shared = self.counts.rank[terms[self.counts.df[terms] > 1]]
        if len(shared) > RAREST:
            shared = np.partition(shared, RAREST)[:RAREST]
        return near.astype(np.uint8).tobytes() + np.sort(shared).astype(">u4").tobytes()


class Bm25Index:
    """Inverted BM25 index over the token ids of one shard of documents, weighted by the whole corpus."""

    def __init__(self, documents: list[np.ndarray], counts: TermCounts, query_terms: int,
                 k1: float = 1.2, b: float = 0.75):
        counted = [np.unique(ids, return_counts=True) for ids in documents]
        sizes = np.array([len(terms) for terms, _ in counted])
        terms = np.concatenate([terms for terms, _ in counted])
        tf = np.concatenate([n for _, n in counted]).astype(np.float32)
        owners = np.repeat(np.arange(len(documents), dtype=np.int32), sizes)
        lengths = np.array([len(ids) for ids in documents], np.float32)
        norm = k1 * (1 - b + b * lengths / counts.mean_length)
        order = np.argsort(terms, kind="stable")
        self.starts = np.searchsorted(terms[order], np.arange(int(terms.max()) + 2))
        here, df = np.diff(self.starts), counts.df
        self.owners = owners[order]
        self.weights = (counts.idf[terms] * tf * (k1 + 1) / (tf + norm[owners]))[order]
        # Each document asks with its rarest terms that another document holds too.
        self.queries = []
        for distinct, _ in counted:
            shared = distinct[here[distinct] > 1]
            if len(shared) > query_terms:
                shared = shared[np.argpartition(df[shared], query_terms)[:query_terms]]
            self.queries.append(shared)
        self.size = len(documents)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents sharing a query term with the seed, best first."""
        query = self.queries[seed]
        if not len(query):
            return query
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in query]
        scores = np.bincount(np.concatenate([self.owners[s] for s in spans]),
                             np.concatenate([self.weights[s] for s in spans]), self.size)
        found = np.flatnonzero((scores > 0) & unused)
        return found[np.argsort(-scores[found], kind="stable")]


def _reading_order(documents: list[np.ndarray], counts: TermCounts, window: int, filled: int,
                   query_terms: int) -> Iterator[int]:
    """Order a shard's documents: each window's seed, then its neighbours until it is full."""
    index = Bm25Index(documents, counts, query_terms)
    unused = np.ones(len(documents), bool)
    seed = 0
    while True:
        while seed < len(documents) and not unused[seed]:
            seed += 1
        if seed == len(documents):
            return
        unused[seed] = False
        yield seed
        filled = (filled + len(documents[seed])) % window
        # A document cut by a window's end opens the next window and seeds it.
        current, queue = seed, iter(index.neighbours(seed, unused))
        while (found := next(queue, None)) is not None:
            unused[found] = False
            yield int(found)
            filled += len(documents[found])
            if filled >= window:
                filled %= window
                current = int(found)
                queue = iter(index.neighbours(current, unused))


def pack_documents(documents: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, end_id: int = 2,
                   window: int = 4096, shard_tokens: int = 1 << 20, query_terms: int = 48) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    The documents are encoded and stored once, and the documents that hold
    each token are counted over the whole corpus. All documents are then sorted
    by topic and rare terms (see ``Layout``), wherever they stood in the input;
    ties are spread by a hash of the id, so no topic or term sends all its
    documents to one task. The sorted partitions are read in shards of about
    ``shard_tokens`` tokens: a document's neighbours can still lie in others.
    A BM25 inverted index over a shard returns the unused neighbours of each
    window's seed document, which fill the window greedily; a document that
    does not fit is cut, and its rest opens and seeds the next window. What is
    left at the end of a partition goes into sequences whose lengths are
    powers of two, which need no padding, so no sequence is padded at all.
    Memory is bounded by a shard or the longest text.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (with the closing ``end_id``), ``sequence_id`` and
    ``offset`` in that sequence. Null and empty texts are packed as the
    closing id alone; rows that repeat an id are packed each on their own.
    ``window`` must be a power of two.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")
    closing = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                ids = [encoder(tokenizer).encode(text or "") + closing for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())],
                                                 ["doc_id", "ids"])

    path = scratch_path(documents.sparkSession, "encoded")
    (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .mapInArrow(encode, "doc_id bigint, ids binary").write.option("compression", "zstd").parquet(path))
    encoded = documents.sparkSession.read.parquet(path)
    counts = TermCounts(encoded)

    share = min(1.0, 1.2 * TOPIC_SAMPLE / max(counts.documents, 1))
    # Long texts are left out of the sample, which comes to the driver; they are placed like all others.
    sampled = encoded.select("ids").where((F.rand(17) < share) & (F.length("ids") <= 4 * window)).limit(TOPIC_SAMPLE)
    layout = documents.sparkSession.sparkContext.broadcast(
        Layout(counts, sampled.toArrow().column("ids").to_pylist()))

    def places(batch: pa.RecordBatch) -> list[bytes]:
        return [layout.value.key(ids.as_buffer()) + mixed.to_bytes(8, "big", signed=True)
                for ids, mixed in zip(batch.column("ids"), batch.column("mixed").to_pylist())]

    def only_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(places(batch), pa.binary())], ["place"])

    # The borders of the partitions come from a few documents for each of them. Spark's own sort would
    # find them by placing every document once more.
    spread = encoded.withColumn("mixed", F.xxhash64("doc_id"))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, PER_PARTITION * partitions / max(counts.documents, 1))
    seen = sorted(row.place for row in
                  spread.where(F.rand(19) < share).mapInArrow(only_places, "place binary").collect())
    borders = [bytes(seen[len(seen) * n // partitions]) for n in range(1, partitions)] if seen else []

    def add_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places(batch)
            parts = pa.array([bisect_right(borders, place) for place in found], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(found, pa.binary()),
                                              parts], ["doc_id", "ids", "place", "part"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        open_pieces: list[tuple] = []  # of the window being filled
        filled = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [field.split()[0] for field in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        def place(shard: list[tuple]) -> Iterator[tuple]:
            nonlocal sequence, open_pieces, filled
            tokens = [np.frombuffer(ids, np.uint32) for _, ids in shard]
            for k in _reading_order(tokens, counts, window, filled, query_terms):
                doc_id, ids = shard[k]
                total, start = len(ids) // 4, 0
                while start < total:
                    length = min(total - start, window - filled)
                    open_pieces.append((doc_id, start, length, ids[4 * start:4 * (start + length)],
                                        total, sequence, filled))
                    start, filled = start + length, filled + length
                    if filled == window:
                        yield from open_pieces
                        sequence, open_pieces, filled = sequence + 1, [], 0

        def tail() -> Iterator[tuple]:
            """Deal the last window's ids to sequences of falling powers of two."""
            left, number, offset = filled, sequence, 0
            room = 1 << left.bit_length() >> 1
            for doc_id, start, length, ids, total, _, _ in open_pieces:
                done = 0
                while done < length:
                    n = min(length - done, room - offset)
                    yield (doc_id, start + done, n, ids[4 * done:4 * (done + n)], total, number, offset)
                    done, offset = done + n, offset + n
                    if offset == room:
                        left, number, offset = left - room, number + 1, 0
                        room = 1 << left.bit_length() >> 1

        shard, size = [], 0
        for batch in batches:
            for part in text_slices(batch, "ids"):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), part.column("ids").to_pylist()):
                    shard.append((doc_id, ids))
                    size += len(ids) // 4
                if size >= shard_tokens:
                    if rows := list(place(shard)):
                        yield batch_of(rows)
                    shard, size = [], 0
        rows = list(place(shard)) if shard else []
        rows += tail()
        if rows:
            yield batch_of(rows)

    placed = spread.mapInArrow(add_place, "doc_id bigint, ids binary, place binary, part int")
    return (placed.repartitionById(partitions, "part").sortWithinPartitions("place")
            .select("doc_id", "ids").mapInArrow(pack, PIECES))
