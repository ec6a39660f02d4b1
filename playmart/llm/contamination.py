"""Benchmark items that stand inside training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import text_bytes, text_slices
from playmart.llm.hashing import SIGNS, shingle_hashes, word_hashes

FOUND = "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint, containment double"


def _shingle_sets(texts: pa.Array, words: int) -> tuple[list[np.ndarray], list[int]]:
    """Each text's shingles, and how many words they have: fewer than ``words`` in a shorter text."""
    data, offsets = text_bytes(texts)
    hashes, bounds = shingle_hashes(data, offsets, words, SIGNS)
    lengths = np.minimum(np.diff(word_hashes(data, offsets, SIGNS)[1]), words)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], lengths.tolist()


class ContainmentIndex:
    """MinHash sketches of items, partitioned by size, that never miss a contained item.

    An item's sketch holds its smallest shingle hashes. Items are partitioned
    by size (powers of two), and a partition's sketches are as long as its
    largest item needs for this: a document that holds ``containment`` of an
    item's shingles lacks too few of them to lack the whole sketch.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], containment: float):
        self.items, self.containment = items, containment
        hashes, owners = [], []
        for place, (_, shingles) in enumerate(items):
            largest = (1 << len(shingles).bit_length()) - 1
            sketch = shingles[:int((1 - containment) * largest + 1e-9) + 1]
            hashes.append(sketch)
            owners.append(np.full(len(sketch), place))
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]
        # Most shingles of a document fall on a prefix that no sketch has.
        self.prefixes = np.zeros(1 << 20, bool)
        self.prefixes[hashes >> np.uint64(44)] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that stand in some sketch."""
        likely = np.flatnonzero(self.prefixes[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        return likely[self.hashes[at] == hashes[likely]]

    def contained(self, hits: np.ndarray, shingles: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Items held by a document, verified on all their shingles."""
        first, last = (np.searchsorted(self.hashes, hits, side=side) for side in ("left", "right"))
        candidates = np.unique(np.concatenate([self.owners[a:b] for a, b in zip(first, last)]))
        for place in candidates:
            item_id, wanted = self.items[place]
            shared = int(np.isin(wanted, shingles).sum())
            if shared >= self.containment * len(wanted) - 1e-9:
                yield item_id, shared, len(wanted), shared / len(wanted)


#: Items by the number of words in their shingles.
Block = dict[int, list[tuple[int, np.ndarray]]]


def _item_blocks(items: DataFrame, words: int, block_bytes: int) -> Iterator[Block]:
    """The items' shingle sets in blocks of bounded size, one block in memory at a time."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets, lengths = _shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), pa.array(lengths, pa.int32()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["item_id", "words", "shingles"])

    block, size = {}, 0
    for row in items.mapInArrow(shingle, "item_id bigint, words int, shingles binary").toLocalIterator():
        if row.shingles:
            block.setdefault(row.words, []).append((row.item_id, np.frombuffer(row.shingles, np.uint64)))
            size += len(row.shingles)
        if size >= block_bytes:
            yield block
            block, size = {}, 0
    if block:
        yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8,
                       block_bytes: int = 64 << 20) -> DataFrame:
    """Find every benchmark item of which a document holds at least ``containment`` of the shingles.

    ``benchmark`` has ``item_id`` and ``text``. Texts are compared as sets of
    ``words``-word shingles, without signs and the case of A-Z. The items are
    the query set: blocks of at most about ``block_bytes`` of their shingles
    are sent to every task, and each block scans all documents once, without
    a shuffle.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``shared_shingles``, ``item_shingles`` and ``containment``. Null and
    wordless texts and items match nothing; an item of fewer than ``words``
    words is one shingle, found wherever its words stand in that order;
    repeated rows are reported each.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
    found = documents.sparkSession.createDataFrame([], FOUND)
    for block in _item_blocks(items, words, block_bytes):
        indexes = {length: ContainmentIndex(own, containment) for length, own in block.items()}
        found = found.unionAll(_scan(documents, indexes))
    return found


def _scan(documents: DataFrame, indexes: dict[int, ContainmentIndex]) -> DataFrame:
    """Look up each document's shingles of every length that the items have, usually just one."""
    sent = documents.sparkSession.sparkContext.broadcast(indexes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in text_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                for words, index in sent.value.items():
                    hashes, bounds = shingle_hashes(data, offsets, words, SIGNS)
                    hits = index.hits(hashes)
                    texts = np.searchsorted(bounds, hits, side="right") - 1
                    for text in np.unique(texts):
                        doc_id = part.column("doc_id")[int(text)].as_py()
                        shingles = hashes[bounds[text]:bounds[text + 1]]
                        rows += [(doc_id, *item) for item in index.contained(hashes[hits[texts == text]], shingles)]
            if rows:
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                    [field.split()[0] for field in FOUND.split(", ")])

    return documents.mapInArrow(search, FOUND)
