"""Groups of documents linked by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import text_bytes, text_slices
from playmart.llm.hashing import mix, shingle_hashes
from playmart.operators.components import connected_components
from playmart.session import scratch_path

#: Shingle occurrences are counted in this many counters, whatever the size of the corpus.
COUNTERS = 1 << 20
SLICES = 64
#: Bits of a set's parities, in words of 64, and of the wide ones that sets of more shingles than WIDE_FROM have too.
PARITY_WORDS = 8
WIDE_WORDS = 128
WIDE_FROM = 1000
#: Places of the table that tells which texts may be needed, whatever the size of the corpus (8 MB).
PLACES = 1 << 26


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _shingle_sets(part: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    hashes, bounds = shingle_hashes(*text_bytes(part.column("text")), words)
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield np.unique(hashes[start:end])


def _crowding(documents: DataFrame, words: int) -> np.ndarray:
    """How much more often than usual the shingles of each counter occur, as steps of a logarithm.

    Counters that hold only rare shingles are all at step 0. The steps order
    shingles, which decides how much work the join has but not what it finds.
    """
    width = COUNTERS // SLICES

    def rows(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(totals.keys(), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
            ["slice", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                hashes, _ = shingle_hashes(*text_bytes(part.column("text")), words)
                counts += np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        yield rows({n: counts[n * width:(n + 1) * width] for n in range(SLICES)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                totals[n] = totals.get(n, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield rows(totals)

    schema = "slice int, counts binary"
    summed = documents.select("text").mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema)
    total = np.zeros(COUNTERS)
    for row in summed.toLocalIterator():
        total[row.slice * width:(row.slice + 1) * width] = np.frombuffer(row.counts, np.int64)
    usual = 2 * np.median(total) + 8
    return np.floor(2 * np.log2(np.maximum(total / usual, 1))).astype(np.uint8)


def _prefixes(documents: DataFrame, words: int, percent: int, crowding: np.ndarray) -> DataFrame:
    """Each document's set size, a fingerprint of its set, its rarest shingles in a common order, and parities.

    Two sets of the wanted similarity share a shingle among their first
    n - ceil(n * percent / 100) + 1, and two shingles with one more. Each
    parity bit tells whether the set has an odd number of the shingles that
    hash to it, so two sets differ in at least as many shingles as bits. Large
    sets fill ``parity`` evenly and are told apart by ``wide``.
    """
    sent = documents.sparkSession.sparkContext.broadcast(crowding)
    names = [f"w{n}" for n in range(PARITY_WORDS)]

    def parity(shingles: np.ndarray, words_of_64: int) -> np.ndarray:
        bits = 64 * words_of_64
        odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = sent.value.astype(np.uint64) << np.uint64(56)
        for batch in batches:
            for part in text_slices(batch):
                sizes, low, high, prefixes, parities, wide = [], [], [], [], [], []
                for shingles in _shingle_sets(part, words):
                    n = len(shingles)
                    keys = np.sort(steps[(shingles >> np.uint64(44)).astype(np.int64)] | shingles >> np.uint64(8))
                    sizes.append(n)
                    low.append(shingles.sum(dtype=np.uint64).astype(np.int64))
                    high.append(mix(shingles).sum(dtype=np.uint64).astype(np.int64))
                    prefixes.append(keys[:n + 2 - -(-n * percent // 100)].astype(np.int64))
                    parities.append(parity(shingles, PARITY_WORDS))
                    wide.append(parity(shingles, WIDE_WORDS) if n > WIDE_FROM else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()),
                     pa.array(high, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                     pa.StructArray.from_arrays([pa.array(word) for word in np.array(parities).T], names),
                     pa.array(wide, pa.list_(pa.int64()))],
                    ["doc_id", "n", "low", "high", "prefix", "parity", "wide"])

    return documents.mapInArrow(order, "doc_id bigint, n bigint, low bigint, high bigint, prefix array<bigint>, "
                                f"parity struct<{', '.join(f'{name}: bigint' for name in names)}>, wide array<bigint>")


def _prefix_length(n: Column, percent: int) -> Column:
    return (n + 1 - F.ceil(n * percent / 100)).cast("int")


def light_boundary(percent: int, list_length: float) -> int:
    """The largest set size for which pairs of prefix shingles cost less than scanning inverted lists.

    A set with a prefix of p shingles has p * (p + 1) / 2 pairs in its
    extended prefix, against p lists of ``list_length`` entries on average.
    """
    n = 2
    while n + 2 - -(-(n + 1) * percent // 100) <= 2 * list_length - 1 and n < 10_000:
        n += 1
    return n


def _postings(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """What similar sets meet by: ``key``, with the set's id, size and the shingle's place in its order.

    Small sets list every pair of shingles of their prefix and meet other
    small sets through equal pairs. Large sets, and small ones that may
    resemble a large one, stand in the inverted list of each prefix shingle.
    """
    length = _prefix_length(F.col("n"), percent)
    large = (sets.where(F.col("n") >= F.lit(boundary + 1) * percent / 100)
             .select("doc_id", "n", F.posexplode(F.slice("prefix", F.lit(1), length)).alias("place", "key")))
    pairs = F.flatten(F.transform("prefix", lambda a, i: F.transform(
        F.slice("prefix", i + 2, F.size("prefix")), lambda b: F.xxhash64(a, b))))
    small = (sets.where(F.col("n").between(2, boundary))
             .select("doc_id", "n", F.lit(0).alias("place"), F.explode(pairs).alias("key")))
    return large.unionByName(small)


def _differing(one: str, other: str) -> Column:
    """In how many bits two sets' parities differ; the sets differ in as many shingles at least."""
    return sum(F.bit_count(F.col(f"{one}.w{k}").bitwiseXOR(F.col(f"{other}.w{k}"))) for k in range(PARITY_WORDS))


def _within(differing: Column, shingles: Column, percent: int) -> Column:
    """Whether sets of so many ``shingles`` together can be similar with that many in one of them only."""
    return differing * (100 + percent) <= shingles * (100 - percent)


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose parities leave room for the similarity wanted."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"{name}_n"),
                           F.col("parity").alias(f"{name}_parity"), F.col("wide").alias(f"{name}_wide"))

    shingles = F.col("a_n") + F.col("b_n")
    wide = F.aggregate(F.zip_with("a_wide", "b_wide", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0),
                       lambda total, bits: total + bits)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_within(_differing("a_parity", "b_parity"), shingles, percent)
                   & F.coalesce(_within(wide, shingles, percent), F.lit(True)))
            .select("a", "b"))


def _sets_of(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents whose ids are in ``wanted``, and of a few others.

    A table of fixed size, with a bit for the hash of each wanted id, lets most
    other texts end where they are read, so no text is shuffled. Joins with the
    wanted pairs drop the sets of those that share a bit.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES)) + 1
    table = np.zeros(PLACES // 8, np.uint8)
    marked = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    for row in marked.toLocalIterator():
        table[(row.part - 1) * len(row.bits):row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    sent = documents.sparkSession.sparkContext.broadcast(table)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy() - 1
            marks = sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
            for part in text_slices(batch.filter(pa.array(marks.astype(bool)))):
                sets = [s.astype(np.int64) for s in _shingle_sets(part, words)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                                 ["doc_id", "shingles"])

    return (documents.select("doc_id", "text", place.alias("place"))
            .mapInArrow(shingle, "doc_id bigint, shingles array<bigint>"))


def _linked(documents: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    sets = _stored(_sets_of(documents, wanted, words), "shingle-sets")
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
            .where(100 * shared >= percent * union).select("a", "b"))


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of other characters than ASCII white space, with A-Z as
    a-z; a document's set holds its distinct ``words``-word shingles, or all
    its words as one if there are fewer. Links are exact, up to collisions of
    64-bit hashes, and groups are what links connect.

    Equal sets are first reduced to one representative. Representatives meet
    by a size-aware join: small sets through pairs of their rarest shingles,
    large ones through inverted lists, with the boundary where the costs
    cross. All sets under one key are compared with a single leader, and only
    those it does not link meet each other, so a large group of copies costs
    one comparison each rather than one per pair.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the group's
    smallest id. Null texts and texts without words have no shingles and stay
    alone, as do rows without an id; rows that repeat an id are reported each.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sketches = _stored(_prefixes(documents, words, percent, _crowding(documents, words)), "shingle-prefixes")
    filled = sketches.where("n > 0 and doc_id is not null")
    same = ["n", "low", "high"]
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    sets = (filled.groupBy(*same).agg(F.min_by("prefix", "doc_id").alias("prefix"), F.min("doc_id").alias("doc_id")))
    count, distinct = filled.agg(F.approx_count_distinct(F.xxhash64(*same)),
                                 F.approx_count_distinct(F.element_at("prefix", 1))).first()
    postings = _postings(sets, percent, light_boundary(percent, count / max(distinct, 1)))
    # Most shingles stand in one document only; their lists end here.
    leaders = (postings.groupBy("key")
               .agg(F.count("*").alias("members"), F.min(F.struct("place", "doc_id", "n")).alias("leader"))
               .where("members > 1"))
    crowded = _stored(postings.join(leaders, "key").select(
        "key", "members", "doc_id", "n", "place", F.col("leader.doc_id").alias("leader"),
        F.col("leader.n").alias("leader_n"), F.col("leader.place").alias("leader_place")), "shingle-lists")

    def may_link(n: str, other_n: str, place: str, other_place: str) -> Column:
        """Sizes and places in the common order leave room for the shared shingles needed."""
        needed = F.ceil((F.col(n) + F.col(other_n)) * percent / (100 + percent) - 1e-9)
        return (F.col(n) - F.col(place) >= needed) & (F.col(other_n) - F.col(other_place) >= needed)

    first = (crowded.where((F.col("doc_id") != F.col("leader")) & may_link("n", "leader_n", "place", "leader_place"))
             .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct())
    likely = _stored(_likely(first, sketches, percent), "shingle-pairs")
    links = _stored(_linked(documents, likely, words, percent), "shingle-links")
    groups = connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))

    # Within a list, members that the leader's group lacks may still link with any other.
    group_of = groups.select(F.col("node").alias("doc_id"), F.col("component"))
    rest = (crowded.where("members > 2 and doc_id <> leader").join(group_of, "doc_id", "left")
            .join(sketches.select("doc_id", "parity"), "doc_id")
            .join(groups.select(F.col("node").alias("leader"), F.col("component").alias("leader_group")), "leader", "left")
            .select("key", "doc_id", "n", "place", "parity", F.coalesce("component", "doc_id").alias("component"),
                    F.coalesce("leader_group", "leader").alias("leader_group")))
    outside = rest.where("component <> leader_group")
    others = rest.select("key", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "n", "place", "parity", "component")),
                         (F.col("component") == F.col("leader_group")).alias("inside"))
    second = (outside.join(others, "key")
              .where((F.col("component") != F.col("other_component"))
                     & (F.col("inside") | (F.col("doc_id") < F.col("other_doc_id")))
                     & may_link("n", "other_n", "place", "other_place")
                     & _within(_differing("parity", "other_parity"), F.col("n") + F.col("other_n"), percent))
              .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))
              .distinct())
    likely = _stored(_likely(second, sketches, percent), "shingle-pairs")
    more = _linked(documents, likely, words, percent)
    joined = groups.select(F.col("node").alias("u"), F.col("component").alias("v")).unionAll(more)
    final = connected_components(joined).select(F.col("node").alias("class_id"), "component")
    # Every document takes its class's group; classes without links are groups themselves.
    named = classes.join(final, "class_id", "left").select(*same, F.coalesce("component", "class_id").alias("group"))
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return (sketches.join(named, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), group.alias("component_id")))
