"""Passages that repeat within or across documents, found byte by byte and removed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import text_bytes, text_slices
from playmart.llm.hashing import mix, prefix_hashes
from playmart.session import scratch_path

#: Bytes of the anchor that equal passages share.
ANCHOR = 24
#: Contexts handled together in one task.
BUCKET = 40_000
#: Contexts laid out, or compared with their neighbours, at a time.
ALIGNED = 4096


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages of ``length`` bytes that have the same anchor.

    A passage's anchor is its ``ANCHOR`` bytes of smallest hash, the first of
    equals, so equal passages have equal anchors at equal places. Returns each
    run's text, first and last passage start, anchor place and anchor hash.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums, inverse = prefix_hashes(data.astype(np.uint64) + np.uint64(1))
    grams = len(data) - ANCHOR + 1
    hashes = mix((sums[ANCHOR:] - sums[:grams]) * inverse[:grams])
    low = np.uint64(0xFFFFFFFF)
    least, width, span = hashes & ~low | np.arange(grams, dtype=np.uint64), 1, length - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(at)]
    fits = np.flatnonzero(np.arange(len(at)) + length <= offsets[text + 1])
    text, at = text[fits], at[fits]
    first = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(first[1:], len(fits))[:len(first)] - 1
    return text[first], fits[first], fits[last], at[first], hashes[at[first]].view(np.int64)


def with_copies(documents: DataFrame) -> DataFrame:
    """Add ``doc_copy``, which tells rows of the same ``doc_id`` apart.

    Rows whose id stands alone get 0. The others are sorted by id and text,
    numbered in that order and stored, so that a row keeps its number however
    often it is read; an id that very many rows hold is spread over tasks.
    """
    spark = documents.sparkSession
    ids = documents.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.count("*").alias("n"))
    path = scratch_path(spark, "repeated-ids")
    ids.where("n > 1 and doc_id is not null").select("doc_id").write.parquet(path)
    shared = spark.read.parquet(path)
    if shared.isEmpty():
        return documents.withColumn("doc_copy", F.lit(0).cast("bigint"))
    rows = scratch_path(spark, "copies")
    (documents.join(shared, "doc_id", "left_semi").withColumn("doc_copy", F.monotonically_increasing_id())
     .sort("doc_id", F.xxhash64("text"), "doc_copy")
     .withColumn("doc_copy", F.monotonically_increasing_id()).write.parquet(rows))
    alone = documents.join(shared, "doc_id", "left_anti").withColumn("doc_copy", F.lit(0).cast("bigint"))
    return alone.unionByName(spark.read.parquet(rows))


def _anchor_rows(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                text, first, last, at, hashes = _anchors(data, offsets, length)
                begin = offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), part.column("doc_id").take(pa.array(text)),
                     part.column("doc_copy").take(pa.array(text)), pa.array(first - begin),
                     pa.array((last - first).astype(np.int16)), pa.array((at - first).astype(np.int16))],
                    ["anchor", "doc_id", "doc_copy", "start", "more", "before"])

    return documents.mapInArrow(
        find, "anchor bigint, doc_id bigint, doc_copy bigint, start bigint, more smallint, before smallint")


def _lowest_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first..last]`` for each pair of places, both included."""
    table = [values]
    while 2 << len(table) - 1 <= len(values):
        half = 1 << len(table) - 1
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    levels = np.log2(last - first + 1).astype(np.int64)
    out = np.empty(len(first), values.dtype)
    for level in np.unique(levels):
        some = levels == level
        out[some] = np.minimum(table[level][first[some]], table[level][last[some] + 1 - (1 << level)])
    return out


def repeated_starts(contexts: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Which wanted passages stand in an earlier row too.

    ``contexts`` holds one text per row, all aligned by their anchors;
    ``wanted[i, j]`` tells whether row i's passage from column j counts. The
    rows' suffixes from the last such column are sorted, and then extended
    backwards one column at a time, all at once: sorting them by the letter
    before keeps them in order (a Burrows-Wheeler transform of aligned texts),
    and common prefixes of neighbours grow by one or end. They are followed up
    to ``length`` only, since neighbours that share so much hold equal passages.
    """
    rows, columns = wanted.shape
    tails = np.ascontiguousarray(contexts[:, columns - 1:columns - 1 + length])
    order = np.argsort(tails.view(f"S{length}").ravel(), kind="stable")
    common = np.zeros(rows, np.uint8)
    for some in range(1, rows, ALIGNED):
        part = slice(some, some + ALIGNED)
        differs = tails[order[part]] != tails[order[some - 1:rows - 1][:ALIGNED]]
        common[part] = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    del tails
    repeated = np.zeros_like(wanted)
    for column in range(columns - 1, -1, -1):
        if column < columns - 1:
            letters = contexts[order, column]
            moved = np.argsort(letters, kind="stable")
            same = np.flatnonzero(letters[moved[1:]] == letters[moved[:-1]]) + 1
            grown = np.zeros(rows, np.uint8)
            lowest = _lowest_between(common, moved[same - 1] + 1, moved[same])
            grown[same] = np.minimum(lowest, length - 1) + 1
            order, common = order[moved], grown
        counts = wanted[order, column]
        groups = np.flatnonzero(common < length)
        earliest = np.minimum.reduceat(np.where(counts, order, rows), groups)
        earliest = np.repeat(earliest, np.diff(np.append(groups, rows)))
        repeated[order, column] = counts & (order > earliest)
    return repeated


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """Bytes of ``documents`` covered by a ``length``-byte passage that also starts earlier.

    Rows are told apart by ``doc_id`` and ``doc_copy``. Earlier means in a row
    where these are smaller, or before in the same one. Returns both with
    ``start`` and ``end``; spans may overlap or touch.

    Passages meet through anchors that their own bytes choose. Anchors that
    occur once end there; the others' surroundings (under two passages long)
    are dealt to tasks by anchor and compared by backward extension.
    """
    if not ANCHOR < length < 256:
        raise ValueError(f"length must be above {ANCHOR} and below 256")
    spark = documents.sparkSession
    columns = length - ANCHOR + 1
    anchors = _anchor_rows(documents, length)
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    path = scratch_path(spark, "repeated-anchors")
    anchors.join(repeated, "anchor").write.option("compression", "zstd").parquet(path)
    found = spark.read.parquet(path)
    buckets = found.count() // BUCKET + 1
    by_document = found.groupBy("doc_id", "doc_copy").agg(
        F.collect_list(F.struct("anchor", "start", "more", "before")).alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                lists = pc.fill_null(part.column("anchors"), [])
                rows = lists.flatten()
                texts = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                start, more, before = (rows.field(name).to_numpy().astype(np.int64)
                                       for name in ("start", "more", "before"))
                begin = offsets[texts] + start
                size = more + length
                ends = np.concatenate([[0], np.cumsum(size)])
                taken = data[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
                context = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(size), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(taken)])
                yield pa.RecordBatch.from_arrays(
                    [rows.field("anchor"), part.column("doc_id").take(pa.array(texts)),
                     part.column("doc_copy").take(pa.array(texts)), rows.field("start"),
                     rows.field("before"), context.cast(pa.binary())],
                    ["anchor", "doc_id", "doc_copy", "start", "before", "context"])

    # All documents are joined, as in remove_repeats, so that their texts are shuffled once for both.
    contexts = (documents.join(by_document, ["doc_id", "doc_copy"], "left")
        .select("doc_id", "doc_copy", "text", "anchors").mapInArrow(
        cut, "anchor bigint, doc_id bigint, doc_copy bigint, start bigint, before smallint, context binary")
        .withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets))))

    def compare(table: pa.Table) -> pa.Table:
        before = table.column("before").to_numpy().astype(np.int64)
        doc_id, copy, start = (table.column(name).to_numpy() for name in ("doc_id", "doc_copy", "start"))
        order = np.lexsort((start + before, copy, doc_id))
        before, doc_id, copy, start = before[order], doc_id[order], copy[order], start[order]
        context = table.column("context").combine_chunks().cast(pa.large_binary()).take(pa.array(order))
        ends = np.frombuffer(context.buffers()[1], np.int64, len(context) + 1)
        size = np.diff(ends)
        letters = np.frombuffer(context.buffers()[2] or b"", np.uint8)
        aligned = np.zeros((len(order), columns - 1 + length), np.uint8)
        for some in range(0, len(order), ALIGNED):
            part = slice(some, some + ALIGNED)
            first, last = ends[some], ends[min(some + ALIGNED, len(order))]
            row = np.repeat(np.arange(len(size[part])), size[part])
            column = np.arange(first, last) - np.repeat(ends[:-1][part] - (columns - 1 - before[part]), size[part])
            aligned[part][row, column] = letters[first:last]
        del context, letters
        place = np.arange(columns)[None, :]
        first = (columns - 1 - before)[:, None]
        wanted = (place >= first) & (place <= first + (size - length)[:, None])
        hits = np.pad(repeated_starts(aligned, wanted, length), ((0, 0), (1, 1))).astype(np.int8)
        change = np.diff(hits, axis=1)
        row, begin = np.nonzero(change == 1)
        _, end = np.nonzero(change == -1)
        base = start[row] - (columns - 1 - before[row])
        return pa.table([doc_id[row], copy[row], base + begin, base + end - 1 + length],
                        ["doc_id", "doc_copy", "start", "end"])

    return contexts.groupBy("bucket").applyInArrow(compare, "doc_id bigint, doc_copy bigint, start bigint, end bigint")


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated passages of ``length`` bytes or more, keeping the first of each.

    Returns ``doc_id``, ``doc_copy``, ``n_bytes`` of the UTF-8 text, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` of the remaining bytes
    and ``kept``, their text without letters that lost a byte. Whether a passage repeats is judged on the input, not on
    what is left. Null and short texts keep all they have. Rows that share an
    id are documents of their own, told apart by ``doc_copy``: that of
    ``with_copies``, unless the input has it already. Rows without an id are
    left as they are.
    """
    if "doc_copy" not in documents.columns:
        documents = with_copies(documents.select("doc_id", "text"))
    documents = documents.select(F.col("doc_id").cast("bigint"), "doc_copy", F.col("text").cast("string"))
    spans = (repeated_spans(documents, length).groupBy("doc_id", "doc_copy")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                rows = []
                for k, spans in enumerate(part.column("spans")):
                    text = data[offsets[k]:offsets[k + 1]]
                    edges = np.zeros(len(text) + 1, np.int64)
                    if spans.is_valid:
                        np.add.at(edges, spans.values.field("start").to_numpy(), 1)
                        np.add.at(edges, spans.values.field("end").to_numpy(), -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    kept = text[~gone].tobytes()
                    runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                    rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(),
                                 kept.decode(errors="ignore")))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("doc_copy"), *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))],
                    ["doc_id", "doc_copy", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return documents.join(spans, ["doc_id", "doc_copy"], "left").select("doc_id", "doc_copy", "text", "spans").mapInArrow(
        keep, "doc_id bigint, doc_copy bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept string")
