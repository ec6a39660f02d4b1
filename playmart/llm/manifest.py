"""A Merkle manifest of a corpus: one root digest, and for every document the proof that it is part of it.

Each document's digest is a leaf. Per source, leaves stand in the order of
their ids, and runs of three nodes are hashed into one until a single node
remains; the sources' last nodes are joined the same way into the root.

No task sorts a source to number its leaves. Ids are kept as bitmaps of
32,768 ids, merged across the input by Spark, with the number of ids before
each bitmap. A leaf's slot is that number plus the bits set before its own.
Blocks of 3 ** 8 slots are then filled by slot and reduced eight levels at a
time, so a task holds one block whatever the size of a source.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.ids import with_row_ids
from playmart.session import scratch_path

#: What a leaf is the digest of, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes that are hashed into one.
RUN = 3
#: Levels that one task reduces at once; it then holds RUN ** LEVELS nodes.
LEVELS = 8
#: A bitmap holds 2 ** 15 ids, the size of Spark's bitmap functions.
ID_BITS = 15
#: The bitmap of rows without an id, before all others.
NO_ID = -(1 << 49)


def leaf_digest(text: Column) -> Column:
    """The digest of a document's fields, each with its length in bytes, ``-`` for null."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(text if name == "text" else F.col(name)) for name in LEAF_COLUMNS)), 256)


def _id_bitmaps(ids: DataFrame) -> DataFrame:
    """``tree``, ``chunk``, ``bits``, ids before the bitmap (``earlier``) and ids of the whole tree (``size``).

    Ids before a bitmap are summed over three widths of id ranges, so no
    window holds more than 2 ** 17 rows, however the ids are spread.
    """
    path = scratch_path(ids.sparkSession, "id-bitmaps")
    ids.groupBy("tree", "chunk").agg(F.bitmap_construct_agg("bit").alias("bits")).write.parquet(path)
    bitmaps = ids.sparkSession.read.parquet(path)
    counts = bitmaps.select("tree", "chunk", F.bitmap_count("bits").alias("n"), F.shiftright("chunk", 17).alias("wide"),
                            F.shiftright("chunk", 33).alias("widest"))

    def before(rows: DataFrame, within: list[str], key: str) -> DataFrame:
        window = Window.partitionBy(*within).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(f"before_{key}", F.coalesce(F.sum("n").over(window), F.lit(0))).drop("n")

    wide = counts.groupBy("tree", "widest", "wide").agg(F.sum("n").alias("n"))
    widest = wide.groupBy("tree", "widest").agg(F.sum("n").alias("n"))
    sizes = widest.groupBy("tree").agg(F.sum("n").alias("size"))
    placed = (before(counts, ["tree", "wide"], "chunk")
              .join(before(wide, ["tree", "widest"], "wide"), ["tree", "widest", "wide"])
              .join(before(widest, ["tree"], "widest"), ["tree", "widest"]).join(sizes, "tree")
              .select("tree", "chunk", "size",
                      (F.col("before_chunk") + F.col("before_wide") + F.col("before_widest")).alias("earlier")))
    return bitmaps.join(placed, ["tree", "chunk"])


def _slot() -> Column:
    """An id's place in its tree: the ids before its bitmap and the bits before its own."""
    byte = F.shiftright("bit", 3)
    own = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    lower = F.expr("shiftleft(1, cast(bit & 7 as int)) - 1")
    return F.col("earlier") + F.bitmap_count(F.substring("bits", F.lit(1), byte)) + F.bit_count(own.bitwiseAND(lower))


def _join(run: list[str]) -> str:
    return hashlib.sha256("".join(run).encode()).hexdigest()


def _height(size: int) -> int:
    height = 0
    while size > 1:
        size, height = -(-size // RUN), height + 1
    return height


def _fill(table: pa.Table, steps: int) -> tuple[np.ndarray, list[list[str]], list[list[str]]]:
    """Put a block's nodes in their slots and reduce it to one node.

    Returns each row's slot in the block, the distinct digests of every slot,
    and the nodes level by level.
    """
    slots = table.column("slot").to_numpy() % RUN ** steps
    cells: list[list[str]] = [[] for _ in range(int(slots.max()) + 1)]
    for slot, digest in zip(slots.tolist(), table.column("digest").to_pylist()):
        cells[slot].append(digest)
    cells = [sorted(set(cell)) for cell in cells]
    levels = [[cell[0] if len(cell) == 1 else _join(cell) for cell in cells]]
    for _ in range(min(steps, _height(table.column("size")[0].as_py()))):
        nodes = levels[-1]
        levels.append([_join(nodes[at:at + RUN]) for at in range(0, len(nodes), RUN)])
    return slots, cells, levels


def _siblings(nodes: list[str]) -> list[str]:
    """For each node of a run, the run with ``*`` in the node's place."""
    return ["".join("*" if at == own else node for at, node in enumerate(nodes)) for own in range(len(nodes))]


def _reduce(table: pa.Table, steps: int) -> pa.Table:
    top, block = _fill(table, steps)[2][-1][0], RUN ** steps
    return pa.table({"tree": table.column("tree")[:1], "slot": [table.column("slot")[0].as_py() // block],
                     "size": [-(-table.column("size")[0].as_py() // block)], "digest": [top]})


def _prove(table: pa.Table, above: pa.Table, steps: int) -> pa.Table:
    """Give every node of a block its proof: the steps inside the block, then those of the block's own node."""
    slots, cells, levels = _fill(table, steps)
    proofs = [above.column("proof")[0].as_py()]
    for nodes in reversed(levels[:-1]):
        runs = [run for at in range(0, len(nodes), RUN) for run in _siblings(nodes[at:at + RUN])]
        proofs = [[run, *proofs[at // RUN]] for at, run in enumerate(runs)]
    shared = {slot: dict(zip(cell, _siblings(cell))) for slot, cell in enumerate(cells) if len(cell) > 1}
    own = [[shared[slot][digest], *proofs[slot]] if slot in shared else proofs[slot]
           for slot, digest in zip(slots.tolist(), table.column("digest").to_pylist())]
    subroot = above.column("subroot")[0].as_py()
    return table.drop_columns(["size", "block"]).append_column(
        "subroot", pa.array([subroot] * len(own), pa.string())).append_column(
        "proof", pa.array(own, pa.list_(pa.string())))


def _by_block(nodes: DataFrame, steps: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("slot") / RUN ** steps))


def _grow(nodes: DataFrame, steps: int) -> list[DataFrame]:
    """Reduce trees some levels at a time; returns the nodes given, those left after each step, and last one a tree."""
    levels = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or size > 1:
        path = scratch_path(nodes.sparkSession, "manifest-nodes")
        (_by_block(levels[-1].select("tree", "slot", "size", "digest"), steps).groupBy("tree", "block")
         .applyInArrow(lambda table: _reduce(table, steps), "tree string, slot bigint, size bigint, digest string").write.parquet(path))
        levels.append(nodes.sparkSession.read.parquet(path))
        size = -(-size // RUN ** steps)
    return levels


def _descend(levels: list[DataFrame], proofs: DataFrame, steps: int) -> DataFrame:
    """Carry the proofs of the trees' last nodes (``tree``, ``slot``, ``subroot``, ``proof``) down to the first ones."""
    for nodes in reversed(levels[:-1]):
        kept = [f"{name} {kind}" for name, kind in nodes.dtypes if name != "size"]
        above = proofs.select("tree", F.col("slot").alias("block"), "subroot", "proof")
        proofs = _by_block(nodes, steps).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
            lambda table, parent: _prove(table, parent, steps), ", ".join([*kept, "subroot string", "proof array<string>"]))
    return proofs


def build_manifest(documents: DataFrame, found_text: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """Every document's ``leaf``, its source's ``subroot``, the ``root``, and its ``proof``.

    ``proof`` lists the runs from the leaf up to the root, each with ``*``
    where the node below belongs; ``fold_proof`` follows it. ``found_leaf`` is
    the digest with ``found_text`` in place of the text, such as the text of a
    later delivery that is to be checked. A task reduces ``levels`` levels of a
    tree at once.

    Null fields have a digest of their own, a null source comes before all
    others, and a null id before all ids. Rows with the same source and id
    take one slot: equal rows are one leaf, and different ones a run of their
    own in the order of their digests. Every row is returned. Other columns
    are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    doc_id = F.col("doc_id").cast("bigint")
    keyed = [F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
             F.coalesce(F.shiftright(doc_id, ID_BITS), F.lit(NO_ID)).alias("chunk"),
             F.coalesce(doc_id.bitwiseAND(F.lit((1 << ID_BITS) - 1)), F.lit(0)).cast("int").alias("bit")]
    bitmaps = _id_bitmaps(documents.select(*keyed))
    text = F.col("text")
    leaves = documents.select(*keyed, doc_id.alias("doc_id"), leaf_digest(text).alias("digest"),
                              leaf_digest(text if found_text is None else found_text).alias("found_leaf"))
    distinct = leaves.groupBy(*leaves.columns).agg(F.count("*").alias("copies"))
    path = scratch_path(spark, "manifest-leaves")
    (distinct.join(bitmaps, ["tree", "chunk"])
     .select("tree", _slot().alias("slot"), "size", "digest", "doc_id", "found_leaf", "copies").write.parquet(path))
    sources = _grow(spark.read.parquet(path), levels)

    subroots = with_row_ids(sources[-1].select("digest", F.col("tree").alias("source")).orderBy("source"), "slot", 0)
    corpus = _grow(subroots.withColumns({"tree": F.lit(""), "size": F.lit(subroots.count()).cast("bigint")}), levels)
    top = corpus[-1].first()
    root = F.lit(top.digest if top else None).cast("string")
    start = corpus[-1].select("tree", "slot", F.lit(None).cast("string").alias("subroot"),
                              F.array().cast("array<string>").alias("proof"))
    of_sources = _descend(corpus, start, levels).select(F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("slot"),
                                                F.col("digest").alias("subroot"), "proof")
    proven = _descend(sources, of_sources, levels).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof", "found_leaf")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof: each run is hashed with the node so far in its place."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.replace(run, F.lit("*"), node), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of a proof's sibling nodes, from the leaf up and from left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit("*"), F.lit("")), 256)
