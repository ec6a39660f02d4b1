"""The manifest against a tree built leaf by leaf, on small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from playmart.llm import manifest

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string, slot int"


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return joined(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def grow(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][at:at + 3]) for at in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, at):
    found = ""
    for nodes in levels[:-1]:
        start = at - at % 3
        found += "".join(node for n, node in enumerate(nodes[start:start + 3], start) if n != at)
        at //= 3
    return found


def check(spark, rows, levels_at_once):
    proven = manifest.build_manifest(spark.createDataFrame(rows, COLUMNS).repartition(3), F.upper("text"), levels_at_once)
    found = proven.withColumns({"digest": manifest.proof_digest(F.col("proof")),
                                "folded": manifest.fold_proof(F.col("leaf"), F.col("proof")),
                                "other": manifest.fold_proof(F.col("found_leaf"), F.col("proof"))}).collect()
    assert len(found) == len(rows)
    sources = sorted({row[1] for row in rows}, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: sorted((row for row in rows if row[1] == source), key=lambda row: (row[0] is not None, row[0] or 0))
             for source in sources}
    levels = {source: grow([leaf_of(row) for row in tree]) for source, tree in trees.items()}
    top = grow([levels[source][-1][0] for source in sources])
    by_leaf = {row.leaf: row for row in found}
    for number, source in enumerate(sources):
        for at, row in enumerate(trees[source]):
            own = by_leaf[leaf_of(row)]
            assert (own.doc_id, own.subroot, own.root) == (row[0], levels[source][-1][0], top[-1][0])
            assert own.digest == joined(siblings(levels[source], at) + siblings(top, number))
            assert own.folded == own.root
            assert (own.other == own.root) == (row[4] == (row[4] and row[4].upper()))


@pytest.mark.parametrize("levels_at_once", [1, 2, 8])
def test_every_proof_leads_to_the_root(spark, levels_at_once):
    ids = [*range(-3, 40), 32767, 32768, 32769, 5_000_000_000, -(1 << 63), (1 << 63) - 1, None]
    rows = [(n, "big", "en", at, f"text {at}\n", 0) for at, n in enumerate(ids)]
    rows += [(100 + n, source, None, None, text, 0) for n, (source, text) in enumerate(
        [("é", "UPPER"), (None, None), ("", ""), ("Z", "z" * 70000), ("é", "b"), (None, "c"), ("z", "1")])]
    check(spark, rows, levels_at_once)


def test_rows_that_share_an_id_share_a_slot(spark):
    same, other = (7, "a", "en", 1, "x", 0), (7, "a", "en", 1, "y", 0)
    rows = spark.createDataFrame([same, same, other, (8, "a", "en", 1, "x", 0)], COLUMNS)
    proven = manifest.build_manifest(rows)
    folded = proven.withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(row.leaf for row in folded) == sorted(map(leaf_of, [same, same, other, (8, "a", "en", 1, "x")]))
    pair = joined(*sorted([leaf_of(same), leaf_of(other)]))
    assert {row.root for row in folded} == {row.folded for row in folded} == {joined(pair, leaf_of((8, "a", "en", 1, "x")))}


def test_an_empty_table_has_no_rows(spark):
    assert manifest.build_manifest(spark.createDataFrame([], COLUMNS)).count() == 0
