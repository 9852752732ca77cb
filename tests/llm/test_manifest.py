"""The Merkle manifest against a plain recursive one."""

import hashlib

from pyspark.sql import functions as F

from rentlake.llm.manifest import folded, manifest, proof, row_digest

SCHEMA = "doc_id long, source string, text string, path string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top of a tree and each leaf's siblings up to it."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    top, above = tree([sha(*run) for run in runs])
    return top, [[(run[:i], run[i + 1 :]), *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:3]))):
        groups.setdefault(row[1], []).append(leaf_of(*row[:3]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree(groups[g]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    out = []
    for g, outer in zip(names, above):
        for leaf, path in zip(groups[g], trees[g][1]):
            siblings = [x for left, right in [*path, *outer] for x in (*left, *right)]
            out.append((leaf, trees[g][0], root, sha(*siblings)))
    return sorted(out)


def with_leaves(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest("doc_id", "source", "text"))


def test_digests_and_proofs_equal_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "ž": 1, "z": 300, **{f"s{i}": 1 for i in range(20)}}
    rows = [(i, g, None if i % 7 == 0 else f"Tekst č {i}", "x") for g, n in sizes.items() for i in range(n)]
    rows += [(5, "b", "Again", "x"), (5, "b", "Again", "x"), (None, "b", None, None)]
    got = manifest(with_leaves(spark, rows), "source", ["doc_id"])
    assert got.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "path"]  # the column ``path`` gave way
    found = got.select("leaf", "subroot", "root", proof(), folded("leaf")).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected(rows)
    assert all(r[4] == r["root"] for r in found)


def test_a_changed_row_shows(spark):
    rows = with_leaves(spark, [(i, "a", f"Text {i}", None) for i in range(40)])
    changed = F.when(F.col("doc_id") == 7, row_digest("doc_id", "source", F.lower("text"))).otherwise(F.col("leaf"))
    found = manifest(rows.withColumn("changed", changed), "source", ["doc_id"]).select("doc_id", (folded("changed") == F.col("root")).alias("same"))
    assert [r.doc_id for r in found.where("not same").collect()] == [7]


def test_empty_table_and_single_row(spark):
    assert manifest(with_leaves(spark, []), "source", ["doc_id"]).count() == 0
    row = manifest(with_leaves(spark, [(1, "a", "", None)]), "source", ["doc_id"]).select("*", proof().alias("proof")).first()
    assert row.root == row.subroot == row.leaf and row.path == [] and row.proof == sha()
