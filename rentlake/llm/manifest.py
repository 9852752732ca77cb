"""Merkle manifests: one digest that fixes every row of a dataset, and a short proof for each row.

The rows of a group, in order, are the leaves of a tree: 16 neighbouring nodes become the
digest of their digests, level by level, until one is left. The groups' digests are the
leaves of one more tree, whose top is the digest of the whole dataset. On each level, lag
and lead columns of fixed offset, masked by a node's slot in its run and by the run's length,
give its siblings. A row and its siblings suffice to compute the top again, so that a
changed row shows without reading any other.

A group's rows are dealt by their place, never by the group, so a group of any size spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.llm.storage import checkpointed

#: Neighbouring nodes that share a parent.
FAN = 16
_PATH = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*(p.cast("binary") for p in parts)), 256)


def row_digest(*columns: Column | str) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; a null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Give each row its place ``at`` in its ``tree``, from 0, and the tree's number of rows ``n``.

    Sorted ranges are numbered on their own; a small table of their sizes then gives each its offset.
    """
    # The ranges must not be drawn anew between counting and numbering, so they are stored.
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = checkpointed(ranges.withColumn("range", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()))
    sizes = ranges.groupBy("tree", "range").agg(F.count("*").alias("size"), F.min("line").alias("first"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("tree", "range", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n"))
    return ranges.join(sizes, ["tree", "range"]).withColumn("at", F.col("line") + F.col("shift")).drop("range", "line", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``up``, the parent's place, and the digests to the ``left`` and ``right`` of each node in its run."""
    nodes = nodes.withColumn("up", F.floor(F.col("at") / FAN))
    slot, run = F.col("at") % FAN, F.least(F.lit(FAN), F.col("n") - F.col("up") * FAN)
    line = Window.partitionBy("tree", "up").orderBy("at")
    left = [F.when(slot >= k, F.lag("node", k).over(line)) for k in range(FAN - 1, 0, -1)]
    right = [F.when(slot + k < run, F.lead("node", k).over(line)) for k in range(1, FAN)]
    return nodes.withColumn("left", F.concat_ws("", *left)).withColumn("right", F.concat_ws("", *right))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level: ``tree``, ``at``, ``n`` and ``node``; a tree's last one has ``n`` 1."""
    levels, widest = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        first = _with_siblings(levels[-1].where("n > 1")).where(F.col("at") % FAN == 0)
        parents = first.select("tree", F.col("up").alias("at"), F.ceil(F.col("n") / FAN).alias("n"), digest(F.col("node"), F.col("right")).alias("node"))
        levels.append(checkpointed(parents))
        widest = -(-widest // FAN)
    return levels


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``path``, their siblings on each level, and what ``tops`` knows of each tree's last node."""
    known = [c for c in tops.columns if c not in ("tree", "path")]
    below = None
    for level in reversed(levels):
        found = level.where("n = 1").join(tops, "tree")
        if below is not None:
            parents = below.select("tree", F.col("at").alias("up"), F.col("path").alias("above"), *known)
            inner = _with_siblings(level.where("n > 1")).join(parents, ["tree", "up"])
            path = F.concat(F.array(F.struct("left", "right")), "above")
            found = found.unionByName(inner.withColumn("path", path).drop("up", "left", "right", "above"))
        below = found
    return below


def manifest(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """The rows with ``subroot``, their group's digest, ``root``, the dataset's, and ``path``.

    ``leaf`` holds each row's digest, as from ``row_digest``. Within a group the leaves follow
    ``order`` and then their digest, nulls first; groups follow their text bytewise, the null
    group first. ``path`` lists the digests left and right of the row's node on each level,
    from its own up to the root. Repeated rows are leaves of their own, an empty table gives
    no rows. Columns of ``rows`` named like the results are replaced.
    """
    results = ("subroot", "root", "path")
    kept = [c for c in rows.columns if c.lower() not in results]
    # A null group is a tree of its own that sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keys = [f"key{i}" for i in range(len(order))]
    leaves = rows.select(F.struct(*kept).alias("row"), tree.alias("tree"), *(F.col(c).alias(k) for c, k in zip(order, keys)), F.col(leaf).alias("node"))
    levels = _levels(_placed(leaves, [*keys, "node"]).drop(*keys))
    subroots = [level.where("n = 1").select("tree", "node") for level in levels]
    groups = subroots[0]
    for level in subroots[1:]:
        groups = groups.union(level)
    groups = groups.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    above = _levels(_placed(groups, ["group"]))
    top = above[-1].where("n = 1").select("tree", F.col("node").alias("root"), F.array().cast(_PATH).alias("path"))
    tops = _paths([above[0].withColumn("subroot", F.col("node")), *above[1:]], top).select(F.col("group").alias("tree"), "subroot", "root", "path")
    return _paths(levels, checkpointed(tops)).select("row.*", *results)


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The dataset's digest as a row's digest and its siblings give it; it differs from ``root`` if the row changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof(path: Column | str = "path") -> Column:
    """One digest of all siblings of a row, level by level, left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))
