"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.storage import checkpointed


#: Links that one task reads at most; small tables of links travel in few tasks and files.
LINKS_PER_TASK = 250_000


def _stars(links: DataFrame, tasks: int, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them and the node itself.

    With ``larger_only`` a node moves its larger neighbours, else itself and its
    smaller ones. A node's minimum is aggregated before it is joined back, so that a
    node with very many links is never gathered in one place.
    """
    pairs = links.select(F.col("node").alias("hub"), F.col("to").alias("near"))
    if larger_only:
        pairs = pairs.union(pairs.select("near", "hub"))
    least = pairs.groupBy("hub").agg(F.min("near").alias("least")).select(F.col("hub").alias("of"), F.least("hub", "least").alias("least"))
    moved = pairs.join(least, F.col("hub") == F.col("of")).coalesce(tasks)
    near = moved.select(F.col("near").alias("node"), F.col("least").alias("to"))
    if larger_only:
        return near.where(moved["near"] > moved["hub"]).distinct().coalesce(tasks)
    return moved.select(F.explode(F.array(F.struct(F.col("near").alias("node"), F.col("least").alias("to")), F.struct(F.col("hub").alias("node"), F.col("least").alias("to")))).alias("link")).select("link.*").where("node <> to").distinct().coalesce(tasks)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    Alternates between moving larger and smaller neighbours until nothing changes; each
    round shortens all chains at once. Links with a null or to the node itself count for
    nothing. Returns no row for nodes without links, and none for an empty table.
    """
    least_tasks = links.sparkSession.sparkContext.defaultParallelism
    current = checkpointed(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    state, count = None, current.count()
    while True:
        tasks = max(least_tasks, count // LINKS_PER_TASK)
        current = checkpointed(_stars(_stars(current.coalesce(tasks), tasks, True), tasks, False))
        count, mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if (count, mark) == state:
            return current.select("node", F.col("to").alias("component"))
        state = (count, mark)
