"""Change feed between two states of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
DELETE = "delete"
UPDATE_PRE = "update_preimage"
UPDATE_POST = "update_postimage"


def changes(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Rows inserted, updated (old and new image) or deleted from ``before`` to ``after``.

    Both sides hold one row per key. Rows are compared on ``columns`` (default:
    every column of ``before``), NULL equal to NULL. The output has
    ``change_type`` followed by ``columns``; equal rows give nothing, so
    applying the feed to ``before`` yields ``after``.

    One full outer join on the keys; when both states come from a per-key
    operator they are already partitioned on the keys and the join adds no
    shuffle of its own.
    """
    cols = list(columns) if columns is not None else list(before.columns)
    for k in keys:
        if k not in cols:
            cols.insert(0, k)
    b = before.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.struct(*cols).alias("__b"))
    a = after.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.struct(*cols).alias("__a"))
    on = [f"__k_{k}" for k in keys]
    j = b.join(a, on, "full_outer")

    only_after = F.col("__b").isNull()
    only_before = F.col("__a").isNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"__b.{c}").eqNullSafe(F.col(f"__a.{c}"))
    changed = ~only_after & ~only_before & ~same

    def image(kind: str, side: str):
        return F.struct(F.lit(kind).alias("change_type"), *[F.col(f"{side}.{c}").alias(c) for c in cols])

    images = F.array(
        F.when(only_after, image(INSERT, "__a")),
        F.when(only_before, image(DELETE, "__b")),
        F.when(changed, image(UPDATE_PRE, "__b")),
        F.when(changed, image(UPDATE_POST, "__a")),
    )
    return j.select(F.inline(F.filter(images, lambda x: x.isNotNull())))


def apply_changes(before: DataFrame, feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replay a feed made by :func:`changes` onto ``before``; gives ``after``."""
    cols = [c for c in feed.columns if c != "change_type"]
    touched = feed.select(*keys).distinct()
    kept = before.select(*cols).join(touched, list(keys), "left_anti")
    added = feed.where(F.col("change_type").isin(INSERT, UPDATE_POST)).select(*cols)
    return kept.unionByName(added)
