"""Changes of a value between consecutive versions of a key, without hot-key stragglers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_changes(
    df: DataFrame,
    key: str,
    value: str,
    segment: str,
    segment_order: Sequence[str],
    row_order: str,
    previous: str,
) -> DataFrame:
    """One row per version whose ``value`` differs from the key's previous version.

    Versions of a key are ordered by ``segment_order`` (which must end with
    ``segment``, e.g. arrival day then file) and then ``row_order`` within a
    segment. NULL compares as a value; the first version gives no row. The
    output has ``key``, ``segment``, ``row_order``, ``previous`` and ``value``.

    A plain window over ``key`` would send every version of a hot key to one
    task. Here the work is split in two: changes inside a segment come from a
    window over (key, segment), and changes across segments from one summary
    row per (key, segment) holding its first and last value, so the per-key
    window only sees as many rows as the key has segments.
    """
    seg_cols = list(dict.fromkeys([*segment_order, segment]))
    inner = Window.partitionBy(key, segment).orderBy(row_order)
    within = (
        df.select(key, *seg_cols, row_order, value)
        .withColumn(previous, F.lag(value).over(inner))
        .withColumn("__pos", F.row_number().over(inner))
        .where((F.col("__pos") > 1) & ~F.col(previous).eqNullSafe(F.col(value)))
        .select(key, segment, row_order, previous, value)
    )
    summary = df.groupBy(key, *seg_cols).agg(
        F.min(row_order).alias("__first_row"),
        F.min_by(value, row_order).alias("__first"),
        F.max_by(value, row_order).alias("__last"),
    )
    outer = Window.partitionBy(key).orderBy(*seg_cols)
    across = (
        summary.withColumn(previous, F.lag("__last").over(outer))
        .withColumn("__pos", F.row_number().over(outer))
        .where((F.col("__pos") > 1) & ~F.col(previous).eqNullSafe(F.col("__first")))
        .select(key, segment, F.col("__first_row").alias(row_order), previous, F.col("__first").alias(value))
    )
    return within.unionByName(across)
