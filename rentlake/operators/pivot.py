"""Pivot of (key, name) rows into one 1-or-NULL flag column per vocabulary name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_columns(name: Column | str, vocabulary: Sequence[tuple[str, str]]) -> list[Column]:
    """One aggregate per ``(tag_name, column)``: 1 when any row's name equals it, else NULL."""
    n = F.col(name) if isinstance(name, str) else name
    return [F.max(F.when(n == F.lit(tag), F.lit(1))).alias(column) for tag, column in vocabulary]


def pivot_flags(rows: DataFrame, key: str, name: str, vocabulary: Sequence[tuple[str, str]], only_matching: bool = False) -> DataFrame:
    """One row per ``key`` with a flag per vocabulary entry, 1 or NULL, never 0.

    Names match exactly, so variants and unlisted names set nothing and
    duplicates change nothing. A NULL key is one group. With
    ``only_matching`` the rows whose name is in no vocabulary entry are
    filtered out before the shuffle; keys that had only such rows then get no
    row at all, which a left join cannot tell from a row of NULLs.

    A conditional ``max`` per flag is one hash aggregate with map-side partial
    aggregation: one shuffle, and a hot key arrives pre-combined.
    """
    if only_matching:
        rows = rows.where(F.col(name).isin([t for t, _ in vocabulary]))
    return rows.groupBy(key).agg(*flag_columns(name, vocabulary))
