"""Latest row per key: the batch meaning of an SCD type 1 upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__latest_rank"


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    drop_null_keys: bool = True,
) -> DataFrame:
    """Keep, for every key, the whole row that is greatest in ``order``.

    ``order`` lists the sequence column first and tie-breaks after it; later
    (greater) wins and NULL counts as lowest. Rows with a NULL key are left
    out unless ``drop_null_keys`` is False, in which case NULL is one key.

    Written as ``row_number() = 1`` over a window so that the optimizer plans a
    partial group limit before the shuffle: every map task keeps one row per
    key, so a key that holds a large share of all rows never reaches a single
    task whole.
    """
    if drop_null_keys:
        cond = None
        for k in keys:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        df = df.where(cond)
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in _cols(order)])
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
