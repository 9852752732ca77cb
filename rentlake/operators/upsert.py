"""Keyed upsert (SCD type 1) of a batch of updates into a current-state table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.operators.latest import latest_per_key

_INCOMING = "__incoming"


def upsert(
    current: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    exclude: Sequence[str] = (),
) -> DataFrame:
    """The state after applying ``updates`` to ``current``.

    A new key is inserted; an update whose ``order`` values are greater than
    the stored row's replaces the whole row, NULLs included; an equal one
    also wins (the incoming row wins ties); a smaller one is ignored. There are
    no deletes. Updates with a NULL key are not applied. ``exclude`` names
    columns kept out of the stored table; keys and order columns must stay.

    The result is one shuffle on the keys, with a partial limit per map task,
    so it scales with the state plus the batch and tolerates hot keys.
    """
    order_names = {c for c in order if isinstance(c, str)}
    clash = (set(keys) | order_names) & set(exclude)
    if clash:
        raise ValueError(f"cannot exclude key or sequence columns: {sorted(clash)}")
    updates = updates.drop(*exclude)
    cols = current.columns
    missing = [c for c in cols if c not in updates.columns]
    if missing:
        raise ValueError(f"updates lack columns of the target: {missing}")
    merged = current.select(*cols).withColumn(_INCOMING, F.lit(0)).unionByName(
        updates.select(*cols).withColumn(_INCOMING, F.lit(1))
    )
    return latest_per_key(merged, keys, [*order, F.col(_INCOMING)]).drop(_INCOMING)
