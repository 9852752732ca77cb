"""The generic keyed operators applied to the ``events`` table.

``events`` (key ``user_id``, sequence ``ts``, tie-break ``event_id``) stands
for any keyed feed: the latest row per key, a batch upsert into a stored
state, and the change feed between two states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import changes, latest_per_key, upsert
from rentlake.sources.catalog import new_location, read_table

KEYS = ["user_id"]
ORDER = ["ts", "event_id"]
COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]


def midpoint(events: DataFrame) -> Column:
    """Halfway between the first and the last event time, as a scalar subquery."""
    return events.select(F.min("ts") + (F.max("ts") - F.min("ts")) / 2).scalar()


def split_at_midpoint(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events before the midpoint, and the rest (NULL times included)."""
    cut = midpoint(events)
    before = events.where(F.col("ts") < cut).select(*COLUMNS)
    after = events.where(~(F.col("ts") < cut) | F.col("ts").isNull()).select(*COLUMNS)
    return before, after


def latest_events(events: DataFrame) -> DataFrame:
    return latest_per_key(events, KEYS, ORDER).select(*COLUMNS)


def latest_event_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """The whole row of each user's latest event."""
    return latest_events(read_table(spark, tables, "events"))


def upsert_events_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Store the state of the first half of the events, upsert the second half into a new state.

    The previous state stays in its own folder (for change feeds); the new
    state is written next to it, never over the folder being read.
    """
    events = read_table(spark, tables, "events")
    early, late = split_at_midpoint(events)
    first = new_location(spark, "events/state")
    latest_events(early).write.parquet(first)
    current = spark.read.parquet(first)
    second = new_location(spark, "events/state")
    upsert(current, late, KEYS, ORDER).write.parquet(second)
    return spark.read.parquet(second).select(*COLUMNS)


def events_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Inserts, updates (both images) and deletes from the first-half state to the full state."""
    events = read_table(spark, tables, "events")
    early, _ = split_at_midpoint(events)
    return changes(latest_events(early), latest_events(events), KEYS, COLUMNS)
