"""A change log of a keyed table that a stream maintains: what each day inserted and updated.

The log shows net changes per day, not per micro-batch. Micro-batches therefore only store
the latest row of each key and day. Once days are complete, ``ChangeLog.close`` compares the
rows of all of them with the state before, in one pass whatever their number, and appends
the differences. Rows already logged are never read or written again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rentlake.operators import latest_per_key
from rentlake.operators.changes import INSERT, UPDATE_POST, UPDATE_PRE
from rentlake.sources import files
from rentlake.streaming.merged import write_once
from rentlake.streaming.upsert import latest_table


@dataclass(frozen=True)
class ChangeLog:
    """The log under ``root`` of rows with ``schema``, one per ``key``.

    Incoming rows also have ``day``, a date, and the columns of ``order``, by which the
    greatest row of a key and day is the one that counts.
    """

    root: str
    schema: StructType
    key: str
    order: tuple[str, ...]
    day: str = "arrival_day"

    @property
    def _versions(self) -> str:
        return f"{self.root}/versions"

    @property
    def _log(self) -> str:
        return f"{self.root}/log"

    def _state(self):
        return latest_table(f"{self.root}/state", self.schema, [self.key])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store what a micro-batch brings, once. Rows without a key or a day are left out."""
        folder = f"{self._versions}/batch={batch_id}"
        if not files.exists(folder):
            latest = latest_per_key(rows, [self.key, self.day], self.order)
            write_once(latest.select(*self.schema.names, *self.order, self.day), folder, [self.day])

    def _daily(self, spark: SparkSession, after: int, through: int) -> DataFrame:
        """The last row of each key on each day after ``after``; only the folders of these days are read."""
        day = F.col(self.day)
        rows = spark.read.option("mergeSchema", "false").parquet(self._versions).where((day > F.date_from_unix_date(F.lit(after))) & (day <= F.date_from_unix_date(F.lit(through))))
        return latest_per_key(rows, [self.key, self.day], self.order).select(self.day, *self.schema.names)

    def close(self, spark: SparkSession, through: dt.date) -> None:
        """Log the changes of all days up to ``through``, of which no more rows may come.

        A day that is in the log stays as it is, and a stopped run is completed by the next one.
        """
        state, last = self._state(), (through - dt.date(1970, 1, 1)).days
        logged = max((int(n[1:]) for n in files.list_names(self._log) if n.startswith("d")), default=-1)
        if logged > state.last():  # stopped between the log and the state
            self._advance(self._daily(spark, state.last(), logged), logged)
        if last <= state.last() or not files.exists(self._versions):
            return
        daily = self._daily(spark, state.last(), last)
        before = state.read(spark).join(daily.select(self.key).distinct(), self.key, "left_semi")
        rows = before.select(F.lit(None).cast("date").alias(self.day), *self.schema.names).union(daily)
        days = Window.partitionBy(self.key).orderBy(F.col(self.day).asc_nulls_first())
        row = rows.select(self.day, self.key, F.struct(*self.schema.names).alias("new")).withColumn("old", F.lag("new").over(days))
        changed = row.where(F.col(self.day).isNotNull() & ~F.col("new").eqNullSafe(F.col("old")))
        images = F.when(F.col("old").isNull(), F.array(F.struct(F.lit(INSERT).alias("change_type"), F.col("new").alias("row")))).otherwise(
            F.array(F.struct(F.lit(UPDATE_PRE).alias("change_type"), F.col("old").alias("row")), F.struct(F.lit(UPDATE_POST).alias("change_type"), F.col("new").alias("row")))
        )
        write_once(changed.select(self.day, F.inline(images)).select(self.day, "change_type", "row.*"), f"{self._log}/d{last:010d}")
        self._advance(daily, last)

    def _advance(self, daily: DataFrame, day: int) -> None:
        state = self._state()
        state.add(latest_per_key(daily, [self.key], [self.day]).withColumn(state.schema.names[-1], F.lit(day).cast("long")), day)

    def read(self, spark: SparkSession) -> DataFrame:
        """All changes: the day, ``change_type`` and the row, or for an update the rows before and after."""
        files.make_dirs(self._log)
        schema = StructType().add(self.day, "date").add("change_type", "string")
        return spark.read.schema(StructType([*schema.fields, *self.schema.fields])).option("recursiveFileLookup", "true").parquet(self._log)


def start_change_log(stream: DataFrame, log: ChangeLog, checkpoint: str) -> StreamingQuery:
    """Store the rows that ``stream`` has now for the log, each micro-batch once; ``log.close`` then logs complete days."""
    return stream.writeStream.foreachBatch(log.add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
