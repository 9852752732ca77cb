"""Cutting lineage through the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlake.sources.catalog import new_location


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's ``spark.checkpoint.dir``; only where none is named, a new folder beside the stored results."""
    if spark.sparkContext.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(named or new_location(spark, "checkpoints"))


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, stored where a lost executor doesn't lose them."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
