"""Reading source tables and storing results as catalog tables.

Results are written to a fresh folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) and then registered; a folder that is being
read is never overwritten. Dropping a catalog entry leaves its files alone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentlake.functions.names import sql_ident, sql_string


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A source table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for stored results.

    ``spark.checkpoint.dir`` when the session names one, else the session's
    warehouse folder (where Spark keeps managed tables); both are settings of
    the cluster, never a folder local to one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A folder no run has used: ``<shared>/rentlake/<name>/<time>-<random>``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/rentlake/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    fmt: str = "parquet",
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Point catalog table ``name`` (``db.table``) at files in ``location``, with labels.

    Give ``schema`` (and e.g. ``recursiveFileLookup``) for a folder whose files
    sit in sub-folders or that may still be empty.
    """
    db = name.split(".")[0]
    cols = ""
    if schema is not None:
        cols = " (" + ", ".join(f"{sql_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields) + ")"
    sql = f"CREATE TABLE {sql_ident(name)}{cols} USING {fmt}"
    if options:
        sql += " OPTIONS (" + ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in options.items()) + ")"
    if comment:
        sql += f" COMMENT {sql_string(comment)}"
    if properties:
        props = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items())
        sql += f" TBLPROPERTIES ({props})"
    key = (spark.sparkContext.applicationId, name)
    if schema is not None and _registered.get(key, ("", ""))[0] == sql and table_type(spark, name) not in (None, "VIEW"):
        if _registered[key][1] != location:
            # Same columns: readers move from the old folder to the new one without a gap.
            spark.sql(f"ALTER TABLE {sql_ident(name)} SET LOCATION {sql_string(location)}")
        # A changed property makes readers list the files anew; REFRESH TABLE would list them here too.
        spark.sql(f"ALTER TABLE {sql_ident(name)} SET TBLPROPERTIES ('updated_at' = '{dt.datetime.now(dt.timezone.utc).isoformat()}')")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_ident(db)}")
        drop(spark, name)
        spark.sql(f"{sql} LOCATION {sql_string(location)}")
    _registered[key] = (sql, location)


# Catalog definitions and folders set by this process, by application and table name.
_registered: dict[tuple[str, str], tuple[str, str]] = {}


def table_type(spark: SparkSession, name: str) -> str | None:
    """``VIEW`` or the kind of table that the catalog has under a name; None if it has nothing."""
    return spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else None


def drop(spark: SparkSession, name: str) -> None:
    """Take a table or view out of the catalog; stored files stay."""
    if kind := table_type(spark, name):
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {sql_ident(name)}")


def publish_views(spark: SparkSession, views: Mapping[str, str]) -> None:
    """Make catalog views of one database show the given queries, in order, unless they do already.

    The first view carries a mark of all the queries, which is set last.
    """
    mark = hashlib.sha256(json.dumps(views).encode()).hexdigest()
    first = next(iter(views))
    database = first.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_ident(database)}")
    present = {f"{database}.{r.viewName}" for r in spark.sql(f"SHOW VIEWS IN {sql_ident(database)}").collect()}
    if present.issuperset(views) and table_properties(spark, first).get("definitions") == mark:
        return
    for name, query in views.items():
        if name not in present:
            drop(spark, name)  # a table may have the name
        spark.sql(f"CREATE OR REPLACE VIEW {sql_ident(name)} AS {query}")
    spark.sql(f"ALTER VIEW {sql_ident(first)} SET TBLPROPERTIES ('definitions' = '{mark}')")


def save_table(
    df: DataFrame,
    name: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    location: str | None = None,
) -> str:
    """Write ``df`` to a new folder and make catalog table ``name`` read it; returns the folder.

    Re-running replaces the table's content by repointing it, so readers of
    the old folder are never disturbed.
    """
    spark = df.sparkSession
    location = location or new_location(spark, name.replace(".", "/"))
    df.write.parquet(location)
    register_table(spark, name, location, comment, properties)
    return location


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The labels of a catalog table."""
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {sql_ident(name)}").collect()}
