"""Incremental silver: current listings, their flags, tag bridges and dimensions from new bronze batches.

Every table takes the rows of a bronze batch once, under the batch's number, and writes no
other rows (see ``streaming.merged``). Readers get the latest version of each listing and
all flags it ever had; versions follow the order of delivery, so that a clock set back
between two runs changes nothing. A batch that was stopped half-way is completed when it is
repeated: each table skips what it holds.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rentlake.functions import text
from rentlake.operators import latest_per_key
from rentlake.plans import silver
from rentlake.functions.names import sql_ident
from rentlake.plans.schema import FILE_NAME, RECORD_SEQ, SILVER_COLUMNS, TAG_SOURCE, bronze_schema
from rentlake.plans.vocabulary import Vocabulary
from rentlake.sources import files
from rentlake.sources.catalog import publish_views, register_table
from rentlake.streaming.ingest import BronzePaths, batch_numbers, read_batches, stream_bronze
from rentlake.streaming.merged import MergedTable, write_once
from rentlake.streaming.upsert import BATCH

SILVER_LABELS = {"quality": "silver", "layer": "silver"}
#: The later delivery wins, then the later file, then the later record.
VERSIONS = [BATCH, FILE_NAME, RECORD_SEQ]
#: Spark lists more folders than this by a job with a task for each.
LISTED_BY_JOB = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@dataclass(frozen=True)
class SilverPaths:
    """Where the incremental silver tables and their checkpoints live."""

    root: str

    @property
    def batches(self) -> str:
        return f"{self.root}/postings_batches"

    def bridge(self, kind: str) -> str:
        return f"{self.root}/postings_{kind}_tags"

    def dimension(self, kind: str) -> str:
        return f"{self.root}/dim_{kind}_tags"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


@lru_cache(maxsize=1)
def staged_schema(spark: SparkSession) -> StructType:
    """Columns and types of the current listings."""
    empty = spark.createDataFrame([], bronze_schema())
    return silver.clean_postings(empty).schema


def bridge_schema(kind: str) -> StructType:
    return StructType().add("posting_id", "long").add(f"{kind}_tag_id", "string").add(f"{kind}_tag_name", "string")


def dimension_schema(kind: str) -> StructType:
    return StructType().add(f"{kind}_tag_name", "string").add(f"{kind}_tag_slug", "string").add(f"{kind}_tag_id", "string")


# ---------------------------------------------------------------- tables


def postings_table(spark: SparkSession, paths: SilverPaths) -> MergedTable:
    """The listings, each row with the place of its record: batch, file and position."""
    schema = StructType([*staged_schema(spark).fields]).add(FILE_NAME, "string").add(RECORD_SEQ, "long").add(BATCH, "long")
    return MergedTable(f"{paths.root}/postings", schema, lambda rows: latest_per_key(rows, ["id"], VERSIONS))


def flags_table(paths: SilverPaths, vocab: Vocabulary) -> MergedTable:
    """The published flags of each listing. A flag once set stays; another vocabulary has a table of its own."""
    columns = vocab.fact_flag_columns()
    schema = StructType().add("posting_id", "long")
    for c in columns:
        schema = schema.add(c, "integer")
    name = hashlib.sha256(json.dumps(vocab.published()).encode()).hexdigest()[:16]
    return MergedTable(f"{paths.root}/listing_flags/{name}", schema, lambda rows: rows.groupBy("posting_id").agg(*(F.max(c).alias(c) for c in columns)))


def bridge_table(paths: SilverPaths, kind: str) -> MergedTable:
    return MergedTable(f"{paths.root}/bridge_{kind}", bridge_schema(kind))


def read_current(spark: SparkSession, paths: SilverPaths) -> DataFrame:
    """The latest version of every listing; empty before the first batch."""
    return postings_table(spark, paths).read(spark).select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- batches


def _staged(rows: DataFrame) -> DataFrame:
    return silver.clean_postings(rows, "ingest_datetime", keep=VERSIONS)


def upsert_postings(rows: DataFrame, batch_id: int, paths: SilverPaths) -> None:
    """Add each listing's latest version among some bronze rows. Records without an id stay in bronze alone."""
    table = postings_table(rows.sparkSession, paths)
    table.add(table.merge(_staged(rows)), batch_id)


def count_batch(rows: DataFrame) -> dict[str, int]:
    """How many rows a batch has, how many fail the price rule, and how many lack an id."""
    failed = silver.PRICE_RULES["valid_price"]
    priced = rows.select("PostingId", text.price_amount("Price").alias("price_amount"))
    return priced.selectExpr("count(*) AS rows", f"count_if(NOT coalesce({failed}, false)) AS failed", "count_if(PostingId IS NULL) AS null_ids").first().asDict()


def log_batch(found: dict[str, int], batch_id: int, paths: SilverPaths) -> None:
    """Log a batch's counts."""
    files.write_json(f"{paths.batches}/b{batch_id:010d}.json", {"batch_id": batch_id, **found})


def add_new_tags(rows: DataFrame, batch_id: int, paths: SilverPaths, kind: str) -> None:
    """Add the ``kind`` tag names that some bronze rows bring for the first time.

    Bronze only grows, so a name once seen stays: each refresh reads the new rows and the
    small dimension, never the whole history, and mostly finds nothing to write. A repeated
    batch finds its names already there.
    """
    folder, name = paths.dimension(kind), f"{kind}_tag_name"
    files.make_dirs(folder)
    known = rows.sparkSession.read.schema(dimension_schema(kind)).option("recursiveFileLookup", "true").parquet(folder).select(F.col(name).alias("known"))
    new = silver.tag_dimension(rows, kind).join(known, F.col(name).eqNullSafe(F.col("known")), "left_anti")
    if not new.isEmpty():
        write_once(new, f"{folder}/b{batch_id:010d}")


def apply_batch(rows: DataFrame, batch_id: int, paths: SilverPaths, vocab: Vocabulary) -> None:
    """Bring every silver table up to date with bronze rows of batches up to ``batch_id``; a table takes those it lacks."""
    targets: list[tuple[MergedTable, Callable[[DataFrame], DataFrame]]] = [(flags_table(paths, vocab), lambda new: silver.tag_flags(new, vocab.published()))]
    targets += [(bridge_table(paths, kind), lambda new, kind=kind: silver.tag_bridge(new, kind)) for kind in TAG_SOURCE]

    def lacking(last: int) -> DataFrame:
        return rows.where(F.col(BATCH) > last)

    # The tables don't depend on each other; small batches leave room to write them side by side.
    with ThreadPoolExecutor() as pool:
        steps = [pool.submit(upsert_postings, lacking(postings_table(rows.sparkSession, paths).last()), batch_id, paths)]
        steps += [pool.submit(table.add, build(lacking(table.last())), batch_id) for table, build in targets]
        new = lacking(last_logged(paths))
        steps += [pool.submit(add_new_tags, new, batch_id, paths, kind) for kind in TAG_SOURCE]
        counts = pool.submit(count_batch, new)
        for step in steps:
            step.result()
    # The log goes last: a batch that is in it is in all tables.
    log_batch(counts.result(), batch_id, paths)


def logged_batches(paths: SilverPaths) -> list[int]:
    """Batches that all silver tables hold."""
    return [int(n[1:-5]) for n in files.list_names(paths.batches) if n.endswith(".json")]


def last_logged(paths: SilverPaths) -> int:
    return max(logged_batches(paths), default=-1)


def catch_up(spark: SparkSession, bronze: BronzePaths, paths: SilverPaths, vocab: Vocabulary) -> None:
    """Apply bronze batches that silver, or its flags under a new vocabulary, lack, all in one pass."""
    done = min(last_logged(paths), flags_table(paths, vocab).last())
    new = [n for n in batch_numbers(bronze) if n > done]
    if new:
        rows = read_batches(spark, bronze, new).persist()
        try:
            apply_batch(rows, new[-1], paths, vocab)
        finally:
            rows.unpersist()


@contextmanager
def listing_directly(spark: SparkSession, folders: int = 256) -> Iterator[None]:
    """Have streams list up to so many small batch folders without a job, which takes longer than the listing itself."""
    usual = spark.conf.get(LISTED_BY_JOB)
    spark.conf.set(LISTED_BY_JOB, str(max(int(usual), folders)))
    try:
        yield
    finally:
        spark.conf.set(LISTED_BY_JOB, usual)


def start_bridge(spark: SparkSession, bronze: BronzePaths, paths: SilverPaths, kind: str) -> StreamingQuery:
    """Append the ``kind`` tag occurrences of new bronze rows to a bridge of its own (own checkpoint).

    The rows need no state, so Spark's own file sink keeps them exactly once.
    """
    rows = silver.tag_bridge(stream_bronze(spark, bronze), kind)
    return (
        rows.writeStream.format("parquet")
        .option("path", paths.bridge(kind))
        .option("checkpointLocation", paths.checkpoint(f"bridge_{kind}"))
        .trigger(availableNow=True)
        .start()
    )


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- catalog


def _register(spark: SparkSession, name: str, folder: str, schema: StructType, comment: str) -> None:
    files.make_dirs(folder)
    register_table(spark, name, folder, comment, SILVER_LABELS, schema=schema, options={"recursiveFileLookup": "true"})


def register_silver(spark: SparkSession, paths: SilverPaths, vocab: Vocabulary) -> None:
    """Show the silver tables, also while empty, in the catalog."""
    postings, flags = postings_table(spark, paths), flags_table(paths, vocab)
    _register(spark, "silver.postings_versions", postings.folder() or postings.root, postings.schema, "Versions of listings since the last base.")
    _register(spark, "silver.listing_flag_changes", flags.folder() or flags.root, flags.schema, "Flags of listings by delivery since the last base.")
    columns = ", ".join(map(sql_ident, SILVER_COLUMNS))
    order = ", ".join(f"{c} DESC" for c in VERSIONS)
    latest = f"SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS version FROM silver.postings_versions WHERE id IS NOT NULL"
    merged = ", ".join(f"max({sql_ident(c)}) AS {sql_ident(c)}" for c in vocab.fact_flag_columns())
    publish_views(spark, {
        "silver.postings": f"SELECT {columns} FROM ({latest}) WHERE version = 1",
        "silver.listing_flags": f"SELECT posting_id, {merged} FROM silver.listing_flag_changes GROUP BY posting_id",
    })
    for kind in TAG_SOURCE:
        bridge = bridge_table(paths, kind)
        _register(spark, f"silver.postings_{kind}_tags", bridge.folder() or bridge.root, bridge.schema, f"Posting to '{kind}' tag occurrences.")
        _register(spark, f"silver.dim_{kind}_tags", paths.dimension(kind), dimension_schema(kind), f"Distinct raw '{kind}' tag names with slug and id.")


def batch_log(paths: SilverPaths, batch_id: int) -> dict:
    """Counts logged by one batch: ``rows`` staged, ``failed`` valid_price, ``null_ids``."""
    return files.read_json(f"{paths.batches}/b{batch_id:010d}.json")


def batch_metrics(spark: SparkSession, paths: SilverPaths) -> DataFrame:
    """Per batch: ``batch_id``, ``rows`` staged, ``failed`` valid_price, ``null_ids``."""
    return spark.read.schema("batch_id bigint, rows bigint, failed bigint, null_ids bigint").json(paths.batches)


def read_bridge(spark: SparkSession, paths: SilverPaths, kind: str) -> DataFrame:
    return spark.read.parquet(paths.bridge(kind))
