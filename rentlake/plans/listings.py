"""Batch jobs of the listings lake over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the source tables
(``raw_postings``, ``landing_files``, ``tag_vocabulary``, ``location_slices``
as Parquet) and returns a DataFrame. Here bronze is ``raw_postings`` itself:
one row per delivered record, with the arrival time of its file from
``landing_files`` standing in for the ingest time. Jobs whose purpose is to
store or publish something do so in the catalog and return what they stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions import text
from rentlake.functions.tags import explode_tags
from rentlake.operators import changes, latest_per_key, pivot_flags, quality_report
from rentlake.plans import gold, silver
from rentlake.plans.schema import SILVER_PAYLOAD, STANDARD_COLUMNS, TAG_SOURCE, TYPED_COLUMNS
from rentlake.plans.vocabulary import Slices, Vocabulary
from rentlake.sources.catalog import new_location, publish_views, read_table, save_table
from rentlake.sources.sizing import TARGET_FILE_BYTES, write_sized
from rentlake.sources.rescue import rescue

# Calendar of the published fact view, both ends included.
FACT_CALENDAR = ("2025-01-01", "2026-06-30")
# Day at which the silver table is rebuilt for the as-of and change-feed jobs.
AS_OF_DAY = "2026-03-31"
# Version order of a listing's records: arrival day of the file, file, record.
VERSION_ORDER = ["arrival_date", "file_name", "row_no"]

SILVER_LABELS = {"quality": "silver", "layer": "silver"}


# ---------------------------------------------------------------- inputs


def bronze_records(spark: SparkSession, tables: str) -> DataFrame:
    """Raw records with their file's arrival time, arrival day and scrape day.

    ``landing_files`` has one row per file; the optimizer broadcasts it while
    it is small and falls back to a shuffle join once it is not.
    """
    raw = read_table(spark, tables, "raw_postings")
    landing = read_table(spark, tables, "landing_files").select("file_name", "arrived_at", "scrape_date")
    return (
        raw.join(landing, "file_name", "left")
        .withColumn("ingest_datetime", F.col("arrived_at").cast("timestamp"))
        .withColumn("arrival_date", F.to_date("arrived_at"))
    )


def vocabulary(spark: SparkSession, tables: str) -> Vocabulary:
    return Vocabulary.from_table(read_table(spark, tables, "tag_vocabulary"))


def slices(spark: SparkSession, tables: str) -> Slices:
    return Slices.from_table(read_table(spark, tables, "location_slices"))


# ---------------------------------------------------------------- parsing


def parse_price(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw price as an int amount and a currency token."""
    raw = read_table(spark, tables, "raw_postings")
    return raw.select(
        "file_name", "row_no", F.col("Price").alias("price"), text.price_amount("Price").alias("price_amount"), text.currency("Price").alias("currency")
    )


def parse_area(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw floor area as a number and a unit."""
    raw = read_table(spark, tables, "raw_postings")
    return raw.select(
        "file_name", "row_no", F.col("Area").alias("area"), text.area_amount("Area").alias("area_amount"), text.measurement_unit("Area").alias("measurement_unit")
    )


def parse_posting_time(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw posting time as a wall-clock timestamp and its date."""
    raw = read_table(spark, tables, "raw_postings")
    ts = text.posting_timestamp("PostingDate")
    return raw.select("file_name", "row_no", F.col("PostingDate").alias("posting_date_text"), ts.alias("posting_datetime"), F.to_date(ts).alias("posting_date"))


def tag_slug_key(spark: SparkSession, tables: str) -> DataFrame:
    """Slug and hashed id of every vocabulary tag."""
    vocab = read_table(spark, tables, "tag_vocabulary")
    return vocab.select("tag_name", "tag_kind", text.slug("tag_name").alias("tag_slug"), text.tag_key("tag_name").alias("tag_id"))


# ---------------------------------------------------------------- silver


def staged_postings(spark: SparkSession, tables: str, keep=()) -> DataFrame:
    return silver.clean_postings(bronze_records(spark, tables), "ingest_datetime", keep=keep)


def clean_postings(spark: SparkSession, tables: str) -> DataFrame:
    """One typed staging row per raw record (not stored)."""
    return staged_postings(spark, tables)


def price_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Passed and failed counts of the ``valid_price`` rule over every staged row."""
    raw = read_table(spark, tables, "raw_postings")
    staged = raw.select(text.price_amount("Price").alias("price_amount"))
    return quality_report(staged, silver.PRICE_RULES)


def current_postings_frame(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    """Latest staged row per listing id, optionally counting only files arrived by ``as_of``."""
    staged = staged_postings(spark, tables, keep=VERSION_ORDER)
    if as_of is not None:
        staged = staged.where(F.col("arrival_date") <= F.lit(as_of).cast("date"))
    return silver.current_postings(staged, VERSION_ORDER)


def current_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Store the current listings as ``silver.postings`` and read them back."""
    save_table(current_postings_frame(spark, tables), "silver.postings", "Current listings, one row per id (SCD type 1).", SILVER_LABELS)
    return spark.table("silver.postings")


def silver_as_of_day(spark: SparkSession, tables: str) -> DataFrame:
    """Current listings as they stood at the end of the as-of arrival day."""
    return current_postings_frame(spark, tables, as_of=AS_OF_DAY)


def silver_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Change feed of the current listings from the as-of day to now, audit stamps left out."""
    before = current_postings_frame(spark, tables, as_of=AS_OF_DAY)
    after = current_postings_frame(spark, tables)
    return changes(before, after, ["id"], SILVER_PAYLOAD)


def listing_history(spark: SparkSession, tables: str) -> DataFrame:
    """Store every listing's history with validity periods as ``silver.listing_history`` and read it back.

    A listing's last record of a scrape day is its version of that day, so late files enter
    at their own day. Successive equal versions share a row, valid until the next one begins;
    ``valid_to`` is NULL for the last.
    """
    staged = staged_postings(spark, tables, keep=["scrape_date", *VERSION_ORDER])
    daily = latest_per_key(staged, ["id", "scrape_date"], VERSION_ORDER)
    days = Window.partitionBy("id").orderBy("scrape_date")
    version = daily.select(F.struct(*SILVER_PAYLOAD).alias("version"), "id", "scrape_date")
    starts = version.withColumn("previous", F.lag("version").over(days)).where(~F.col("version").eqNullSafe(F.col("previous")))
    history = starts.select("version.*", F.col("scrape_date").alias("valid_from"), F.date_sub(F.lead("scrape_date").over(days), 1).alias("valid_to"))
    save_table(history, "silver.listing_history", "Every listing's versions with validity periods (SCD type 2).", SILVER_LABELS)
    return spark.table("silver.listing_history")


def null_key_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Store the records that cannot be upserted (no listing id) and read them back.

    The table's property ``quarantined_rows`` tells how many there are.
    """
    raw = read_table(spark, tables, "raw_postings")
    held = raw.where(F.col("PostingId").isNull()).select("file_name", "row_no", F.lit("null_id").alias("reason"))
    save_table(held, "silver.postings_quarantine", "Records without a listing id; they stay in bronze.", SILVER_LABELS)
    stored = spark.table("silver.postings_quarantine")
    spark.sql(f"ALTER TABLE silver.postings_quarantine SET TBLPROPERTIES ('quarantined_rows' = '{stored.count()}')")
    return stored


# ---------------------------------------------------------------- tags


def _tag_dimension(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    dim = silver.tag_dimension(read_table(spark, tables, "raw_postings"), kind)
    name = f"silver.dim_{kind}_tags"
    save_table(dim, name, f"Distinct raw '{kind}' tag names with slug and id.", SILVER_LABELS)
    return spark.table(name)


def dim_additional_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild ``silver.dim_additional_tags`` from all raw records."""
    return _tag_dimension(spark, tables, "additional")


def dim_other_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild ``silver.dim_other_tags`` from all raw records."""
    return _tag_dimension(spark, tables, "other")


def bridge_frame(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    return silver.tag_bridge(read_table(spark, tables, "raw_postings"), kind)


def _bridge(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    name = f"silver.postings_{kind}_tags"
    save_table(bridge_frame(spark, tables, kind), name, f"Posting to '{kind}' tag occurrences.", SILVER_LABELS)
    return spark.table(name)


def bridge_additional_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Store the posting-to-'additional'-tag bridge and read it back."""
    return _bridge(spark, tables, "additional")


def bridge_other_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Store the posting-to-'other'-tag bridge and read it back."""
    return _bridge(spark, tables, "other")


def _pivot(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    vocab = vocabulary(spark, tables)
    return pivot_flags(bridge_frame(spark, tables, kind), "posting_id", f"{kind}_tag_name", vocab.pivot_entries(kind))


def pivot_additional_flags(spark: SparkSession, tables: str) -> DataFrame:
    """One row per posting with a 1-or-NULL flag per 'additional' vocabulary tag."""
    return _pivot(spark, tables, "additional")


def pivot_other_flags(spark: SparkSession, tables: str) -> DataFrame:
    """One row per posting with a 1-or-NULL flag per 'other' vocabulary tag."""
    return _pivot(spark, tables, "other")


def current_tags_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """The tags of each listing's current version only, both kinds."""
    latest = latest_per_key(bronze_records(spark, tables), ["PostingId"], VERSION_ORDER)
    parts = []
    for kind in ("additional", "other"):
        rows = latest.select(F.col("PostingId").alias("posting_id"), F.lit(kind).alias("tag_kind"), explode_tags(TAG_SOURCE[kind]).alias("tag_name"))
        parts.append(rows.withColumn("tag_id", text.tag_key("tag_name")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- gold


def fact_frame(spark: SparkSession, tables: str) -> DataFrame:
    """The fact view over batch DataFrames, without storing anything."""
    vocab = vocabulary(spark, tables)
    flags = silver.tag_flags(read_table(spark, tables, "raw_postings"), vocab.published())
    return gold.fact_postings(spark, vocab, current_postings_frame(spark, tables), flags, silver.calendar(spark, *FACT_CALENDAR))


def publish_gold(spark: SparkSession, tables: str) -> list[str]:
    """Store silver from the raw records and publish the fact view and its slices."""
    vocab = vocabulary(spark, tables)
    steps = [
        (current_postings_frame(spark, tables), "silver.postings", "Current listings, one row per id (SCD type 1)."),
        (silver.tag_flags(read_table(spark, tables, "raw_postings"), vocab.published()), "silver.listing_flags", "Flags of each listing, as any of its records had them."),
        (silver.calendar(spark, *FACT_CALENDAR), "silver.calendar", "Calendar dimension."),
    ]
    with ThreadPoolExecutor() as pool:  # the tables don't depend on each other
        list(pool.map(lambda step: save_table(*step, SILVER_LABELS), steps))
    views = gold.view_texts(vocab, slices(spark, tables), "silver.postings", "silver.listing_flags", "silver.calendar")
    publish_views(spark, views)
    return list(views)


def fact_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Publish ``gold.fact_postings`` (and its slices) and read the view."""
    publish_gold(spark, tables)
    return spark.table("gold.fact_postings")


def location_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the twelve slice views; return all their rows together, ``slice_name`` first."""
    publish_gold(spark, tables)
    return gold.location_slices(spark.table("gold.fact_postings"), slices(spark, tables))


def materialize_fact_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Store the fact rows as ``gold.fact_postings_table`` so readers skip the pivots."""
    save_table(fact_frame(spark, tables), "gold.fact_postings_table", "Stored copy of the fact view.", {"quality": "gold", "layer": "gold"})
    return spark.table("gold.fact_postings_table")


def fact_dropped_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Current listings the fact view leaves out: no posting date, or one outside the calendar."""
    cur = current_postings_frame(spark, tables)
    d = F.to_date("posting_datetime")
    start, end = (F.lit(x).cast("date") for x in FACT_CALENDAR)
    reason = F.when(F.col("posting_datetime").isNull(), "no_date").when((d < start) | (d > end), "out_of_range")
    return cur.select("id", "location", "posting_datetime", reason.alias("reason")).where(F.col("reason").isNotNull())


def vracar_lift_listings(spark: SparkSession, tables: str, slice_name: str = "vracar") -> DataFrame:
    """Which flats are listed in one municipality slice, at what latest price, and which have a lift."""
    cfg = read_table(spark, tables, "location_slices").where(F.col("slice_name") == slice_name).select(F.col("location").alias("slice_location"))
    fact = fact_frame(spark, tables)
    rows = fact.join(cfg, fact["location"] == cfg["slice_location"], "left_semi")
    return rows.select("id", "title", "price_amount", "currency", F.coalesce(F.col("elevator") == 1, F.lit(False)).alias("has_lift"))


# ---------------------------------------------------------------- bronze views of the raw records


def rescue_off_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Raw records with values that do not fit the fixed bronze schema, with those values as JSON."""
    raw = read_table(spark, tables, "raw_postings")
    landing = read_table(spark, tables, "landing_files").select("file_name", F.split("header", "\t").alias("__header"))
    extra = [c for c in raw.columns if c not in STANDARD_COLUMNS and c not in ("file_name", "row_no")]
    rows = raw.join(landing, "file_name", "left")
    rescued = rescue(rows, STANDARD_COLUMNS, TYPED_COLUMNS, extra, header=F.col("__header"))
    return rescued.where(F.col("rescued_data").isNotNull()).select("file_name", "row_no", "rescued_data")


def rescued_field_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per rescued field name: records and files that carried it."""
    rows = rescue_off_schema(spark, tables)
    fields = rows.select("file_name", F.explode(F.map_keys(F.from_json("rescued_data", "map<string,string>"))).alias("field_name"))
    return fields.groupBy("field_name").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file_name").alias("files"))


def bronze_change_feed(spark: SparkSession, tables: str, since: str = AS_OF_DAY) -> DataFrame:
    """Bronze is append-only, so its feed between two refreshes holds inserts only."""
    rec = bronze_records(spark, tables)
    cols = ["file_name", "row_no", *STANDARD_COLUMNS]
    known = F.coalesce(F.col("arrival_date") <= F.lit(since).cast("date"), F.lit(False))
    return rec.where(~known).select(F.lit("insert").alias("change_type"), *cols)


# ---------------------------------------------------------------- upkeep and other inputs


def write_sized_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the raw records as few, evenly sized files in a new location and read them back."""
    raw = read_table(spark, tables, "raw_postings")
    target = new_location(spark, "bronze/postings_sized")
    write_sized(raw, target, ["file_name", "row_no"], TARGET_FILE_BYTES)
    return spark.read.parquet(target)


def fact_from_records(spark: SparkSession, records: DataFrame, order: list[str], vocab: Vocabulary, calendar_bounds: tuple[str, str]) -> DataFrame:
    """The fact view from any raw listing records: clean, keep the latest per id, bridge, pivot, join the calendar.

    ``records`` has the 20 standard columns, ``ingest_datetime`` and the
    ``order`` columns (sequence first) that rank versions of one listing.
    """
    staged = silver.clean_postings(records, "ingest_datetime", keep=order)
    flags = silver.tag_flags(records, vocab.published())
    return gold.fact_postings(spark, vocab, silver.current_postings(staged, order), flags, silver.calendar(spark, *calendar_bounds))
