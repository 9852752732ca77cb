"""Silver layer: typed listings, their current state, tag dimensions and bridges, calendar.

Every function is a DataFrame-to-DataFrame step, usable on a batch read of
bronze or on a streaming one (all but the per-key and distinct steps are
stateless projections and explodes).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentlake.functions import dates, tags, text
from rentlake.functions.names import sql_string
from rentlake.operators.latest import latest_per_key
from rentlake.plans.schema import CALENDAR_COLUMNS, SILVER_COLUMNS, TAG_SOURCE

# Column renames of the plain-text listing fields, bronze to silver.
RENAMES = {
    "Title": "title",
    "City": "city",
    "Location": "location",
    "Microlocation": "microlocation",
    "Street": "street",
    "Type": "type",
    "Rooms": "rooms",
    "Poster": "poster",
    "Heating": "heating",
    "Furnished": "furnished",
    "Floor": "floor",
    "PaymentType": "payment_type",
    "Description": "description",
}

# The one expectation on staged listings: a price, when parsed, is not negative.
PRICE_RULES = {"valid_price": "price_amount >= 0"}

# Largest calendar built; a bound on the broadcast side of the fact join.
MAX_CALENDAR_DAYS = 200 * 366


def clean_postings(
    bronze: DataFrame,
    ingest_datetime: Column | str = "ingest_datetime",
    processed_at: Column | None = None,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """One typed staging row per bronze record, in the silver column order.

    Renames the text fields, types ``id`` and ``floor_total``, parses price,
    area and posting time, and stamps ``silver_processed_timestamp`` with one
    processing time per query (per micro-batch in a stream). Text is never
    trimmed or recased. ``keep`` passes extra columns through at the end.
    """
    ingest = F.col(ingest_datetime) if isinstance(ingest_datetime, str) else ingest_datetime
    floor_total = F.col("FloorTotal")
    if isinstance(bronze.schema["FloorTotal"].dataType, StringType):
        floor_total = text.strict_int(floor_total)
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    cols = {
        "id": F.col("PostingId").cast("bigint"),
        **{new: F.col(old) for old, new in RENAMES.items()},
        "floor_total": floor_total.cast("int"),
        "bronze_ingest_datetime": ingest.cast("timestamp"),
        "price_amount": text.price_amount("Price", strict),
        "currency": text.currency("Price", strict),
        "area_amount": text.area_amount("Area", strict),
        "measurement_unit": text.measurement_unit("Area", strict),
        "posting_datetime": text.posting_timestamp("PostingDate", strict),
        "silver_processed_timestamp": stamp.cast("timestamp"),
    }
    return bronze.select(*[cols[c].alias(c) for c in SILVER_COLUMNS], *keep)


def current_postings(staged: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """SCD type 1 in batch: the latest staged row of every non-NULL id, NULLs included.

    ``order`` is the version order, sequence first, later wins. No deletes:
    an id never seen again keeps its last row.
    """
    return latest_per_key(staged, ["id"], order).select(*SILVER_COLUMNS)


def tag_bridge(bronze: DataFrame, kind: str) -> DataFrame:
    """One row per element of every record's ``kind`` tag list: posting id, tag id, raw name.

    Repeated records, re-scrapes and repeated elements all give rows, so a
    flag built from it means "ever had the tag". A pure explode, no shuffle.
    """
    name = f"{kind}_tag_name"
    exploded = bronze.select(F.col("PostingId").alias("posting_id"), tags.explode_tags(TAG_SOURCE[kind]).alias(name))
    return exploded.select("posting_id", text.tag_key(name).alias(f"{kind}_tag_id"), name)


def tag_flags(bronze: DataFrame, flags: Mapping[str, Sequence[tuple[str, str]]]) -> DataFrame:
    """One row per posting id: 1 or NULL in a column per tag, whether any of its records ever had it.

    ``flags`` maps a kind of tag to its (tag name, column) pairs. One scan and one partially
    aggregated shuffle, without a row per tag.
    """
    lists = bronze.select(F.col("PostingId").alias("posting_id"), *[tags.tag_list(TAG_SOURCE[kind]).alias(kind) for kind in flags])
    had = [F.expr(f"max(if(array_contains({kind}, {sql_string(tag)}), 1, null))").alias(column) for kind, pairs in flags.items() for tag, column in pairs]
    return lists.groupBy("posting_id").agg(*had)


def tag_dimension(bronze: DataFrame, kind: str) -> DataFrame:
    """Distinct raw tag names of ``kind`` over all of bronze, with slug and id.

    Names compare exactly, so case and accent variants are separate rows that
    share an id; a NULL element is one more row. The distinct runs before the
    slug, so the shuffle carries names only, partially aggregated per task.
    """
    name = f"{kind}_tag_name"
    names = bronze.select(tags.explode_tags(TAG_SOURCE[kind]).alias(name)).distinct()
    return names.select(name, text.slug(name).alias(f"{kind}_tag_slug"), text.tag_key(name).alias(f"{kind}_tag_id"))


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date, processed_at: Column | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with 17 attributes.

    The bounds are validated and passed as literals. The result is small and
    bounded by the date range, which is what lets the fact view broadcast it.
    """
    first, last = _as_date(start), _as_date(end)
    if last < first:
        raise ValueError(f"calendar end {last} is before its start {first}")
    if (last - first).days + 1 > MAX_CALENDAR_DAYS:
        raise ValueError("calendar range is longer than 200 years")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("d"))
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    out = days.select(*dates.calendar_columns("d"), stamp.cast("timestamp").alias("silver_processed_timestamp"))
    return out.select(*CALENDAR_COLUMNS)
