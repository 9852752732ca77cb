"""Column names and types of the listings tables, in output order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructType

# The 20 columns of a raw listing file, in the website's standard header order.
STANDARD_COLUMNS = [
    "PostingId",
    "Title",
    "City",
    "Location",
    "Microlocation",
    "PostingDate",
    "Price",
    "Street",
    "Type",
    "Rooms",
    "Area",
    "Poster",
    "Heating",
    "Furnished",
    "Floor",
    "FloorTotal",
    "PaymentType",
    "Additional",
    "Other",
    "Description",
]

# Fixed bronze types: the two numeric columns; every other standard column is text.
TYPED_COLUMNS = {"PostingId": "bigint", "FloorTotal": "int"}

RESCUED = "rescued_data"
FILE_NAME = "file_name"
INGEST_DATETIME = "ingest_datetime"
# Position of a record within its file; orders versions that share a file.
RECORD_SEQ = "record_seq"


# The fixed bronze types, by column.
LANDING_TYPES = {c: TYPED_COLUMNS.get(c, "string") for c in STANDARD_COLUMNS}


def column_schema(types: Mapping[str, str]) -> StructType:
    """A schema from column names and SQL type names."""
    schema = StructType()
    for name, kind in types.items():
        schema = schema.add(name, {"int": "integer", "bigint": "long"}.get(kind, kind))
    return schema


def bronze_schema(types: Mapping[str, str] = LANDING_TYPES) -> StructType:
    """Stored bronze columns: those of the landing files, rescued values and lineage."""
    return column_schema(types).add(RESCUED, "string").add(FILE_NAME, "string").add(INGEST_DATETIME, "timestamp").add(RECORD_SEQ, "long")


BRONZE_COLUMNS = [*STANDARD_COLUMNS, RESCUED, FILE_NAME, INGEST_DATETIME]

# Silver listing columns (staging and current state), in order.
SILVER_COLUMNS = [
    "id",
    "title",
    "city",
    "location",
    "microlocation",
    "street",
    "type",
    "rooms",
    "poster",
    "heating",
    "furnished",
    "floor",
    "floor_total",
    "payment_type",
    "description",
    "bronze_ingest_datetime",
    "price_amount",
    "currency",
    "area_amount",
    "measurement_unit",
    "posting_datetime",
    "silver_processed_timestamp",
]

# Silver columns compared by the change feed: all but the two audit stamps.
SILVER_PAYLOAD = [c for c in SILVER_COLUMNS if c not in ("bronze_ingest_datetime", "silver_processed_timestamp")]

CALENDAR_COLUMNS = [
    "date",
    "date_key",
    "year",
    "month",
    "day_of_month",
    "day_of_week",
    "day_of_week_abbr",
    "day_of_week_num",
    "month_name",
    "month_year",
    "quarter",
    "quarter_year",
    "week_of_year",
    "day_of_year",
    "is_weekday",
    "is_weekend",
    "silver_processed_timestamp",
]

# Listing columns of the fact view; posting_date is derived from posting_datetime.
FACT_LISTING_COLUMNS = [
    "id",
    "title",
    "posting_date",
    "type",
    "city",
    "location",
    "microlocation",
    "street",
    "price_amount",
    "currency",
    "area_amount",
    "measurement_unit",
    "rooms",
    "poster",
    "heating",
    "furnished",
    "floor",
    "floor_total",
    "payment_type",
    "description",
]
FACT_CALENDAR_COLUMNS = ["year", "month", "day_of_month", "day_of_week", "month_year", "is_weekday", "is_weekend"]

TAG_KINDS = ("additional", "other")
# Bronze column holding each kind's tag list.
TAG_SOURCE = {"additional": "Additional", "other": "Other"}
