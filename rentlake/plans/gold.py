"""Gold layer: the wide fact view of current listings and its municipality slices.

The fact view is written once, as SQL, because it is published as a catalog
view that analysts query and that recomputes on every read. The same text
runs over DataFrames (registered under fresh temporary names) for batch jobs
and tests, so there is one definition of the view, not two.

Plan shape: the calendar, bounded by its date range, is broadcast. Flags of both
kinds come from one table with a row per listing, so no read of the view goes through
the history of tags. The current listings come out of a per-id
operator already partitioned on ``id``, so the left join reuses that partitioning.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.names import sql_ident, sql_string
from rentlake.plans.schema import FACT_CALENDAR_COLUMNS, FACT_LISTING_COLUMNS
from rentlake.plans.vocabulary import Slices, Vocabulary


def fact_sql(vocab: Vocabulary, postings: str, flags: str, calendar: str) -> str:
    """SQL text of the fact view over the named tables or views; ``flags`` has one row per ``posting_id``.

    One row per current listing whose posting date lies in the calendar (an
    inner join, so NULL and out-of-range dates drop out); 20 listing columns,
    7 calendar attributes and one 1-or-NULL flag per published vocabulary tag.
    """
    listing = []
    for c in FACT_LISTING_COLUMNS:
        listing.append("to_date(p.posting_datetime) AS posting_date" if c == "posting_date" else f"p.{c}")
    cal = [f"c.{c}" for c in FACT_CALENDAR_COLUMNS]
    select = ",\n  ".join(listing + cal + [f"f.{sql_ident(c)}" for c in vocab.fact_flag_columns()])
    return f"""SELECT /*+ BROADCAST(c) */
  {select}
FROM {sql_ident(postings)} p
JOIN {sql_ident(calendar)} c ON to_date(p.posting_datetime) = c.date
LEFT JOIN {sql_ident(flags)} f ON p.id = f.posting_id"""


def slice_sql(vocab: Vocabulary, fact: str, location: str) -> str:
    """SQL text of one municipality slice: fact rows whose location equals it exactly.

    Columns are listed, so that a slice's definition changes with the vocabulary.
    """
    columns = ", ".join(map(sql_ident, [*FACT_LISTING_COLUMNS, *FACT_CALENDAR_COLUMNS, *vocab.fact_flag_columns()]))
    return f"SELECT {columns} FROM {sql_ident(fact)} WHERE location = {sql_string(location)}"


def run_over(spark: SparkSession, frames: Mapping[str, DataFrame], build) -> DataFrame:
    """Run SQL made by ``build(names)`` over DataFrames registered under fresh temporary names."""
    tag = uuid.uuid4().hex[:12]
    names = {}
    for key, df in frames.items():
        name = f"rentlake_{key}_{tag}"
        df.createOrReplaceTempView(name)
        names[key] = name
    return spark.sql(build(names))


def fact_postings(
    spark: SparkSession,
    vocab: Vocabulary,
    postings: DataFrame,
    flags: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """The fact view over DataFrames (current listings, flags per ``posting_id``, calendar)."""
    frames = {"postings": postings, "flags": flags, "calendar": calendar}
    return run_over(spark, frames, lambda n: fact_sql(vocab, n["postings"], n["flags"], n["calendar"]))


def location_slices(fact: DataFrame, slices: Slices) -> DataFrame:
    """All slices together, ``slice_name`` first: a fact row appears under every slice whose location it equals.

    Slice locations are unique, so this is a filter plus one literal column per
    row; the slice table is a handful of names and is joined by broadcast.
    """
    spark = fact.sparkSession
    table = spark.createDataFrame(list(slices.entries), "slice_location string, slice_name string")
    joined = fact.join(F.broadcast(table), fact["location"] == table["slice_location"], "inner")
    return joined.select("slice_name", *fact.columns)


def view_texts(vocab: Vocabulary, slices: Slices, postings: str, flags: str, calendar: str, database: str = "gold") -> dict[str, str]:
    """SQL text of ``<database>.fact_postings`` and of one view per slice, by name, in the order to create them.

    The inputs must be catalog tables or views (a stored view cannot read a
    temporary one). A view is resolved on every read, so it needs replacing only when its
    text changes, not when its tables do.
    """
    fact = f"{database}.fact_postings"
    slice_views = {f"{database}.fact_postings_{suffix}": slice_sql(vocab, fact, location) for location, suffix in slices.entries}
    return {fact: fact_sql(vocab, postings, flags, calendar)} | slice_views
