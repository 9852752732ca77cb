"""Listing reports on a few made-up deliveries, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landing_files import STANDARD, listing
from rentlake.plans import listings, reports
from rentlake.sources.catalog import table_properties

VRACAR = "Opština Vračar"
TAGS = [("Depozit", "additional", "deposit", 1), ("Lift", "other", "elevator", 1)]


def day(month, number):
    return dt.date(2026, month, number)


def deliver(spark, folder, tags):
    """Four files: the third is scraped on 2 January but arrives late, after the second."""
    files = [("a.tsv", day(1, 1), day(1, 1)), ("b.tsv", day(1, 3), day(1, 3)), ("late.tsv", day(1, 2), day(1, 20)), ("z.tsv", day(2, 1), day(2, 1))]
    records = [
        ("a.tsv", 1, listing(1)),
        ("a.tsv", 2, listing(2, price=None)),
        ("a.tsv", 3, listing(2, price=None)),
        ("a.tsv", 4, listing(None)),
        ("b.tsv", 1, listing(1)),
        ("late.tsv", 1, listing(1, price="450 €", other='["Lift", "Bazen"]')),
        ("z.tsv", 1, listing(2, price="600 €", FloorTotal="n/a")),
    ]
    rows = [(name, number, *(record[c] for c in STANDARD), None) for name, number, record in records]
    raw = spark.createDataFrame(rows, "file_name string, row_no int, " + ", ".join(f"{c} string" for c in [*STANDARD, "Agency"]))
    raw.withColumn("PostingId", F.col("PostingId").cast("bigint")).write.parquet(f"{folder}/raw_postings.parquet")
    landed = [(name, scraped, dt.datetime.combine(arrived, dt.time(8)), "\t".join(STANDARD)) for name, scraped, arrived in files]
    spark.createDataFrame(landed, "file_name string, scrape_date date, arrived_at timestamp_ntz, header string").write.parquet(f"{folder}/landing_files.parquet")
    spark.createDataFrame(tags, "tag_name string, tag_kind string, fact_column string, position int").write.parquet(f"{folder}/tag_vocabulary.parquet")
    spark.createDataFrame([(VRACAR, "vracar")], "location string, slice_name string").write.parquet(f"{folder}/location_slices.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return deliver(spark, str(tmp_path_factory.mktemp("deliveries")), TAGS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_price_changes_follow_the_order_of_delivery(spark, tables):
    assert rows(reports.price_changes(spark, tables)) == [(1, "late.tsv", 1, 500, 450), (2, "z.tsv", 1, None, 600)]


def test_stale_listing_shows_its_latest_delivered_version(spark, tables):
    assert rows(reports.stale_listings(spark, tables)) == [(1, VRACAR, 450, day(1, 3), 29)]


def test_duration_counts_each_listing_once(spark, tables):
    assert rows(reports.listing_duration_histogram(spark, tables)) == [(VRACAR, 2, 1, 1), (VRACAR, 31, 1, 0)]


def test_history_puts_a_late_file_at_its_scrape_day(spark, tables):
    history = listings.listing_history(spark, tables).select("id", "price_amount", "valid_from", "valid_to")
    assert rows(history.orderBy("id", "valid_from")) == sorted([
        (1, 500, day(1, 1), day(1, 1)),
        (1, 450, day(1, 2), day(1, 2)),
        (1, 500, day(1, 3), None),
        (2, None, day(1, 1), day(1, 31)),
        (2, 600, day(2, 1), None),
    ], key=str)


def test_rent_trend_counts_every_version_seen(spark, tables):
    assert rows(reports.rent_per_sqm_trend(spark, tables)) == [(VRACAR, 2026, 1, 1, 3, 500 / 45.5), (VRACAR, 2026, 2, 1, 1, 600 / 45.5)]


def test_duplicates_are_equal_in_every_column(spark, tables):
    assert rows(reports.duplicate_raw_rows(spark, tables)) == [("a.tsv", 1, 1, 2, 2), ("a.tsv", 2, 2, 2, 1)]


def test_text_that_does_not_fit_is_rescued(spark, tables):
    assert rows(listings.rescue_off_schema(spark, tables)) == [("z.tsv", 1, '{"FloorTotal":"n/a"}')]


def test_slices_follow_the_vocabulary(spark, tables, tmp_path):
    listings.publish_gold(spark, tables)
    assert "pool" not in spark.table("gold.fact_postings_vracar").columns
    listings.publish_gold(spark, deliver(spark, str(tmp_path), [*TAGS, ("Bazen", "other", "pool", 2)]))
    assert rows(spark.table("gold.fact_postings_vracar").select("id", "elevator", "pool")) == [(1, 1, 1), (2, None, None)]


def test_records_without_an_id_are_counted(spark, tables):
    assert rows(listings.null_key_quarantine(spark, tables)) == [("a.tsv", 4, "null_id")]
    assert table_properties(spark, "silver.postings_quarantine")["quarantined_rows"] == "1"


def test_a_column_that_turns_unusable_raises_an_alarm(spark, tables):
    health = {(r.scrape_date, r.column_name): tuple(r)[2:] for r in reports.scrape_health_by_day(spark, tables).collect()}
    assert len(health) == 4 * len(STANDARD)
    assert health[day(1, 1), "Price"] == (4, 2, None, False)
    assert health[day(1, 3), "Price"] == (1, 1, 3 / 5, False)
    assert health[day(2, 1), "FloorTotal"] == (1, 0, None, False)  # more than four weeks after the last files


def test_comparables_are_the_closest_of_their_kind(spark, tables):
    assert rows(reports.comparable_listings(spark, tables)) == [(1, 1, 2, 0.0, 600), (2, 1, 1, 0.0, 450)]


def test_offers_of_one_flat_form_a_chain_of_areas(spark, tmp_path):
    offers = [(1, "40 m2", " Njegoševa  1"), (2, "42 m2", "njegoševa 1"), (3, "44 m2", "Njegoševa 1"), (4, "46,5 m2", "Njegoševa 1"), (5, "40 m2", " "), (6, "40 m2", None), (7, None, "Njegoševa 1")]
    records = [("a.tsv", i, {**listing(i), "Area": area, "Street": street, "Floor": "2"}) for i, area, street in offers]
    raw = spark.createDataFrame([(n, i, *(r[c] for c in STANDARD)) for n, i, r in records], "file_name string, row_no int, " + ", ".join(f"{c} string" for c in STANDARD))
    raw.withColumn("PostingId", F.col("PostingId").cast("bigint")).write.parquet(f"{tmp_path}/raw_postings.parquet")
    landed = spark.createDataFrame([("a.tsv", day(1, 1), dt.datetime(2026, 1, 1))], "file_name string, scrape_date date, arrived_at timestamp_ntz")
    landed.write.parquet(f"{tmp_path}/landing_files.parquet")
    assert rows(reports.unique_flats(spark, str(tmp_path))) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1)]
