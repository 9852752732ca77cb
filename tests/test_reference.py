"""Every batch job against its DuckDB reference SQL, on generated tables and on the odd copy.

The odd copy holds NULLs, repeated rows and repeated keys, so it exercises
the NULL-group and tie rules of each job.
"""

from __future__ import annotations

import os

import pytest

from helpers import assert_same, duckdb_over, rows_of, sql_rows
from rentlake.plans import events, listings, reference_sql, reports

JOBS = {
    "parse_price": listings.parse_price,
    "parse_area": listings.parse_area,
    "parse_posting_time": listings.parse_posting_time,
    "tag_slug_key": listings.tag_slug_key,
    "price_quality_report": listings.price_quality_report,
    "unparsed_values_report": reports.unparsed_values_report,
    "scrape_health_by_day": reports.scrape_health_by_day,
    "null_key_quarantine": listings.null_key_quarantine,
    "silver_change_feed": listings.silver_change_feed,
    "listing_lifecycle": reports.listing_lifecycle,
    "price_changes": reports.price_changes,
    "posting_date_renewals": reports.posting_date_renewals,
    "daily_listing_activity": reports.daily_listing_activity,
    "stale_listings": reports.stale_listings,
    "listing_duration_histogram": reports.listing_duration_histogram,
    "listing_history": listings.listing_history,
    "rent_per_sqm_trend": reports.rent_per_sqm_trend,
    "duplicate_raw_rows": reports.duplicate_raw_rows,
    "landing_file_audit": reports.landing_file_audit,
    "dim_additional_tags": listings.dim_additional_tags,
    "dim_other_tags": listings.dim_other_tags,
    "bridge_additional_tags": listings.bridge_additional_tags,
    "bridge_other_tags": listings.bridge_other_tags,
    "pivot_additional_flags": listings.pivot_additional_flags,
    "pivot_other_flags": listings.pivot_other_flags,
    "current_tags_bridge": listings.current_tags_bridge,
    "tag_variants_report": reports.tag_variants_report,
    "unknown_tags_report": reports.unknown_tags_report,
    "tag_cooccurrence": reports.tag_cooccurrence,
    "delivery_trace": reports.delivery_trace,
    "fact_postings": listings.fact_postings,
    "location_slices": listings.location_slices,
    "materialize_fact_postings": listings.materialize_fact_postings,
    "fact_dropped_listings": listings.fact_dropped_listings,
    "vracar_lift_listings": listings.vracar_lift_listings,
    "unmatched_locations": reports.unmatched_locations,
    "flag_counts_by_location": reports.flag_counts_by_location,
    "rent_per_sqm_by_location": reports.rent_per_sqm_by_location,
    "top_expensive_per_location": reports.top_expensive_per_location,
    "unique_flats": reports.unique_flats,
    "comparable_listings": reports.comparable_listings,
    "monthly_listing_summary": reports.monthly_listing_summary,
    "weekday_posting_counts": reports.weekday_posting_counts,
    "poster_mix_by_location": reports.poster_mix_by_location,
    "rescue_off_schema": listings.rescue_off_schema,
    "rescued_field_report": listings.rescued_field_report,
    "bronze_change_feed": listings.bronze_change_feed,
    "write_sized_bronze": listings.write_sized_bronze,
    "latest_event_per_user": events.latest_event_per_user,
    "upsert_events_batch": events.upsert_events_batch,
    "events_change_feed": events.events_change_feed,
}

# Payload SQL for jobs that also carry processing times: (job, columns compared, SQL).
PAYLOAD_COLUMNS = [
    "id", "title", "city", "location", "microlocation", "street", "type", "rooms", "poster", "heating",
    "furnished", "floor", "floor_total", "payment_type", "description", "bronze_ingest_datetime",
    "price_amount", "currency", "area_amount", "measurement_unit", "posting_datetime",
]
PAYLOAD_JOBS = {
    "clean_postings": (listings.clean_postings, reference_sql.CLEAN_POSTINGS_PAYLOAD_SQL),
    "current_postings": (listings.current_postings, reference_sql.CURRENT_POSTINGS_PAYLOAD_SQL),
    "silver_as_of_day": (listings.silver_as_of_day, reference_sql.SILVER_AS_OF_DAY_PAYLOAD_SQL),
}


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    for candidate in (os.path.join(data_root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    folders = {os.path.basename(f): f for f in _folders(data_root)}
    if request.param not in folders:
        pytest.skip("no odd table copy beside the test tables")
    return folders[request.param]


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


def test_every_job_has_reference_sql():
    assert set(JOBS) == set(reference_sql.by_job())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, folder, con, name):
    df = JOBS[name](spark, folder)
    cols, expected = sql_rows(con, reference_sql.by_job()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same(rows_of(df), expected, name)


@pytest.mark.parametrize("name", sorted(PAYLOAD_JOBS))
def test_payload_matches_reference(spark, folder, con, name):
    job, sql = PAYLOAD_JOBS[name]
    df = job(spark, folder)
    assert df.columns[-1] == "silver_processed_timestamp"
    _, expected = sql_rows(con, sql)
    assert_same(rows_of(df, PAYLOAD_COLUMNS), expected, name)


def test_approx_distinct_within_five_percent(spark, folder, con):
    got = {r["Location"]: (r["records"], r["approx_listings"]) for r in reports.approx_distinct_listings_by_location(spark, folder).collect()}
    exact = dict(
        ((loc, (n, d)) for loc, n, d in con.sql('SELECT "Location", count(*), count(DISTINCT "PostingId") FROM raw_postings GROUP BY 1').fetchall())
    )
    assert set(got) == set(exact)
    for loc, (n, d) in exact.items():
        assert got[loc][0] == n
        assert abs(got[loc][1] - d) <= 0.05 * d


def test_quartiles_are_prices_near_their_rank(spark, folder, con):
    out = reports.rent_quantiles_by_location(spark, folder).collect()
    sql = reference_sql._with(
        "SELECT location, year, month, list_sort(list(price_amount)) AS prices FROM priced GROUP BY ALL", "priced"
    )
    groups = {(loc, y, m): prices for loc, y, m, prices in con.sql(sql).fetchall()}
    assert len(out) == len(groups)
    for r in out:
        prices = groups[(r["location"], r["year"], r["month"])]
        n = len(prices)
        assert r["listings"] == n
        for q, value in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks, f"{value} is not a price of the group"
            tolerance = max(1, 0.01 * n)
            assert min(abs(k - q * n) for k in ranks) <= tolerance
