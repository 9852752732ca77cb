"""Physical plan shapes that the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest

from rentlake.operators import latest_per_key, pivot_flags
from rentlake.plans import listings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_fact_view_plan(spark, tables):
    plan = plan_of(listings.fact_frame(spark, tables))
    assert "BroadcastExchange" in plan  # the calendar, bounded by its date range
    assert "WindowGroupLimit" in plan and "Partial" in plan  # one row per id and map task before the shuffle
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_flags_take_one_scan(spark, tables):
    plan = listings.fact_frame(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line and "Additional#" in line]
    assert len(scans) == 2  # one for the current listings, one for all flags


def test_latest_per_key_limits_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "k int, seq int, v string")
    plan = plan_of(latest_per_key(df, ["k"], ["seq"]))
    partial = plan.index("WindowGroupLimit [k")
    assert "Partial" in plan[partial:] and plan.rfind("Exchange hashpartitioning(k") < plan.rfind("Partial")


def test_pivot_is_one_shuffle_with_partial_aggregation(spark):
    df = spark.createDataFrame([(1, "Lift")], "posting_id bigint, name string")
    plan = plan_of(pivot_flags(df, "posting_id", "name", [("Lift", "elevator"), ("Klima", "air_conditioning")]))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan


def test_slice_filter_reaches_the_stored_silver_scan(spark, tables):
    listings.publish_gold(spark, tables)
    df = spark.table("gold.fact_postings_vracar")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "location" in line and "PushedFilters" in line]
    assert any("EqualTo(location,Opština Vračar)" in line for line in scans), scans
