"""General operators against brute-force Python versions, on rows built here."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlake.operators import apply_changes, changes, expect, latest_per_key, pivot_flags, quality_report, upsert
from rentlake.operators.transitions import value_changes

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
SCHEMA = "k int, seq int, tie int, v string"


def brute_latest(rows):
    best = {}
    for r in rows:
        k, seq, tie, _ = r
        if k is None:
            continue
        rank = (seq is not None, seq if seq is not None else 0, tie)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return Counter(r for _, r in best.values())


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_latest_per_key_null_keys_and_null_sequence(spark):
    rows = [(1, 5, 0, "a"), (1, None, 9, "b"), (1, 5, 1, "c"), (None, 9, 9, "n"), (2, None, 0, "x"), (2, None, 3, "y")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert as_counter(latest_per_key(df, ["k"], ["seq", "tie"])) == Counter([(1, 5, 1, "c"), (2, None, 3, "y")])
    kept = latest_per_key(df, ["k"], ["seq", "tie"], drop_null_keys=False)
    assert (None, 9, 9, "n") in as_counter(kept)


rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 50), st.integers(0, 3), st.sampled_from(["a", "b", None])),
    min_size=1,
    max_size=25,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


@SLOW
@given(rows=rows_strategy, cuts=st.lists(st.integers(0, 25), max_size=3))
def test_upsert_in_any_batching_equals_latest(spark, rows, cuts):
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    state = spark.createDataFrame([], SCHEMA)
    for lo, hi in zip(bounds, bounds[1:]):
        batch = spark.createDataFrame(rows[lo:hi], SCHEMA)
        state = upsert(state, latest_per_key(batch, ["k"], ["seq", "tie"]), ["k"], ["seq", "tie"])
    assert as_counter(state) == brute_latest(rows)


def test_upsert_rules(spark):
    current = spark.createDataFrame([(1, 10, 0, "old"), (2, 10, 0, "keep"), (3, 10, 0, "tie-old")], SCHEMA)
    updates = spark.createDataFrame([(1, 11, 0, "new"), (2, 9, 0, "stale"), (3, 10, 0, "tie-new"), (4, 1, 0, "insert"), (None, 99, 0, "no-key")], SCHEMA)
    out = as_counter(upsert(current, updates, ["k"], ["seq", "tie"]))
    assert out == Counter([(1, 11, 0, "new"), (2, 10, 0, "keep"), (3, 10, 0, "tie-new"), (4, 1, 0, "insert")])


def test_upsert_exclude_keeps_keys(spark):
    import pytest

    current = spark.createDataFrame([(1, 10, 0)], "k int, seq int, tie int")
    updates = spark.createDataFrame([(1, 11, 0, "x")], SCHEMA)
    assert upsert(current, updates, ["k"], ["seq"], exclude=["v"]).columns == ["k", "seq", "tie"]
    with pytest.raises(ValueError):
        upsert(current, updates, ["k"], ["seq"], exclude=["seq"])


state_strategy = st.dictionaries(st.integers(0, 6), st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1.5, None])), max_size=6)


@SLOW
@given(before=state_strategy, after=state_strategy)
def test_change_feed_round_trip(spark, before, after):
    schema = "k int, s string, x double"
    b = spark.createDataFrame([(k, *v) for k, v in before.items()], schema)
    a = spark.createDataFrame([(k, *v) for k, v in after.items()], schema)
    feed = changes(b, a, ["k"])
    kinds = Counter(r.change_type for r in feed.collect())
    assert kinds["insert"] == len(after.keys() - before.keys())
    assert kinds["delete"] == len(before.keys() - after.keys())
    differing = sum(1 for k in before.keys() & after.keys() if before[k] != after[k])
    assert kinds["update_preimage"] == kinds["update_postimage"] == differing
    assert as_counter(apply_changes(b, feed, ["k"])) == as_counter(a)


versions_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2]), st.sampled_from(["f1", "f2", "f3"]), st.integers(1, 4), st.sampled_from([10, 20, None])),
    max_size=20,
    unique_by=lambda r: (r[1], r[2]),
)


@SLOW
@given(raw=versions_strategy, days=st.fixed_dictionaries({f: st.integers(0, 2) for f in ("f1", "f2", "f3")}))
def test_value_changes_equals_consecutive_comparison(spark, raw, days):
    # Each file arrives on one day; versions are ordered by day, file, row.
    rows = [(key, days[file], file, row_no, value) for key, file, row_no, value in raw]
    df = spark.createDataFrame(rows, "key int, day int, file string, row_no int, value int")
    got = as_counter(value_changes(df, "key", "value", "file", ["day", "file"], "row_no", "previous"))
    expected = Counter()
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], r[3]))
        for prev, cur in zip(ordered, ordered[1:]):
            if prev[4] != cur[4]:
                expected[(key, cur[2], cur[3], prev[4], cur[4])] += 1
    assert got == expected


def test_pivot_flags_match_exact_names_once(spark):
    bridge = spark.createDataFrame(
        [(1, "Lift"), (1, "Lift"), (1, "klima"), (2, "Klima"), (None, "Lift"), (3, "Bazen"), (4, None)], "posting_id bigint, name string"
    )
    vocab = [("Lift", "elevator"), ("Klima", "air_conditioning")]
    out = {r.posting_id: (r.elevator, r.air_conditioning) for r in pivot_flags(bridge, "posting_id", "name", vocab).collect()}
    assert out == {1: (1, None), 2: (None, 1), None: (1, None), 3: (None, None), 4: (None, None)}
    only = {r.posting_id for r in pivot_flags(bridge, "posting_id", "name", vocab, only_matching=True).collect()}
    assert only == {1, 2, None}


def test_quality_counts_null_as_failed(spark):
    df = spark.createDataFrame([(5,), (-1,), (None,), (0,)], "price_amount int")
    report = quality_report(df, {"valid_price": "price_amount >= 0"}).collect()
    assert [(r.rule, r.passed, r.failed) for r in report] == [("valid_price", 2, 2)]
    observed, obs = expect(df, {"valid_price": F.col("price_amount") >= 0})
    assert observed.count() == 4
    assert obs.get == {"rows": 4, "valid_price_failed": 2}
