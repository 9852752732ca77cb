"""The change log of listings: net changes per day, however the days fall into batches and runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from rentlake.plans import listings
from rentlake.streaming.changelog import ChangeLog

D = [dt.date(2026, 1, d) for d in range(1, 5)]
ROWS = [  # made-up versions: key, value, position, day
    (1, "a", 1, D[0]), (1, "b", 2, D[0]), (2, None, 3, D[0]), (None, "x", 4, D[0]),
    (1, "b", 1, D[1]), (2, "c", 2, D[1]), (3, "n", 3, D[1]),
    (1, "z", 1, D[2]), (1, "b", 2, D[2]), (2, None, 1, D[3]), (3, "n", 2, D[3]), (3, "m", 3, D[3]),
]
LOG = [
    (D[0], "insert", 1, "b"), (D[0], "insert", 2, None),
    (D[1], "insert", 3, "n"), (D[1], "update_preimage", 2, None), (D[1], "update_postimage", 2, "c"),
    (D[3], "update_preimage", 2, "c"), (D[3], "update_postimage", 2, None), (D[3], "update_preimage", 3, "n"), (D[3], "update_postimage", 3, "m"),
]


@pytest.fixture()
def log(spark, tmp_path):
    return ChangeLog(f"{tmp_path}/log", spark.createDataFrame([], "k long, v string").schema, "k", ("at",), "day")


def frame(spark, rows):
    return spark.createDataFrame(rows, "k long, v string, at int, day date")


def logged(spark, log):
    return sorted(map(tuple, log.read(spark).collect()), key=str)


def test_days_caught_up_in_one_run(spark, log):
    for batch, rows in enumerate((ROWS[::2], ROWS[1::2])):  # every day lies in both batches
        log.add(frame(spark, rows), batch)
    log.close(spark, D[3])
    assert logged(spark, log) == sorted(LOG, key=str)


def test_daily_runs_append_and_repeats_add_nothing(spark, log):
    assert logged(spark, log) == []
    log.close(spark, D[0])
    for batch, day in enumerate(D):
        rows = frame(spark, [r for r in ROWS if r[3] == day])
        log.add(rows, batch)
        log.add(rows, batch)
        log.close(spark, day)
        log.close(spark, day)
        assert logged(spark, log) == sorted([r for r in LOG if r[0] <= day], key=str)


def test_a_run_stopped_between_log_and_state_is_completed(spark, log, monkeypatch):
    log.add(frame(spark, ROWS), 0)
    with monkeypatch.context() as patch:
        patch.setattr(ChangeLog, "_advance", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            log.close(spark, D[1])
    log.close(spark, D[3])
    assert logged(spark, log) == sorted(LOG, key=str)
