"""Least squares over Spark against a direct solution."""

import numpy as np
import pytest

from rentlake.operators.regression import with_fitted


def test_fit_equals_a_direct_solution(spark):
    random = np.random.default_rng(7)
    groups, rooms = [None, "", "a", "b", "only once"], [None, "1.0", "2.0", "5+"]
    rows = []
    for i in range(300):
        g, r, x = int(random.integers(0, 4)) if i else 4, int(random.integers(0, 4)), float(random.normal())
        flag = int(random.integers(0, 2))
        rows.append((i, groups[g], rooms[r], x, flag, 1 - flag, 3.0 + g - 0.5 * r + 0.8 * x + 0.2 * flag + float(random.normal(0, 0.1))))
    # The second flag depends on the first, and the levels add up to the constant.
    table = spark.createDataFrame(rows, "id int, g string, r string, x double, f1 int, f2 int, y double").repartition(3)
    got = {row.id: row.fitted for row in with_fitted(table, "y", "g", ["x", "f1", "f2"], ["r"]).collect()}
    design = np.array([[1, x, f1, f2, *(g == v for v in groups), *(r == v for v in rooms)] for _, g, r, x, f1, f2, _ in rows], float)
    y = np.array([row[-1] for row in rows])
    expected = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert [got[i] for i in range(300)] == pytest.approx(expected.tolist(), abs=1e-9)
    for g in groups:
        assert sum(row[-1] - got[row[0]] for row in rows if row[1] == g) == pytest.approx(0, abs=1e-9)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "g string, r string, x double, y double")
    assert with_fitted(empty, "y", "g", ["x"], ["r"]).count() == 0
