"""Effects of places against a dense computation, and the two parts of district gaps against a plain one."""

import math
import statistics

import numpy as np
import pytest
from ordgap.operators.district_gaps import gap_within_and_between
from ordgap.operators.harmonize import LEVEL_COLUMNS


def _district(spark, cells):
    """cells: (district, school, group) -> (students, shares)."""
    rows = [("WA", "1617", "D", district, "S", school, "Math", group, None, j, float(n), share)
            for district, school, group, n, shares in cells for j, share in enumerate(shares, 1)]
    schema = ("state string, year string, district string, district_id string, school string, school_id string, content string, student_group string, "
              "grade int, performance_level int, n double, prop double")
    return {(r["district_id"], r["gap_group"]): r for r in gap_within_and_between(spark.createDataFrame(rows, schema).select(*LEVEL_COLUMNS)).collect()}


def _v(x, y):
    a, b = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(y)])
    return math.sqrt(2) * statistics.NormalDist().inv_cdf(float((np.diff(a) * (b[1:] + b[:-1]) / 2).sum()))


def test_parts_of_district_gaps(spark):
    weak, middle, strong = np.array([.5, .3, .1, .1]), np.array([.2, .3, .3, .2]), np.array([.1, .1, .3, .5])
    cells = [("a", "1", "Hispanic", 30, weak), ("a", "1", "White", 10, middle), ("a", "2", "Hispanic", 10, middle), ("a", "2", "White", 50, strong),
             ("a", "3", "White", 20, weak), ("a", "4", "Hispanic", 40, strong[:3]), ("a", "4", "White", 7, strong),  # one level is missing in school 4
             ("b", "1", "Hispanic", 20, weak), ("b", "1", "White", 10, weak), ("b", "2", "Hispanic", 40, strong), ("b", "2", "White", 20, strong),
             ("c", "1", "Black", 20, np.array([1., 0, 0, 0])), ("c", "1", "White", 10, np.array([0, 0, 0, 1.])), ("c", "2", "Black", 9, weak),
             ("d", "1", "White", 20, weak), ("d", "2", "Black", 20, weak), (None, "1", "Hispanic", 20, weak), (None, "1", "White", 20, weak)]
    found = _district(spark, [(d, s, g, n, [float(p) for p in shares]) for d, s, g, n, shares in cells])
    assert set(found) == {("a", "Hispanic-White"), ("b", "Hispanic-White"), ("c", "Black-White")}
    a = found["a", "Hispanic-White"]
    w1, w2 = 30 * 10 / 40, 10 * 50 / 60
    total = _v((30 * weak + 10 * middle) / 40, (10 * middle + 50 * strong + 20 * weak + 7 * strong) / 87)
    within = _v((w1 * weak + w2 * middle) / (w1 + w2), (w1 * middle + w2 * strong) / (w1 + w2))
    assert a["total_gap"] == pytest.approx(total) and a["within_gap"] == pytest.approx(within) and a["between_gap"] == pytest.approx(total - within)
    assert a["schools"] == 2 and found["b", "Hispanic-White"]["between_gap"] == pytest.approx(0, abs=1e-12)
    c = found["c", "Black-White"]
    assert c["within_gap"] == -math.inf and math.isfinite(c["total_gap"]) and c["between_gap"] is None
