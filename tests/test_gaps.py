import math
from statistics import NormalDist

import pytest

from ordgap.operators.gaps import gap_table, level_pivot_duplicates, paired_ecdf_points, single_gap

SCHEMA = ("state string, year string, district string, district_id string, school string, school_id string, "
          "content string, student_group string, grade int, performance_level int, n double, prop double")


def rows(unit, group, shares, n=50.0):
    state, year, dist, school, content, grade = unit
    return [(state, year, None, dist, None, school, content, group, grade, j + 1, n, s)
            for j, s in enumerate(shares) if s is not None]


def test_worked_example_and_antisymmetry(spark):
    u = ("CA", "1617", "1", "100", "ELA", 3)
    data = rows(u, "Hispanic", [0.4, 0.3, 0.2, 0.1]) + rows(u, "White", [0.2, 0.3, 0.3, 0.2])
    lv = spark.createDataFrame(data, SCHEMA)
    v = single_gap(lv, "v_hisp").first().v_hisp
    assert math.isclose(v, math.sqrt(2) * NormalDist().inv_cdf(0.365), rel_tol=1e-12)
    assert math.isclose(v, -0.488, abs_tol=1e-3)
    swapped = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], "White" if r[7] == "Hispanic" else "Hispanic", *r[8:])
               for r in data]
    v2 = single_gap(spark.createDataFrame(swapped, SCHEMA), "v_hisp").first().v_hisp
    assert math.isclose(v, -v2, rel_tol=1e-12)


def test_missing_level_duplicates_and_null_grade(spark):
    a = ("OR", "1516", "7", None, "Math", None)       # null school id and null grade are values of their own
    b = ("WA", "1718", "9", "0042", "ELA", 5)
    c = ("CA", "1415", None, "200", "ELA", 4)         # null district: left out
    data = (rows(a, "Hispanic", [0.25, 0.25, 0.25, 0.25]) + rows(a, "White", [0.25, 0.25, 0.25, 0.25])
            + rows(b, "Hispanic", [0.5, None, 0.3, 0.2]) + rows(b, "White", [0.1, 0.2, 0.3, 0.4])
            + rows(c, "Hispanic", [0.4, 0.3, 0.2, 0.1]) + rows(c, "White", [0.2, 0.3, 0.3, 0.2])
            + rows(b, "Econ Dis", [0.4, 0.3, 0.2, 0.1]) + rows(b, "Total Pop", [0.2, 0.3, 0.3, 0.2])
            + rows(b, "Econ Dis", [0.4]))                # repeated (group, level) cell
    lv = spark.createDataFrame(data, SCHEMA)
    g = {r.state: r for r in gap_table(lv).collect()}
    assert set(g) == {"OR"}
    assert g["OR"].v_hisp == pytest.approx(0.0, abs=1e-12)
    assert g["OR"].school_id is None and g["OR"].grade is None
    dups = level_pivot_duplicates(lv).collect()
    assert [(d.state, d.student_group, d.performance_level, d.rows) for d in dups] == [("WA", "Econ Dis", 1, 2)]
    plan = level_pivot_duplicates(lv)._jdf.queryExecution().optimizedPlan().toString()
    assert "performance_level" not in plan.split("Aggregate [")[1].split("]")[0]  # a group has fewer rows than its levels
    pts = {(r.student_group, r.performance_level): r.cum_prop
           for r in paired_ecdf_points(lv).where("state = 'WA' and student_group = 'Hispanic'").collect()}
    assert pts[("Hispanic", 0)] == 0.0 and pts[("Hispanic", 2)] is None
    assert pts[("Hispanic", 3)] == pytest.approx(0.8)


def test_auc_outside_unit_interval_is_null(spark):
    u = ("CA", "1617", "1", "300", "ELA", 3)
    data = rows(u, "Black", [0.0, 0.0, 0.0, 1.2]) + rows(u, "White", [0.6, 0.3, 0.2, 0.1])
    lv = spark.createDataFrame(data, SCHEMA)
    assert single_gap(lv, "v_black").count() == 0
