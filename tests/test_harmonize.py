"""Ingest rules on made-up score rows: restatements, and gaps that changed with them."""

import datetime as dt
import math

from ordgap.operators.gaps import changed_gaps, gap_table, level_pivot_duplicates, unit_total_n
from ordgap.operators.harmonize import LEVEL_COLUMNS, UNIT_KEYS, ingest_wa_levels, level_groups, level_table_from_sources
from ordgap.sources.landing import SCHEMAS


def _wa(file, day, levels, school="42", group="White", n="30", year="2016-17", **other):
    row = {"source_file": file, "loaded_at": dt.datetime(2018, 1, day), "school_year": year, "district_code": "7", "district_name": "D",
           "school_code": school, "school_name": "S", "test_administration_group": "General", "test_subject": "Math",
           "student_group": group, "grade_level": "4th Grade", "count_of_students_expected_to_test": n, "count_expected_incl_passed": n}
    row |= {f"percent_level{j}": v for j, v in enumerate(levels, 1)} | other
    return tuple(row[c] for c in SCHEMAS["wa_scores"].fieldNames())


def test_a_restatement_in_another_file_replaces_the_levels(spark):
    old, new = "assessment_results_2016-17_school_year.csv", "revised/results_2016-17_school_year.csv"
    rows = [_wa(old, 1, ["10%", "20%", "30%", "40%"]), _wa(new, 9, ["<5%", "25%", "N<10", "40%"]), _wa(new, 9, ["<5%", "25%", "N<10", "40%"]),
            _wa(old.replace("2016-17", "2015-16"), 2, ["1%", None, "*", "No Students"], year="2015-16"),
            _wa(old, 1, ["10%"] * 4, school=None), _wa(old, 1, ["10%"] * 4, school="8", school_name="District Total"),
            _wa(old, 1, ["10%"] * 4, school="9", test_subject="Science"), _wa(old, 1, ["10%"] * 4, school="9", grade_level="All Grades"),
            _wa(old, 1, ["10%"] * 4, school="9", group="Two or More Races"), _wa(old, 1, ["10%"] * 4, school="9", test_administration_group="AIM")]
    frame = spark.createDataFrame(rows, SCHEMAS["wa_scores"])
    current = {(r["year"], r["performance_level"]): (r["school_id"], r["grade"], r["n"], r["prop"]) for r in ingest_wa_levels(frame).collect()}
    assert current == {("1617", 1): ("42", 4, 30.0, 0.05), ("1617", 2): ("42", 4, 30.0, 0.25), ("1617", 4): ("42", 4, 30.0, 0.4),
                       ("1516", 1): ("42", 4, 30.0, 0.01)}
    assert ingest_wa_levels(frame).count() == 4
    first = sorted((r["performance_level"], r["prop"]) for r in ingest_wa_levels(frame, first=True).where("year = '1617'").collect())
    assert first == [(1, 0.1), (2, 0.2), (3, 0.3), (4, 0.4)]


def test_each_cell_is_searched_for_a_number_once(spark):
    frame = spark.createDataFrame([_wa("results_2016-17.csv", 1, ["10%"] * 4)], SCHEMAS["wa_scores"])
    plan = ingest_wa_levels(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[0-9][0-9,]*") == 6  # four levels, the number of students and the grade


def _levels(spark, cells):
    """cells: (school, group) -> shares of the four levels."""
    rows = [("WA", "1617", "D", "7", "S", school, "Math", group, None, j, 20.0, share)
            for (school, group), shares in cells.items() for j, share in enumerate(shares, 1)]
    return spark.createDataFrame(rows, "state string, year string, district string, district_id string, school string, school_id string, "
                                       "content string, student_group string, grade int, performance_level int, n double, prop double").select(*LEVEL_COLUMNS)


def test_changed_vanished_new_and_infinite_gaps(spark):
    x, y, low, high = [.4, .3, .2, .1], [.2, .3, .3, .2], [1., 0., 0., 0.], [0., 0., 0., 1.]
    white = {(s, "White"): y for s in "abcde"}
    first = _levels(spark, white | {("a", "Hispanic"): x, ("b", "Hispanic"): x, ("d", "Hispanic"): low, ("d", "White"): high, ("e", "Hispanic"): x})
    now = _levels(spark, white | {("a", "Hispanic"): y, ("c", "Hispanic"): x, ("d", "Hispanic"): low, ("d", "White"): high, ("e", "Hispanic"): low,
                                  ("e", "White"): high})
    found = {r["school_id"]: r for r in changed_gaps(gap_table(first), gap_table(now)).collect()}
    v = -0.4880812073
    assert sorted(found) == ["a", "b", "c", "e"] and set(UNIT_KEYS) <= set(found["a"].asDict())
    assert math.isclose(found["a"]["change"], -v, abs_tol=1e-8) and found["a"]["gap_group"] == "Hispanic-White"
    assert math.isclose(found["b"]["v_first"], v, abs_tol=1e-8) and found["b"]["v_current"] is None and found["b"]["change"] is None
    assert found["c"]["v_first"] is None and math.isclose(found["c"]["v_current"], v, abs_tol=1e-8)
    assert found["e"]["v_current"] == -math.inf and found["e"]["change"] is None


def _ca(school, subgroup, shares, landed=1, n="20", grade="3", file="results_ca2017_all.txt"):
    return (file, dt.datetime(2017, 9, landed), "01", "10000", school, "2", subgroup, grade, n, n, "2500", *reversed(shares))


def test_a_group_is_one_row_and_gives_what_its_levels_give(spark):
    t = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    x, y = ["40", "30", "20", "10"], ["20", "30", "30", "20"]
    t["ca_scores"] = spark.createDataFrame([
        _ca("0100001", "78", ["1", "2", "3", "4"]), _ca("0100001", "78", x, landed=2), _ca("0100001", "80", y), _ca("0100001", "1", ["*"] * 4),
        _ca("0100002", "78", x), _ca("0100002", "80", ["20", "*", "30", "20"]), _ca("0100003", "80", y, n="5"), _ca("0000000", "80", y),
        _ca("0100004", "78", x), _ca("0100004", "78", x, grade="03"), _ca("0100004", "80", y)], SCHEMAS["ca_scores"])
    t["ca_subgroups"] = spark.createDataFrame([("a", "78", "Hispanic or Latino", "Ethnicity"), ("b", "80", "White", "Ethnicity"),
                                               ("c", "1", "All Students", "All Students")], SCHEMAS["ca_subgroups"])
    t["ca_entities"] = spark.createDataFrame([("0100001", "results_ca2017_entities.txt", "01", "10000", "D", "S", "7")], SCHEMAS["ca_entities"])
    groups, levels = level_groups(t), level_table_from_sources(t)
    assert groups.count() == 8 and levels.count() == 27
    assert {(r["district"], r["school"], r["prop"]) for r in levels.where("school_id = '0100001' and student_group = 'Hispanic'").collect()} == {
        ("D", "S", p) for p in (.4, .3, .2, .1)}
    for result in (gap_table, level_pivot_duplicates, unit_total_n):
        assert sorted(map(str, result(groups).collect())) == sorted(map(str, result(levels).collect()))
    assert [r["school_id"] for r in gap_table(groups).collect()] == ["0100001"]  # the others lack a level or have one twice
    assert level_pivot_duplicates(groups).count() == 4 and unit_total_n(groups).count() == 0
