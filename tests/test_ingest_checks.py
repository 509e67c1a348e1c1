"""Dropped score rows and district totals on made-up rows, and the balance of levels on whole landings."""

import datetime as dt
import os

import pytest

from ordgap.functions.text import ca_file_year, span_year_label
from ordgap.operators.harmonize import CA_NATURAL_KEY, WA_NATURAL_KEY, latest_rows, level_table_from_sources
from ordgap.operators.ingest_checks import district_totals, dropped_rows
from ordgap.sources.landing import SCHEMAS, read_tables

GROUPS = [("004", "4", "White", "Ethnicity"), ("099", "99", "Migrant", "Migration")]


def _frame(spark, table, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[table].fieldNames()) for r in rows], SCHEMAS[table])


def _ca(school="0000012", n="20", levels=("10", "20", "30", "40"), day=1, **other):
    names = ("percentage_standard_not_met", "percentage_standard_nearly_met", "percentage_standard_met", "percentage_standard_exceeded")
    return {"source_file": "results_ca2016_all_v3.txt", "loaded_at": dt.datetime(2018, 1, day), "county_code": "01", "district_code": "00007",
            "school_code": school, "test_id": "1", "subgroup_id": "4", "grade": "3", "students_with_scores": n} | dict(zip(names, levels)) | other


def _or(school, counts, group="White"):
    return {"source_file": "assess_schools_math_all_groups_1617.xlsx", "district": "D", "district_id": "7", "school": "S", "school_id": school,
            "student_group": group, "grade_level": "All Grades"} | {f"number_level_{j}": c for j, c in enumerate(counts, 1)}


def _wa(school, n="20", levels=("10%", "<5%", "30%", "40%"), **other):
    return {"source_file": "assessment_results_2016-17_school_year.csv", "loaded_at": dt.datetime(2018, 1, 1), "school_year": "2016-17",
            "district_code": "7", "district_name": "D", "school_code": school, "school_name": "S", "test_administration_group": "General",
            "test_subject": "Math", "student_group": "White", "grade_level": "4th Grade", "count_expected_incl_passed": n,
            } | {f"percent_level{j}": v for j, v in enumerate(levels, 1)} | other


def test_first_rule_names_the_reason(spark):
    ca = [_ca("0000001"), _ca("0000000", n="*"), _ca("0000002", subgroup_id="99"), _ca("0000003", subgroup_id="1000"), _ca("0000004", n="--"),
          _ca("0000005", n="0"), _ca("0000006", levels=("*", "20", None, "40")), _ca("0000007", n="3"), _ca("0000007", n="30", day=5)]
    oregon = [_or("1", ("3", "2", "1", "4")), _or("1", ("3", "2", "1", "4")), _or("2", ("*", "--", None, "")), _or("3", ("1", "*", "2", "1")),
              _or("4", ("9", "*", "2", "1")), _or("5", ("9", "9", "9", "9"), "Migrant")]
    wa = [_wa("1"), _wa(None), _wa("2", school_name="District Total", test_subject="Science"), _wa("3", test_subject="Science", grade_level="All Grades"),
          _wa("4", test_administration_group="AIM"), _wa("5", grade_level="All Grades", student_group="Migrant"), _wa("6", student_group="Migrant"),
          _wa("7", n="N<10"), _wa("8", n="5"), _wa("9", levels=("N<10", "1%", "1%", "No Students"))]
    found = dropped_rows({"ca_scores": _frame(spark, "ca_scores", ca), "ca_subgroups": spark.createDataFrame(GROUPS, SCHEMAS["ca_subgroups"]),
                          "or_scores": _frame(spark, "or_scores", oregon), "wa_scores": _frame(spark, "wa_scores", wa)}).collect()
    assert sorted(((r["state"], r["school_id"] or "", r["rule"], r["levels"], r["n"]) for r in found)) == [
        ("CA", "0000000", "not a school", 4, None), ("CA", "0000002", "unknown group", 4, None), ("CA", "0000003", "unknown group", 4, None),
        ("CA", "0000004", "missing n", 4, None), ("CA", "0000005", "small cell", 4, 0.0), ("CA", "0000006", "missing level", 2, 20.0),
        ("OR", "2", "missing n", 4, None), ("OR", "3", "small cell", 4, 4.0), ("OR", "4", "missing level", 1, 12.0), ("OR", "5", "unknown group", 4, None),
        ("WA", "", "not a school", 4, None), ("WA", "2", "not a school", 4, None), ("WA", "3", "other test", 4, None), ("WA", "4", "other test", 4, None),
        ("WA", "5", "all grades", 4, None), ("WA", "6", "unknown group", 4, None), ("WA", "7", "missing n", 4, None), ("WA", "8", "small cell", 4, 5.0),
        ("WA", "9", "missing level", 2, 20.0)]


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_every_level_is_kept_or_dropped_once(spark, root):
    t = read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], root), "ca_scores", "ca_entities", "ca_subgroups", "or_scores", "wa_scores")
    current = {"CA": latest_rows(t["ca_scores"].withColumn("file_year", ca_file_year("source_file")), CA_NATURAL_KEY).count(),
               "OR": t["or_scores"].distinct().count(),
               "WA": latest_rows(t["wa_scores"].withColumn("year", span_year_label("source_file")), WA_NATURAL_KEY).count()}
    kept = {r["state"]: r["count"] for r in level_table_from_sources(t).groupBy("state").count().collect()}
    dropped = {r["state"]: r["levels"] for r in dropped_rows(t).groupBy("state").agg({"levels": "sum"}).toDF("state", "levels").collect()}
    assert {s: kept[s] + dropped[s] for s in current} == {s: 4 * rows for s, rows in current.items()}


def test_district_totals_against_their_schools(spark):
    ca = [_ca("0000000", n="60"), _ca("0000001", n="20"), _ca("0000002", n="30"), _ca("0000003", n="*"), _ca("0000004", n="9", grade="4")]
    wa = [_wa("1"), _wa("2", n="1,000"), _wa(None, n="N<10", school_name="District Total"), _wa(None, n="7", school_name="State Total", district_code=None),
          _wa("3", test_administration_group="AIM"), _wa(None, school_name="District Total", test_subject="Science"), _wa(None, student_group="Migrant")]
    found = district_totals(_frame(spark, "ca_scores", ca), _frame(spark, "wa_scores", wa)).collect()
    assert sorted(tuple(r)[:4] + tuple(r)[5:] for r in found) == [
        ("CA", "1516", "00007", "1", "3", 60.0, 50.0, 10.0, 3, 1), ("CA", "1516", "00007", "1", "4", None, 9.0, None, 1, 0),
        ("WA", "1617", "7", "Math", "4th Grade", None, 1020.0, None, 2, 0), ("WA", "1617", "7", "Science", "4th Grade", 20.0, None, None, 0, 0)]
