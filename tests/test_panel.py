import math

from pyspark.sql import functions as F

from ordgap.operators.panel import cohort, fill_coordinates, strict_weighted_mean


def test_cohort_examples(spark):
    df = spark.createDataFrame([("1415", 3), ("1415", 11), ("1617", 13), ("1617", 10), ("1920", 3), ("1718", None)],
                               "year string, grade int")
    got = [r.c for r in df.select(cohort("year", "grade").alias("c")).collect()]
    assert got == [6, 14, 14, None, None, None]


def test_fill_carries_forward_only(spark):
    rows = [("WA", "0001", "1415", "ELA", 3, None, None, 1.0),
            ("WA", "0001", "1516", "ELA", 3, None, 45.0, None),
            ("WA", "0001", "1617", "ELA", 3, None, None, None),
            ("WA", "0001", "1617", "ELA", None, None, 46.0, -120.0),
            ("WA", "0001", "1718", "Math", 4, None, None, None)]
    df = spark.createDataFrame(rows, "state string, school_id string, year string, content string, grade int, "
                                     "ncessch string, lat double, lon double")
    out = {(r.year, r.grade): (r.lat, r.lon, r.filled) for r in fill_coordinates(df).collect()}
    assert out[("1415", 3)] == (None, 1.0, False)          # nothing earlier to carry
    assert out[("1516", 3)] == (45.0, 1.0, True)           # lon carried, lat kept
    assert out[("1617", 3)] == (45.0, 1.0, True)
    assert out[("1617", None)] == (46.0, -120.0, False)    # null grade sorts last within the year
    assert out[("1718", 4)] == (46.0, -120.0, True)


def test_strict_weighted_mean(spark):
    rows = [("a", 1.0, 10.0), ("a", 3.0, 30.0), ("b", 1.0, None), ("b", 2.0, 5.0), ("c", None, 5.0),
            ("d", 1.0, 0.0), ("e", None, None)]
    df = spark.createDataFrame(rows, "k string, v double, n double")
    got = {r.k: r.m for r in df.groupBy("k").agg(strict_weighted_mean("v", "n").alias("m")).collect()}
    assert math.isclose(got["a"], 2.5)
    assert got["b"] is None
    assert math.isnan(got["c"]) and math.isnan(got["d"]) and math.isnan(got["e"])


def test_fill_any_direction_fills_leading_rows(spark):
    rows = [("OR", "7", "1415", "ELA", 3, None, None, None),
            ("OR", "7", "1516", "ELA", 3, None, 44.0, -123.0)]
    df = spark.createDataFrame(rows, "state string, school_id string, year string, content string, grade int, "
                                     "ncessch string, lat double, lon double")
    out = {r.year: (r.lat, r.lon, r.filled) for r in fill_coordinates(df, direction="any").collect()}
    assert out["1415"] == (44.0, -123.0, True) and out["1516"] == (44.0, -123.0, False)
