from pyspark.sql import functions as F

from ordgap.functions.text import (directory_year_label, null_tokens, pad_id, parse_number, span_year_label,
                                   split_part_or_null, year_label_from_spring)


def test_parse_number_shapes(spark):
    rows = [("1,234.5%",), ("<5%",), (">95%",), ("Grade 03",), ("All Grades",), ("N<10",), (None,), ("-",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.v for r in df.select(parse_number(null_tokens("s")).alias("v")).collect()]
    assert got == [1234.5, 5.0, 95.0, 3.0, None, 10.0, None, None]


def test_pad_never_cuts(spark):
    df = spark.createDataFrame([("12",), ("12345",), ("0012",), (None,)], "s string")
    got = [r.v for r in df.select(pad_id("s", 4).alias("v")).collect()]
    assert got == ["0012", "12345", "0012", None]


def test_year_labels(spark):
    df = spark.createDataFrame([("2016", "x_2016-17_y", "2014-2015", "CA-12-34")], "a string, b string, c string, d string")
    r = df.select(year_label_from_spring("a").alias("a"), span_year_label("b").alias("b"),
                  directory_year_label("c").alias("c"), split_part_or_null("d", "-", 3).alias("d"),
                  split_part_or_null("d", "-", 5).alias("e")).first()
    assert (r.a, r.b, r.c, r.d, r.e) == ("1516", "1617", "1415", "34", None)
