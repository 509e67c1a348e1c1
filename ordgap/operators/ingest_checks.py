"""Checks of the ingest: score rows that it keeps out of the level table, and sums against published totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgap.functions.text import (
    MISSING_TOKENS, WA_MISSING_TOKENS, ca_file_year, ca_year_label, null_tokens, or_file_content, or_file_year, parse_int,
    parse_number, span_year_label,
)
from ordgap.operators.harmonize import (
    CA_GROUP_LABELS, CA_GROUP_VARIABLES, CA_LEVEL_COLUMNS, CA_NATURAL_KEY, OR_GROUP_LABELS, WA_GROUP_LABELS, WA_NATURAL_KEY,
    latest_rows,
)

DROPPED_COLUMNS = ["state", "source_file", "district_id", "school_id", "content", "student_group", "grade", "rule", "levels", "n"]


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _ca_total(c: str = "school_code") -> Column:
    """CA rows of a whole district carry a school code of zeros."""
    return _true(F.col(c).try_cast("double") == 0)


def _absent(columns: list[str], tokens: tuple[str, ...]) -> Column:
    """How many of the columns hold no number."""
    return sum((parse_number(null_tokens(c, tokens)).isNull().cast("bigint") for c in columns), F.lit(0).cast("bigint"))


def _with_rule(rows: DataFrame, rules: dict[str, Column], min_n: float) -> DataFrame:
    """Rows that lose levels, with the first rule that applies and how many of their four levels it drops.

    `rows` holds the output columns, `n`, and `absent`, the number of levels without a value. The rules of
    the source come first; those on the number of students and on single levels are the same everywhere.
    """
    rules = rules | {"missing n": F.col("n").isNull(), "small cell": ~(F.col("n") > min_n), "missing level": F.col("absent") > 0}
    named = F.coalesce(*[F.when(_true(test), F.lit(name)) for name, test in rules.items()])
    last = F.col("rule").isin("small cell", "missing level")
    return (rows.withColumn("rule", named).where(F.col("rule").isNotNull())
            .withColumn("levels", F.when(F.col("rule") == "missing level", F.col("absent")).otherwise(F.lit(4)).cast("bigint"))
            .withColumn("n", F.when(last, F.col("n")))
            .select(*DROPPED_COLUMNS))


def dropped_ca_rows(ca_scores: DataFrame, ca_subgroups: DataFrame, min_n: float = 5.0) -> DataFrame:
    known = (ca_subgroups.where(F.col("variable").isin(*CA_GROUP_VARIABLES) & F.col("student_group").isin(*CA_GROUP_LABELS))
             .select("subgroup_id", F.lit(True).alias("known")).distinct())
    current = latest_rows(ca_scores.withColumn("file_year", ca_file_year("source_file")), CA_NATURAL_KEY)
    rows = current.join(known, "subgroup_id", "left").select(
        F.lit("CA").alias("state"), "source_file", F.col("district_code").alias("district_id"), F.col("school_code").alias("school_id"),
        F.when(F.col("test_id") == "1", "ELA").otherwise("Math").alias("content"), F.col("subgroup_id").alias("student_group"), "grade",
        parse_number(null_tokens("students_with_scores")).alias("n"), "known", _absent(list(CA_LEVEL_COLUMNS.values()), MISSING_TOKENS).alias("absent"))
    return _with_rule(rows, {"not a school": _ca_total("school_id"), "unknown group": F.col("known").isNull()}, min_n)


def dropped_or_rows(or_scores: DataFrame, min_n: float = 5.0) -> DataFrame:
    """n is the students of all levels of the group, which may stand in several rows."""
    counts = [parse_number(null_tokens(f"number_level_{j}")) for j in range(1, 5)]
    known = F.col("student_group").isin(*OR_GROUP_LABELS)
    rows = or_scores.dropDuplicates().select(
        F.lit("OR").alias("state"), "source_file", "district_id", "school_id", or_file_content("source_file").alias("content"), "student_group",
        F.col("grade_level").alias("grade"), or_file_year("source_file").alias("year"), parse_int("grade_level").alias("number"),
        F.when(F.coalesce(*counts).isNotNull(), sum((F.coalesce(c, F.lit(0.0)) for c in counts), F.lit(0.0))).alias("students"),
        _absent([f"number_level_{j}" for j in range(1, 5)], MISSING_TOKENS).alias("absent"))
    group = Window.partitionBy("year", "district_id", "school_id", "content", "number", "student_group")
    rows = rows.withColumn("n", F.when(F.col("students").isNotNull(), F.sum("students").over(group)))
    return _with_rule(rows, {"unknown group": ~known}, min_n)


def dropped_wa_rows(wa_scores: DataFrame, min_n: float = 5.0) -> DataFrame:
    current = latest_rows(wa_scores.withColumn("year", span_year_label("source_file")), WA_NATURAL_KEY)
    rows = current.select(
        F.lit("WA").alias("state"), "source_file", F.col("district_code").alias("district_id"), F.col("school_code").alias("school_id"),
        F.when(F.col("test_subject") == "English Language Arts", "ELA").otherwise(F.col("test_subject")).alias("content"), "student_group",
        F.col("grade_level").alias("grade"), "school_name", "district_name", "test_administration_group",
        parse_number(null_tokens("count_expected_incl_passed", WA_MISSING_TOKENS)).alias("n"),
        _absent([f"percent_level{j}" for j in range(1, 5)], WA_MISSING_TOKENS).alias("absent"))
    return _with_rule(rows, {
        "not a school": F.col("school_id").isNull() | _true(F.col("school_name").contains("Total")) | _true(F.col("district_name").contains("Total")),
        "other test": (F.col("test_administration_group") != "General") | (F.col("content") == "Science"),
        "all grades": F.col("grade") == "All Grades",
        "unknown group": ~F.col("student_group").isin(*WA_GROUP_LABELS)}, min_n)


def dropped_rows(t: dict[str, DataFrame], min_n: float = 5.0) -> DataFrame:
    """Current score rows of all states with levels that the level table lacks, and the rule that dropped them.

    Every level of a current row is either in the level table or counted here once.
    """
    return (dropped_ca_rows(t["ca_scores"], t["ca_subgroups"], min_n).unionByName(dropped_or_rows(t["or_scores"], min_n))
            .unionByName(dropped_wa_rows(t["wa_scores"], min_n)))


def district_totals(ca_scores: DataFrame, wa_scores: DataFrame) -> DataFrame:
    """Students in a district's own rows beside those in its schools' rows, per test, student group and grade.

    `unreported` counts the schools without a number of students: small schools are suppressed, so a
    difference up to a few students for each of them is expected. A difference without them, or a negative one,
    points to a school that is missing or counted twice.
    """
    ca = latest_rows(ca_scores.withColumn("file_year", ca_file_year("source_file")), CA_NATURAL_KEY).select(
        F.lit("CA").alias("state"), ca_year_label("source_file").alias("year"), F.col("district_code").alias("district_id"),
        F.col("test_id").alias("test"), F.col("subgroup_id").alias("student_group"), "grade", "school_code",
        _ca_total().alias("whole"), parse_number(null_tokens("students_with_scores")).alias("n"))
    wa = latest_rows(wa_scores.where(F.col("test_administration_group") == "General").withColumn("year", span_year_label("source_file")),
                     WA_NATURAL_KEY).select(
        F.lit("WA").alias("state"), "year", F.col("district_code").alias("district_id"), F.col("test_subject").alias("test"), "student_group",
        F.col("grade_level").alias("grade"), "school_code", _true(F.col("school_name") == "District Total").alias("whole"),
        parse_number(null_tokens("count_expected_incl_passed", WA_MISSING_TOKENS)).alias("n"))
    rows = ca.unionByName(wa).where(F.col("district_id").isNotNull() & (F.col("whole") | F.col("school_code").isNotNull()))
    whole = F.col("whole")
    return (rows.groupBy("state", "year", "district_id", "test", "student_group", "grade")
            .agg(F.sum(F.when(whole, F.col("n"))).alias("published"), F.sum(F.when(~whole, F.col("n"))).alias("in_schools"),
                 F.count(F.when(~whole, 1)).alias("schools"), F.count(F.when(~whole & F.col("n").isNull(), 1)).alias("unreported"))
            .select("state", "year", "district_id", "test", "student_group", "grade", "published", "in_schools",
                    (F.col("published") - F.col("in_schools")).alias("difference"), "schools", "unreported"))
