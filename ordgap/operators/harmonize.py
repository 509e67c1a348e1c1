"""Harmonise the three states' landed score files into one long table of level shares.

Each state reports the share of students at four ordered performance levels per school, test,
grade and student group, but in its own layout: CA and WA give percentages, OR gives counts; the
group labels, id widths, year formats and "not reported" markers differ. The ingest functions
below bring every state to the same long layout, one row per (unit, student group, level):

    state, year, district, district_id, school, school_id, content, student_group,
    grade, performance_level, n, prop

All work is narrow column expressions plus one keyed shuffle per state (to merge restated rows or
to total a group), so the plans scale with the number of score rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgap.functions.text import (
    MISSING_TOKENS,
    WA_MISSING_TOKENS,
    ca_file_year,
    ca_year_label,
    null_tokens,
    or_file_content,
    or_file_year,
    parse_int,
    parse_number,
    span_year_label,
    year_label_from_spring,
)

LEVEL_COLUMNS = [
    "state", "year", "district", "district_id", "school", "school_id", "content",
    "student_group", "grade", "performance_level", "n", "prop",
]

# The same with the shares of all four levels in one row, which takes a quarter of the rows.
SHARES = {j: f"share_{j}" for j in range(1, 5)}
GROUP_COLUMNS = [*LEVEL_COLUMNS[:-3], "n", *SHARES.values()]

# Unit of analysis: one school (or null-id row), school year, subject and grade.
UNIT_KEYS = ["state", "year", "district_id", "school_id", "content", "grade"]

# Canonical student groups and the labels each state uses for them.
CA_GROUP_LABELS = {
    "Black or African American": "Black",
    "Hispanic or Latino": "Hispanic",
    "White": "White",
    "Economically disadvantaged": "Econ Dis",
    "All Students": "Total Pop",
}
CA_GROUP_VARIABLES = ("Ethnicity", "Economic Status", "All Students")
OR_GROUP_LABELS = {
    "Black/African American": "Black",
    "Hispanic/Latino": "Hispanic",
    "White": "White",
    "Econo. Disadvantaged": "Econ Dis",
    "Total Population (All Students)": "Total Pop",
}
WA_GROUP_LABELS = {
    "Black/ African American": "Black",
    "Hispanic/ Latino of any race(s)": "Hispanic",
    "White": "White",
    "Low-Income": "Econ Dis",
    "All Students": "Total Pop",
}

# CA percentage columns by performance level (1 = lowest).
CA_LEVEL_COLUMNS = {
    1: "percentage_standard_not_met",
    2: "percentage_standard_nearly_met",
    3: "percentage_standard_met",
    4: "percentage_standard_exceeded",
}

# Natural keys of a score row; a later landing with the same key restates it.
CA_NATURAL_KEY = ["file_year", "county_code", "district_code", "school_code", "test_id",
                  "subgroup_id", "grade"]
WA_NATURAL_KEY = ["year", "district_code", "school_code", "test_subject",
                  "test_administration_group", "student_group", "grade_level"]


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Exact-text recode; values outside the mapping become NULL."""
    expr = None
    for src, dst in mapping.items():
        expr = F.when(c == src, F.lit(dst)) if expr is None else expr.when(c == src, F.lit(dst))
    return expr


def latest_rows(df: DataFrame, key: list[str], first: bool = False) -> DataFrame:
    """One current row per natural key: latest loaded_at, then greatest source_file.

    With `first`, the row that landed first instead, then the one with the smallest source_file.

    Exact repeats collapse as a side effect. Remaining ties (different rows with equal landing
    time and file) are broken by the full row so the result is deterministic. The window
    partitions by the whole natural key, which is fine-grained, so no single task receives a
    hot key. A hash of the key leads it, since sorting compares whole texts only where the first
    column is equal. Few rows are restated, so all are sent on at once: looking for the rows that
    follow another one, instead of ranking, spares a sort before the shuffle that would drop next to nothing.
    """
    others = [c for c in df.columns if c not in key and c not in ("loaded_at", "source_file")]
    order = [F.col(c).asc_nulls_last() if first else F.col(c).desc_nulls_last() for c in ("loaded_at", "source_file", *others)]
    w = Window.partitionBy("_hash", *key).orderBy(*order)
    return (df.withColumn("_hash", F.xxhash64(*key)).withColumn("_before", F.lag("_hash").over(w))
            .where("_before is null").drop("_before", "_hash"))


def _numbers(level_cols: dict[int, str], missing: tuple[str, ...] = MISSING_TOKENS) -> dict[str, Column]:
    """The numbers in the columns of the four levels, named as in `SHARES`."""
    return {SHARES[j]: parse_number(null_tokens(c, missing)) for j, c in level_cols.items()}


def level_rows(groups: DataFrame) -> DataFrame:
    """Rows of student groups to one row per level that has a share."""
    each = F.inline(F.array(*[F.struct(F.lit(j).alias("performance_level"), F.col(c).alias("prop")) for j, c in SHARES.items()]))
    ids = [c for c in LEVEL_COLUMNS if c not in ("performance_level", "prop")]
    return groups.select(*ids, each).where(F.col("prop").isNotNull()).select(*LEVEL_COLUMNS)


def ingest_ca_levels(ca_scores: DataFrame, ca_entities: DataFrame, ca_subgroups: DataFrame, first: bool = False) -> DataFrame:
    """CA research-file rows to long level shares per school unit and canonical group."""
    return level_rows(ca_groups(ca_scores, ca_entities, ca_subgroups, first))


def ca_groups(ca_scores: DataFrame, ca_entities: DataFrame, ca_subgroups: DataFrame, first: bool = False) -> DataFrame:
    """CA research-file rows to level shares, one row per school unit and canonical group.

    Restated rows are merged first (latest landing per natural key). District-total rows
    (school code 0000000 or numerically 0) are dropped. The subgroup catalogue maps ids to the
    five canonical groups; the entity list of the same year supplies district and school names.

    One shuffle by year and school serves the merge and the names, and leaves the rows of a school together.
    """
    school = ["year", "district_code", "school_code"]
    scores = (ca_scores.withColumn("file_year", ca_file_year("source_file"))
              .withColumn("year", year_label_from_spring("file_year"))
              .withColumn("n", parse_number(null_tokens("students_with_scores"))))
    groups = (
        ca_subgroups
        .where(F.col("variable").isin(*CA_GROUP_VARIABLES))
        .select("subgroup_id", recode(F.col("student_group"), CA_GROUP_LABELS).alias("student_group"))
        .where(F.col("student_group").isNotNull())
    )
    # The subgroup is part of the natural key, so other groups can go before rows are ranked.
    wanted = scores.join(groups.select("subgroup_id"), "subgroup_id", "left_semi")
    current = latest_rows(wanted.repartition(*school), ["year", *CA_NATURAL_KEY], first)
    rows = (
        current
        .where((F.col("school_code") != "0000000")
               & F.coalesce(F.col("school_code").try_cast("double") != 0, F.lit(True)))
        .withColumn("grade", parse_int("grade"))
        .withColumn("content", F.when(F.col("test_id") == "1", "ELA").otherwise("Math"))
        .where(F.col("n").isNotNull() & (F.col("n") != 0))
    )
    entities = (
        ca_entities
        .where(F.col("school_code") != "0000000")
        .select(ca_year_label("source_file").alias("year"), "district_code", "school_code",
                "district_name", "school_name")
        .groupBy(*school)
        .agg(F.min(F.struct("district_name", "school_name")).alias("_nm"))
        .select(*school, F.col("_nm.district_name").alias("district"), F.col("_nm.school_name").alias("school"))
    )
    named = rows.join(groups, "subgroup_id", "inner").join(entities, school, "left")
    shares = named.withColumns(_numbers(CA_LEVEL_COLUMNS))
    return shares.select(
        F.lit("CA").alias("state"), "year", "district",
        F.col("district_code").alias("district_id"), "school",
        F.col("school_code").alias("school_id"), "content", "student_group", "grade",
        F.col("n").cast("double"), *[(F.col(c) / 100.0).alias(c) for c in SHARES.values()],
    )


def _or_counts(or_scores: DataFrame) -> DataFrame:
    """OR workbook rows with the numbers of students at the four levels and the total of their group."""
    rows = (
        or_scores.dropDuplicates()
        .withColumn("content", or_file_content("source_file"))
        .withColumn("year", or_file_year("source_file"))
        .withColumn("student_group", recode(F.col("student_group"), OR_GROUP_LABELS))
        .where(F.col("student_group").isNotNull())
        .withColumn("grade", parse_int("grade_level"))
        .withColumns(_numbers({j: f"number_level_{j}" for j in range(1, 5)}))
        .where(F.coalesce(*SHARES.values()).isNotNull())
    )
    group = Window.partitionBy("year", "district_id", "school_id", "content", "grade", "student_group")
    reported = sum((F.coalesce(c, F.lit(0.0)) for c in SHARES.values()), F.lit(0.0))
    return rows.select(F.lit("OR").alias("state"), "year", "district", "district_id", "school", "school_id",
                       "content", "student_group", "grade", F.sum(reported).over(group).alias("n"), *SHARES.values())


def ingest_or_levels(or_scores: DataFrame) -> DataFrame:
    """OR workbook rows (level counts) to long level shares with per-group totals.

    n is the total of the reported level counts of the group, prop = count / n. Rows for
    'All Grades' carry a NULL grade and are kept.
    """
    return level_rows(_or_counts(or_scores)).withColumn("prop", F.try_divide("prop", "n"))


def or_groups(or_scores: DataFrame) -> DataFrame:
    """The same, one row per school unit and canonical group; without groups that have no students."""
    return _or_counts(or_scores).withColumns({c: F.try_divide(c, "n") for c in SHARES.values()})


def ingest_wa_levels(wa_scores: DataFrame, first: bool = False) -> DataFrame:
    """WA report-card rows to long level shares per school unit and canonical group."""
    return level_rows(wa_groups(wa_scores, first))


def wa_groups(wa_scores: DataFrame, first: bool = False) -> DataFrame:
    """WA report-card rows to level shares, one row per school unit and canonical group.

    Restated rows are merged first. Alternate-test, science, all-grade, district-total and
    state-total rows are dropped. Censored cells such as '<5%' read as their bound.
    """
    scores = (wa_scores.withColumn("year", span_year_label("source_file"))
              .withColumn("n", parse_number(null_tokens("count_expected_incl_passed", WA_MISSING_TOKENS))))
    current = latest_rows(scores, WA_NATURAL_KEY, first)
    rows = (
        current
        .where((F.col("test_administration_group") == "General")
               & (F.col("test_subject") != "Science")
               & (F.col("grade_level") != "All Grades")
               & ~F.coalesce(F.col("school_name").contains("Total"), F.lit(False))
               & ~F.coalesce(F.col("district_name").contains("Total"), F.lit(False))
               & F.col("school_code").isNotNull())
        .withColumn("content", F.when(F.col("test_subject") == "English Language Arts", "ELA")
                    .otherwise(F.col("test_subject")))
        .withColumn("student_group", recode(F.col("student_group"), WA_GROUP_LABELS))
        .where(F.col("student_group").isNotNull())
        .withColumn("grade", parse_int("grade_level"))
    )
    shares = rows.withColumns(_numbers({j: f"percent_level{j}" for j in range(1, 5)}, WA_MISSING_TOKENS))
    return shares.select(
        F.lit("WA").alias("state"), "year", F.col("district_name").alias("district"),
        F.col("district_code").alias("district_id"), F.col("school_name").alias("school"),
        F.col("school_code").alias("school_id"), "content", "student_group", "grade",
        F.col("n").cast("double"), *[(F.col(c) / 100.0).alias(c) for c in SHARES.values()],
    )


def level_groups(t: dict[str, DataFrame], min_n: float = 5.0, first: bool = False) -> DataFrame:
    """Level shares of all three states, one row per unit and student group, with the small-cell rule n > min_n.

    `t` holds the landed tables (keys: ca_scores, ca_entities, ...). Rows without n fail the rule. Shares
    are not renormalised; a group may lack all of them. With `first`, restated rows count as they landed first.
    """
    union = (ca_groups(t["ca_scores"], t["ca_entities"], t["ca_subgroups"], first)
             .unionByName(or_groups(t["or_scores"]))
             .unionByName(wa_groups(t["wa_scores"], first)))
    return union.select(*GROUP_COLUMNS).where(F.col("n") > min_n)


def level_table_from_sources(t: dict[str, DataFrame], min_n: float = 5.0, first: bool = False) -> DataFrame:
    """The same as the long level table, one row per level."""
    return level_rows(level_groups(t, min_n, first))


__all__ = [
    "LEVEL_COLUMNS", "UNIT_KEYS", "MISSING_TOKENS", "CA_NATURAL_KEY", "WA_NATURAL_KEY",
    "latest_rows", "ingest_ca_levels", "ingest_or_levels", "ingest_wa_levels", "level_groups",
    "level_rows", "level_table_from_sources", "recode",
]
