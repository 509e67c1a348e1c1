"""Quality and audit jobs: raw-value frequencies, coverage, unmatched ids, restatements, catalogue.

These run before (or alongside) every ETL run; each returns a small DataFrame a data team reads.
Jobs with a side output (the current-rows table, the restatement history, the quarantine of
invalid cells) write it to the shared checkpoint folder as they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgap.functions.text import ca_year_label, directory_year_label, or_file_content, or_file_year, span_year_label
from ordgap.operators import qa
from ordgap.operators import restate
from ordgap.operators.gaps import GAP_LABELS, changed_gaps, gap_table
from ordgap.operators.harmonize import level_groups
from ordgap.operators.ingest_checks import district_totals, dropped_rows
from ordgap.plans import etl, stages
from ordgap.sources.landing import read_table


def qa_or_participants_frequency(spark: SparkSession, root: str) -> DataFrame:
    return qa.value_frequency(read_table(spark, root, "or_scores"), "number_of_participants")


def qa_wa_expected_frequency(spark: SparkSession, root: str) -> DataFrame:
    return qa.value_frequency(read_table(spark, root, "wa_scores"), "count_expected_incl_passed")


def qa_ca_scored_frequency(spark: SparkSession, root: str) -> DataFrame:
    ca = read_table(spark, root, "ca_scores")
    return qa.value_frequency(ca, "students_with_scores", weight=qa.ca_present_levels(ca))


def qa_single_student_schools(spark: SparkSession, root: str) -> DataFrame:
    return qa.single_student_schools(read_table(spark, root, "ca_scores"))


def qa_distinct_schools_raw(spark: SparkSession, root: str) -> DataFrame:
    t = stages.sources(spark, root)
    return qa.distinct_schools_raw(t["ca_scores"], t["or_scores"], t["wa_scores"])


def qa_gap_coverage(spark: SparkSession, root: str) -> DataFrame:
    gaps = {GAP_LABELS["v_hisp"]: etl.ordinal_gap_hispanic_white(spark, root),
            GAP_LABELS["v_black"]: etl.ordinal_gap_black_white(spark, root),
            GAP_LABELS["v_econ"]: etl.ordinal_gap_econ_all(spark, root)}
    return qa.gap_coverage(stages.levels(spark, root), gaps)


def qa_directory_unmatched(spark: SparkSession, root: str) -> DataFrame:
    return qa.directory_unmatched(stages.panel(spark, root))


def qa_missing_coordinates_by_year(spark: SparkSession, root: str) -> DataFrame:
    return qa.missing_coordinates_by_year(stages.panel_unfilled(spark, root))


def qa_directory_id_width(spark: SparkSession, root: str) -> DataFrame:
    return qa.directory_id_width(read_table(spark, root, "school_directory"))


def qa_schools_per_gap(spark: SparkSession, root: str) -> DataFrame:
    return qa.schools_per_gap(stages.panel(spark, root))


def qa_unknown_subgroups(spark: SparkSession, root: str) -> DataFrame:
    t = stages.sources(spark, root)
    return qa.unknown_subgroups(t["ca_scores"], t["ca_subgroups"])


def qa_districts_spanning_counties(spark: SparkSession, root: str) -> DataFrame:
    return qa.districts_spanning_counties(stages.panel(spark, root))


def qa_level_share_sums(spark: SparkSession, root: str) -> DataFrame:
    return qa.level_share_sums(stages.levels(spark, root))


def schools_raw_vs_final(spark: SparkSession, root: str) -> DataFrame:
    """Schools per state in the raw files (no district totals) and in the final panel, and located share."""
    t = stages.sources(spark, root)
    raw = qa.distinct_schools_raw(t["ca_scores"], t["or_scores"], t["wa_scores"], exclude_totals=True)
    p = stages.panel(spark, root)
    any_gap = F.col("v_hisp").isNotNull() | F.col("v_black").isNotNull() | F.col("v_econ").isNotNull()
    per_school = (p.where(any_gap & F.col("school_id").isNotNull())
                  .groupBy("state", "school_id").agg(F.max(F.col("lat").isNotNull().cast("int")).alias("_located")))
    final = per_school.groupBy("state").agg(F.count(F.lit(1)).cast("bigint").alias("final_schools"),
                                            F.avg("_located").alias("located_share"))
    states = spark.createDataFrame([("CA",), ("OR",), ("WA",)], "state string")
    return (states.join(raw.withColumnRenamed("schools", "raw_schools"), "state", "left")
            .join(final, "state", "left")
            .select("state", F.coalesce("raw_schools", F.lit(0)).cast("bigint").alias("raw_schools"),
                    F.coalesce("final_schools", F.lit(0)).cast("bigint").alias("final_schools"), "located_share"))


def ca_school_name_history(spark: SparkSession, root: str) -> DataFrame:
    e = read_table(spark, root, "ca_entities").where(F.col("school_code") != "0000000")
    e = e.withColumn("year", ca_year_label("source_file"))
    return (e.groupBy("district_code", "school_code")
            .agg(F.count_distinct("school_name").cast("bigint").alias("names"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .where(F.col("names") > 1))


def landed_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per (table, landed file): state, school year, content and row counts, landing times."""
    def part(name: str, state, year, content, has_loaded: bool) -> DataFrame:
        df = read_table(spark, root, name)
        loaded = F.col("loaded_at") if has_loaded else F.lit(None).cast("timestamp_ntz")
        return (df.groupBy("source_file")
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                     F.min(loaded).alias("first_loaded"), F.max(loaded).alias("last_loaded"))
                .select(F.lit(name).alias("table_name"), "source_file", state.alias("state"), year.alias("year"),
                        content.alias("content"), "rows", "first_loaded", "last_loaded"))
    none = F.lit(None).cast("string")
    sf = F.col("source_file")
    parts = [
        part("ca_scores", F.lit("CA"), ca_year_label(sf), none, True),
        part("ca_entities", F.lit("CA"), ca_year_label(sf), none, False),
        part("or_scores", F.lit("OR"), or_file_year(sf), or_file_content(sf), False),
        part("wa_scores", F.lit("WA"), span_year_label(sf), none, True),
    ]
    d = read_table(spark, root, "school_directory")
    parts.append(d.groupBy("source_file", "survey_year").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("source_file")
                 .agg(F.sum("_n").cast("bigint").alias("rows"),
                      F.min(directory_year_label("survey_year")).alias("year"))
                 .select(F.lit("school_directory").alias("table_name"), "source_file", none.alias("state"), "year",
                         none.alias("content"), "rows", F.lit(None).cast("timestamp_ntz").alias("first_loaded"),
                         F.lit(None).cast("timestamp_ntz").alias("last_loaded")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_score_values(spark: SparkSession, root: str) -> DataFrame:
    """Invalid score cells per (state, column, value); the cells with their file go to quarantine."""
    t = stages.sources(spark, root)
    cells = (qa.invalid_cells(t["ca_scores"], "CA", qa.CA_CHECKED)
             .unionByName(qa.invalid_cells(t["or_scores"], "OR", qa.OR_CHECKED))
             .unionByName(qa.invalid_cells(t["wa_scores"], "WA", qa.WA_CHECKED)))
    quarantined = stages.materialize(spark, root, "quarantine_invalid_score_cells", lambda: cells)
    return qa.invalid_value_counts(quarantined)


def level_table_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Score rows that the ingest rules keep out of the level table, with the rule; written to quarantine."""
    return stages.materialize(spark, root, "quarantine_dropped_rows", lambda: dropped_rows(stages.sources(spark, root)))


def district_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Students in the schools' rows against the district totals of the same files."""
    t = stages.sources(spark, root)
    return district_totals(t["ca_scores"], t["wa_scores"])


def _score_versions(spark: SparkSession, root: str) -> DataFrame:
    t = stages.sources(spark, root)
    return stages.materialize(spark, root, "score_versions",
                              lambda: restate.score_versions(t["ca_scores"], t["wa_scores"]),
                              partition_by=("state",))


def _score_history(spark: SparkSession, root: str) -> DataFrame:
    """Superseded distinct rows (the history table), written once."""
    versions = _score_versions(spark, root)
    return stages.materialize(spark, root, "score_history",
                              lambda: versions.where(F.col("version_rank") > 1).drop("versions"))


def latest_score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current row per natural key of the CA and WA landings (the current-rows table)."""
    _score_history(spark, root)
    versions = _score_versions(spark, root)
    return stages.materialize(spark, root, "score_current", lambda: versions.where(F.col("version_rank") == 1)
                              .select("state", "key_text", "source_file", "loaded_at", "versions"))


def restatement_gap_changes(spark: SparkSession, root: str) -> DataFrame:
    """School gaps that changed, appeared or vanished because score rows were restated after they first landed."""
    first = level_groups(stages.sources(spark, root), first=True)
    return changed_gaps(gap_table(first), stages.unit_gaps(spark, root))


def restated_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    return restate.restatement_audit(_score_history(spark, root))


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------------

_TOKENS = "('*', '-', '--', '')"
_NUM = "TRY_CAST(NULLIF(replace(regexp_extract({c}, '-?[0-9][0-9,]*\\.?[0-9]*', 0), ',', ''), '') AS DOUBLE)"


def _frequency_sql(table: str, column: str) -> str:
    value = f"CASE WHEN {column} IN {_TOKENS} THEN NULL ELSE {column} END"
    return (f"SELECT value, {_NUM.format(c='value')} AS value_num, count(*) AS rows "
            f"FROM (SELECT {value} AS value FROM {table}) GROUP BY value")


QA_OR_PARTICIPANTS_FREQUENCY_SQL = _frequency_sql("or_scores", "number_of_participants")
QA_WA_EXPECTED_FREQUENCY_SQL = _frequency_sql("wa_scores", "count_expected_incl_passed")

_CA_PRESENT = " + ".join(
    f"(CASE WHEN {c} IS NOT NULL AND {c} NOT IN {_TOKENS} THEN 1 ELSE 0 END)"
    for c in ("percentage_standard_exceeded", "percentage_standard_met",
              "percentage_standard_nearly_met", "percentage_standard_not_met"))

QA_CA_SCORED_FREQUENCY_SQL = (
    f"SELECT value, {_NUM.format(c='value')} AS value_num, sum(w) AS rows FROM ("
    f"SELECT CASE WHEN students_with_scores IN {_TOKENS} THEN NULL ELSE students_with_scores END AS value, "
    f"{_CA_PRESENT} AS w FROM ca_scores) GROUP BY value")

QA_SINGLE_STUDENT_SCHOOLS_SQL = (
    f"SELECT count(DISTINCT school_code) AS schools FROM ca_scores "
    f"WHERE students_with_scores = '1' AND ({_CA_PRESENT}) > 0")

QA_DISTINCT_SCHOOLS_RAW_SQL = """
SELECT 'CA' AS state, count(DISTINCT school_code) AS schools FROM ca_scores
UNION ALL SELECT 'OR', count(DISTINCT school_id) FROM or_scores
UNION ALL SELECT 'WA', count(DISTINCT school_code) FROM wa_scores
"""

QA_UNKNOWN_SUBGROUPS_SQL = """
SELECT subgroup_id, count(*) AS rows FROM ca_scores s
WHERE NOT EXISTS (SELECT 1 FROM ca_subgroups g WHERE g.subgroup_id = s.subgroup_id)
GROUP BY subgroup_id
"""

_CA_YEAR = ("lpad(((TRY_CAST(regexp_extract(source_file, 'results_ca(\\d{4})', 1) AS INTEGER) - 1) % 100)::VARCHAR, 2, '0')"
            " || lpad((TRY_CAST(regexp_extract(source_file, 'results_ca(\\d{4})', 1) AS INTEGER) % 100)::VARCHAR, 2, '0')")

CA_SCHOOL_NAME_HISTORY_SQL = f"""
SELECT district_code, school_code, count(DISTINCT school_name) AS names,
       min(year) AS first_year, max(year) AS last_year
FROM (SELECT *, {_CA_YEAR} AS year FROM ca_entities WHERE school_code <> '0000000')
GROUP BY district_code, school_code
HAVING count(DISTINCT school_name) > 1
"""

_DIRECTORY_IDS = """
SELECT state_abbr AS state, year, st_schid, ncessch,
       CASE WHEN year = '1415' THEN st_schid
            WHEN year = '1516' THEN string_split(st_schid, '-')[2]
            WHEN year IN ('1617', '1718') THEN string_split(st_schid, '-')[3] END AS school_id
FROM (SELECT *, regexp_replace(survey_year, '20|-', '', 'g') AS year FROM {source}
      WHERE state_abbr IN ('CA', 'OR', 'WA'))
"""

QA_DIRECTORY_ID_WIDTH_SQL = (
    "SELECT state, length(school_id)::INTEGER AS id_length, count(*) AS rows FROM ("
    + _DIRECTORY_IDS.format(source="school_directory") + ") GROUP BY state, length(school_id)")
