"""Jobs of the gap ETL: raw landings -> level table -> gaps -> geocoded panel.

Every job takes the session and the landing root (one Parquet dataset per landed table) and
returns a DataFrame. Jobs downstream of the level table and the panel start from the shared
written stage tables (see `ordgap.plans.stages`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgap.operators import gaps as G
from ordgap.operators.harmonize import LEVEL_COLUMNS, ingest_ca_levels as _ca, ingest_or_levels as _or
from ordgap.operators.harmonize import ingest_wa_levels as _wa
from ordgap.operators.geocode import school_geocode as _geocode
from ordgap.operators.panel import cohort_assignment as _cohorts
from ordgap.operators.panel import sort_panel
from ordgap.plans import stages
from ordgap.sources.landing import read_table


def ingest_ca_levels(spark: SparkSession, root: str) -> DataFrame:
    """CA score rows as long level shares per school unit and canonical group."""
    t = stages.sources(spark, root)
    return _ca(t["ca_scores"], t["ca_entities"], t["ca_subgroups"]).select(*LEVEL_COLUMNS)


def ingest_or_levels(spark: SparkSession, root: str) -> DataFrame:
    """OR workbook rows as long level shares with per-group totals."""
    return _or(read_table(spark, root, "or_scores")).select(*LEVEL_COLUMNS)


def ingest_wa_levels(spark: SparkSession, root: str) -> DataFrame:
    """WA report-card rows as long level shares per school unit and canonical group."""
    return _wa(read_table(spark, root, "wa_scores")).select(*LEVEL_COLUMNS)


def level_table(spark: SparkSession, root: str) -> DataFrame:
    """The three states' level rows with the small-cell rule (written by state and year)."""
    return stages.levels(spark, root)


def ordinal_gap_hispanic_white(spark: SparkSession, root: str) -> DataFrame:
    return G.single_gap(stages.student_groups(spark, root), "v_hisp")


def ordinal_gap_black_white(spark: SparkSession, root: str) -> DataFrame:
    return G.single_gap(stages.student_groups(spark, root), "v_black")


def ordinal_gap_econ_all(spark: SparkSession, root: str) -> DataFrame:
    return G.single_gap(stages.student_groups(spark, root), "v_econ")


def paired_ecdf_points(spark: SparkSession, root: str) -> DataFrame:
    return G.paired_ecdf_points(stages.levels(spark, root))


def econ_complete_units(spark: SparkSession, root: str) -> DataFrame:
    return G.econ_complete_units(stages.levels(spark, root))


def level_pivot_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return G.level_pivot_duplicates(stages.student_groups(spark, root))


def unit_total_n(spark: SparkSession, root: str) -> DataFrame:
    return G.unit_total_n(stages.student_groups(spark, root))


def cohort_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-cohort per (year, grade) of the units that receive any gap."""
    return _cohorts(stages.unit_gaps(spark, root))


def school_geocode(spark: SparkSession, root: str) -> DataFrame:
    t = stages.sources(spark, root)
    return _geocode(t["school_directory"], t["school_locations"])


def coordinate_fill(spark: SparkSession, root: str) -> DataFrame:
    return stages.panel_with_fill_flag(spark, root).select(
        "state", "year", "school_id", "content", "grade", "ncessch", "lat", "lon", "filled")


def gap_panel(spark: SparkSession, root: str) -> DataFrame:
    """Wide geocoded gap panel, sorted by state, year, district, school, content, grade."""
    return sort_panel(stages.with_csv(spark, root, "gap_panel", stages.panel(spark, root)))


def gap_panel_long(spark: SparkSession, root: str) -> DataFrame:
    return stages.with_csv(spark, root, "gap_panel_long", stages.long_panel(spark, root)).orderBy(
        *[F.col(c).asc_nulls_last() for c in ("state", "year", "district_id", "school_id", "content", "gap_group")])


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------------

SCHOOL_GEOCODE_SQL = """
WITH ids AS (
  SELECT DISTINCT state, year, school_id, ncessch FROM (
    SELECT state_abbr AS state, year, ncessch,
           CASE WHEN year = '1415' THEN st_schid
                WHEN year = '1516' THEN string_split(st_schid, '-')[2]
                WHEN year IN ('1617', '1718') THEN string_split(st_schid, '-')[3] END AS school_id
    FROM (SELECT DISTINCT *, regexp_replace(survey_year, '20|-', '', 'g') AS year FROM school_directory
          WHERE state_abbr IN ('CA', 'OR', 'WA'))))
SELECT i.state, i.year, i.school_id, i.ncessch, l.lat, l.lon, l.city, l.cnty, l.nmcnty,
       CASE WHEN l.ncessch IS NULL THEN NULL WHEN l.cbsatype = '1' THEN 'Metropolitan'
            WHEN l.cbsatype = '2' THEN 'Micropolitan' ELSE 'Non-CBSA' END AS cbsatype,
       l.cbsa, l.nmcbsa
FROM ids i LEFT JOIN school_locations l ON l.state = i.state AND l.ncessch = i.ncessch
"""

_OR_GROUPS = """CASE student_group WHEN 'Black/African American' THEN 'Black' WHEN 'Hispanic/Latino' THEN 'Hispanic'
  WHEN 'White' THEN 'White' WHEN 'Econo. Disadvantaged' THEN 'Econ Dis'
  WHEN 'Total Population (All Students)' THEN 'Total Pop' END"""


def _or_number(c: str) -> str:
    v = f"(CASE WHEN {c} IN ('*', '-', '--', '') THEN NULL ELSE {c} END)"
    return f"TRY_CAST(NULLIF(replace(regexp_extract({v}, '-?[0-9][0-9,]*\\.?[0-9]*', 0), ',', ''), '') AS DOUBLE)"


INGEST_OR_LEVELS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM or_scores),
g AS (
  SELECT district, district_id, school, school_id,
         CASE WHEN contains(source_file, '_ela_') THEN 'ELA' ELSE 'Math' END AS content,
         NULLIF(regexp_extract(source_file, '(\\d{{4}})\\.xlsx', 1), '') AS year,
         {_OR_GROUPS} AS student_group,
         CAST(TRY_CAST(NULLIF(replace(regexp_extract(grade_level, '-?[0-9][0-9,]*\\.?[0-9]*', 0), ',', ''), '')
              AS DOUBLE) AS INTEGER) AS grade,
         {_or_number('number_level_1')} AS n1, {_or_number('number_level_2')} AS n2,
         {_or_number('number_level_3')} AS n3, {_or_number('number_level_4')} AS n4
  FROM r),
l AS (
  SELECT * EXCLUDE (n1, n2, n3, n4), 1 AS performance_level, n1 AS num FROM g
  UNION ALL SELECT * EXCLUDE (n1, n2, n3, n4), 2, n2 FROM g
  UNION ALL SELECT * EXCLUDE (n1, n2, n3, n4), 3, n3 FROM g
  UNION ALL SELECT * EXCLUDE (n1, n2, n3, n4), 4, n4 FROM g),
t AS (
  SELECT *, sum(num) OVER (PARTITION BY year, district_id, school_id, content, grade, student_group) AS n
  FROM l WHERE student_group IS NOT NULL AND num IS NOT NULL)
SELECT 'OR' AS state, year, district, district_id, school, school_id, content, student_group, grade,
       performance_level, n, num / NULLIF(n, 0) AS prop
FROM t
"""
