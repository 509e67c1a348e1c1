"""Jobs compared with their reference SQL run by DuckDB over the same landed tables."""

import math
import os

import duckdb
import pytest

from ordgap.plans import etl, quality
from ordgap.plans.oracle import ORACLE_SQL

TABLES = ("ca_scores", "ca_entities", "ca_subgroups", "or_scores", "wa_scores", "school_directory",
          "school_locations")
JOBS = {
    "qa_or_participants_frequency": quality.qa_or_participants_frequency,
    "qa_wa_expected_frequency": quality.qa_wa_expected_frequency,
    "qa_ca_scored_frequency": quality.qa_ca_scored_frequency,
    "qa_single_student_schools": quality.qa_single_student_schools,
    "qa_distinct_schools_raw": quality.qa_distinct_schools_raw,
    "qa_unknown_subgroups": quality.qa_unknown_subgroups,
    "qa_directory_id_width": quality.qa_directory_id_width,
    "ca_school_name_history": quality.ca_school_name_history,
    "school_geocode": etl.school_geocode,
    "ingest_or_levels": etl.ingest_or_levels,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, root_name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    df = JOBS[name](spark, root)
    want = con.execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(want)
