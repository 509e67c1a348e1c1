"""Reference SQL of the jobs whose result can be stated over the landed tables (DuckDB dialect).

Each statement lives beside its job; this module only lists them by job name for test runners.
"""

from ordgap.plans import etl, quality

ORACLE_SQL = {
    "qa_or_participants_frequency": quality.QA_OR_PARTICIPANTS_FREQUENCY_SQL,
    "qa_wa_expected_frequency": quality.QA_WA_EXPECTED_FREQUENCY_SQL,
    "qa_ca_scored_frequency": quality.QA_CA_SCORED_FREQUENCY_SQL,
    "qa_single_student_schools": quality.QA_SINGLE_STUDENT_SCHOOLS_SQL,
    "qa_distinct_schools_raw": quality.QA_DISTINCT_SCHOOLS_RAW_SQL,
    "qa_unknown_subgroups": quality.QA_UNKNOWN_SUBGROUPS_SQL,
    "qa_directory_id_width": quality.QA_DIRECTORY_ID_WIDTH_SQL,
    "ca_school_name_history": quality.CA_SCHOOL_NAME_HISTORY_SQL,
    "school_geocode": etl.SCHOOL_GEOCODE_SQL,
    "ingest_or_levels": etl.INGEST_OR_LEVELS_SQL,
}
