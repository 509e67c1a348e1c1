"""Readers for landed source tables with declared schemas.

Every landed column is text (ids keep their leading zeros; no type inference pass), except the
landing timestamp and the coordinates. Parquet landings are read with the declared schema so
Catalyst prunes columns and pushes filters into the scan; CSV/TSV landings of the same tables
(the original file formats) use the same schema.
"""

from __future__ import annotations

import csv
import fnmatch
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from ordgap.functions.text import null_tokens, snake_name
from ordgap.session import files_under, first_line


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


SCHEMAS: dict[str, StructType] = {
    "ca_scores": StructType(
        _text("source_file")
        + [StructField("loaded_at", TimestampNTZType(), True)]
        + _text("county_code", "district_code", "school_code", "test_id", "subgroup_id", "grade",
                "students_tested", "students_with_scores", "mean_scale_score",
                "percentage_standard_exceeded", "percentage_standard_met",
                "percentage_standard_nearly_met", "percentage_standard_not_met")
    ),
    "ca_entities": StructType(
        _text("school_code", "source_file", "county_code", "district_code", "district_name",
              "school_name", "type_id")
    ),
    "ca_subgroups": StructType(_text("code_string", "subgroup_id", "student_group", "variable")),
    "or_scores": StructType(
        _text("source_file", "district", "district_id", "school", "school_id", "student_group",
              "grade_level", "number_of_participants", "participation_rate",
              "number_level_4", "percent_level_4", "number_level_3", "percent_level_3",
              "number_level_2", "percent_level_2", "number_level_1", "percent_level_1")
    ),
    "wa_scores": StructType(
        _text("source_file")
        + [StructField("loaded_at", TimestampNTZType(), True)]
        + _text("school_year", "district_code", "district_name", "school_code", "school_name",
                "test_administration_group", "test_subject", "student_group", "grade_level",
                "count_of_students_expected_to_test", "count_expected_incl_passed",
                "percent_level1", "percent_level2", "percent_level3", "percent_level4")
    ),
    "school_directory": StructType(
        _text("st_schid", "source_file", "state_abbr", "survey_year", "ncessch", "sch_name")
    ),
    "school_locations": StructType(
        _text("ncessch", "state", "name")
        + [StructField("lat", DoubleType(), True), StructField("lon", DoubleType(), True)]
        + _text("city", "cnty", "nmcnty", "cbsatype", "cbsa", "nmcbsa")
    ),
}

SCORE_TABLES = ("ca_scores", "or_scores", "wa_scores")


def table_path(root: str, name: str) -> str:
    """Location of a landed table under a landing root (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


# Text that survives quotes, separators, outer spaces and line breaks in its values.
TEXT_FORMAT = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_delimited(spark: SparkSession, path: str, name: str, sep: str = ",",
                   header: bool = True, path_glob: str | None = None, sources: dict[str, str] | None = None,
                   missing: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV/TSV landings of a table (all columns as declared, no inference).

    Columns are bound by their header names, brought to snake case: every file may have its own
    order and set of columns; declared columns that a file lacks are null, others are left out.
    Headerless files (such as the CA subgroup catalogue) get the declared column names by
    position. `path_glob` selects files by name inside a directory, subfolders included. Values keep
    quotes, separators, spaces and line breaks; an empty one is null.

    The file of every row is kept in `source_file` when the schema has that column and the file does
    not. `sources` names it for data sets of several files: folder -> name. Whole values in `missing`
    become null.
    """
    schema = SCHEMAS[name]
    wanted = re.compile(fnmatch.translate(path_glob or "*"))
    files = [f for f, size, _ in files_under(spark, path) if size and wanted.match(unquote(f).rpartition("/")[2])]
    files = [f for f in files if not f.rpartition("/")[2].startswith(("_", "."))]
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        found = next(csv.reader([first_line(spark, file)], delimiter=sep)) if header else [
            c for c in schema.fieldNames() if c != "source_file"]
        by_header.setdefault(tuple(map(snake_name, found)), []).append(file)
    result = spark.createDataFrame([], schema)
    for found, same in by_header.items():
        text = StructType(_text(*found))
        rows = spark.read.schema(text).options(header=header, sep=sep, **TEXT_FORMAT).csv(same)
        columns = [null_tokens(f.name, missing).try_cast(f.dataType).alias(f.name) for f in schema.fields if f.name in found]
        if "source_file" in schema.fieldNames() and "source_file" not in found:
            columns.append(_source_name(sources).alias("source_file"))
        result = result.unionByName(rows.select(*columns), allowMissingColumns=True)
    return result


def _source_name(sources: dict[str, str] | None) -> Column:
    """The file's path, or the name given for its folder."""
    file = F.col("_metadata.file_path")
    if not sources:
        return file
    names = F.create_map(*[F.lit(x) for folder, name in sources.items() for x in (folder.rstrip("/").rpartition("/")[2], name)])
    return F.coalesce(F.try_element_at(names, F.element_at(F.split(file, "/"), -2)), file)
