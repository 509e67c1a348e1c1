"""Shared stage tables of one landing: the level table, the gap panel and the long panel.

Most jobs start from the same few stage tables. Each is computed once per session and state of
the landing's files, written to the shared checkpoint folder (`spark.checkpoint.dir`) and read back, which cuts
the lineage (a lost executor recomputes from the written files, not from the raw landings) and
lets every later job start from Parquet with pruned columns and pushed filters.

Sinks follow the data model of the jobs: the level table is partitioned by state and year, the
panels are written as Parquet (partitioned by state and year), and also as CSV when they are handed off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordgap.operators.gaps import level_pivot_duplicates
from ordgap.operators.harmonize import level_groups, level_rows
from ordgap.operators.panel import (
    fill_coordinates,
    gap_panel_long,
    geocoded_gaps,
    PANEL_COLUMNS,
)
from ordgap.operators.gaps import gap_table, unit_total_n
from ordgap.operators.geocode import school_geocode
from ordgap.session import files_under, scratch_path
from ordgap.sources.landing import read_tables, table_path

SOURCE_TABLES = ("ca_scores", "ca_entities", "ca_subgroups", "or_scores", "wa_scores",
                 "school_directory", "school_locations")

_WRITTEN: dict[tuple[str, str, str, int], tuple[str, StructType]] = {}
_AS_CSV: set[str] = set()


def landing_version(spark: SparkSession, root: str) -> int:
    """Changes when files of the source tables are added, replaced or removed."""
    return hash(tuple(files_under(spark, table_path(root, t)) for t in SOURCE_TABLES))


def _key(spark: SparkSession, root: str, name: str) -> tuple[str, str, str, int]:
    return (spark.sparkContext.applicationId, root.rstrip("/"), name, landing_version(spark, root))


def materialize(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame],
                partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `build()` once per session and state of the landing under the checkpoint folder; return it read back."""
    key = _key(spark, root, name)
    if key not in _WRITTEN:
        df = build()
        path = scratch_path(spark, name)
        writer = df.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/parquet")
        _WRITTEN[key] = (path, df.schema)
    path, schema = _WRITTEN[key]
    # The declared schema keeps partition values such as '1415' as text.
    return spark.read.schema(schema).parquet(f"{path}/parquet").select(*schema.fieldNames())


def with_csv(spark: SparkSession, root: str, name: str, table: DataFrame) -> DataFrame:
    """The table of stage `name`, which is also written as CSV beside its Parquet files, once."""
    path, _ = _WRITTEN[_key(spark, root, name)]
    if path not in _AS_CSV:
        table.write.mode("error").option("header", True).csv(f"{path}/csv")
        _AS_CSV.add(path)
    return table


def sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, *SOURCE_TABLES)


def student_groups(spark: SparkSession, root: str) -> DataFrame:
    """Level shares per unit and student group (small-cell rule applied), written by state and year."""
    return materialize(spark, root, "level_table", lambda: level_groups(sources(spark, root)), partition_by=("state", "year"))


def levels(spark: SparkSession, root: str) -> DataFrame:
    """The shared long level table: a row for each level of the written student groups."""
    return level_rows(student_groups(spark, root))


def unit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """All three gaps per unit from one aggregation; duplicate cells are written to quarantine first."""
    groups = student_groups(spark, root)
    materialize(spark, root, "quarantine_level_duplicates", lambda: level_pivot_duplicates(groups))
    return materialize(spark, root, "unit_gaps", lambda: gap_table(groups))


def panel_unfilled(spark: SparkSession, root: str) -> DataFrame:
    """Geocoded panel rows before coordinates are carried forward."""
    def build() -> DataFrame:
        t = sources(spark, root)
        geo = school_geocode(t["school_directory"], t["school_locations"])
        return geocoded_gaps(unit_gaps(spark, root), geo, unit_total_n(student_groups(spark, root)))
    return materialize(spark, root, "panel_unfilled", build)


def panel_with_fill_flag(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with coordinates filled and a `filled` flag per row."""
    return materialize(spark, root, "panel_filled",
                       lambda: fill_coordinates(panel_unfilled(spark, root)))


def panel(spark: SparkSession, root: str) -> DataFrame:
    """The wide gap panel (written as Parquet by state and year)."""
    return materialize(spark, root, "gap_panel",
                       lambda: panel_with_fill_flag(spark, root).select(*PANEL_COLUMNS),
                       partition_by=("state", "year"))


def long_panel(spark: SparkSession, root: str) -> DataFrame:
    """The grade-collapsed long panel (written as Parquet by state and year)."""
    return materialize(spark, root, "gap_panel_long", lambda: gap_panel_long(panel(spark, root)),
                       partition_by=("state", "year"))
