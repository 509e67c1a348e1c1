"""Link state school ids to national school ids and school locations.

The national directory lists every school once per survey year with its state school id in a
year-specific format; the location file gives coordinates and place attributes per national id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordgap.functions.text import directory_year_label, split_part_or_null

STATES = ("CA", "OR", "WA")

GEOCODE_COLUMNS = ["state", "year", "school_id", "ncessch", "lat", "lon", "city", "cnty", "nmcnty",
                   "cbsatype", "cbsa", "nmcbsa"]
PLACE_COLUMNS = ["lat", "lon", "city", "cnty", "nmcnty", "cbsatype", "cbsa", "nmcbsa"]


def directory_school_id(st_schid: str | Column, year: str | Column) -> Column:
    """State school id inside a directory id: whole in 1415, 2nd '-' part in 1516, 3rd later."""
    y = F.col(year) if isinstance(year, str) else year
    return (F.when(y == "1415", F.col(st_schid) if isinstance(st_schid, str) else st_schid)
            .when(y == "1516", split_part_or_null(st_schid, "-", 2))
            .when(y.isin("1617", "1718"), split_part_or_null(st_schid, "-", 3)))


def directory_ids(directory: DataFrame, distinct_rows: bool = True) -> DataFrame:
    """Directory rows of the three states with (state, year, school_id, ncessch)."""
    d = directory.where(F.col("state_abbr").isin(*STATES))
    if distinct_rows:
        d = d.dropDuplicates()
    return d.select(
        F.col("state_abbr").alias("state"),
        directory_year_label("survey_year").alias("year"),
        "st_schid", "ncessch",
    ).withColumn("school_id", directory_school_id("st_schid", "year"))


def cbsa_type_label(c: Column) -> Column:
    """Area type label from the stored code: 1 metropolitan, 2 micropolitan, else none."""
    return (F.when(c == "1", "Metropolitan").when(c == "2", "Micropolitan")
            .when(c.isNotNull(), "Non-CBSA"))


def school_geocode(directory: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per distinct (state, year, school_id, ncessch) with location attributes."""
    ids = directory_ids(directory).select("state", "year", "school_id", "ncessch").distinct()
    loc = locations.select(
        "state", "ncessch", "lat", "lon", "city", "cnty", "nmcnty",
        cbsa_type_label(F.col("cbsatype")).alias("cbsatype"), "cbsa", "nmcbsa",
    )
    return ids.join(loc, ["state", "ncessch"], "left").select(*GEOCODE_COLUMNS)
