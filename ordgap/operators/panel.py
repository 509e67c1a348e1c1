"""The school gap panel: gaps per unit with national id, place, tested students and cohort.

Wide panel: one row per (state, year, district_id, school_id, content, grade, ncessch) with the
three gaps. Long panel: one row per school, year, content and gap group with the grade-collapsed,
n-weighted mean gap, the input of the spatial models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgap.functions.text import pad_school_id
from ordgap.operators.gaps import GAPS
from ordgap.operators.geocode import PLACE_COLUMNS

PANEL_COLUMNS = ["year", "state", "district_id", "school_id", "ncessch", "content", "grade",
                 "lat", "lon", "city", "cnty", "nmcnty", "cbsatype", "cbsa", "nmcbsa", "n",
                 "cohort", "v_hisp", "v_black", "v_econ"]
PANEL_ORDER = ["state", "year", "district_id", "school_id", "content", "grade"]
LONG_KEYS = ["state", "year", "district_id", "school_id", "ncessch", "city", "cnty", "nmcnty",
             "lat", "lon", "content", "gap_group"]

# School years in order; the wave index is the position (0 = 2014-15).
YEARS = ("1415", "1516", "1617", "1718")
COHORT_GRADES = (3, 4, 5, 6, 7, 8, 11, 13)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on `keys` where NULL matches NULL; the key columns appear once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("right", "full", "outer", "full_outer", "right_outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], r[f"_r_{k}"]))
    return out.drop(*[f"_r_{k}" for k in keys])


def wave(year: str | Column) -> Column:
    """0, 1, 2, 3 for the school years 1415 .. 1718, NULL otherwise."""
    y = F.col(year) if isinstance(year, str) else year
    expr = None
    for i, label in enumerate(YEARS):
        expr = F.when(y == label, F.lit(i)) if expr is None else expr.when(y == label, F.lit(i))
    return expr


def cohort(year: str | Column, grade: str | Column) -> Column:
    """Pseudo-cohort: the grade the students of (year, grade) reach in 2017-18."""
    g = F.col(grade) if isinstance(grade, str) else grade
    w = wave(year)
    return F.when(g.isin(*COHORT_GRADES) & w.isNotNull(), g + 3 - w).cast("int")


def cohort_assignment(gaps: DataFrame) -> DataFrame:
    """Distinct (year, grade) of gap units with their pseudo-cohort."""
    return gaps.select("year", "grade").distinct().withColumn("cohort", cohort("year", "grade"))


def geocoded_gaps(gaps: DataFrame, geocode: DataFrame, totals: DataFrame) -> DataFrame:
    """Gap units with padded ids, national id and place (several ids give several rows), n and cohort."""
    g = gaps.withColumn("school_id", pad_school_id("school_id", "state"))
    g = null_safe_join(g, geocode, ["state", "year", "school_id"], "left")
    g = null_safe_join(g, totals, ["state", "year", "district_id", "school_id", "content", "grade"], "left")
    g = g.withColumn("cohort", cohort("year", "grade"))
    return g.select(*PANEL_COLUMNS)


def fill_coordinates(panel: DataFrame, direction: str = "down") -> DataFrame:
    """Fill each school's missing lat and lon from its other rows.

    Rows of a school (state, school_id) are ordered by year, content, grade (NULL last) and
    national id. `direction='down'` carries the last known value forward to later rows only;
    `direction='any'` also fills leading rows from the school's first known value. Each
    coordinate is filled independently and known values never change.
    """
    order = [F.col("year").asc_nulls_last(), F.col("content").asc_nulls_last(),
             F.col("grade").asc_nulls_last(), F.col("ncessch").asc_nulls_last()]
    w = (Window.partitionBy("state", "school_id").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lat = F.last("lat", ignorenulls=True).over(w)
    lon = F.last("lon", ignorenulls=True).over(w)
    if direction == "any":
        whole = (Window.partitionBy("state", "school_id").orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        lat = F.coalesce(lat, F.first("lat", ignorenulls=True).over(whole))
        lon = F.coalesce(lon, F.first("lon", ignorenulls=True).over(whole))
    elif direction != "down":
        raise ValueError(f"direction must be 'down' or 'any', not {direction!r}")
    return (panel
            .withColumn("_lat", lat)
            .withColumn("_lon", lon)
            .withColumn("filled", (F.col("lat").isNull() & F.col("_lat").isNotNull())
                        | (F.col("lon").isNull() & F.col("_lon").isNotNull()))
            .withColumn("lat", F.coalesce("lat", "_lat"))
            .withColumn("lon", F.coalesce("lon", "_lon"))
            .drop("_lat", "_lon"))


def sort_panel(panel: DataFrame) -> DataFrame:
    return panel.orderBy(*[F.col(c).asc_nulls_last() for c in PANEL_ORDER])


def unpivot_gaps(panel: DataFrame, keep: list[str]) -> DataFrame:
    """Panel rows to one row per gap group: (keep..., gap_group, v)."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(label).alias("gap_group"), F.col(col).alias("v")) for col, _, _, label in GAPS
    ])).alias("_g")
    return panel.select(*keep, stacked).select(*keep, "_g.gap_group", "_g.v")


def strict_weighted_mean(v: str, w: str) -> Column:
    """Weighted mean over rows with non-NULL v.

    NULL when such a row has a NULL weight; NaN when no row has a value or the weights sum to 0.
    """
    has_v = F.col(v).isNotNull()
    sum_w = F.sum(F.when(has_v, F.col(w)))
    sum_vw = F.sum(F.when(has_v, F.col(v) * F.col(w)))
    missing_w = F.max(F.when(has_v & F.col(w).isNull(), 1))
    any_v = F.count(F.when(has_v, 1)) > 0
    return (F.when(missing_w == 1, F.lit(None).cast("double"))
            .when(~any_v | (sum_w == 0), F.lit(float("nan")))
            .otherwise(sum_vw / sum_w))


def gap_panel_long(panel: DataFrame) -> DataFrame:
    """Grade-collapsed long panel: n-weighted mean gap per school, year, content and gap group."""
    keep = [k for k in LONG_KEYS if k != "gap_group"] + ["n", "grade"]
    long = unpivot_gaps(panel, keep)
    return long.groupBy(*LONG_KEYS).agg(strict_weighted_mean("v", "n").alias("v"))


def finite(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


__all__ = [
    "PANEL_COLUMNS", "LONG_KEYS", "PLACE_COLUMNS", "YEARS", "null_safe_join", "wave", "cohort",
    "cohort_assignment", "geocoded_gaps", "fill_coordinates", "sort_panel",
    "unpivot_gaps", "strict_weighted_mean", "gap_panel_long", "finite",
]
