"""Ordinal achievement gaps from level shares.

For two student groups of one unit, each reported as shares at four ordered levels, the gap is
V = sqrt(2) * Phi^-1(AUC), where AUC is the area under the paired cumulative distribution curve
(x: focal group, y: reference group, trapezoid rule over the five points level 0..4). V is in
standard deviation units of a latent normal scale; V < 0 means the focal group scores lower.

All three gaps of a unit come from ONE hash aggregation over the level table keyed by the unit:
per (group, level) a row count and a share sum as conditional aggregates, then closed-form
expressions. That replaces three pivot/join chains with a single shuffle whose partial
aggregation runs map-side, and it exposes duplicate (unit, group, level) rows through the
counts so they can be quarantined instead of silently picked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordgap.functions.normal import inv_norm_cdf, with_inv_norm_cdf
from ordgap.functions.text import pad_school_id
from ordgap.operators.harmonize import SHARES, UNIT_KEYS

GROUPS = ("Black", "Hispanic", "White", "Econ Dis", "Total Pop")
LEVELS = (1, 2, 3, 4)

# Gap definitions: output column, focal group, reference group, long-form label.
GAPS = (
    ("v_hisp", "Hispanic", "White", "Hispanic-White"),
    ("v_black", "Black", "White", "Black-White"),
    ("v_econ", "Econ Dis", "Total Pop", "Economic Disadvantaged-All"),
)
GAP_LABELS = {col: label for col, _, _, label in GAPS}

SQRT2 = math.sqrt(2.0)


def _tag(group: str) -> str:
    return group.lower().replace(" ", "_")


def _cells(group: str, wide: bool) -> list[tuple[Column, Column]]:
    """For each level of a group: whether a row has it, and its share. Wide rows hold all levels of a group."""
    mine = F.col("student_group") == group
    if wide:
        return [(mine & F.col(c).isNotNull(), F.col(c)) for c in SHARES.values()]
    return [(mine & (F.col("performance_level") == j), F.col("prop")) for j in LEVELS]


def _wide(levels: DataFrame) -> bool:
    return "performance_level" not in levels.columns


def cumulative_points(group: str, wide: bool = False) -> list[Column]:
    """Aggregate expressions X_1..X_4 of a group: share sum up to level j, NULL when level j has no row.

    Each level is summed first and the levels are added in order, so the result does not depend on
    the order in which rows arrive.
    """
    cells = _cells(group, wide)
    shares = [F.sum(F.when(hit, share)) for hit, share in cells]
    pts, total = [], F.lit(0.0)
    for i, (hit, _) in enumerate(cells):
        total = total + F.coalesce(shares[i], F.lit(0.0))
        present = F.count(F.when(hit, 1)) > 0
        pts.append(F.when(present & F.coalesce(*shares[:i + 1]).isNotNull(), total))
    return pts


def single_cells(group: str, wide: bool = False) -> Column:
    """Aggregate predicate: no (group, level) cell of the unit holds more than one row."""
    return F.greatest(*[F.count(F.when(hit, 1)) for hit, _ in _cells(group, wide)]) <= 1


def auc_expression(x: list[Column], y: list[Column]) -> Column:
    """Trapezoid area under the paired ECDF through (0,0), (X_1,Y_1) .. (X_4,Y_4)."""
    xs = [F.lit(0.0)] + x
    ys = [F.lit(0.0)] + y
    area = None
    for j in range(1, len(xs)):
        term = (xs[j] - xs[j - 1]) * (ys[j] + ys[j - 1]) / 2.0
        area = term if area is None else area + term
    return area


def pair_auc(focal: str, reference: str, wide: bool = False) -> Column:
    """Aggregate expression: AUC of a pair; NULL when a point is missing or a cell is duplicated."""
    area = auc_expression(cumulative_points(focal, wide), cumulative_points(reference, wide))
    return F.when(single_cells(focal, wide) & single_cells(reference, wide), area)


def defined(auc: Column) -> Column:
    """True when V is defined (not NULL): the AUC is a number inside [0, 1]."""
    return auc.isNotNull() & ~F.isnan(auc) & (auc >= 0) & (auc <= 1)


def gap_from_auc(auc: Column) -> Column:
    """V = sqrt(2) * Phi^-1(AUC)."""
    return F.lit(SQRT2) * inv_norm_cdf(auc)


# The AUCs are result expressions of the unit aggregation, so later filters and the quantile
# expression refer to aggregate output columns and never inline the AUC formula (Catalyst does
# not push a filter below an aggregate on its results). This keeps generated code small.


def unit_aucs(levels: DataFrame, gaps=GAPS) -> DataFrame:
    """One row per unit with `auc_<gap>` for each requested gap: the shared pass behind all gaps.

    `levels` has a row per level, or one per student group with the shares of its levels.
    """
    groups = sorted({g for _, f, r, _ in gaps for g in (f, r)})
    return (levels.where(F.col("student_group").isin(*groups))
            .groupBy(*UNIT_KEYS)
            .agg(*[pair_auc(f, r, _wide(levels)).alias(f"auc_{c}") for c, f, r, _ in gaps]))


def gap_table(levels: DataFrame) -> DataFrame:
    """All three gaps per unit from one aggregation.

    Keeps units with a non-null district_id and at least one non-null gap (infinite gaps
    count as present).
    """
    aucs = unit_aucs(levels)
    any_gap = None
    for c, _, _, _ in GAPS:
        d = defined(F.col(f"auc_{c}"))
        any_gap = d if any_gap is None else any_gap | d
    kept = aucs.where(F.col("district_id").isNotNull() & any_gap)
    q = with_inv_norm_cdf(kept, {f"auc_{c}": f"z_{c}" for c, _, _, _ in GAPS}, keep=UNIT_KEYS)
    return q.select(*UNIT_KEYS, *[(F.lit(SQRT2) * F.col(f"z_{c}")).alias(c) for c, _, _, _ in GAPS])


def changed_gaps(first: DataFrame, current: DataFrame, least: float = 1e-6) -> DataFrame:
    """Gaps of two gap tables that only one of them has or that differ by more than `least`.

    One row per unit and gap group. `change` is null where a gap is missing or infinite.
    """
    def listed(table: DataFrame, mine: str, other: str) -> DataFrame:
        each = F.inline(F.array(*[F.struct(F.lit(label).alias("gap_group"), F.col(c).alias(mine)) for c, _, _, label in GAPS]))
        return table.select(*UNIT_KEYS, each).withColumn(other, F.lit(None).cast("double"))

    both = (listed(first, "v_first", "v_current").unionByName(listed(current, "v_current", "v_first"))
            .groupBy(*UNIT_KEYS, "gap_group").agg(F.max("v_first").alias("v_first"), F.max("v_current").alias("v_current")))
    before, now = F.col("v_first"), F.col("v_current")
    apart = (before != now) & (F.abs(now - before) > least)
    change = F.when((F.abs(before) != float("inf")) & (F.abs(now) != float("inf")), now - before)
    return both.where((before.isNull() != now.isNull()) | F.coalesce(apart, F.lit(False))).withColumn("change", change)


def single_gap(levels: DataFrame, column: str) -> DataFrame:
    """One gap (v_hisp, v_black or v_econ) per unit, only units where it is defined."""
    gap = [g for g in GAPS if g[0] == column]
    aucs = unit_aucs(levels, gap)
    kept = aucs.where(F.col("district_id").isNotNull() & defined(F.col(f"auc_{column}")))
    q = with_inv_norm_cdf(kept, {f"auc_{column}": "_z"}, keep=UNIT_KEYS)
    return q.select(*UNIT_KEYS, (F.lit(SQRT2) * F.col("_z")).alias(column))


def paired_ecdf_points(levels: DataFrame) -> DataFrame:
    """Cumulative shares per (unit, group) at levels 0..4; a missing level stays NULL."""
    keys = UNIT_KEYS + ["student_group"]
    cells = levels.groupBy(*keys).agg(*[
        agg for j in LEVELS for agg in (
            F.count(F.when(F.col("performance_level") == j, 1)).alias(f"c_{j}"),
            F.sum(F.when(F.col("performance_level") == j, F.col("prop"))).alias(f"s_{j}"),
        )
    ])
    points = [F.struct(F.lit(0).alias("performance_level"), F.lit(0.0).alias("cum_prop"))]
    running = F.lit(0.0)
    for j in LEVELS:
        running = running + F.coalesce(F.col(f"s_{j}"), F.lit(0.0))
        points.append(F.struct(F.lit(j).alias("performance_level"),
                               F.when(F.col(f"c_{j}") > 0, running).alias("cum_prop")))
    return (cells.select(*keys, F.explode(F.array(*points)).alias("_p"))
            .select(*keys, F.col("_p.performance_level").cast("int").alias("performance_level"),
                    F.col("_p.cum_prop").cast("double").alias("cum_prop")))


def level_pivot_duplicates(levels: DataFrame) -> DataFrame:
    """Quarantine view: (unit, group, level) cells that hold more than one level row.

    The levels of a group are counted side by side, which takes a quarter of the groups that cells would.
    """
    keys = UNIT_KEYS + ["student_group"]
    counts = levels.groupBy(*keys).agg(*[
        F.count(SHARES[j] if _wide(levels) else F.when(F.col("performance_level") == j, 1)).alias(f"c_{j}") for j in LEVELS])
    cells = F.inline(F.array(*[F.struct(F.lit(j).alias("performance_level"), F.col(f"c_{j}").alias("rows")) for j in LEVELS]))
    return (counts.where(F.greatest(*[F.col(f"c_{j}") for j in LEVELS]) > 1)
            .select(*keys, cells).where(F.col("rows") > 1))


def econ_complete_units(levels: DataFrame) -> DataFrame:
    """Units with at least one Econ Dis row and at least one Total Pop row."""
    return (levels.where(F.col("student_group").isin("Econ Dis", "Total Pop"))
            .groupBy(*UNIT_KEYS)
            .agg(F.count_distinct("student_group").alias("_groups"))
            .where(F.col("_groups") == 2).drop("_groups"))


def unit_total_n(levels: DataFrame) -> DataFrame:
    """Distinct tested-student counts per unit from the all-students group, ids padded."""
    rows = levels.where(F.coalesce(*SHARES.values()).isNotNull()) if _wide(levels) else levels
    return (rows.where(F.col("student_group") == "Total Pop")
            .select("state", "year", "district_id",
                    pad_school_id("school_id", "state").alias("school_id"),
                    "content", "grade", "n")
            .distinct())
