"""District gaps split into a part within schools and a part between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordgap.functions.normal import with_inv_norm_cdf
from ordgap.operators.gaps import GAPS, GROUPS, LEVELS, SQRT2, auc_expression
from ordgap.operators.harmonize import UNIT_KEYS

DISTRICT_KEYS = ["state", "year", "district_id", "content", "grade", "gap_group"]


def _whole_group(group: str) -> Column:
    """Aggregate: students and level shares of a group in a unit, null unless each level has exactly one row."""
    hits = [(F.col("student_group") == group) & (F.col("performance_level") == j) for j in LEVELS]
    once = F.least(*[F.count(F.when(h, 1)) for h in hits]) == 1
    once = once & (F.greatest(*[F.count(F.when(h, 1)) for h in hits]) == 1)
    return F.when(once, F.struct(F.max(F.when(hits[0], F.col("n"))).alias("students"),
                                 *[F.max(F.when(h, F.col("prop"))).alias(f"p{j}") for j, h in zip(LEVELS, hits)]))


def _cumulative(side: str, weight: Column) -> list[Column]:
    """Aggregates: cumulative shares of a side's weighted mean distribution over the units that have a weight."""
    points, total = [], F.lit(0.0)
    for j in LEVELS:
        total = total + F.sum(weight * F.col(f"{side}.p{j}")) / F.sum(weight)
        points.append(total)
    return points


def gap_within_and_between(levels: DataFrame) -> DataFrame:
    """Per district, year, content, grade and gap group: the gap of all its students, and its two parts.

    `total_gap` compares the districts' distributions of both groups. `within_gap` compares them with both groups
    spread over the schools alike, so only differences inside schools remain. `between_gap` is the rest: it arises
    because the groups attend different schools. It is null where either gap is missing or infinite.
    """
    units = (levels.where(F.col("district_id").isNotNull() & F.col("student_group").isin(*GROUPS)).groupBy(*UNIT_KEYS)
             .agg(*[_whole_group(g).alias(g) for g in GROUPS]))
    pairs = units.select(*UNIT_KEYS, F.inline(F.array(*[
        F.struct(F.lit(label).alias("gap_group"), F.col(focal).alias("x"), F.col(reference).alias("y")) for _, focal, reference, label in GAPS])))
    x, y = F.col("x.students"), F.col("y.students")
    both = x * y / (x + y)  # null unless both groups count
    sums = (pairs.groupBy(*DISTRICT_KEYS)
            .agg(auc_expression(_cumulative("x", x), _cumulative("y", y)).alias("total"),
                 auc_expression(_cumulative("x", both), _cumulative("y", both)).alias("within"), F.count(both).alias("schools"))
            .where("schools > 0"))
    v = with_inv_norm_cdf(sums, {"total": "z_total", "within": "z_within"}, keep=[*DISTRICT_KEYS, "schools"])
    total, within = F.col("total_gap"), F.col("within_gap")
    finite = (F.abs(total) != float("inf")) & (F.abs(within) != float("inf"))
    return (v.withColumn("total_gap", F.col("z_total") * SQRT2).withColumn("within_gap", F.col("z_within") * SQRT2)
            .select(*DISTRICT_KEYS, "total_gap", "within_gap", F.when(finite, total - within).alias("between_gap"), "schools"))
