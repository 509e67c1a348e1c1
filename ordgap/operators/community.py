"""Which traits of school and district go with larger gaps: a sparse linear model per content and gap group.

Spark joins the traits to the gaps and sums up means and covariances per school year in one aggregation.
Fitting, choosing the penalty and scoring all follow from these small matrices.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordgap.functions.text import pad_school_id
from ordgap.operators.harmonize import UNIT_KEYS
from ordgap.operators.panel import null_safe_join

TRAIT_GROUPS = ("Black", "Hispanic", "White", "Econ Dis")
TERMS = ("lon", "lat", *[f"{place} {group}" for place in ("school", "district") for group in TRAIT_GROUPS])
PENALTIES = (0.1, 0.03, 0.01, 0.003, 0.001)
SCHOOL = ["state", "year", "school_id", "content"]
DISTRICT = ["state", "year", "district_id", "content"]


def group_shares(levels: DataFrame, place: str, keys: list[str]) -> DataFrame:
    """`<place> <group>`: each student group's part of the tested students, over all grades of a place.

    Places without a count of all students are left out.
    """
    cells = (levels.withColumn("school_id", pad_school_id("school_id", "state")).where(F.col("student_group").isin(*TRAIT_GROUPS, "Total Pop"))
             .groupBy(*UNIT_KEYS, "student_group").agg(F.max("n").alias("n")))
    students = {g: F.sum(F.when(F.col("student_group") == g, F.col("n"))) for g in (*TRAIT_GROUPS, "Total Pop")}
    return (cells.groupBy(*keys).agg(*[students[g].alias(g) for g in students]).where("`Total Pop` > 0")
            .select(*keys, *[(F.coalesce(F.col(g), F.lit(0.0)) / F.col("Total Pop")).alias(f"{place} {g}") for g in TRAIT_GROUPS]))


def with_traits(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """Gap rows with the shares of student groups in their school and district; rows without either go."""
    joined = null_safe_join(rows, group_shares(levels, "school", SCHOOL), SCHOOL, "inner")
    return null_safe_join(joined, group_shares(levels, "district", DISTRICT), DISTRICT, "inner")


def moments(rows: DataFrame, keys: list[str], columns: tuple[str, ...]) -> DataFrame:
    """Per key: rows `n`, means `m<i>` and covariances `c<i>_<j>` (divisor n) of the columns."""
    quoted = [F.col(f"`{c}`") for c in columns]
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(quoted)],
        *[F.covar_pop(a, quoted[j]).alias(f"c{i}_{j}") for i, a in enumerate(quoted) for j in range(i, len(quoted))])


def _matrices(row: dict) -> tuple[int, np.ndarray, np.ndarray]:
    size = sum(c.startswith("m") for c in row)
    return row["n"], np.array([row[f"m{i}"] for i in range(size)]), np.array(
        [[row[f"c{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)])


def sparse_coefficients(xx: np.ndarray, xy: np.ndarray, penalty: float, tol: float = 1e-10) -> np.ndarray:
    """The b with the least b'xx b / 2 - xy'b + penalty * sum |b|, one coefficient at a time.

    Terms without variance get 0. At the end the chosen terms are solved for at once.
    """
    b = np.zeros(len(xy))
    usable = [i for i in range(len(xy)) if xx[i, i] > 0]
    for _ in range(20_000):
        before = b.copy()
        for i in usable:
            pull = xy[i] - xx[i] @ b + xx[i, i] * b[i]
            b[i] = math.copysign(max(abs(pull) - penalty, 0.0), pull) / xx[i, i]
        if np.abs(b - before).max() < tol:
            break
    chosen = np.flatnonzero(b)
    part = xx[np.ix_(chosen, chosen)]
    if len(chosen) and np.linalg.cond(part) < 1e10:
        exact = np.linalg.solve(part, xy[chosen] - penalty * np.sign(b[chosen]))
        if np.all(np.sign(exact) == np.sign(b[chosen])):
            b[chosen] = exact
    return b


def fit(learn: dict, penalty: float) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Intercept, coefficients of the scaled terms, and their means and scales; the outcome is the last column."""
    n, mean, cov = _matrices(learn)
    variance = np.diag(cov)[:-1] * n / max(n - 1, 1)
    scale = np.where(variance > 0, np.sqrt(variance), np.inf)
    return mean[-1], sparse_coefficients(cov[:-1, :-1] / np.outer(scale, scale), cov[:-1, -1] / scale, penalty), mean[:-1], scale


def score(model: tuple, test: dict) -> tuple[float, float | None]:
    """rmse and squared correlation (None if gap or prediction is constant) on the rows behind `test`."""
    intercept, b, centre, scale = model
    _, mean, cov = _matrices(test)
    slope = b / scale
    bias = mean[-1] - intercept - slope @ (mean[:-1] - centre)
    error = np.append(-slope, 1.0)
    fitted, shared = slope @ cov[:-1, :-1] @ slope, slope @ cov[:-1, -1]
    rsq = float(shared ** 2 / (fitted * cov[-1, -1])) if fitted > 0 and cov[-1, -1] > 0 else None
    return float(math.sqrt(max(error @ cov @ error, 0.0) + bias ** 2)), rsq


def model_rows(tune: dict, learn: dict, test: dict) -> list[tuple]:
    """(term, coefficient, penalty, rmse, rsq): the penalty is the one that carries best from `tune` to `learn`."""
    penalty = min(PENALTIES, key=lambda p: score(fit(tune, p), learn)[0])  # the first, which is the greatest, of equals
    model = fit(learn, penalty)
    return [(term, float(b) + 0.0, penalty, *score(model, test)) for term, b in zip(("(Intercept)", *TERMS), (model[0], *model[1]))]
