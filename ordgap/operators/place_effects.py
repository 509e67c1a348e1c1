"""Effects of single schools, districts, counties and states in a fitted variance model.

The effects are the random intercepts expected from all gaps, given the variances and fixed effects of
`ordgap.operators.varcomp`. Places with few rows, or rows that vary much, are drawn towards 0.

Two passes over the tree of places give them without a large matrix. Upwards, each place gets the weight A and the
weighted residual sum R of the rows below it. Downwards, a place's intercept follows from A, R and the
sum of the intercepts above it, whose mean and variance are known by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordgap.operators.varcomp import LEVEL_KEYS, LEVELS, TERMS


def place_effects(schools: DataFrame, fits: dict) -> DataFrame:
    """(model, component, keys, effect, std_error, rows) per place, from school sums and the fits to them.

    Keys that don't define a component's places are null. Both figures are 0 where the component has no variance.
    """
    rows = []
    for model, fit in fits.items():
        beta = dict(zip(fit["active"], fit["beta"]))
        rows.append((model, float(fit["sigma2"]), *[float(fit["theta"][lv]) for lv in LEVELS], *[float(beta.get(i, 0.0)) for i in range(len(TERMS))]))
    columns = ["sigma2", *[f"t_{lv}" for lv in LEVELS], *[f"beta{i}" for i in range(len(TERMS))]]
    known = F.broadcast(schools.sparkSession.createDataFrame(rows, ", ".join(["model string", *[f"{c} double" for c in columns]])))

    fitted = sum((F.col(f"beta{i}") * F.col(f"B{i}") for i in range(len(TERMS))), F.lit(0.0))
    node = schools.join(known, "model").select("model", *LEVEL_KEYS["Schools"], "A", (F.col(f"B{len(TERMS)}") - fitted).alias("R"), F.col("A").alias("rows"))
    below = {}
    for level, above in zip(LEVELS, (*LEVELS[1:], None)):
        below[level] = node.join(known.select("model", "sigma2", F.col(f"t_{level}").alias("t")), "model").withColumn("f", 1 + F.col("t") * F.col("A"))
        if above:
            node = below[level].groupBy("model", *LEVEL_KEYS[above]).agg(
                F.sum(F.col("A") / F.col("f")).alias("A"), F.sum(F.col("R") / F.col("f")).alias("R"), F.sum("rows").alias("rows"))

    t, a, r, f, mean, var = (F.col(c) for c in ("t", "A", "R", "f", "mean", "var"))
    above, out = known.select("model", F.lit(0.0).alias("mean"), F.lit(0.0).alias("var")), None
    for level in reversed(LEVELS):
        keys = LEVEL_KEYS[level]
        found = (below[level].join(above, [c for c in above.columns if c not in ("mean", "var")])
                 .withColumn("effect", t * (r - a * mean) / f).withColumn("spread", t / f + F.pow(t * a / f, 2) * var))
        above = found.select("model", *keys, (mean + F.col("effect")).alias("mean"), (t / f + var / (f * f)).alias("var"))
        part = found.select("model", F.lit(level).alias("component"),
                            *[(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in LEVEL_KEYS["Schools"]],
                            (F.col("effect") + 0.0).alias("effect"), F.sqrt(F.col("sigma2") * F.col("spread")).alias("std_error"), F.col("rows").cast("bigint").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out
