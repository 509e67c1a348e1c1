"""Inverse standard normal CDF as a native Spark expression.

Spark has no built-in quantile function of the normal distribution. This is Wichura's
algorithm AS241 (PPND16, Applied Statistics 37, 1988), accurate to about 1e-16, written as three
`when` branches of rational polynomials so it runs inside code generation with no Python UDF.
The same coefficients also render a SQL expression for other engines (used as a test oracle).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AS241 coefficients, central region |p - 0.5| <= 0.425: numerator a0..a7, denominator b1..b7.
A = (3.387132872796366608, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
     45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727)
B = (1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
     21213.794301586595867, 39307.89580009271061, 28729.085735721942674, 5226.4952788528545610)
# Intermediate tail, r = sqrt(-log(min(p, 1-p))) <= 5: numerator c0..c7, denominator d1..d7.
C = (1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055, 3.64784832476320460504,
     1.27045825245236838258, 0.24178072517745061177, 0.0227238449892691845833, 7.7454501427834140764e-4)
D = (1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
     0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4, 1.05075007164441684324e-9)
# Far tail, r > 5: numerator e0..e7, denominator f1..f7.
E = (6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358, 0.29656057182850489123,
     0.026532189526576123093, 0.0012426609473880784386, 2.71155556874348757815e-5, 2.01033439929228813265e-7)
FF = (1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7, 2.04426310338993978564e-15)


def _horner(coefs, x):
    """Polynomial sum(coefs[i] * x**i) in Horner form; works for Columns and floats."""
    acc = coefs[-1]
    for c in reversed(coefs[:-1]):
        acc = acc * x + c
    return acc


def inv_norm_cdf(p: Column) -> Column:
    """Quantile of the standard normal: 0 -> -Infinity, 1 -> +Infinity, outside [0, 1] or NULL -> NULL."""
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _horner(A, r_c) / _horner(B, r_c)
    tail_p = F.least(p, F.lit(1.0) - p)
    r = F.sqrt(-F.log(F.when(tail_p > 0, tail_p)))
    r1 = r - F.lit(1.6)
    r2 = r - F.lit(5.0)
    tail = F.when(r <= 5.0, _horner(C, r1) / _horner(D, r1)).otherwise(_horner(E, r2) / _horner(FF, r2))
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return (
        F.when(p.isNull() | F.isnan(p) | (p < 0) | (p > 1), F.lit(None).cast("double"))
        .when(p == 0, F.lit(float("-inf")))
        .when(p == 1, F.lit(float("inf")))
        .when(F.abs(q) <= 0.425, central)
        .otherwise(signed_tail)
    )


def with_inv_norm_cdf(df, columns: dict[str, str], keep: list[str] | None = None):
    """Add `dst = Phi^-1(src)` for each (src, dst) pair, as a chain of small projections.

    The quantile refers to its argument and to intermediate values many times. Computing the
    intermediates (q, r, the six polynomials) as columns of separate projections keeps every
    generated method small; Catalyst does not collapse a projection whose non-trivial columns are
    used more than once by the next one. Values equal `inv_norm_cdf` exactly.
    """
    base = list(df.columns) if keep is None else list(keep)
    tags = {src: f"_n{i}" for i, src in enumerate(columns)}
    s1 = df.select(*base, *[c for src, t in tags.items() for c in (
        F.col(src).alias(f"{t}p"), (F.col(src) - F.lit(0.5)).alias(f"{t}q"),
        F.least(F.col(src), F.lit(1.0) - F.col(src)).alias(f"{t}t"))])
    s2 = s1.select(*base, *[c for t in tags.values() for c in (
        F.col(f"{t}p"), F.col(f"{t}q"),
        (F.lit(0.180625) - F.col(f"{t}q") * F.col(f"{t}q")).alias(f"{t}rc"),
        F.sqrt(-F.log(F.when(F.col(f"{t}t") > 0, F.col(f"{t}t")))).alias(f"{t}r"))])
    s3 = s2.select(*base, *[c for t in tags.values() for c in (
        F.col(f"{t}p"), F.col(f"{t}q"), F.col(f"{t}rc"), F.col(f"{t}r"),
        (F.col(f"{t}r") - F.lit(1.6)).alias(f"{t}r1"), (F.col(f"{t}r") - F.lit(5.0)).alias(f"{t}r2"))])
    s4 = s3.select(*base, *[c for t in tags.values() for c in (
        F.col(f"{t}p"), F.col(f"{t}q"), F.col(f"{t}r"),
        (F.col(f"{t}q") * _horner(A, F.col(f"{t}rc")) / _horner(B, F.col(f"{t}rc"))).alias(f"{t}central"),
        (_horner(C, F.col(f"{t}r1")) / _horner(D, F.col(f"{t}r1"))).alias(f"{t}mid"),
        (_horner(E, F.col(f"{t}r2")) / _horner(FF, F.col(f"{t}r2"))).alias(f"{t}far"))])
    out = []
    for src, t in tags.items():
        p, q = F.col(f"{t}p"), F.col(f"{t}q")
        tail = F.when(F.col(f"{t}r") <= 5.0, F.col(f"{t}mid")).otherwise(F.col(f"{t}far"))
        out.append(
            F.when(p.isNull() | F.isnan(p) | (p < 0) | (p > 1), F.lit(None).cast("double"))
            .when(p == 0, F.lit(float("-inf")))
            .when(p == 1, F.lit(float("inf")))
            .when(F.abs(q) <= 0.425, F.col(f"{t}central"))
            .when(q < 0, -tail)
            .otherwise(tail)
            .alias(columns[src]))
    return s4.select(*base, *out)


def _horner_sql(coefs, x: str) -> str:
    acc = repr(float(coefs[-1]))
    for c in reversed(coefs[:-1]):
        acc = f"(({acc}) * {x} + {float(c)!r})"
    return acc


def inv_norm_cdf_sql(p: str) -> str:
    """The same quantile as a SQL expression over the SQL expression `p` (DuckDB dialect)."""
    q = f"(({p}) - 0.5)"
    rc = f"(0.180625 - {q} * {q})"
    r = f"sqrt(-ln(least(({p}), 1.0 - ({p}))))"
    r1 = f"({r} - 1.6)"
    r2 = f"({r} - 5.0)"
    tail = (f"(CASE WHEN {r} <= 5.0 THEN {_horner_sql(C, r1)} / {_horner_sql(D, r1)} "
            f"ELSE {_horner_sql(E, r2)} / {_horner_sql(FF, r2)} END)")
    return (f"(CASE WHEN ({p}) IS NULL OR isnan({p}) OR ({p}) < 0 OR ({p}) > 1 THEN NULL "
            f"WHEN ({p}) = 0 THEN -'Infinity'::DOUBLE WHEN ({p}) = 1 THEN 'Infinity'::DOUBLE "
            f"WHEN abs({q}) <= 0.425 THEN {q} * {_horner_sql(A, rc)} / {_horner_sql(B, rc)} "
            f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END)")


def inv_norm_cdf_py(p: float) -> float:
    """Plain-Python twin of the column expression, for driver-side checks and tests."""
    import math

    if p is None or p != p or p < 0 or p > 1:
        return None
    if p == 0:
        return float("-inf")
    if p == 1:
        return float("inf")
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * _horner(A, r) / _horner(B, r)
    r = math.sqrt(-math.log(min(p, 1 - p)))
    if r <= 5:
        val = _horner(C, r - 1.6) / _horner(D, r - 1.6)
    else:
        val = _horner(E, r - 5) / _horner(FF, r - 5)
    return -val if q < 0 else val
