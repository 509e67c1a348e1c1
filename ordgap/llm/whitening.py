"""Whitening of vectors by shifted Cholesky QR.

The centred fit vectors are the rows of a tall matrix A. Each pass over them sums the Gram matrix of
their current form, factors it as R'R (a small shift keeps the first factors definite) and from then
on solves every row against R. The rows become orthonormal within a few passes, and the product of the
factors is the R of A = QR. The singular values and vectors of this small matrix are those of A, without
A'A ever being decomposed, which would lose half of the digits.

Rows stay where they are: a pass sends one small matrix per task, row by row, to be summed by
the executors; only the sum reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordgap.llm.storage import written

ROUNDING = float(np.finfo("f8").eps) / 2
MOST_PASSES = 30


@dataclass
class Whitening:
    """What maps an integer vector x to (x - sums / n) @ directions / deviations."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column per component, by falling variance
    deviations: np.ndarray  # standard deviation along each component
    explained: np.ndarray  # its share of all variance

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.n, self.sums) @ (self.directions / self.deviations)


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n, rounded once: whole parts are subtracted as integers."""
    return (vectors - sums // n) - (sums % n) / n


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all batches of a matrix that `measure` makes of a batch; the executors add it up row by row."""
    def tell(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([r.tobytes() for r in total.values()], pa.binary())],
                                          names=["row", "values"])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(_rows(batch.column(0)))
                total = found if total is None else total + found
        yield tell({} if total is None else dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[row] = total.get(row, 0) + np.frombuffer(values, kind)
        yield tell(total)

    parts = vectors.select("x").mapInArrow(per_task, "row int, values binary").repartition("row")
    found = parts.mapInArrow(add, "row int, values binary").collect()  # one matrix, whatever the number of vectors
    return np.stack([np.frombuffer(r["values"], kind) for r in sorted(found, key=lambda r: r["row"])])


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The rows solved against each triangular factor in turn."""
    for r in factors:
        rows = np.linalg.solve(r.T, rows.T).T
    return rows


def _triangular_factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of the centred vectors."""
    factors: list[np.ndarray] = []
    size = len(sums)
    composed = np.eye(size)
    for _ in range(MOST_PASSES):
        gram = _summed(vectors, lambda x: (q := _solved(_centred(x, n, sums), factors)).T @ q, "f8")
        if factors:
            left, lengths, _ = np.linalg.svd(composed)
            kept = left[:, lengths > lengths[0] * 1e-12]  # directions without variance never become orthonormal
            if np.abs(kept.T @ gram @ kept - np.eye(kept.shape[1])).max() < 1e-13 * size:
                break
        least, largest = np.linalg.eigvalsh(gram)[[0, -1]]
        if largest <= 0:
            return np.zeros((size, size))
        shift = 11 * size * (n + size + 1) * ROUNDING * largest
        if least > 100 * size * ROUNDING * largest and factors:
            shift = 0.0
        factors.append(np.linalg.cholesky(gram + shift * np.eye(size)).T)
        composed = factors[-1] @ composed
    return composed


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Mean and leading principal directions of the column `x` (array of long, equal lengths).

    Every row counts, so repeats should be dropped before. Directions without variance are left out;
    there may be none. Null without vectors.
    """
    n = vectors.count()
    if not n:
        return None
    sums = _summed(vectors, lambda x: x.sum(0, keepdims=True), "i8")[0]
    _, lengths, directions = np.linalg.svd(_triangular_factor(vectors, n, sums))
    found = int((lengths > max(lengths[0], 1e-300) * 1e-12).sum())
    directions = directions[:min(found, components)].T
    largest = np.abs(directions).argmax(0)
    directions = directions * np.sign(directions[largest, np.arange(directions.shape[1])])
    return Whitening(n, sums, directions, lengths[:directions.shape[1]] / np.sqrt(n),
                     lengths[:directions.shape[1]] ** 2 / max((lengths ** 2).sum(), 1e-300))


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    if not fit.directions.shape[1]:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        y = np.column_stack([fit.scaled(x), np.ones(len(x))])
        return y.T @ y

    total = _summed(vectors, moments, "f8") / fit.n
    mean = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def _squared_deviation(vectors: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of (n x - sums)^2, exactly; null where it exceeds a long."""
    about = (_centred(vectors, n, sums) ** 2).sum(1) * float(n) ** 2
    exact = (((vectors - sums // n) * n - sums % n) ** 2).sum(1)  # wraps around, which a sum that fits survives
    return pa.array(exact, mask=about > 9.2e18)


def whiten(rows: DataFrame, components: int) -> DataFrame:
    """Adds n, deviation, whitened, explained and identity_error to rows with integer vectors `x`.

    The fit takes each different vector once. `whitened` and `explained` have one entry per component,
    by falling variance; components without variance are absent. `deviation` is n^2 times the squared
    distance to the mean, or null if a long can't hold it. Vectors of different lengths are fitted apart.
    Rows whose vector is null or empty are left out.
    """
    fields = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    rows = rows.where(F.size("x") > 0)
    different = written(rows.select("x").distinct(), "different-vectors")
    result = rows.sparkSession.createDataFrame([], rows.schema).select("*", *[
        F.lit(None).cast(kind).alias(name) for name, kind in (f.split(" ") for f in fields.split(", "))])
    names = result.columns
    for size in sorted(r[0] for r in different.select(F.size("x")).distinct().collect()):
        vectors = different.where(F.size("x") == size)
        fit = fit_whitening(vectors, components)
        error = identity_error(vectors, fit)

        def apply(batches: Iterator[pa.RecordBatch], fit: Whitening = fit, error: float = error) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = _rows(batch.column("x"))
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(np.full(len(x), fit.n)), _squared_deviation(x, fit.n, fit.sums),
                         pa.array(list(fit.scaled(x)), pa.list_(pa.float64())),
                         pa.array([fit.explained] * len(x), pa.list_(pa.float64())), pa.array(np.full(len(x), error))],
                        names=names)

        result = result.unionByName(rows.where(F.size("x") == size).mapInArrow(apply, result.schema))
    return result
