"""Spatial clustering and distance weights against plain computations."""

import math
import random

import numpy as np
import pytest

from ordgap.operators.knn import weighted_predictions
from ordgap.operators.spatial import hot_spot_links, hot_spots, linked_areas, moran_index, nearest_others


def _moran(spark, points, k=3):
    frame = spark.createDataFrame(points, "g string, name string, lon double, lat double, v double")
    near = nearest_others(frame, ["g"], ["lon", "lat"], ["name"], "name", "v", k)
    return {r["g"]: r for r in moran_index(near, ["g"], "name", "v").collect()}


def test_moran_index_equals_a_plain_computation_and_ignores_shift_and_scale(spark):
    rng = random.Random(6)
    points = [("a", f"p{i:03}", rng.random() * 3, rng.random(), rng.gauss(0, 1)) for i in range(120)]
    points += [("a", "same place", *points[0][2:]), ("b", "x", 1.0, 1.0, 2.0), ("b", "y", 1.0, 3.0, 5.0), ("c", "alone", 0.0, 0.0, 1.0)]
    points += [("d", str(i), float(i), 0.0, 7.0) for i in range(5)]
    found = _moran(spark, points)
    own = sorted(p for p in points if p[0] == "a")
    x = np.array([p[2:4] for p in own])
    x /= x.std(0, ddof=1)
    z = np.array([p[4] for p in own])
    z -= z.mean()
    distance = np.sqrt(((x[:, None] - x) ** 2).sum(-1))
    np.fill_diagonal(distance, np.inf)
    near = np.argsort(distance, 1, kind="stable")[:, :3]
    assert found["a"]["moran_i"] == pytest.approx((z * z[near].mean(1)).sum() / (z * z).sum())
    assert (found["a"]["rows"], found["a"]["expected"]) == (121, pytest.approx(-1 / 120))
    assert found["b"]["moran_i"] == pytest.approx(-1) and found["d"]["moran_i"] is None and "c" not in found
    moved = _moran(spark, [(*p[:4], 5 - 3 * p[4]) for p in points])
    assert moved["a"]["moran_i"] == pytest.approx(found["a"]["moran_i"])


def test_weightings_by_relative_distance(spark):
    rows = [("q", i, d, v) for i, (d, v) in enumerate([(1.0, 10.0), (2.0, 20.0), (4.0, 40.0), (9.0, 90.0)], 1)]
    rows += [("few", 1, 0.0, 1.0), ("few", 2, 0.0, 3.0), ("one", 1, 1.0, 1.0)]
    near = spark.createDataFrame(rows, "id string, rank int, distance double, nb_v double")
    found = {(r["id"], r["weighting"]): r["prediction"] for r in weighted_predictions(near, ["id"], 2).collect()}
    share, v = [1 / 4, 2 / 4], [10, 20]

    def mean(weights):
        return pytest.approx(sum(w * x for w, x in zip(weights, v)) / sum(weights))

    assert found["q", "rectangular"] == 15 and found["q", "triangular"] == mean([1 - d for d in share])
    assert found["q", "epanechnikov"] == mean([1 - d * d for d in share]) and found["q", "inverse"] == mean([1 / d for d in share])
    assert found["q", "rank"] == mean([0.75, 0.25])
    assert {k: p for k, p in found.items() if k[0] != "q"} == {("few", w): 1.0 for w in ("rectangular", "triangular", "epanechnikov", "inverse", "rank")}
    assert all(math.isfinite(p) for p in found.values())


def test_areas_of_hot_spots_equal_a_plain_search(spark):
    rng = random.Random(2)
    points = []
    for i in range(150):
        lon, lat = rng.random() * 10, rng.random() * 10
        bump = 2.0 if lon < 2.5 else -2.0 if lon > 7 and (lat < 3 or lat > 7) else 0.0
        points.append(("a", f"p{i:03}", lon, lat, bump + rng.gauss(0, 0.7)))
    points += [("b", f"q{i}", float(i), 0.0, float(i)) for i in range(4)]  # the surroundings are the whole group
    frame = spark.createDataFrame(points, "g string, name string, lon double, lat double, v double")
    near = nearest_others(frame, ["g"], ["lon", "lat"], ["name"], "name", "v", 5).cache()
    spots = hot_spots(near, ["g"], "name", "v")
    found = {r["name"]: r["area"] for r in linked_areas(hot_spot_links(spots, near, "name")).collect()}

    own = points[:150]
    x, v = np.array([p[2:4] for p in own]), np.array([p[4] for p in own])
    x /= x.std(0, ddof=1)
    order = np.argsort(((x[:, None] - x) ** 2).sum(-1), 1, kind="stable")[:, :6]
    z = (v[order].sum(1) - 6 * v.mean()) / (v.std() * math.sqrt(6 * 144 / 149))
    kind = {i: "high" if z[i] > 0 else "low" for i in range(150) if abs(z[i]) >= 1.959964}
    assert {r["name"]: r["kind"] for r in spots.collect()} == {own[i][1]: k for i, k in kind.items()}
    label = {i: i for i in kind}
    for _ in kind:
        for i in kind:
            for j in order[i]:
                if kind.get(j) == kind[i]:
                    label[i] = label[j] = min(label[i], label[j])
    linked = {i for i in kind for j in order[i][1:] if kind.get(j) == kind[i]} | {j for i in kind for j in order[i][1:] if kind.get(j) == kind[i]}
    assert found == {own[i][1]: own[label[i]][1] for i in linked} and len(set(found.values())) >= 3


def test_areas_along_chains(spark):
    names = [f"{i:03}" for i in range(60)]
    random.Random(1).shuffle(names)
    links = list(zip(names, names[1:])) + [("x", "y"), ("y", "x"), ("z", "z")]
    found = {r["name"]: r["area"] for r in linked_areas(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {n: "000" for n in names} | {"x": "x", "y": "x"}
