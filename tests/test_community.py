"""The sparse model of gaps against its optimality conditions on the rows, and the shares of student groups."""

import numpy as np
import pytest

from ordgap.operators import community as C


def test_model_is_optimal_on_the_rows_and_scores_them(spark):
    rng = np.random.default_rng(4)
    rows, width = [], len(C.TERMS)
    for year, n in (("1516", 80), ("1617", 90), ("1718", 70)):
        x = rng.normal(size=(n, width)) * np.arange(1, width + 1) + 5
        x[:, 3] = x[:, 2] * 0.9 + rng.normal(size=n) * 0.3
        x[:, 5] = 7.0  # a constant term
        v = 0.3 * x[:, 0] - 0.2 * x[:, 2] + rng.normal(size=n) * 0.4
        rows += [(year, *map(float, r), float(o)) for r, o in zip(x, v)]
    frame = spark.createDataFrame(rows, ", ".join(["year string", *[f"`{t}` double" for t in C.TERMS], "v double"]))
    sums = {r["year"]: r.asDict() for r in C.moments(frame, ["year"], (*C.TERMS, "v")).collect()}

    def data(year):
        own = np.array([r[1:] for r in rows if r[0] == year])
        return own[:, :-1], own[:, -1]

    def plain_score(model, year):
        intercept, b, centre, scale = model
        x, v = data(year)
        p = intercept + ((x - centre) / scale) @ b
        return np.sqrt(((v - p) ** 2).mean()), np.corrcoef(v, p)[0, 1] ** 2

    for penalty in C.PENALTIES:
        model = C.fit(sums["1617"], penalty)
        x, v = data("1617")
        sd = x.std(0, ddof=1)
        z = np.divide(x - x.mean(0), sd, out=np.zeros_like(x), where=sd > 1e-9)
        slope = z.T @ (v - model[0] - z @ model[1]) / len(v)
        assert model[0] == pytest.approx(v.mean()) and model[1][5] == 0 and np.all(np.abs(slope) <= penalty + 1e-9)
        assert np.allclose(slope[model[1] != 0], penalty * np.sign(model[1][model[1] != 0]), atol=1e-9)
        assert C.score(model, sums["1718"]) == pytest.approx(plain_score(model, "1718"))
    best = min(C.PENALTIES, key=lambda p: plain_score(C.fit(sums["1516"], p), "1617")[0])
    found = C.model_rows(sums["1516"], sums["1617"], sums["1718"])
    assert [r[0] for r in found] == ["(Intercept)", *C.TERMS] and {r[2] for r in found} == {best}
    none = C.fit(sums["1617"], 100.0)
    assert not none[1].any() and C.score(none, sums["1718"])[1] is None


def test_shares_sum_the_greatest_count_of_each_grade(spark):
    cells = [("1", 3, "Total Pop", 40), ("1", 3, "Total Pop", 50), ("1", 4, "Total Pop", 50), ("1", 3, "Black", 10), ("1", 4, "Black", 15),
             ("2", None, "Total Pop", 100), ("2", None, "White", 60), ("3", 3, "White", 9)]
    levels = spark.createDataFrame([("WA", "1617", "7", s, "Math", g, group, float(n)) for s, g, group, n in cells],
                                   "state string, year string, district_id string, school_id string, content string, grade int, student_group string, n double")
    rows = spark.createDataFrame([("WA", "1617", "7", s, "Math") for s in ("0001", "0002", "0003", "0004")],
                                 "state string, year string, district_id string, school_id string, content string")
    found = {r["school_id"]: r for r in C.with_traits(rows, levels).collect()}
    assert set(found) == {"0001", "0002"}
    assert [found["0001"][f"school {g}"] for g in C.TRAIT_GROUPS] == [0.25, 0, 0, 0] and found["0002"]["school White"] == 0.6
    assert [found["0002"][f"district {g}"] for g in C.TRAIT_GROUPS] == [25 / 200, 0, 69 / 200, 0]
