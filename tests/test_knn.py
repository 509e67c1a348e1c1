import math
import random

from pyspark.sql import functions as F

from ordgap.operators.knn import fit_metrics, group_scales, knn_join, list_predictions, rank_weight_predictions, sweep_metrics


def brute(train, query, k, sx, sy, exclude=False):
    out = {}
    for q in query:
        cands = [t for t in train if t[0] == q[0] and (not exclude or t[4] != q[4])]
        d = sorted(((math.hypot((q[2] - t[2]) / sx[q[0]], (q[3] - t[3]) / sy[q[0]]), t[1]) for t in cands))
        out[(q[0], q[1])] = d[:k]
    return out


def make_points(seed=7):
    rnd = random.Random(seed)
    pts = []
    for g in ("a", "b"):
        for i in range(300):
            if i < 120:      # a dense cluster holding a large share of the rows
                x, y = 10 + rnd.gauss(0, 0.01), 20 + rnd.gauss(0, 0.01)
            else:
                x, y = rnd.uniform(0, 30), rnd.uniform(0, 15)
            if i % 50 == 0:  # exact duplicates of coordinates, to exercise ties
                x, y = 5.0, 5.0
            pts.append((g, f"{g}{i:04d}", x, y, i % 5, rnd.gauss(0, 1)))
    return pts


def test_knn_matches_brute_force(spark):
    pts = make_points()
    df = spark.createDataFrame(pts, "grp string, id string, x double, y double, fold int, v double")
    train, query = df.where("fold != 0"), df.where("fold = 0")
    nb = knn_join(train, query, group=["grp"], features=["x", "y"], k=7, train_tie=["id"],
                  query_key=["id"], payload=["v"], cell_cap=16).collect()
    sc = {r.grp: r for r in group_scales(train, ["grp"], ["x", "y"]).collect()}
    want = brute([p for p in pts if p[4] != 0], [p for p in pts if p[4] == 0], 7,
                 {g: sc[g].s_x for g in sc}, {g: sc[g].s_y for g in sc})
    got = {}
    for r in nb:
        got.setdefault((r.grp, r.id), []).append((r.rank, r.distance, r.nb_id))
    assert set(got) == set(want)
    for key, lst in got.items():
        lst.sort()
        assert [x[2] for x in lst] == [t[1] for t in want[key]]
        assert all(math.isclose(a[1], b[0], rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(lst, want[key]))


def test_knn_excludes_own_fold(spark):
    pts = make_points(11)
    df = spark.createDataFrame(pts, "grp string, id string, x double, y double, fold int, v double")
    nb = knn_join(df, df, group=["grp"], features=["x", "y"], k=5, train_tie=["id"], query_key=["id", "fold"],
                  exclude=("fold", "fold"))
    bad = nb.join(df.select(F.col("id").alias("nb_id"), F.col("fold").alias("nb_fold")), "nb_id") \
            .where("fold = nb_fold").count()
    assert bad == 0
    assert nb.groupBy("grp", "id").count().where("count != 5").count() == 0


def test_rank_weights_and_metrics(spark):
    rows = [("q", i + 1, float(v)) for i, v in enumerate([3.0, 1.0, 2.0])]
    nb = spark.createDataFrame(rows, "id string, rank int, nb_v double")
    preds = {r.neighbors: r.prediction for r in rank_weight_predictions(nb, ["id"], [1, 2, 3, 10]).collect()}
    def w(k, i):
        return (2 - (2 * i - 1) / k) / k
    assert math.isclose(preds[2], w(2, 1) * 3 + w(2, 2) * 1)
    assert math.isclose(preds[3], w(3, 1) * 3 + w(3, 2) * 1 + w(3, 3) * 2)
    assert preds[10] == preds[3]  # clipped to the available neighbours
    dropped = rank_weight_predictions(nb, ["id"], [1, 2, 3, 10], beyond="drop").collect()
    assert sorted(r.neighbors for r in dropped) == [1, 2, 3]
    m = fit_metrics(spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "v double, prediction double"), []).first()
    assert m.rsq is None and math.isclose(m.rmse, math.sqrt(0.5))


def test_metrics_for_every_number_of_neighbours_equal_those_of_single_predictions(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.gauss(0, 1), [rnd.gauss(0, 1) for _ in range(rnd.randint(1, 6))]) for g in "ab" for _ in range(40)]
    rows += [("same", 0.1, [rnd.gauss(0, 1), 2.0]) for _ in range(3)] + [("one", 0.3, [0.7])]  # no correlation to measure
    lists = spark.createDataFrame(rows, "grp string, v double, nb_v array<double>").repartition(3)
    found, want = ({(r.grp, r.neighbors): r for r in df.collect()} for df in (
        sweep_metrics(lists, ["grp"]), fit_metrics(list_predictions(lists, ["grp", "v"]), ["grp", "neighbors"])))
    assert set(found) == set(want) and len(want) == 15
    for key, r in want.items():
        assert found[key].rows == r.rows and math.isclose(found[key].rmse, r.rmse, rel_tol=1e-12)
        assert found[key].rsq is None if r.rsq is None else math.isclose(found[key].rsq, r.rsq, rel_tol=1e-9)
    assert found["same", 1].rsq is None and found["a", 1].rsq is not None
