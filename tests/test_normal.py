import math
from statistics import NormalDist

from pyspark.sql import functions as F

from ordgap.functions.normal import inv_norm_cdf, inv_norm_cdf_py, with_inv_norm_cdf


def test_quantile_matches_stdlib(spark):
    ps = [1e-300, 1e-20, 1e-10, 1e-5, 0.001, 0.02425, 0.05, 0.075, 0.2, 0.3, 0.5, 0.6, 0.925, 0.975, 0.999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    direct = {r.p: r.z for r in df.select("p", inv_norm_cdf(F.col("p")).alias("z")).collect()}
    staged = {r.p: r.z for r in with_inv_norm_cdf(df, {"p": "z"}).collect()}
    for p in ps:
        want = NormalDist().inv_cdf(p)
        assert math.isclose(direct[p], want, rel_tol=1e-12, abs_tol=1e-12)
        assert direct[p] == staged[p]
        assert math.isclose(inv_norm_cdf_py(p), want, rel_tol=1e-12, abs_tol=1e-12)


def test_quantile_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (-0.1,), (1.1,), (None,), (float("nan"),)], "p double")
    got = [r.z for r in with_inv_norm_cdf(df, {"p": "z"}).collect()]
    assert got[0] == float("-inf") and got[1] == float("inf")
    assert got[2:] == [None, None, None, None]
