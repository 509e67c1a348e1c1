"""Spatial prediction of school gaps: weighted k-nearest-neighbour models from location.

Modelling rows are long-panel rows (school, year, content, gap group) with coordinates and a
finite gap; each (content, gap_group) is its own model group. Predictors are lon and lat (and the
school-year wave for the pooled model), divided by their sample standard deviation over the
training rows. A prediction with k neighbours is a rank-weighted mean of their gaps.

Jobs:
- next-year models: train on all 2016-17 rows, score 2017-18 (neighbours, predictions, metrics,
  k sweep, best k, largest residuals), and pooled 2014-15..2016-17 models with and without wave;
- validation: stratified 75/25 split of 2016-17 rows, k=10 hold-out scores and next-year residuals;
- repeated stratified 10-fold CV (5 repeats) for k = 1..50, with the k-selection rules and summaries.

One list of up to 50 neighbours per query serves every k; neighbour lists and CV metrics are
written once per session to the shared checkpoint folder and reused by the jobs that read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordgap.operators import community
from ordgap.operators.fold_search import fold_sweep
from ordgap.operators.knn import fit_metrics, list_predictions, named_neighbours, nearest_lists, numbered, weighted_predictions
from ordgap.operators.panel import LONG_KEYS, finite, wave
from ordgap.operators.resample import district_folds
from ordgap.operators.resample import train_test_split as _split
from ordgap.operators.resample import vfold_assignment as _vfold
from ordgap.operators.spatial import hot_spot_links, hot_spots, linked_areas, moran_index, nearest_others
from ordgap.plans import stages

GROUP = ["content", "gap_group"]
ROW_ID = ["state", "district_id", "school_id", "ncessch", "lat", "lon"]
TIE = ["state", "school_id", "ncessch", "year"]
LOCATION = ["lon", "lat"]
LOCATION_WAVE = ["lon", "lat", "wave"]
MODELS = {"Geography Only": LOCATION, "Geography + Academic Year": LOCATION_WAVE}
POOLED_YEARS = ("1415", "1516", "1617")
K_MAX = 50
K_FIXED = 10
SEED = 1


def modelling_rows(spark: SparkSession, root: str) -> DataFrame:
    """Long-panel rows with coordinates and a finite gap, with the school-year wave."""
    lp = stages.long_panel(spark, root)
    return (lp.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & finite("v"))
            .select(*GROUP, *ROW_ID, "year", "v", wave("year").cast("double").alias("wave")))


QUERY = GROUP + ROW_ID + ["v"]


def _neighbours(train: DataFrame, query: DataFrame, features: list[str], k: int) -> DataFrame:
    """Lists of the k nearest rows of `train`, which is numbered in the order of `TIE`."""
    return nearest_lists(train, query, group=GROUP, features=features, k=k, query_key=ROW_ID + ["v"], value="v")


def _this_year(spark: SparkSession, root: str) -> DataFrame:
    return stages.materialize(spark, root, "knn_rows_1617", lambda: numbered(
        modelling_rows(spark, root).where(F.col("year") == "1617"), TIE))


def _next_year_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return stages.materialize(spark, root, "knn_next_year_neighbours", lambda: _neighbours(
        _this_year(spark, root), modelling_rows(spark, root).where(F.col("year") == "1718"), LOCATION, K_MAX))


def knn_next_year_full_neighbors(spark: SparkSession, root: str) -> DataFrame:
    lists = _next_year_neighbours(spark, root)
    ten = lists.select(*GROUP, *ROW_ID, *[F.slice(c, 1, K_FIXED).alias(c) for c in ("nb", "distance")])
    return named_neighbours(ten, _this_year(spark, root), GROUP + ROW_ID, ["state", "school_id", "ncessch"])


def knn_next_year_full_predictions(spark: SparkSession, root: str) -> DataFrame:
    pred = list_predictions(_next_year_neighbours(spark, root), QUERY, K_FIXED)
    out = pred.select(*GROUP, *ROW_ID, "v", "prediction", (F.col("v") - F.col("prediction")).alias("residual"))
    return stages.materialize(spark, root, "knn_next_year_residual_table", lambda: out)


def knn_next_year_full_metrics(spark: SparkSession, root: str) -> DataFrame:
    return fit_metrics(knn_next_year_full_predictions(spark, root), GROUP)


def knn_weighting_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Next-year accuracy of the k=10 model under five ways to weight its neighbours."""
    near = _next_year_neighbours(spark, root).select(*QUERY, F.posexplode(F.slice(F.arrays_zip("distance", "nb_v"), 1, K_FIXED + 1)).alias("_p", "_n"))
    pred = weighted_predictions(near.select(*QUERY, (F.col("_p") + 1).alias("rank"), "_n.distance", "_n.nb_v"), QUERY, K_FIXED)
    return fit_metrics(pred, GROUP + ["weighting"]).select(*GROUP, "weighting", "rmse", "rsq")


PLACE_YEAR = ["year", *GROUP]


def _points(spark: SparkSession, root: str) -> DataFrame:
    """Long-panel rows with a place and a finite gap; `point` is a number of each of them."""
    return stages.materialize(spark, root, "place_points", lambda: numbered(
        stages.long_panel(spark, root).where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & finite("v")),
        LONG_KEYS).withColumnRenamed("nb", "point"))


def _nearest_schools(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other points of each point, per year, content and gap group."""
    return stages.materialize(spark, root, "nearest_schools_of_year", lambda: nearest_others(
        _points(spark, root), PLACE_YEAR, LOCATION, TIE, "point", "v", K_FIXED))


def gap_spatial_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Moran's I of school gaps over their ten nearest schools, per year, content and gap group."""
    return moran_index(_nearest_schools(spark, root), PLACE_YEAR, "point", "v")


def gap_hot_spot_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas of neighbouring schools with unusually high or low gaps, per year, content and gap group."""
    near = _nearest_schools(spark, root)
    spots = stages.materialize(spark, root, "gap_hot_spots", lambda: hot_spots(near, PLACE_YEAR, "point", "v"))
    areas = linked_areas(hot_spot_links(spots, near, "point")).select(F.col("name").alias("point"), F.col("area").alias("_area"))
    school = F.concat_ws("|", *[F.coalesce(k, F.lit("")) for k in ("state", "district_id", "school_id", "ncessch")])
    rows = (spots.drop("v").join(areas, "point", "left").withColumn("_area", F.coalesce("_area", "point"))
            .join(_points(spark, root).select("point", "lat", "lon", "v", school.alias("school")), "point"))
    return (rows.groupBy(*PLACE_YEAR, "kind", "_area")
            .agg(F.min("school").alias("area"), F.count("*").alias("schools"), F.avg("v").alias("mean_v"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
            .select(*PLACE_YEAR, "kind", "area", "schools", "mean_v", "lat", "lon"))


def community_gap_model(spark: SparkSession, root: str) -> DataFrame:
    """Traits of school and district that go with larger gaps, learnt from 2016-17 and scored on 2017-18."""
    rows = modelling_rows(spark, root).where(F.col("year").isin("1516", "1617", "1718"))
    sums = community.moments(community.with_traits(rows, stages.levels(spark, root)), [*GROUP, "year"], (*community.TERMS, "v"))
    years: dict[tuple[str, str], dict[str, dict]] = {}
    for r in sums.collect():  # one row per year, content and gap group
        years.setdefault((r["content"], r["gap_group"]), {})[r["year"]] = r.asDict()
    found = [(*group, *row) for group, y in sorted(years.items()) if len(y) == 3 for row in community.model_rows(y["1516"], y["1617"], y["1718"])]
    return spark.createDataFrame(found, "content string, gap_group string, term string, coefficient double, penalty double, rmse double, rsq double")


def knn_next_year_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    pred = list_predictions(_next_year_neighbours(spark, root), QUERY)
    return fit_metrics(pred, GROUP + ["neighbors"]).select(*GROUP, "neighbors", "rmse", "rsq")


def best_k(metrics: DataFrame, keys: list[str], metric: str = "rmse") -> DataFrame:
    """The k with the smallest metric per key (smallest k on ties), with its row."""
    w = Window.partitionBy(*keys).orderBy(F.col(metric).asc_nulls_last(), F.col("neighbors"))
    return metrics.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def knn_next_year_best_k(spark: SparkSession, root: str) -> DataFrame:
    sweep = knn_next_year_k_sweep(spark, root)
    best = best_k(sweep, GROUP)
    at10 = sweep.where(F.col("neighbors") == K_FIXED).select(*GROUP, F.col("rsq").alias("rsq_k10"))
    return (best.join(at10, GROUP, "left")
            .select(*GROUP, "neighbors", "rmse", "rsq", "rsq_k10", (F.col("rsq") - F.col("rsq_k10")).alias("delta_rsq")))


def largest_residual_schools(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Per model group the `top` rows with the largest absolute residual (ties by state, school, ncessch)."""
    pred = knn_next_year_full_predictions(spark, root).where(F.col("residual").isNotNull())
    w = Window.partitionBy(*GROUP).orderBy(F.abs("residual").desc(), F.col("state").asc_nulls_first(),
                                           F.col("school_id").asc_nulls_first(), F.col("ncessch").asc_nulls_first())
    return (pred.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select(*GROUP, F.col("rank").cast("int"), "state", "school_id", "ncessch", "lat", "lon", "v",
                    "prediction", "residual"))


def knn_pooled_next_year_metrics(spark: SparkSession, root: str) -> DataFrame:
    rows = modelling_rows(spark, root)
    train = stages.materialize(spark, root, "knn_rows_pooled", lambda: numbered(rows.where(F.col("year").isin(*POOLED_YEARS)), TIE))
    test = rows.where(F.col("year") == "1718")
    parts = []
    for model, features in MODELS.items():
        nb = stages.materialize(spark, root, f"knn_pooled_{len(features)}",
                                lambda f=features: _neighbours(train, test, f, K_FIXED))
        pred = list_predictions(nb, QUERY, K_FIXED)
        parts.append(fit_metrics(pred, GROUP).select(F.lit(model).alias("model"), *GROUP, "rmse", "rsq"))
    return parts[0].unionByName(parts[1])


# ---- validation split and repeated cross-validation -------------------------------------------

def _split_rows(spark: SparkSession, root: str, years: tuple[str, ...], name: str) -> DataFrame:
    rows = modelling_rows(spark, root).where(F.col("year").isin(*years))
    return stages.materialize(spark, root, name, lambda: _split(
        rows, GROUP, "district_id", ROW_ID + ["year"], prop=0.75, seed=SEED))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """2016-17 modelling rows with `split` (training about 75%, stratified by district per model group)."""
    return _split_rows(spark, root, ("1617",), "split_1617")


def vfold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Training rows of the split in 5 repeats of 10 stratified folds."""
    train = train_test_split(spark, root).where(F.col("split") == "training")
    return stages.materialize(spark, root, "folds_1617", lambda: _vfold(
        train, GROUP, "district_id", ROW_ID + ["year"], folds=10, repeats=5, seed=SEED))


def _analysis_scales(folds: DataFrame, features: list[str]) -> DataFrame:
    """SD of each feature over the analysis rows (all folds but one) per (group, repeat, fold).

    A feature that is constant there gets an infinite scale, so it adds nothing to a distance.
    """
    keys = GROUP + ["repeat"]
    per_fold = folds.groupBy(*keys, "fold").agg(F.count("*").alias("n"), *[
        agg(f).alias(f"{name}_{f}") for f in features
        for name, agg in (("mean", F.avg), ("var", F.var_pop), ("min", F.min), ("max", F.max))])
    own = per_fold.select(*keys, "fold", *[F.col(f"mean_{f}").alias(f"own_{f}") for f in features])
    pairs = own.join(per_fold.withColumnRenamed("fold", "other"), keys).where("fold != other")
    n, scales = F.sum("n"), []
    for f in features:
        apart = F.col(f"mean_{f}") - F.col(f"own_{f}")
        squares = F.sum(F.col("n") * (F.col(f"var_{f}") + apart * apart)) - F.pow(F.sum(F.col("n") * apart), 2) / n
        varies = F.min(f"min_{f}") < F.max(f"max_{f}")
        scales.append(F.when(varies, F.sqrt(squares / (n - 1))).otherwise(F.lit(float("inf"))).alias(f"t_{f}"))
    return pairs.groupBy(*keys, "fold").agg(*scales)


def fold_rows(folds: DataFrame) -> DataFrame:
    """Each row once, with its folds in all repeats, numbered in the order of `TIE`."""
    once = folds.groupBy(*GROUP, *TIE, *LOCATION_WAVE, "v").agg(F.collect_list(F.struct("repeat", "fold")).alias("folds"))
    return numbered(once, TIE)


def fold_metrics(folds: DataFrame, features: list[str], rows: DataFrame | None = None) -> DataFrame:
    """rmse, rsq and rows of every fold predicted from the other folds of its repeat, for k = 1..50.

    `rows` are the `fold_rows`, if they are at hand.
    """
    return fold_sweep(rows or fold_rows(folds), _analysis_scales(folds, features), group=GROUP, features=features, k=K_MAX)


def _cv_metrics(spark: SparkSession, root: str, folds: DataFrame, model: str, features: list[str],
                name: str) -> DataFrame:
    def build() -> DataFrame:
        # Models on the same folds have names that differ in the number of features only.
        rows = stages.materialize(spark, root, f"{name.removesuffix(f'_{len(features)}')}_rows", lambda: fold_rows(folds))
        return fold_metrics(folds, features, rows).select(F.lit(model).alias("model"), *GROUP, "repeat", "fold", "neighbors", "rmse", "rsq", "rows")
    return stages.materialize(spark, root, name, build)


def knn_cv_sweep_location(spark: SparkSession, root: str) -> DataFrame:
    """Fold metrics (rmse, rsq) per (content, gap_group, repeat, fold, k) of the 2016-17 location model."""
    return _cv_metrics(spark, root, vfold_assignment(spark, root), "Geography Only", LOCATION, "cv_location")


def _pooled_folds(spark: SparkSession, root: str) -> DataFrame:
    split = _split_rows(spark, root, ("1415", "1516", "1617"), "split_pooled")
    train = split.where(F.col("split") == "training")
    return stages.materialize(spark, root, "folds_pooled", lambda: _vfold(
        train, GROUP, "district_id", ROW_ID + ["year"], folds=10, repeats=5, seed=SEED))


def knn_cv_sweep_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Fold metrics of the pooled 2014-15..2016-17 models: location only and location plus wave."""
    folds = _pooled_folds(spark, root)
    parts = [_cv_metrics(spark, root, folds, model, feats, f"cv_pooled_{len(feats)}")
             for model, feats in MODELS.items()]
    return parts[0].unionByName(parts[1])


def _district_folds(spark: SparkSession, root: str, years: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Held-out rows and folds of these years that follow from hashes of the rows' names."""
    held, folds = district_folds(modelling_rows(spark, root).where(F.col("year").isin(*years)), GROUP)
    return (stages.materialize(spark, root, f"district_held_{len(years)}", lambda: held),
            stages.materialize(spark, root, f"district_folds_{len(years)}", lambda: folds))


def knn_cv_fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Fold metrics of the one-year and the two pooled models on folds that anyone can rebuild."""
    runs = [("Geography Only 2016-17", LOCATION, POOLED_YEARS[-1:]), *[(m, f, POOLED_YEARS) for m, f in MODELS.items()]]
    parts = [_cv_metrics(spark, root, _district_folds(spark, root, years)[1], model, features, f"cv_district_{len(years)}_{len(features)}")
             for model, features, years in runs]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def knn_pooled_tuned_score(spark: SparkSession, root: str) -> DataFrame:
    """The pooled models with the k of the lowest mean fold RMSE of each group, on held-out rows and on 2017-18."""
    def build() -> DataFrame:
        held, folds = _district_folds(spark, root, POOLED_YEARS)
        train = numbered(folds.where("repeat = 1"), TIE)
        query = (held.withColumn("dataset", F.lit("2014-15 to 2016-17"))
                 .unionByName(modelling_rows(spark, root).where("year = '1718'").withColumn("dataset", F.lit("2017-18"))))
        means = knn_cv_fold_metrics(spark, root).groupBy("model", *GROUP, "neighbors").agg(F.avg("rmse").alias("rmse"))
        chosen = best_k(means, ["model", *GROUP]).select("model", *GROUP, F.col("neighbors").alias("k"))
        parts = []
        for model, features in MODELS.items():
            near = nearest_lists(train, query, group=GROUP, features=features, k=K_MAX, query_key=["v", "dataset"], value="v")
            near = near.join(F.broadcast(chosen.where(F.col("model") == model)), GROUP).withColumn("nb_v", F.slice("nb_v", F.lit(1), F.col("k")))
            # The list ends at the chosen k, so asking for the largest k uses just that many.
            pred = list_predictions(near, [*GROUP, "v", "dataset", "model", "k"], K_MAX)
            parts.append(fit_metrics(pred, ["dataset", "model", *GROUP, "k"]))
        return parts[0].unionByName(parts[1]).select("dataset", "model", *GROUP, F.col("k").alias("neighbors"), "rmse", "rsq", "rows")
    return stages.materialize(spark, root, "knn_pooled_tuned_score", build)


def _all_cv(spark: SparkSession, root: str) -> DataFrame:
    """Fold metrics of every CV sweep, labelled by dataset."""
    loc = knn_cv_sweep_location(spark, root).withColumn("dataset", F.lit("2016-17"))
    pooled = knn_cv_sweep_pooled(spark, root).withColumn("dataset", F.lit("2014-15 to 2016-17"))
    return loc.unionByName(pooled)


CV_KEYS = ["dataset", "model", "content", "gap_group"]


def cv_best_k_mean_rule(spark: SparkSession, root: str) -> DataFrame:
    """k with the lowest RMSE averaged over all folds and repeats (smallest k on ties)."""
    means = (_all_cv(spark, root).groupBy(*CV_KEYS, "neighbors")
             .agg(F.avg("rmse").alias("rmse"), F.avg("rsq").alias("rsq")))
    return best_k(means, CV_KEYS).select(*CV_KEYS, "neighbors", F.col("rmse").alias("rmse_mean"),
                                         F.col("rsq").alias("rsq_mean"))


def cv_best_k_fold_rule(spark: SparkSession, root: str) -> DataFrame:
    """The k of the single lowest fold RMSE, with that fold's RMSE (the one-year script's rule)."""
    cv = _all_cv(spark, root)
    w = Window.partitionBy(*CV_KEYS).orderBy(F.col("rmse").asc_nulls_last(), "neighbors", "repeat", "fold")
    return (cv.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*CV_KEYS, "neighbors", "repeat", "fold", F.col("rmse").alias("rmse_min_fold")))


def cv_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and SD over folds of RMSE and R squared at k=10 and at the mean-rule k, side by side."""
    cv = _all_cv(spark, root)
    chosen = cv_best_k_mean_rule(spark, root).select(*CV_KEYS, F.col("neighbors").alias("best_k"))
    at = cv.join(chosen, CV_KEYS)
    stats = []
    for label, cond in (("k10", F.col("neighbors") == K_FIXED), ("best", F.col("neighbors") == F.col("best_k"))):
        for m in ("rmse", "rsq"):
            v = F.when(cond, F.col(m))
            stats += [F.avg(v).alias(f"{m}_mean_{label}"), F.stddev_samp(v).alias(f"{m}_sd_{label}")]
    return at.groupBy(*CV_KEYS, "best_k").agg(*stats)


def cv_k10_versus_best(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and model: the largest |mean R squared at best k - at k=10| over model groups."""
    s = cv_metric_summary(spark, root)
    d = F.abs(F.col("rsq_mean_best") - F.col("rsq_mean_k10"))
    return (s.groupBy("dataset", "model")
            .agg(F.max(d).alias("max_abs_delta_rsq"), F.count(F.lit(1)).cast("bigint").alias("groups")))


def cv_best_k_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each k is best in a single fold, per metric (lowest RMSE, highest R squared)."""
    cv = _all_cv(spark, root)
    fold_keys = CV_KEYS + ["repeat", "fold"]
    by_rmse = best_k(cv, fold_keys, "rmse").select(*CV_KEYS, "neighbors", F.lit("rmse").alias("metric"))
    w = Window.partitionBy(*fold_keys).orderBy(F.col("rsq").desc_nulls_last(), "neighbors")
    by_rsq = (cv.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
              .select(*CV_KEYS, "neighbors", F.lit("rsq").alias("metric")))
    return (by_rmse.unionByName(by_rsq).groupBy("dataset", "model", "metric", "neighbors")
            .agg(F.count(F.lit(1)).cast("bigint").alias("folds")))


def _split_model_neighbours(spark: SparkSession, root: str, which: str) -> DataFrame:
    """k=10 neighbours of the model trained on the 2016-17 training split: validation rows or 2017-18 rows."""
    split = train_test_split(spark, root)
    train = stages.materialize(spark, root, "knn_rows_split", lambda: numbered(split.where(F.col("split") == "training").drop("split"), TIE))
    if which == "validation":
        query = split.where(F.col("split") == "validation").drop("split")
    else:
        query = modelling_rows(spark, root).where(F.col("year") == "1718")
    return stages.materialize(spark, root, f"knn_split_{which}",
                              lambda: _neighbours(train, query, LOCATION, K_FIXED))


def knn_holdout_score(spark: SparkSession, root: str) -> DataFrame:
    """k=10 model fit on the training split, scored on the 25% validation rows per model group."""
    pred = list_predictions(_split_model_neighbours(spark, root, "validation"), QUERY, K_FIXED)
    return fit_metrics(pred, GROUP).select(*GROUP, F.lit(K_FIXED).alias("neighbors"), "rmse", "rsq", "rows")


def knn_next_year_residuals(spark: SparkSession, root: str) -> DataFrame:
    """2017-18 gaps minus k=10 predictions of the split-trained 2016-17 model (residual map feed)."""
    pred = list_predictions(_split_model_neighbours(spark, root, "next_year"), QUERY, K_FIXED)
    return pred.select(*GROUP, *ROW_ID, "v", "prediction", (F.col("v") - F.col("prediction")).alias("residual"))


def results_table_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, R squared and k by content and gap: one-year and pooled models, on held-out rows and on the next year."""
    columns = ["dataset", "model", *GROUP, "rmse", "rsq", "neighbors"]
    k10 = F.lit(K_FIXED).alias("neighbors")
    only = F.lit("Geography Only").alias("model")
    val = knn_holdout_score(spark, root).select(F.lit("Validation 2016-17").alias("dataset"), only, *GROUP, "rmse", "rsq", k10)
    nxt = fit_metrics(knn_next_year_residuals(spark, root), GROUP).select(
        F.lit("Next year 2017-18").alias("dataset"), only, *GROUP, "rmse", "rsq", k10)
    pooled = knn_pooled_next_year_metrics(spark, root).select(
        F.lit("Pooled, next year 2017-18").alias("dataset"), "model", *GROUP, "rmse", "rsq", k10)
    tuned = knn_pooled_tuned_score(spark, root).withColumn("dataset", F.concat(F.lit("Pooled with tuned k, "), F.when(
        F.col("dataset") == "2017-18", "next year 2017-18").otherwise("validation 2014-15 to 2016-17")))
    return val.unionByName(nxt).unionByName(pooled).unionByName(tuned.select(*columns))


def map_feed(spark: SparkSession, root: str) -> DataFrame:
    """Long-panel points with coordinates, gap (NaN as NULL) and the 2017-18 next-year residual."""
    lp = stages.long_panel(spark, root).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    res = knn_next_year_full_predictions(spark, root).select(
        *GROUP, *ROW_ID, "residual", F.lit("1718").alias("year"))
    keys = GROUP + ROW_ID + ["year"]
    r = res.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "residual")
    joined = lp.join(r, [lp[k].eqNullSafe(r[f"_r_{k}"]) for k in keys], "left")
    return joined.select("state", "year", "district_id", "school_id", "ncessch", "city", "lat", "lon", "content",
                         "gap_group", F.when(F.isnan("v"), None).otherwise(F.col("v")).alias("v"), "residual")
