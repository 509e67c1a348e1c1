"""Spatial clustering of values measured at points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordgap.operators.knn import knn_join
from ordgap.session import written


def nearest_others(points: DataFrame, group: list[str], features: list[str], tie: list[str], name: str, value: str, k: int) -> DataFrame:
    """The k nearest other points of each point in its group; `name` tells the points apart."""
    return knn_join(points, points, group=group, features=features, k=k, train_tie=tie, query_key=[name, value],
                    payload=[name, value], exclude=(name, name))


def moran_index(neighbours: DataFrame, group: list[str], name: str, value: str) -> DataFrame:
    """Moran's I per group from each point's neighbours, all neighbours of a point weighing alike.

    `moran_i` is the covariance of the values with the mean of their neighbours over the variance of the
    values: 0 means no clustering, null that all values are equal. `expected` is its mean if location
    plays no part.
    """
    around = neighbours.groupBy(*group, name, value).agg(F.avg(f"nb_{value}").alias("around"))
    spread = F.var_pop(value)
    rows = F.count("*")
    return around.groupBy(*group).agg(rows.alias("rows"), F.when(spread > 0, F.covar_pop(value, "around") / spread).alias("moran_i"),
                                      (-1.0 / (rows - 1)).alias("expected"))


Z95 = 1.959964


def hot_spots(neighbours: DataFrame, group: list[str], name: str, value: str) -> DataFrame:
    """Points whose surroundings hold unusually high or low values: (group, name, value, kind).

    The sum over a point and its neighbours is compared with that of as many points drawn from the group at
    random (Getis and Ord's statistic with the point itself); `kind` is 'high' or 'low' beyond the 95% limits.
    """
    around = neighbours.groupBy(*group, name, value).agg((F.count("*") + 1).alias("q"), (F.sum(f"nb_{value}") + F.col(value)).alias("total"))
    whole = around.groupBy(*group).agg(F.count("*").alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("sd"))
    q, n = F.col("q"), F.col("n")
    z = F.try_divide(F.col("total") - q * F.col("mean"), F.col("sd") * F.sqrt(q * (n - q) / (n - 1)))
    kind = F.when(z >= Z95, "high").when(z <= -Z95, "low")
    return around.join(whole, group).withColumn("kind", kind).where("kind IS NOT NULL").select(*group, name, value, "kind")


def linked_areas(links: DataFrame) -> DataFrame:
    """(name, area) for every name in `links` (a, b): names linked directly or through others share an area.

    An area is known by its smallest name. In each turn every area joins the smallest one that it is linked
    to, or the one that this one joins, and links inside an area are dropped, so the number of turns grows with the
    logarithm of the longest chain. Each turn is written, which keeps the lineage short.
    """
    links = written(links.where("a != b").distinct(), "area-links")
    ends = links.select(F.col("a").alias("name")).union(links.select("b")).distinct()
    areas = written(ends.withColumn("area", F.col("name")), "areas")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joins = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("target"))
        further = joins.select(F.col("a").alias("target"), F.col("target").alias("next"))
        moves = written(joins.join(further, "target").select("a", F.col("next").alias("to")), "area-moves")
        areas = written(areas.join(moves, F.col("area") == F.col("a"), "left").select("name", F.coalesce("to", "area").alias("area")), "areas")
        links = written(links.join(moves.toDF("a", "x"), "a").join(moves.toDF("b", "y"), "b")
                        .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "area-links")
    return areas


def hot_spot_links(spots: DataFrame, neighbours: DataFrame, name: str) -> DataFrame:
    """(a, b): spots of one kind of which one is a neighbour of the other; names are unique over all groups."""
    kinds = spots.select(name, "kind")
    return (neighbours.select(name, f"nb_{name}").join(kinds, name)
            .join(kinds.toDF(f"nb_{name}", "nb_kind"), f"nb_{name}").where("kind = nb_kind")
            .select(F.least(name, f"nb_{name}").alias("a"), F.greatest(name, f"nb_{name}").alias("b")))
