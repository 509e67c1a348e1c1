"""Connected components of a graph of any size by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordgap.llm.storage import written


def _to_smallest(edges: DataFrame) -> DataFrame:
    """(a, b, least): each edge with the smallest node among `a` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
    return edges.join(least, F.col("a") == F.col("node")).select("a", "b", F.least("a", "m").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of `edges` (a, b); a component is named by its smallest node.

    Large stars link each node's larger neighbours to its smallest one, small stars the smaller
    ones; the graph is a forest of stars after a number of turns that grows with the logarithm of
    its size. Loops and repeated edges are ignored. The edges of a star's centre meet in one join key, as
    rows of two numbers; adaptive execution splits them where they are many.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, mark = written(down.where("a > b").distinct(), "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(large)
        edges = written(small.select("a", F.col("least").alias("b"))
                        .unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
                        .where("a > b").distinct(), "edges")
        last, mark = mark, edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).head()
        if mark == last:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
