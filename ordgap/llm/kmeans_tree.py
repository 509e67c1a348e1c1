"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed in one of its leaves. A query
visits leaves best-bin-first: a priority queue holds the tree's open branches by the distance of
their centre, and the nearest is opened next. How many leaves a query visits is calibrated: for a
sample of queries the true neighbours are found by comparing all rows, and visits are widened
until the wanted share of them lies in visited leaves. These queries are ones that the tree was not
fitted on, as far as there are any: a fitted vector lies closer to the centre of its leaf than others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgap.llm.storage import written

BRANCHES = 16
SAMPLE_ROWS = 20_000
LEAF_ROWS = 1_000
CALIBRATION_QUERIES = 100
BLOCK_ROWS = 8_192


def usable(vector: str) -> Column:
    """True for vectors of finite components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _to_matrix(vectors: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(vectors, pd.Series):
        return np.stack(vectors.to_numpy()).astype("f8")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype("f8")


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


class KMeansTree:
    """Inner nodes hold the centres of their branches; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaf_size: int, seed: int = 1):
        self.nodes: list[tuple[np.ndarray, list[int]]] = []  # branches: node if >= 0, else leaf ~b
        self.leaves = 0
        self.root = self._grow(sample, max(1, leaf_size), np.random.default_rng(seed))

    def _grow(self, points: np.ndarray, leaf_size: int, rng: np.random.Generator) -> int:
        parts = self._split(points, rng) if len(points) > leaf_size else None
        if parts is None:
            self.leaves += 1
            return -self.leaves
        centres, of = parts
        branches = [self._grow(points[of == i], leaf_size, rng) for i in range(len(centres))]
        self.nodes.append((centres, branches))
        return len(self.nodes) - 1

    @staticmethod
    def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
        distinct = np.unique(points, axis=0)
        if len(distinct) < 2:
            return None
        centres = distinct[rng.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
        for _ in range(10):
            of = _distances(points, centres).argmin(1)
            used = np.unique(of)
            centres = np.stack([points[of == i].mean(0) for i in used])
        of = _distances(points, centres).argmin(1)
        used, of = np.unique(of, return_inverse=True)
        return (centres[used], of) if len(used) > 1 else None

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf each vector is filed in: the nearest branch at every node."""
        leaf = np.zeros(len(points), "i4")
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                leaf[rows] = ~node
            elif len(rows):
                centres, branches = self.nodes[node]
                of = _distances(points[rows], centres).argmin(1)
                todo += [(b, rows[of == i]) for i, b in enumerate(branches)]
        return leaf

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves, best bin first."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            centres, branches = self.nodes[node]
            for distance, branch in zip(((centres - query) ** 2).sum(1), branches):
                heapq.heappush(queue, (float(distance), branch))


def _k_nearest(ids: np.ndarray, points: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and Euclidean distances of the k nearest rows with another id, ties to the smaller id."""
    score = np.sqrt(((points - query) ** 2).sum(1))
    score[ids == query_id] = np.inf
    near = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1]) if len(score) > k else np.arange(len(score))
    near = near[np.isfinite(score[near])]
    best = near[np.lexsort([ids[near], score[near]])][:k]
    return best, score[best]


def _true_leaves(index: DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """(query_id, leaf) of the true k nearest rows of a few queries, compared with all rows."""
    asked = list(zip(queries["id"], _to_matrix(queries["vector"]))) if len(queries) else []

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points, leaf = batch.column(0).to_numpy(), _to_matrix(batch.column(1)), batch.column(2).to_numpy()
            for query_id, query in asked if len(ids) else []:
                at, score = _k_nearest(ids, points, query_id, query, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), query_id)), pa.array(ids[at]), pa.array(score), pa.array(leaf[at])],
                    names=["query_id", "id", "score", "leaf"])

    order = Window.partitionBy("query_id").orderBy("score", "id")
    near = index.select("id", "vector", "leaf").mapInArrow(compare, "query_id long, id long, score double, leaf int")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "leaf").toPandas())


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, recall: float = 0.97) -> DataFrame:
    """(query_id, rank, id, score): about the k nearest rows of each query by Euclidean distance.

    `vectors` has `id` (long) and `vector` (array); `is_query` picks the query rows. Rows with a
    null id or an unusable vector take no part; repeated rows count once; vectors of another length
    than the most frequent one are left out. Scores are exact; ties go to the smaller id. Every
    query gets k rows if there are as many others. Rows and queries that meet in a large leaf are
    spread over blocks, so no task holds a whole leaf.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("id").isNotNull() & usable("vector")).withColumn("query", F.coalesce(is_query, F.lit(False)))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"]).select("id", "vector", "query")
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    fitted = chance <= SAMPLE_ROWS / sizes["count"]
    sample = _to_matrix(rows.where(fitted).select("vector").toPandas()["vector"])
    tree = KMeansTree(sample, LEAF_ROWS * len(sample) // sizes["count"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(_to_matrix(batch.column(1))) if batch.num_rows else np.zeros(0, "i4")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["id", "vector", "query", "leaf"])

    kind = rows.schema["vector"].dataType.simpleString()
    index = written(rows.dropDuplicates(["id", "vector"]).mapInArrow(
        file, f"id long, vector {kind}, query boolean, leaf int"), "vector-leaves")
    in_leaf = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}
    queries = index.where("query").select("id", "vector").dropDuplicates(["id"])
    tried = queries.orderBy(fitted, F.xxhash64(F.lit("calibration"), "id")).limit(CALIBRATION_QUERIES).toPandas()
    truth = _true_leaves(index, tried, k)
    orders = {i: {leaf: n for n, leaf in enumerate(tree.visits(q))}
              for i, q in zip(tried["id"], _to_matrix(tried["vector"]))} if len(tried) else {}
    needed = np.sort([orders[q][leaf] + 1 for q, leaf in zip(truth["query_id"], truth["leaf"])])
    visits = int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, leaves = [], []
            for row, query in enumerate(_to_matrix(batch.column(1)) if batch.num_rows else []):
                met = 0
                for n, leaf in enumerate(tree.visits(query)):
                    if n >= visits and met > k:
                        break
                    met += in_leaf.get(leaf, 0)
                    at.append(row)
                    leaves.append(leaf)
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(at, pa.int64())) for c in batch.columns),
                                              pa.array(leaves, pa.int32())], names=["id", "vector", "leaf"])

    routed = written(queries.mapInArrow(route, f"id long, vector {kind}, leaf int"), "vector-queries")
    asked = {r["leaf"]: r["count"] for r in routed.groupBy("leaf").count().collect()}
    leaf_sizes = spark.createDataFrame(
        [(leaf, -(-n // BLOCK_ROWS), -(-asked[leaf] // BLOCK_ROWS)) for leaf, n in in_leaf.items() if leaf in asked],
        "leaf int, row_blocks long, query_blocks long")

    def spread(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.join(F.broadcast(leaf_sizes), "leaf")  # one row per leaf of the tree
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
                .select("id", "vector", "leaf", "row_block", "query_block"))

    def compare(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asking):
            ids, points = block["id"].to_numpy(), _to_matrix(block["vector"])
            for query_id, query in zip(asking["id"], _to_matrix(asking["vector"])):
                at, score = _k_nearest(ids, points, query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "id": ids[at], "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["leaf", "row_block", "query_block"]
    near = (spread(index, "row_block", "query_block").groupBy(*keys)
            .cogroup(spread(routed, "query_block", "row_block").groupBy(*keys))
            .applyInPandas(compare, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
