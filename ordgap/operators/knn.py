"""Exact k-nearest-neighbour join on a few numeric features, tile by tile.

Every query row needs its k nearest training rows (same model group, optionally a different CV
fold) by Euclidean distance on features divided by per-feature scales. A cross join of queries
and training rows would grow with the product of the two sides, so both are divided into tiles:

1. The training rows of each group are cut into tiles of similar size (`ordgap.operators.tiles`), small ones
   where rows are dense and large ones where they are sparse. A query belongs to the tile in which it lies.
2. Each query is compared with the training rows of its own tile, all tiles in parallel.
3. Other tiles can only matter if their box is no farther away than the k-th neighbour found so far.
   Queries that have such tiles are compared with these too, and the lists of a query are merged.

So a query meets a bounded number of training rows, whatever the size of the table, and two passes suffice.

Training rows are numbered in the order of their tie columns. The numbers break ties in distance, so results
are deterministic, and stand for the rows in the lists, which keeps these narrow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ordgap.operators.tiles import Tiles
from ordgap.session import written

TILE_ROWS = 2000
SAMPLE_ROWS = 200_000  # at most about so many training rows decide where tiles are cut
LISTS = ["nb", "distance", "nb_v"]


def group_scales(train: DataFrame, group: list[str], features: list[str], prefix: str = "s_") -> DataFrame:
    """Sample standard deviation of each feature per group (NULL or 0 becomes 1: no scaling)."""
    aggs = [F.stddev_samp(f).alias(f"{prefix}{f}") for f in features]
    out = train.groupBy(*group).agg(*aggs)
    for f in features:
        c = F.col(f"{prefix}{f}")
        out = out.withColumn(f"{prefix}{f}", F.when(c.isNull() | F.isnan(c) | (c == 0), F.lit(1.0)).otherwise(c))
    return out


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with `nb`, a number that rises in the given order (NULL last)."""
    ordered = rows.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return written(ordered.withColumn("nb", F.monotonically_increasing_id()), "knn-train")


def home_tile(tiles: Tiles) -> Callable[..., Column]:
    """The tile of a point, from the number of its group and its features."""
    @F.pandas_udf("int")
    def home(*x: pd.Series) -> pd.Series:
        return pd.Series(tiles.home(x[0].to_numpy(), np.column_stack(x[1:])))
    return home


def tiled(t: DataFrame, at: list[str], scales: list[np.ndarray], tile_rows: int) -> tuple[Tiles, DataFrame]:
    """Tiles of about `tile_rows` rows, and the rows with their `_tile`; `_g` numbers the groups in the order of `scales`."""
    share = min(1.0, SAMPLE_ROWS / max(1, t.count()))
    drawn = (t if share == 1 else t.sample(share, seed=1)).select("_g", *at).toPandas()
    parts = dict(list(drawn.groupby("_g")[at]))
    tiles = Tiles([parts[g].to_numpy() if g in parts else np.zeros((0, len(at))) for g in range(len(scales))],
                  scales, max(tile_rows * share, 8))
    t = t.withColumn("_tile", home_tile(tiles)("_g", *at))
    boxes = t.groupBy("_tile").agg(*[F.min(x) for x in at], *[F.max(x) for x in at]).toPandas().to_numpy()
    tiles.bound(boxes[:, 0].astype(int), boxes[:, 1:1 + len(at)].astype(float), boxes[:, 1 + len(at):].astype(float))
    return tiles, t


def nearest_lists(train: DataFrame, query: DataFrame, *, group: list[str], features: list[str], k: int, query_key: list[str],
                  value: str | None = None, grid_scale: DataFrame | None = None, score_scale: DataFrame | None = None,
                  score_scale_keys: list[str] = (), exclude: tuple[str, str] | None = None, tile_rows: int = TILE_ROWS,
                  columns: list[str] = LISTS) -> DataFrame:
    """The k nearest training rows of every query row, as one row with arrays in order of distance.

    `train` comes from `numbered`. `nb` holds the numbers of the neighbours, `distance` their distances and `nb_v`
    their `value`; `columns` tells which of them are wanted. A query without any training row is left out. The other arguments are those of `knn_join`.
    """
    spark, group, features = train.sparkSession, list(group), list(features)
    if grid_scale is None:
        grid_scale = group_scales(train, group, features)
    scales = grid_scale.collect()  # one row a group
    if not scales:
        scales = [tuple([None] * len(group) + [1.0] * len(features))]
    names = spark.createDataFrame([(*r, i) for i, r in enumerate(scales)], StructType([*grid_scale.schema, StructField("_g", IntegerType())]))
    if score_scale is None:
        score_scale, score_scale_keys = names.select(*group, *[F.col(f"s_{f}").alias(f"t_{f}") for f in features]), []
    known = F.broadcast(names.select(*group, "_g"))

    def place(table: DataFrame, more: list[Column]) -> DataFrame:
        at = [F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)]
        return table.join(known, group).select("_g", *at, *more).dropna(subset=[f"_x{i}" for i in range(len(features))])

    at = [f"_x{i}" for i in range(len(features))]
    t = place(train, ["nb", (F.col(value).cast("double") if value else F.lit(None).cast("double")).alias("nb_v"),
                      *([F.col(exclude[1]).alias("_own")] if exclude else [])])
    tiles, t = tiled(t, at, [np.array([r[len(group) + i] for i in range(len(at))]) for r in scales], tile_rows)

    q = place(query.join(score_scale, group + list(score_scale_keys)),
              [*group, *query_key, *[F.col(f"t_{f}").alias(f"_t{i}") for i, f in enumerate(features)],
               *([F.col(exclude[0]).alias("_own")] if exclude else [])])
    q = q.withColumn("_q", F.monotonically_increasing_id()).withColumn("_tile", home_tile(tiles)("_g", *at))
    tasks = max(min(tiles.leaves, 200), tiles.leaves // 10)

    def search(queries: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], keep: list[str], lists: str) -> DataFrame:
        fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in queries.select(*keep).schema] + [lists])
        # New names of the columns keep the sides apart if both come from one table.
        sides = [x.select(*[F.col(c).alias(c) for c in x.columns]).repartition(tasks, "_tile").groupBy("_tile") for x in (queries, t)]
        return sides[0].cogroup(sides[1]).applyInArrow(find, fields)

    found = "nb array<bigint>, distance array<double>, nb_v array<double>"
    kept = [c for c in q.columns if c != "_tile"]

    def in_own_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
        lists, reach = _nearest(queries, rows, k)
        out = queries.select(kept)
        if queries.num_rows:
            x, scale = columns_of(queries, "_x"), columns_of(queries, "_t")
            point, tile = tiles.within(queries["_g"][0].as_py(), x, scale, reach)
            other = tile != queries["_tile"][0].as_py()
            point, tile = point[other], tile[other]
            others = lists_of(point[order := np.argsort(point, kind="stable")], len(x), tile[order].astype(np.int32))
        else:
            point = np.zeros(0, int)
            others = lists_of(point, 0, np.zeros(0, np.int32))
        # Lists that nobody asked for are kept only where those of other tiles are merged with them.
        place = np.arange(queries.num_rows)
        open_only = pa.array(place, mask=~np.isin(place, point))
        lists = [column if name in columns else column.take(open_only) for name, column in zip(LISTS, lists)]
        for name, column in zip([*LISTS, "_others"], [*lists, others]):
            out = out.append_column(name, column)
        return out

    def in_other_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
        lists, _ = _nearest(queries, rows, k)
        return pa.table([queries["_q"], *lists], names=["_q", *LISTS])

    first = search(q, in_own_tile, kept, f"{found}, _others array<int>")
    result, filled = [*group, *query_key, *columns], F.size(columns[0]) > 0
    if tiles.leaves == len(scales):  # a tile is a whole group
        return first.where(filled).select(*result)
    first = written(first, "knn-own-tile")
    reach = F.when(F.size("nb") == k, F.element_at("distance", -1)) if k else F.lit(None)
    open_ = first.where(F.size("_others") > 0)
    sent = open_.select("_q", *at, *[f"_t{i}" for i in range(len(at))], *(["_own"] if exclude else []),
                        reach.alias("_reach"), F.explode("_others").alias("_tile"))
    zipped = F.arrays_zip("distance", "nb", "nb_v")
    more = (search(sent, in_other_tile, ["_q"], found).where(F.size("nb") > 0)
            .groupBy("_q").agg(F.flatten(F.collect_list(zipped)).alias("_more")))
    merged = (open_.join(more, "_q", "left")
              .withColumn("_all", F.when(F.col("_more").isNull(), zipped)
                          .otherwise(F.slice(F.sort_array(F.concat(zipped, "_more")), 1, k)))
              .select(*group, *query_key, *[F.col(f"_all.{c}").alias(c) for c in columns]))
    return first.where(F.size("_others") == 0).select(*result).unionByName(merged).where(filled)


def columns_of(table: pa.Table, prefix: str) -> np.ndarray:
    return np.column_stack([table[c].to_numpy() for c in table.column_names if c.startswith(prefix) and c[len(prefix):].isdigit()])


def lists_of(row: np.ndarray, rows: int, values: np.ndarray) -> pa.Array:
    """`values` as one list a row; `row` tells their rows, in rising order."""
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32), pa.array(values))


def _nearest(queries: pa.Table, rows: pa.Table, k: int) -> tuple[list[pa.Array], np.ndarray]:
    """The lists of the k nearest `rows` of each query, and the distance of the k-th (infinite if there are fewer)."""
    n, reach = queries.num_rows, np.full(queries.num_rows, np.inf)
    hits = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    if n and rows.num_rows:
        rows = rows.sort_by("nb")
        x, y, scale = columns_of(rows, "_x"), columns_of(queries, "_x"), columns_of(queries, "_t")
        if "_own" in rows.column_names:
            own = pd.factorize(np.concatenate([queries["_own"].to_pandas(), rows["_own"].to_pandas()]))[0]
        limit = queries["_reach"].to_pandas().fillna(np.inf).to_numpy(float) if "_reach" in queries.column_names else reach
        step = max(1, 400_000 // len(x))
        for a in range(0, n, step):
            b = min(n, a + step)
            far = np.zeros((b - a, len(x)))
            for i in range(x.shape[1]):
                apart = y[a:b, i, None] - x[:, i]
                apart /= scale[a:b, i, None]
                apart *= apart
                far += apart
            np.sqrt(far, out=far)
            if "_own" in rows.column_names:
                far[own[a:b, None] == own[n:]] = np.inf
            last = np.partition(far, k - 1, axis=1)[:, k - 1] if len(x) > k else np.full(b - a, np.inf)
            row, col = np.nonzero((far <= np.minimum(last, limit[a:b])[:, None]) & (far < np.inf))
            d = far[row, col]
            order = np.lexsort((col, d, row))
            row, col, d = row[order], col[order], d[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            full = rank == k - 1
            reach[a + row[full]] = d[full]
            hits.append((a + row[rank < k], col[rank < k], d[rank < k]))
    row, col, d = (np.concatenate(part) for part in zip(*hits))
    nb, v = (rows[c].to_numpy() for c in ("nb", "nb_v"))
    return [lists_of(row, n, nb[col].astype(np.int64)), lists_of(row, n, d), lists_of(row, n, v[col].astype(float))], reach


def knn_join(train: DataFrame, query: DataFrame, *, group: list[str], features: list[str], k: int,
             train_tie: list[str], query_key: list[str], payload: list[str] = (),
             grid_scale: DataFrame | None = None, score_scale: DataFrame | None = None,
             score_scale_keys: list[str] = (), exclude: tuple[str, str] | None = None,
             cell_cap: int = TILE_ROWS) -> DataFrame:
    """The k nearest training rows of every query row.

    train: group + train_tie + features + payload columns. query: group + query_key + features
    (+ the score_scale_keys and the exclude column). `grid_scale` gives `s_<f>` per group (default:
    SD over the training rows). `score_scale` gives `t_<f>` per group + score_scale_keys for the
    distance (default: the grid scale). `exclude=(query_col, train_col)` skips training rows whose
    train_col equals the query's query_col (cross-validation folds). A tile has about `cell_cap` training rows.

    Returns query_key + group + rank + `nb_<tie>` + payload (`nb_<col>`) + distance, rank 1..min(k, available).
    """
    rows = numbered(train, train_tie)
    lists = nearest_lists(rows, query, group=group, features=features, k=k, query_key=query_key, grid_scale=grid_scale,
                          score_scale=score_scale, score_scale_keys=score_scale_keys, exclude=exclude, tile_rows=cell_cap)
    return named_neighbours(lists, rows, [*group, *query_key], [*train_tie, *[p for p in payload if p not in train_tie]])


def named_neighbours(lists: DataFrame, train: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per query and neighbour: `key`, rank, the neighbour's `columns` as `nb_<column>`, distance."""
    each = lists.select(*key, F.posexplode(F.arrays_zip("nb", "distance")).alias("_p", "_n"))
    each = each.select(*key, (F.col("_p") + 1).alias("rank"), F.col("_n.nb").alias("nb"), F.col("_n.distance").alias("distance"))
    named = train.select("nb", *[F.col(c).alias(f"nb_{c}") for c in columns])
    return each.join(named, "nb").select(*key, "rank", *[f"nb_{c}" for c in columns], "distance")


@F.pandas_udf(ArrayType(DoubleType()))
def _by_rank(values: pd.Series) -> pd.Series:
    def running(v: np.ndarray) -> np.ndarray:
        k = np.arange(1.0, len(v) + 1)
        return 2.0 / k * np.cumsum(v) - np.cumsum((2 * k - 1) * v) / (k * k)
    return values.map(running)


def list_predictions(lists: DataFrame, key: list[str], k: int | None = None) -> DataFrame:
    """Rank-weighted predictions from the lists: with k neighbours (all, if fewer), or one row for each number of them."""
    if k:
        return lists.select(*key, F.element_at(_by_rank(F.slice("nb_v", 1, k)), -1).alias("prediction"))
    return (lists.select(*key, F.posexplode(_by_rank("nb_v")).alias("_p", "prediction"))
            .select(*key, (F.col("_p") + 1).alias("neighbors"), "prediction"))


def rank_weight_predictions(neighbours: DataFrame, key: list[str], ks: list[int], value: str = "nb_v",
                            beyond: str = "clip") -> DataFrame:
    """Predictions for several k from one ranked neighbour list (rank weights summing to 1).

    With k' = min(k, available) and w_i = (1/k')(2 - (2i - 1)/k'), the prediction is
    (2/k') S - (1/k'^2) T with S = sum of v_i and T = sum of (2i - 1) v_i over ranks i <= k'.
    Running sums over the ranks give every k at once; no weight table is joined. A k above the
    available neighbours uses them all (`beyond='clip'`) or is left out (`beyond='drop'`).
    """
    ks = sorted({int(x) for x in ks})
    w = Window.partitionBy(*key).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = (neighbours
           .withColumn("_s", F.sum(F.col(value)).over(w))
           .withColumn("_t", F.sum((2 * F.col("rank") - 1) * F.col(value)).over(w))
           .withColumn("_avail", F.max("rank").over(Window.partitionBy(*key))))
    # The rank-i row serves k = i; the last row also serves every larger k when clipping.
    served = F.when((F.col("rank") == F.col("_avail")) & F.lit(beyond == "clip"),
                    F.sequence(F.col("rank"), F.greatest(F.col("rank"), F.lit(max(ks)))))
    served = served.otherwise(F.array(F.col("rank")))
    picked = (run.select("*", F.explode(served).alias("neighbors"))
              .where(F.col("neighbors").isin(*ks)))
    kk = F.col("rank").cast("double")
    return picked.select(*key, F.col("neighbors").cast("int"),
                         (2.0 / kk * F.col("_s") - F.col("_t") / (kk * kk)).alias("prediction"))


def weighted_predictions(neighbours: DataFrame, key: list[str], k: int, value: str = "nb_v") -> DataFrame:
    """Predictions from the k nearest neighbours under five weightings, one row per query and weighting.

    Distances count relative to that of neighbour k + 1, so `neighbours` must hold k + 1 a query. With
    fewer, k is one less than their number, and a query with one neighbour gets no prediction.
    """
    count = F.count("*").over(Window.partitionBy(*key))
    near = neighbours.where(F.col("rank") <= k + 1).withColumn("_k", count - 1)
    reach = F.max("distance").over(Window.partitionBy(*key))
    share = F.least(F.greatest(F.col("distance") / F.greatest(reach, F.lit(1e-6)), F.lit(1e-6)), F.lit(1 - 1e-6))
    near = near.withColumn("_d", share).where(F.col("rank") <= F.col("_k"))
    d = F.col("_d")
    weights = {"rectangular": F.lit(1.0), "triangular": 1 - d, "epanechnikov": 1 - d * d, "inverse": 1 / d,
               "rank": 2 - (2 * F.col("rank") - 1) / F.col("_k")}
    sums = near.groupBy(*key).agg(*[(F.sum(w * F.col(value)) / F.sum(w)).alias(name) for name, w in weights.items()])
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("weighting"), F.col(name).alias("prediction")) for name in weights]))
    return sums.select(*key, each)


def fit_metrics(df: DataFrame, keys: list[str], v: str = "v", p: str = "prediction") -> DataFrame:
    """rmse, rsq (squared Pearson correlation; NULL when v or the prediction is constant), rows."""
    var_v, var_p = F.var_pop(v), F.var_pop(p)
    rsq = F.when((var_v > 0) & (var_p > 0), F.pow(F.covar_pop(v, p), 2) / (var_v * var_p))
    return df.groupBy(*keys).agg(
        F.sqrt(F.avg(F.pow(F.col(v) - F.col(p), 2))).alias("rmse"),
        rsq.alias("rsq"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))


MOMENTS = ["n", "error", "mean_v", "mean_p", "var_v", "var_p", "covar", "min_v", "max_v", "min_p", "max_p"]


def list_moments(batch: pa.RecordBatch, keys: list[str], v: str) -> pa.RecordBatch:
    """`MOMENTS` of the values and their predictions with 1, 2, ... neighbours, per key and number of neighbours."""
    code = batch.select(keys).to_pandas().groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
    order = np.argsort(code, kind="stable")
    code, batch = code[order], batch.take(pa.array(order))
    near, y = batch["nb_v"], batch[v].to_numpy(zero_copy_only=False)[:, None]
    size = near.value_lengths().to_numpy()
    k = np.arange(1.0, size.max() + 1)
    x, known = np.zeros((len(size), len(k))), k <= size[:, None]
    x[known] = near.flatten().to_numpy(zero_copy_only=False)
    p = 2.0 / k * np.cumsum(x, 1) - np.cumsum((2 * k - 1) * x, 1) / (k * k)
    start = np.flatnonzero(np.diff(code, prepend=-1))

    def over(f: np.ufunc, values: np.ndarray, rest: float = 0.0) -> np.ndarray:
        return f.reduceat(np.where(known, values, rest), start, axis=0)

    n = over(np.add, np.ones_like(p))
    mean_y, mean_p = (over(np.add, a) / np.maximum(n, 1) for a in (y, p))
    dy, dp = y - mean_y[code], p - mean_p[code]
    found = [n, over(np.add, (y - p) ** 2), mean_y, mean_p, over(np.add, dy * dy), over(np.add, dp * dp), over(np.add, dy * dp),
             *[over(f, a, rest) for a in (y, p) for f, rest in ((np.minimum, np.inf), (np.maximum, -np.inf))]]
    group, column = np.nonzero(n)
    return pa.RecordBatch.from_arrays([*batch.select(keys).take(pa.array(start[group])).columns, pa.array((column + 1).astype(np.int32)),
                                       *[pa.array(a[group, column]) for a in found]], names=[*keys, "neighbors", *MOMENTS])


def joined_moments(parts: DataFrame, keys: list[str]) -> DataFrame:
    """rmse, rsq and rows per key and number of neighbours, from moments of parts of the rows."""
    n = F.sum("n")

    def joint(within: str, a: str, b: str) -> Column:
        return F.sum(F.col(within) + F.col("n") * F.col(a) * F.col(b)) - F.sum(F.col("n") * F.col(a)) * F.sum(F.col("n") * F.col(b)) / n

    varies = (F.min("min_v") < F.max("max_v")) & (F.min("min_p") < F.max("max_p"))
    rsq = F.when(varies, F.pow(joint("covar", "mean_v", "mean_p"), 2) / (joint("var_v", "mean_v", "mean_v") * joint("var_p", "mean_p", "mean_p")))
    return parts.groupBy(*keys, "neighbors").agg(F.sqrt(F.sum("error") / n).alias("rmse"), rsq.alias("rsq"), n.cast("bigint").alias("rows"))


def sweep_metrics(lists: DataFrame, keys: list[str], v: str = "v") -> DataFrame:
    """`fit_metrics` of the predictions with 1, 2, ... neighbours, from the lists themselves.

    Each batch of lists is reduced to moments per key and number of neighbours, so no row is made for every prediction.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (list_moments(batch, keys, v) for batch in batches if batch.num_rows)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in lists.select(*keys).schema]
    parts = lists.select(*keys, v, "nb_v").mapInArrow(reduce, ", ".join([*fields, "neighbors int", *[f"{m} double" for m in MOMENTS]]))
    return joined_moments(parts, keys)
