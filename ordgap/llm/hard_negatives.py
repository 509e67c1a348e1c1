"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Candidates are laid out along a Hilbert curve through their principal coordinates and written as Parquet
blocks, so that a block holds neighbouring vectors. Each block keeps a zone map, the smallest and
greatest value of every dimension. Interval arithmetic turns it into bounds of the inner products
that an anchor can have in the block, and a block is read for an anchor only if these bounds meet
the range of scores that the anchor still looks for. An anchor begins with its own block: what it finds
there raises the least score that can still matter. Results equal those of comparing all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgap.llm.storage import written
from ordgap.llm.whitening import Whitening, fit_whitening

BLOCK_ROWS = 4_096
ZONES_PER_PAGE = 1_024
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
ANY_SCORE = 1 << 62  # no score reaches it
GROUP = "home long, ids array<long>, labels array<int>, x array<int>, low array<long>, high array<long>"
FOUND = "found array<struct<anchor: long, range: int, id: long, score: long>>"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (rows of coordinates below 2^bits) on the Hilbert curve, by Skilling's method."""
    x = cells.T.astype("i8")
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x)
    turned = np.zeros_like(x[-1])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


def _on_curve(rows: DataFrame, fit: Whitening) -> DataFrame:
    """Adds `place`, where each vector lies on the curve."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.zeros(batch.num_rows, "i8")
            if batch.num_rows and fit.directions.shape[1]:
                x = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
                middle = 1 << (CURVE_BITS - 1)
                place = hilbert_index(np.clip(fit.scaled(x) * (middle / 4) + middle, 0, 2 * middle - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=["id", "label", "x", "place"])

    return rows.select("id", "label", "x").mapInArrow(locate, "id long, label int, x array<int>, place long")


def _lists(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([r.ravel() for r in rows])


def _blocks(rows: DataFrame, anchor: Column) -> DataFrame:
    """One row per block of neighbours on the curve, with its zone map and which rows are anchors."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                waiting.append(batch.slice(at, BLOCK_ROWS))
                if sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
                    together = pa.Table.from_batches(waiting).combine_chunks()
                    yield packed(together.slice(0, BLOCK_ROWS))
                    waiting = together.slice(BLOCK_ROWS).to_batches()
        if waiting:
            yield packed(pa.Table.from_batches(waiting))

    def packed(block: pa.Table) -> pa.RecordBatch:
        ids, labels, anchors = (block.column(c).to_numpy() for c in ("id", "label", "anchor"))
        x = np.stack(block.column("x").to_numpy())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[:1]), *(_lists([v]) for v in (ids, labels, anchors, x, x.min(0), x.max(0)))],
            names=["block", "ids", "labels", "anchors", "x", "least", "greatest"])

    # The id splits places that very many equal vectors share, and the first id names a block.
    return (rows.withColumn("anchor", F.coalesce(anchor, F.lit(False))).repartitionByRange("place", "id")
            .sortWithinPartitions("place", "id").select("id", "label", "x", "anchor")
            .mapInArrow(cut, "block long, ids array<long>, labels array<int>, anchors array<boolean>, x array<int>, "
                             "least array<int>, greatest array<int>"))


def _anchors(blocks: DataFrame) -> DataFrame:
    """The anchors of each block as one group that looks for any score."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, ids, labels, anchors, x in zip(*(batch.column(i) for i in range(5))):
                of = anchors.values.to_numpy(zero_copy_only=False)
                if of.any():
                    ids = ids.values.to_numpy()
                    wanted = np.full(of.sum(), ANY_SCORE)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([home.as_py()]), *(_lists([v]) for v in (
                            ids[of], labels.values.to_numpy()[of], x.values.to_numpy().reshape(len(ids), -1)[of], -wanted, wanted))],
                        names=["home", "ids", "labels", "x", "low", "high"])

    return blocks.select("block", "ids", "labels", "anchors", "x").mapInArrow(pick, GROUP)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of integer rows; floating point serves while it holds every partial sum."""
    longest = [np.sqrt((v.astype("f8") ** 2).sum(1).max()) for v in (a, b)]
    if longest[0] * longest[1] < 2.0 ** 52:
        return (a.astype("f8") @ b.astype("f8").T).astype("i8")
    return a.astype("i8") @ b.astype("i8").T


def best_in_range(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest allowed scores of each row, ties to the smaller id."""
    if scores.shape[1] > k:
        held = np.where(allowed, scores, -ANY_SCORE)
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort([ids[column], -scores[row, column], row])
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _search(meetings: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Compares groups with the rows of a block: the k best rows per anchor and range.

    Ranges that are full begin at their k-th score from then on.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, labels, x, low, high, others, their_labels, y = (batch.column(i)[at].values.to_numpy() for i in range(1, 9))
                n = len(ids)
                scores = inner_products(x.reshape(n, -1), y.reshape(len(others), -1))
                allowed = ((labels[:, None] == their_labels) == same_label) & (ids[:, None] != others)
                low, high, found = low.reshape(n, -1).copy(), high.reshape(n, -1), []
                for r in range(low.shape[1]):
                    within = allowed & (scores >= low[:, r, None]) & (scores <= high[:, r, None])
                    row, column = best_in_range(scores, within, others, k)
                    found.append([ids[row], np.full(len(row), r, "i4"), others[column], scores[row, column]])
                    full = np.flatnonzero(np.bincount(row, minlength=n) == k)
                    last = np.searchsorted(row, full, side="right") - 1
                    low[full, r] = scores[row[last], column[last]]
                parts = pa.StructArray.from_arrays(list(map(np.concatenate, zip(*found))), names=["anchor", "range", "id", "score"])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(at, 1) for i in range(4)), _lists([low]), batch.column(5).slice(at, 1),
                     pa.ListArray.from_arrays(pa.array([0, len(parts)], pa.int32()), parts)],
                    names=["home", "ids", "labels", "x", "low", "high", "found"])

    return meetings.select("home", "ids", "labels", "x", "low", "high", "block_ids", "block_labels", "block_x").mapInArrow(
        compare, f"{GROUP}, {FOUND}")


def needed_blocks(x: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
    """Which blocks (columns) each anchor (rows) must read: those whose possible scores meet one of its ranges."""
    up, down = np.maximum(x, 0).astype("f8"), np.minimum(x, 0).astype("f8")
    least, greatest = least.T.astype("f8"), greatest.T.astype("f8")
    rounding = (up - down) @ np.maximum(np.abs(least), np.abs(greatest)) * 1e-12
    most_score = up @ greatest + down @ least + rounding
    least_score = up @ least + down @ greatest - rounding
    needed = np.zeros(most_score.shape, bool)
    for start, end in zip(low.T[:, :, None], high.T[:, :, None]):
        needed |= (start <= end) & (most_score >= start) & (least_score <= end)
    return needed


def _meetings(groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each group with the blocks that some of its anchors must read, without the other anchors."""
    pages = -(-blocks.count() // ZONES_PER_PAGE)
    zones = (blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page"))
             .agg(F.collect_list(F.struct("block", "least", "greatest")).alias("zones")))  # about ZONES_PER_PAGE
    asked = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long"))).alias("page"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                home = batch.column(0)[at].as_py()
                ids, labels, x, low, high = (batch.column(i)[at].values.to_numpy() for i in range(1, 6))
                x, low, high = (v.reshape(len(ids), -1) for v in (x, low, high))
                names, least, greatest = (batch.column(6)[at].values.field(i) for i in range(3))
                names = names.to_numpy()
                needed = needed_blocks(x, low, high, *(z.flatten().to_numpy().reshape(len(names), -1) for z in (least, greatest)))
                needed[:, names == home] = False
                for block in np.flatnonzero(needed.any(0)):
                    of = needed[:, block]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([home]), *(_lists([v[of]]) for v in (ids, labels, x, low, high)), pa.array(names[block:block + 1])],
                        names=["home", "ids", "labels", "x", "low", "high", "block"])

    return (asked.join(zones, "page").select("home", "ids", "labels", "x", "low", "high", "zones")
            .mapInArrow(choose, f"{GROUP}, block long"))


def _best(groups: DataFrame, blocks: DataFrame, same_label: bool, k: int, name: str) -> DataFrame:
    """(home, anchor, range, rank, id, score): the k best rows of all blocks in each range of each anchor."""
    rows = blocks.select("block", *[F.col(c).alias(f"block_{c}") for c in ("ids", "labels", "x")])
    begun = written(_search(groups.join(rows, F.col("home") == F.col("block")), same_label, k), f"{name}-at-home")
    rest = _search(_meetings(begun.drop("found"), blocks).join(rows, "block"), same_label, k)
    found = begun.select("home", F.inline("found")).unionByName(rest.select("home", F.inline("found")))
    order = Window.partitionBy("home", "anchor", "range").orderBy(F.desc("score"), "id")
    return written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), name)


def _just_below(groups: DataFrame, positives: DataFrame, count: int, percent: int) -> DataFrame:
    """The groups, looking for scores from `percent` of each positive's score up to that score."""
    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids = batch.column(1)[at].values.to_numpy()
                anchor, rank, score = (batch.column(4)[at].values.field(i).to_numpy() for i in range(3))
                high = np.full((len(ids), count), -ANY_SCORE)
                low = -high
                order = np.argsort(ids)
                row = order[np.searchsorted(ids, anchor, sorter=order)]
                high[row, rank - 1] = score
                low[row, rank - 1] = [-(-percent * s // 100) for s in score.tolist()]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(at, 1) for i in range(4)), _lists([low]), _lists([high])],
                                                 names=["home", "ids", "labels", "x", "low", "high"])

    found = positives.groupBy("home").agg(F.collect_list(F.struct("anchor", "rank", "score")).alias("found"))  # of one block
    return groups.join(found, "home").select("home", "ids", "labels", "x", "found").mapInArrow(aim, GROUP)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)

    `rows` has `id` (long), `label` (int) and `x` (array of integers); a score is an inner product. An
    anchor's positives are the `positives` highest other rows of its label. Each gets the `negatives`
    highest rows of other labels that score at least `percent` of the positive's score and no more than
    it. Ties go to the smaller id; there may be fewer of both, and none below a negative score.

    Rows with a null id, label, vector or component take no part, nor do vectors so long (2^31) that a
    score might not fit a long. Of several rows under one id, the one with the smallest label and vector
    counts. Shorter vectors are completed with zeros.
    """
    fits = F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double")) < 2.0 ** 62  # null if one is
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0) & fits)
    single = written(usable.groupBy("id").agg(F.min(F.struct("label", "x")).alias("row"))
                     .select("id", "row.label", F.col("row.x").cast("array<int>").alias("x")), "labelled-vectors")
    longest = single.agg(F.max(F.size("x"))).first()[0]
    if longest is None:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    equal = single.withColumn("x", F.concat("x", F.array_repeat(F.lit(0), F.lit(longest) - F.size("x"))))
    curve = _on_curve(equal, fit_whitening(equal.select(F.col("x").cast("array<long>").alias("x")), CURVE_DIMENSIONS))
    blocks = written(_blocks(curve, is_anchor), "vector-blocks")
    anchors = written(_anchors(blocks), "anchors")
    near = _best(anchors, blocks, True, positives, "positives")
    hard = _best(_just_below(anchors, near, positives, percent), blocks, False, negatives, "negatives")
    pairs = near.select("anchor", F.col("id").alias("positive_id"), (F.col("rank") - 1).alias("range"), F.col("score").alias("positive_score"))
    return hard.join(pairs, ["anchor", "range"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
