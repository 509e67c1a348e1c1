"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into segments, and each segment value lists its codes. After all segments have been
searched to radius r, every code within segments x (r + 1) - 1 of the query has been seen, since a
farther miss would need r + 1 different bits in each segment. The radius grows until the k-th
verified distance is covered that way, so the result is exact.

Equal codes are searched once and stand for the k + 1 smallest ids, more cannot reach a result.
Codes and queries meet in blocks of bounded size, each block with its own index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgap.llm.storage import written

BITS = 64
CODES_PER_BLOCK = 65_536
QUERIES_PER_BLOCK = 16_384


def sign_code(vector: str) -> Column:
    """64-bit code of a vector: bit i is set where component i is positive.

    Null for null and empty vectors; vectors of more than 64 components raise an error.
    """
    bit = F.transform(F.slice(vector, 1, BITS), lambda x, i: F.when(x > 0, F.call_function(
        "shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    longer = F.raise_error(F.lit(f"a sign code holds {BITS} components at most")).cast("long")
    return F.when(F.size(vector) > BITS, longer).when(F.size(vector) > 0, F.aggregate(bit, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


class MultiIndex:
    """Segment tables of a block of codes; segments are about log2(codes) bits wide."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        count = max(1, min(16, round(BITS / max(4, np.log2(len(codes) + 1)))))
        edges = np.linspace(0, BITS, count + 1).round().astype("u8")
        self.segments = []
        for low, high in zip(edges, edges[1:]):
            width = int(high - low)
            keys = (codes >> low) & np.uint64((1 << width) - 1)
            starts = np.searchsorted(np.sort(keys), np.arange((1 << width) + 1, dtype="u8"))
            values = np.arange(1 << width, dtype="u8")
            weights = np.bitwise_count(values)
            masks = [values[weights == r] for r in range(width + 1)]
            self.segments.append((low, np.uint64((1 << width) - 1), np.argsort(keys, kind="stable"), starts, masks))

    def within_kth(self, query: np.uint64, copies: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(positions, distances) of all codes up to the distance at which k ids are reached."""
        seen = np.zeros(len(self.codes), bool)
        for radius in range(BITS + 1):
            for low, ones, order, starts, masks in self.segments:
                if radius >= len(masks):
                    continue
                keys = ((query >> low) & ones) ^ masks[radius]
                begin, size = starts[keys], starts[keys + np.uint64(1)] - starts[keys]
                total = int(size.sum())
                if total:
                    at = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(total)
                    seen[order[at]] = True
            found = np.flatnonzero(seen)
            distance = np.bitwise_count(self.codes[found] ^ query)
            reached = np.cumsum(np.bincount(distance, copies[found], BITS + 1))
            kth = int(np.searchsorted(reached, k))
            if kth <= len(self.segments) * (radius + 1) - 1 or len(found) == len(self.codes):
                near = distance <= kth
                return found[near], distance[near]
        raise AssertionError("all radii searched")


def _search_block(k: int):
    def search(codes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(codes) and len(queries):
            index = MultiIndex(codes["code"].to_numpy("i8").view("u8"))
            members = codes["ids"].to_numpy()
            copies = np.array([len(m) for m in members], float)
            for query in queries["code"].to_numpy("i8"):
                at, distance = index.within_kth(query.view("u8"), copies, k)
                ids = np.concatenate([members[i] for i in at])
                far = np.repeat(distance.astype("i4"), copies[at].astype(int))
                best = np.lexsort([ids, far])[:k]
                found.append(pd.DataFrame({"code": query, "id": ids[best], "distance": far[best]}))
        return pd.concat(found) if found else pd.DataFrame({"code": [], "id": [], "distance": []})
    return search


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, distance): the k nearest codes of each query, ties to the smaller id.

    Both tables have `id` and `code` (long). Rows with a null id or code take no part; repeated
    rows count once; a row with the query's own id is left out. Fewer rows than k are all returned.
    """
    rows = codes.select("id", "code").dropna().distinct()
    by_code = Window.partitionBy("code").orderBy("id")
    unique = written(rows.withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k + 1)
                     .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    asked = written(queries.select(F.col("id").alias("query_id"), "code").dropna().distinct(), "queries")
    blocks = -(-unique.count() // CODES_PER_BLOCK) or 1
    query_codes = asked.select("code").distinct()
    query_blocks = -(-query_codes.count() // QUERIES_PER_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("code"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = unique.withColumn("block", block(blocks)).withColumn("query_block", every(query_blocks))
    right = query_codes.withColumn("query_block", block(query_blocks)).withColumn("block", every(blocks))
    found = (left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block"))
             .applyInPandas(_search_block(k + 1), "code long, id long, distance int"))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (asked.join(found, "code").where(F.col("id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))
