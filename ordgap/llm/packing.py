"""Best-fit packing of token pieces into sequences of a fixed capacity.

Lengths are integers up to the capacity, so the packing is decided on the counts per length, a
table of at most `capacity` rows whatever the corpus, and every piece then finds its place by its
rank among the pieces of its length:

1. Large pieces, above one third of the capacity, share a sequence with at most one other large
   piece: the longest is matched with the longest that still fits, until none is left.
2. Smaller pieces, longest first, go to the tightest gap that holds them; a new sequence is
   opened only when no gap does.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordgap.llm.storage import written
from ordgap.llm.tokens import small_batches, word_ids

PLACE_COLUMNS = ["length", "first_rank", "sequence_id", "copies", "offset"]


def token_pieces(docs: DataFrame, spec: bytes, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids): token ids of whole texts in pieces of at most `capacity`.

    `end_id` closes each document; null and empty texts hold it alone. Only longer documents are
    cut: into full pieces and a last one with the rest. ids are little-endian uint32 bytes.
    Repeated rows give repeated pieces; other columns are left out.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, step = word_ids(spec), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            for part in small_batches(batch):
                rows, starts, ids = [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    coded = words.encode(text) + end
                    for at in range(0, len(coded), step):
                        rows.append(row)
                        starts.append(at // 4)
                        ids.append(coded[at:at + step])
                start = np.array(starts, "i8")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array((start // capacity).astype("i4")),
                     pa.array(start), pa.array([len(b) // 4 for b in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=[id_col, "piece", "start", "length", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary")


def plan_places(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for `counts` pieces per length: runs of ranks that fill equal gaps of a run of sequences.

    The piece of rank r, from `first_rank` on, lies in sequence `sequence_id + (r - first_rank) //
    copies` at `offset + (r - first_rank) % copies * length`.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    places: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first id, number)
    sequences = 0

    def place(length: int, sequence: int, number: int, copies: int, gap: int) -> None:
        places.append((length, used[length], sequence, copies, capacity - gap))
        used[length] += number * copies
        left[length] -= number * copies
        if gap > copies * length:
            gaps.setdefault(gap - copies * length, []).append((sequence, number))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fits = bisect.bisect_right(large, capacity - longest) - 1
        if fits >= 0 and large[fits] == longest and left[longest] == 1:
            fits -= 1
        partner = large[fits] if fits >= 0 else None
        if partner is None:
            place(longest, sequences, number := left[longest], 1, capacity)
        elif partner == longest:
            number = left[longest] // 2
            place(longest, sequences, number, 2, capacity)
        else:
            number = min(left[longest], left[partner])
            place(longest, sequences, number, 1, capacity)
            gaps[capacity - longest].pop()
            place(partner, sequences, number, 1, capacity - longest)
        sequences += number
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        open_gaps = sorted(g for g in gaps if g >= length and gaps[g])
        while left[length]:
            if open_gaps:
                gap = open_gaps[0]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps.pop(0)
            else:
                gap, first = capacity, sequences
                number = -(-left[length] // (capacity // length))
                sequences += number
            copies = gap // length
            full = min(number, left[length] // copies)
            if full:
                place(length, first, full, copies, gap)
            if full < number and left[length]:
                place(length, first + full, 1, left[length], gap)
                full += 1
            if full < number:
                gaps.setdefault(gap, []).append((first + full, number - full))
    return pd.DataFrame(places, columns=PLACE_COLUMNS)


def pack(pieces: DataFrame, capacity: int, order_by: list[str], length_col: str = "length") -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: the pieces of a sequence fill it from 0 without gaps.

    `order_by` ranks pieces of equal length, so that reruns agree; equal rows are interchangeable.
    Lengths must lie in 1..capacity (ValueError). Columns named like the two new ones are replaced.
    Ranks are counted per length and input partition and then shifted by the counts of the
    partitions before, so no task holds all pieces of one length.
    """
    kept = pieces.drop("sequence_id", "offset")
    rows = written(kept.select(F.struct("*").alias("row"), F.col(length_col).cast("long").alias("length"),
                               F.spark_partition_id().alias("part")), "pieces")
    counts = written(rows.groupBy("length", "part").count(), "piece-counts")
    histogram = {r["length"]: r["n"] for r in
                 counts.groupBy("length").agg(F.sum("count").alias("n")).where(
                     F.col("length").between(1, capacity)).collect()}
    if counts.where(F.col("length").isNull() | ~F.col("length").between(1, capacity)).limit(1).count():
        raise ValueError(f"lengths must lie in 1..{capacity}")
    places = plan_places(histogram, capacity).sort_values(["length", "first_rank"])
    length, first, sequence, copies, offset = (places[c].to_numpy("i8") for c in PLACE_COLUMNS)
    keys = length << 44 | first

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "part").orderBy(*[F.col("row")[c] for c in order_by])
    ranked = (rows.join(shifts, ["length", "part"])
              .select("row", "length", (F.row_number().over(within) - 1 + F.col("shift")).alias("rank")))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, rank = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            at = np.searchsorted(keys, n << 44 | rank, "right") - 1
            nth = rank - first[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sequence[at] + nth // copies[at]),
                 pa.array(offset[at] + nth % copies[at] * n)], names=["row", "sequence_id", "offset"])

    row_type = ranked.schema["row"].dataType.simpleString()
    return ranked.mapInArrow(locate, f"row {row_type}, sequence_id long, offset long").select(
        "row.*", "sequence_id", "offset")
