"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

A file set is a folder with two Parquet tables:
- `vocabulary` (rank, token_id): token ids by falling corpus frequency, ties to the smaller id;
- `tokens` (id column, n_tokens, place, control, data), rows in ascending id order within and
  across files; `place` grows along that order, and its bits from 33 up number the files. Each
  rank takes 1 to 4 little-endian bytes in `data`; `control` holds the byte counts less one, two
  bits each, four ranks to a byte.

Frequent tokens have ranks below 256 and take one byte. Decoding looks each control byte up in a
table that says which of 16 output bytes are stored, so a document is decoded by two array steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordgap.llm.storage import written
from ordgap.llm.tokens import small_batches, word_ids

# For each control byte, which of the 16 bytes of four uint32 values are stored.
STORED = np.array([[b <= (control >> 2 * i & 3) for i in range(4) for b in range(4)]
                   for control in range(256)])


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) of an array of uint32 values."""
    full = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    full[:len(ranks)] = ranks
    size = (full > 0xFF).astype("u1") + (full > 0xFFFF) + (full > 0xFFFFFF)
    quads = size.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    data = full.view("u1").reshape(-1, 16)[STORED[control]]
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` values that encode_ranks stored."""
    stored = STORED[np.frombuffer(control, "u1")]
    out = np.zeros(stored.shape, "u1")
    out[stored] = np.frombuffer(data, "u1")
    return out.reshape(-1).view("<u4")[:n]


def _ranked_tokens(encoded: DataFrame, width: str) -> np.ndarray:
    """Token ids by falling count over the whole corpus, at most one entry per vocabulary item."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, "i8")
        for batch in batches:
            for part in small_batches(batch):
                n = np.bincount(np.frombuffer(b"".join(part.column(0).to_pylist()), width),
                                minlength=len(total))
                n[:len(total)] += total
                total = n
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["token_id", "n"])

    counts = (encoded.select("ids").mapInArrow(count, "token_id long, n long")
              .groupBy("token_id").agg(F.sum("n").alias("n")))
    return counts.toPandas().sort_values(["n", "token_id"], ascending=[False, True])["token_id"].to_numpy("i8")


def write_token_files(docs: DataFrame, path: str, spec: bytes, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append `end_id` and write the ids under `path` in ascending id order.

    Null and empty texts hold the end id alone; null ids come first; repeated rows are all kept;
    other columns are left out. An empty table gives an empty file set. Texts are encoded once:
    ranks need the counts of the whole corpus, so the ids are kept between the two passes, in 16
    bits where the vocabulary allows it.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    width = "<u2" if max(word_ids(spec).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(spec), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in small_batches(batch):
                ids = [np.frombuffer(words.encode(t) + end, "<u4") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([x.astype(width).tobytes() for x in ids], pa.binary()),
                     pa.array([len(x) for x in ids], pa.int64())], names=["id", "ids", "n_tokens"])

    # Range partitioning samples its input first, so it spreads the texts, not the costly ids.
    encoded = written(
        docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
        .mapInArrow(encode, f"id {id_type}, ids binary, n_tokens long")
        .withColumn("place", F.monotonically_increasing_id()), "token-ids")
    by_rank = _ranked_tokens(encoded, width)
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                coded = [encode_ranks(rank_of[np.frombuffer(b, width)]) for b in part.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array([c for c, _ in coded], pa.binary()),
                     pa.array([d for _, d in coded], pa.binary())],
                    names=[id_col, "n_tokens", "place", "control", "data"])

    encoded.select("id", "n_tokens", "place", "ids").mapInArrow(
        code, f"`{id_col}` {id_type}, n_tokens long, place long, control binary, data binary",
    ).write.option("compression", "zstd").parquet(f"{path}/tokens")
    spark.createDataFrame([(i, int(t)) for i, t in enumerate(by_rank)], "rank long, token_id long") \
        .coalesce(1).write.parquet(f"{path}/vocabulary")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id column, n_tokens, place, ids): the documents of a file set, ids as uint32 bytes."""
    tokens = spark.read.parquet(f"{path}/tokens")
    vocabulary = spark.read.parquet(f"{path}/vocabulary").toPandas().sort_values("rank")
    token_of = vocabulary["token_id"].to_numpy("<u4")
    id_field = tokens.schema.fields[0]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                control, data, n = (part.column(i).to_pylist() for i in (3, 4, 1))
                ids = [token_of[decode_ranks(*x)].tobytes() for x in zip(control, data, n)]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(ids, pa.binary())],
                                                 names=[id_field.name, "n_tokens", "place", "ids"])

    return tokens.mapInArrow(decode, f"`{id_field.name}` {id_field.dataType.simpleString()}, "
                                     "n_tokens long, place long, ids binary")


def with_starts(rows: DataFrame) -> DataFrame:
    """`start`: ids of all documents before each row, from `place` and `n_tokens`.

    Each file is summed on its own; only one total per file is summed across files.
    """
    rows = written(rows.withColumn("file", F.shiftright("place", 33)), "token-rows")
    in_order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("file").agg(F.sum("n_tokens").alias("in_file")).select(
        "file", F.coalesce(F.sum("in_file").over(in_order), F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, "file")
            .withColumn("start", F.col("file_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .drop("file", "file_start"))
