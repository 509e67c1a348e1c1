"""Near-duplicate groups of documents by an exact Jaccard join on word shingles.

Two documents link when their shingle sets overlap by at least `percent` of their union. Such
documents share a shingle among the first few of each set when all sets are ordered alike, rarest
first; only these prefixes are joined. A pair is kept if its lengths and the positions of the
shared shingle still allow the overlap, and is then verified once on the whole sets, where a split
of both sets at common values (suffix filter) can settle it before they are compared.

Documents with equal sets are one class. Groups of near copies are not expanded into all pairs:
each list of documents that share a shingle is first compared with one leader, the document where
the shingle comes earliest. Then every pair that the filters allow is compared unless its members
are already known to be connected, so no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgap.llm.components import connected_components
from ordgap.llm.kept import release
from ordgap.llm.shingles import shingle_set
from ordgap.llm.storage import small_side, written
from ordgap.llm.tokens import small_batches

COUNTERS = 1 << 22  # shingle frequencies are summed in so many hashed counters
WAITING = 1 << 20  # shingles that wait to be counted together
CHUNK = 1 << 16


def _class_of(shingles: np.ndarray) -> int | None:
    """Name of a set; equal sets share it. The empty set has none."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def _counts(sets: list[np.ndarray]) -> np.ndarray:
    return np.bincount((np.concatenate(sets) % COUNTERS).astype("i8"), minlength=COUNTERS).astype("u4")


def _classes(docs: DataFrame, words: int) -> DataFrame:
    """(id, text_hash, n_shingles, class) per document row; rows with a `chunk` hold a task's shingle counters."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        counters, waiting = np.zeros(COUNTERS, "u4"), [np.zeros(0, "u8")]
        for batch in batches:
            for part in small_batches(batch):
                sets = [shingle_set(t, words) for t in part.column(1).to_pylist()]
                waiting += sets
                if sum(map(len, waiting)) > WAITING:
                    counters += _counts(waiting)
                    waiting = waiting[:1]
                n = len(sets)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(map(len, sets), pa.int64()), pa.array(map(_class_of, sets), pa.int64()),
                     pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)
        chunks = [c.tobytes() for c in (counters + _counts(waiting)).reshape(-1, CHUNK)]
        n = len(chunks)
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(n, pa.int64())] * 4, pa.array(range(n), pa.int32()), pa.array(chunks, pa.binary())], names=names)

    names = ["id", "text_hash", "n_shingles", "class", "chunk", "counters"]
    return docs.select("id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        scan, "id long, text_hash long, n_shingles long, class long, chunk int, counters binary")


def _frequencies(chunks: DataFrame) -> np.ndarray:
    """Sum of all tasks' counters: a fixed number of values, whatever the corpus."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counters in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counters, "u4").astype("i8")
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([np.minimum(c, 0xFFFFFFFF).astype("u4").tobytes() for c in total.values()], pa.binary())],
                                         names=["chunk", "counters"])

    rows = chunks.select("chunk", "counters").repartition("chunk").mapInArrow(add, "chunk int, counters binary")
    return np.frombuffer(b"".join(r["counters"] for r in sorted(rows.collect(), key=lambda r: r["chunk"])), "u4")


def _prefixes(docs: DataFrame, words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """(shingle, class, n, at): the rarest shingles of each set with their positions, once per class and task."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int | None] = {None}
        for batch in batches:
            for part in small_batches(batch):
                kept = [np.zeros((4, 0), "i8")]
                for text in part.column(1).to_pylist():
                    shingles = shingle_set(text, words)
                    name, n = _class_of(shingles), len(shingles)
                    if name in done:
                        continue
                    done.add(name)
                    size = n + percent * n // -100 + 1
                    first = shingles[np.lexsort((shingles, frequencies[(shingles % COUNTERS).astype("i8")]))[:size]]
                    kept.append(np.stack([first.view("i8"), np.full(size, name), np.full(size, n), np.arange(size)]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(kept, axis=1)],
                                                 names=["shingle", "class", "n", "at"])

    return docs.select("id", "text").mapInArrow(scan, "shingle long, class long, n long, at long")


def _may_link(n1: Column, at1: Column, n2: Column, at2: Column, percent: int) -> Column:
    """Length and positional filter for two sets whose first common shingle is at the given positions."""
    needed = F.ceil((n1 + n2) * percent / (100 + percent))
    return (F.least(n1, n2) * 100 >= F.greatest(n1, n2) * percent) & (F.least(n1 - at1, n2 - at2) >= needed)


def _differ_at_least(a: np.ndarray, b: np.ndarray, depth: int = 3) -> int:
    """Lower bound of the number of values in only one of two sorted sets, from splits at common values."""
    if not depth or not len(a) or not len(b):
        return abs(len(a) - len(b))
    value = b[len(b) // 2]
    i, j = np.searchsorted(a, value), len(b) // 2
    return _differ_at_least(a[:i], b[:j], depth - 1) + _differ_at_least(a[i:], b[j:], depth - 1)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 x common values >= percent x all values of two sorted sets."""
    both = len(a) + len(b)
    if (both - _differ_at_least(a, b)) * (100 + percent) < 2 * percent * both:
        return False
    common = both - len(np.union1d(a, b))
    return 100 * common >= percent * (both - common)


def _row_key(text_hash: Column) -> Column:
    """An id may stand at several texts, so rows are named by both; the order is that of the ids."""
    return F.struct("id", text_hash.alias("text_hash"))


def _linking(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that link, each compared once on its whole sets."""
    members = small_side(written(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
                      .join(classes, "class").select("first", "class"), "pair-members"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                sets = [shingle_set(t, words).tobytes() for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["class", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                a, b = ([np.frombuffer(x, "u8") for x in part.column(i).to_pylist()] for i in (2, 3))
                yield part.select(["a", "b"]).filter(pa.array([linked(*x, percent) for x in zip(a, b)], pa.bool_()))

    sets = written(docs.join(members, _row_key(F.xxhash64("text")) == F.col("first")).dropDuplicates(["class"]).select("class", "text")
                   .mapInArrow(sets_of, "class long, shingles binary"), "pair-sets")
    one = sets.select(F.col("class").alias("a"), F.col("shingles").alias("a_set"))
    two = sets.select(F.col("class").alias("b"), F.col("shingles").alias("b_set"))
    return written(pairs.join(one, "a").join(two, "b").select("a", "b", "a_set", "b_set")
                   .mapInArrow(compare, "a long, b long"), "links")


def near_duplicate_rows(docs: DataFrame, words: int = 5, percent: int = 75,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, n_shingles, first) per document row, where `row` is a struct of id and text hash.

    `first` is the smallest row that links lead to, the document's own if there is none, and null
    for rows with a null id. An id may stand at several texts; each has its own links.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scanned = written(_classes(texts, words), "classes")
    rows = scanned.where("chunk is null").select(_row_key(F.col("text_hash")).alias("row"), "n_shingles", "class")
    classes = written(rows.where("class is not null and row.id is not null").groupBy("class")
                      .agg(F.min("row").alias("first")), "class-rows")
    frequencies = _frequencies(scanned.where("chunk is not null"))

    shared = Window.partitionBy("shingle")
    lists = written(_prefixes(texts.where("id is not null"), words, percent, frequencies)
                    .withColumn("leader", F.min(F.struct("at", "n", "class")).over(shared))
                    .withColumn("others", F.min("class").over(shared) != F.max("class").over(shared))
                    .where("others").drop("others"), "shared-shingles")
    leader = F.col("leader")
    led = lists.where((F.col("class") != leader["class"]) & _may_link(F.col("n"), F.col("at"), leader["n"], leader["at"], percent))
    compared = written(led.select(F.least("class", leader["class"]).alias("a"), F.greatest("class", leader["class"]).alias("b"))
                       .distinct(), "pairs")
    links = _linking(compared, texts, classes, words, percent)

    known = connected_components(links)
    member = small_side(written(known.select(F.col("node").alias("class"), F.col("component").alias("known")), "known"))
    of_leader = member.select(F.col("class").alias("leader"), F.col("known").alias("led"))
    grouped = (lists.select("shingle", "class", "n", "at", leader["class"].alias("leader"))
               .join(member, "class", "left").join(of_leader, "leader", "left")
               .withColumn("known", F.coalesce("known", "class")).withColumn("led", F.coalesce("led", "leader")))
    # Of two members in different groups, one at least is outside the leader's group.
    outside = grouped.where("known != led").select("shingle", *[F.col(c).alias(f"{c}_2") for c in ("class", "n", "at", "known")])
    rest = grouped.join(outside, "shingle").where(
        (F.col("known") != F.col("known_2")) & _may_link(F.col("n"), F.col("at"), F.col("n_2"), F.col("at_2"), percent))
    pairs = rest.select(F.least("class", "class_2").alias("a"), F.greatest("class", "class_2").alias("b")).distinct()
    more = _linking(written(pairs.join(compared, ["a", "b"], "left_anti"), "more-pairs"), texts, classes, words, percent)

    first = classes.select(F.col("class").alias("a"), F.col("first").alias("a_row"))
    second = classes.select(F.col("class").alias("b"), F.col("first").alias("b_row"))
    by_row = links.unionByName(more).join(first, "a").join(second, "b").select(F.col("a_row").alias("a"), F.col("b_row").alias("b"))
    components = connected_components(by_row).withColumnRenamed("node", "first")
    named = classes.join(components, "first", "left").select("class", F.coalesce("component", "first").alias("first"))
    return (rows.join(named, "class", "left")
            .select("row", "n_shingles", F.when(F.col("row.id").isNotNull(), F.coalesce("first", "row")).alias("first")))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 75,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) per document row.

    `component_id` is the smallest id that links lead to, the document's own if there is none.
    Texts with fewer than `words` words have their whole sequence as one shingle; null, empty and
    blank texts have none and link with nothing. Rows with a null id belong to no group but their
    own (null). Other columns are left out.
    """
    return near_duplicate_rows(docs, words, percent, id_col, text_col).select(
        F.col("row.id").alias(id_col), "n_shingles", F.col("first.id").alias("component_id"))
