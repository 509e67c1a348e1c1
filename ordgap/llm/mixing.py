"""Mix sources to target weights, counted in words and cut exactly at each source's budget.

Sources share `total_share` of all words by weight. No source gives more than `max_epochs` times
its own words; what it cannot give is shared by the others, again by weight. Within a source,
documents stand in a random but repeatable order (the hash of their id) and are taken from the
front until the budget is used up; a budget above the source's size starts the order anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgap.llm.storage import written

ROWS_PER_RANGE = 5_000


def word_count(text: str) -> Column:
    """Number of runs of characters other than space and the controls 9 to 13; null text has none."""
    spaced = F.translate(text, "\t\n\x0b\f\r", "     ")
    return F.coalesce(F.size(F.array_remove(F.split(spaced, " "), "")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...], total_share: float,
                   max_epochs: int) -> DataFrame:
    """(source, source_size, target, budget) from (source, source_size), one row per source.

    Weights repeat over the sources by code point order, null last. Sharing an excess by weight
    until no source is above its limit ends at one common level L with target = min(limit,
    L x weight): sources reach their limit in the order of limit / weight, so L follows from
    running sums in that order. `budget` is the target in whole words.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, rest = (by_limit.rowsBetween(Window.unboundedPreceding, -1),
                    by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = (totals.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("level", F.col("limit") / F.col("weight")))
    shared = F.sum("source_size").over(everything) * F.lit(total_share)
    level_here = (shared - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = ranked.withColumn("level_here", level_here)
    # The first source below its limit sets the level; at later ones the same formula gives less.
    level = F.max(F.when(F.col("level_here") < F.col("level"), F.col("level_here"))).over(everything)
    return (levels.withColumn("common", level)
            .withColumn("target", F.when(F.col("level") <= F.coalesce("common", F.lit(float("inf"))), F.col("limit"))
                        .otherwise(F.col("common") * F.col("weight")))
            .select("source", "source_size", "target", F.round("target").cast("long").alias("budget")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...], total_share: float = 1.0, max_epochs: int = 1,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                seed: int = 1) -> DataFrame:
    """(id, size, source_size, target, taken) for every document row.

    `taken` counts the words the mix takes from the document, repeats included: `size` for each
    full epoch, and at the cut the words up to the budget. The words taken from a source sum to
    its target, rounded. Null and empty texts have size 0 and are never taken; null is a source of
    its own; repeated rows each count. An empty table gives no rows.

    The random keys are uniform, so their leading bits split every source, however large, into
    ranges of about ROWS_PER_RANGE rows; a range is sorted by one task and shifted by the words of
    the ranges before it.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(text_col).alias("size"))
    keyed = written(sized.withColumn("key", F.xxhash64(F.lit(seed), "id", "size")), "mix-sizes")
    bits = max(0, (keyed.count() // ROWS_PER_RANGE).bit_length())
    ranged = keyed.withColumn("range", F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long"))
    words = written(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = source_targets(words.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, total_share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = words.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("shift"))
    plan = (shifts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .select("name", F.col("range").alias("span"), "shift", "source_size", "target", "budget"))
    within = (Window.partitionBy("source", "range").orderBy("key", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("shift") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0)
    return (ranged.join(plan, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("span")))
            .withColumn("before", before).withColumn("epochs", epochs)
            .withColumn("cut", F.col("budget") - F.col("epochs") * F.col("source_size") - F.col("before"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", "cut")))
                    .cast("long").alias("taken")))
