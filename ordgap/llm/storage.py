"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordgap.session import scratch_path

BROADCAST_ROWS = 200_000


def small_side(df: DataFrame) -> DataFrame:
    """A written table of up to four numbers a row, marked for broadcast if it has at most BROADCAST_ROWS (a few MB)."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet in the shared folder and read back.

    Cuts the lineage: later steps, repeated reads and lost executors start from the files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
