"""Reducing and spreading rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def latest_by_key(df: DataFrame, keys: str | Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows tied on ``order_col`` within a key must be copies of each other.
    Spark keeps the first row of each key in every map task before the
    shuffle, so a key holding a large share of the rows does not land whole in
    one task, and reads only the columns that the query uses.
    """
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    newest = Window.partitionBy(*key_cols).orderBy(F.col(order_col).desc())
    return df.withColumn("__newest", F.row_number().over(newest)).filter("__newest = 1").drop("__newest")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the cluster's task slots.

    CPU-heavy per-row work (tokenising, regular expressions over long texts)
    runs one task per input split; a table stored in few large splits would
    otherwise leave most cores idle. Inputs that already have enough splits
    are returned unchanged, so no shuffle is added at scale; so are streams.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
