"""Ranks and running totals over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_with_total(rows: DataFrame, order: list, value: str, path: str) -> DataFrame:
    """``rows`` with ``rank``, from 1 and without gaps, and ``running_total`` of ``value`` up to each row.

    ``order`` must tell all rows apart. Rows are cut into stretches along it,
    which are written to ``path``. Each is summed by itself and then shifted by
    the sums of those before, so no task sees more than one stretch.
    """
    cut = rows.repartitionByRange(*order).withColumn("stretch", F.spark_partition_id())
    cut.write.parquet(path)
    cut = rows.sparkSession.read.schema(cut.schema).parquet(path)
    sums = cut.groupBy("stretch").agg(F.count("*").alias("rows"), F.sum(value).alias("total"))
    # One row for each stretch, so a single task can hold them all.
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    shifts = sums.select("stretch", before("rows").alias("rows_before"), before("total").alias("total_before"))
    within = Window.partitionBy("stretch").orderBy(*order)
    rank = F.row_number().over(within) + F.col("rows_before")
    total = F.sum(value).over(within) + F.col("total_before")
    ranked = cut.join(F.broadcast(shifts), "stretch").withColumns({"rank": rank, "running_total": total})
    return ranked.drop("stretch", "rows_before", "total_before")
