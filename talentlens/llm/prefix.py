"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens.llm.scratch import Scratch

CHUNKS = 4096


def running_total(rows: DataFrame, group: str, order: str, value: str, scratch: Scratch, name: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over earlier rows of the same group.

    ``order`` must be a hash: a long whose values are spread evenly. Each group
    is cut along it into ``CHUNKS`` stretches, summed by themselves and then
    shifted by the total of the stretches before. So a group that holds a third
    of all rows is ordered by many tasks. Rows with the same hash are ordered
    by their other columns.
    """
    stretch = F.floor(F.col(order) / F.lit(2**64 // CHUNKS)).cast("int")
    rows = scratch.table(name, rows.withColumn("stretch", stretch))
    sums = rows.groupBy(group, "stretch").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(F.col(group).alias("g"), F.col("stretch").alias("s"), F.sum("total").over(earlier).alias("shift"))
    shifts = scratch.table(f"{name}-shifts", shifts)
    others = [c for c in rows.columns if c not in (group, "stretch", order)]
    within = Window.partitionBy(group, "stretch").orderBy(order, *others).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(value).over(within), F.lit(0)).alias("within")
    found = rows.select("*", before).join(shifts, F.col(group).eqNullSafe(F.col("g")) & (F.col("stretch") == F.col("s")))
    total = F.col("within") + F.coalesce("shift", F.lit(0))
    return found.withColumn("before", total).drop("stretch", "within", "g", "s", "shift")
