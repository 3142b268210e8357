"""Publishing tables and views by name so that SQL can use them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Independent writes of one stage run as concurrent Spark jobs, so that small
# tables do not leave the cluster idle between one job and the next.
WRITE_CONCURRENCY = 4


def run_concurrently(actions: Sequence[Callable[[], None]], workers: int = WRITE_CONCURRENCY) -> None:
    """Run independent Spark actions from a few threads; the first failure is raised."""
    if len(actions) <= 1 or workers <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()


def _counts(spark: SparkSession, names: list[str], label: str) -> DataFrame:
    frames = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(label), "row_count") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stage_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    base_path: str,
    buckets: Mapping[str, tuple[int, str]] | None = None,
) -> DataFrame:
    """Replace each named table (Parquet under ``base_path/<name>``); return row counts read back.

    A table listed in ``buckets`` as ``(n, key)`` is bucketed by ``key`` into
    ``n`` buckets, so later aggregations and joins on that key read it
    already partitioned and need no shuffle. Rows are first hash-partitioned
    the same way, so each task writes one file per bucket.
    """
    buckets = buckets or {}
    actions = []
    for name, df in tables.items():
        writer_df = df
        if name in buckets:
            n, key = buckets[name]
            writer_df = df.repartition(n, key)
        writer = writer_df.write.mode("overwrite").format("parquet").option("path", f"{base_path.rstrip('/')}/{name}")
        if name in buckets:
            writer = writer.bucketBy(buckets[name][0], buckets[name][1])
        actions.append(lambda writer=writer, name=name: writer.saveAsTable(name))
    run_concurrently(actions)
    return _counts(spark, list(tables), "table_name")


def register_views(spark: SparkSession, views: Mapping[str, DataFrame]) -> DataFrame:
    """Publish each DataFrame as a temporary view, replacing any of the same name; return row counts."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return _counts(spark, list(views), "view_name")


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    base_path: str,
    fmt: str = "parquet",
    partitions: Mapping[str, Sequence[str]] | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write each table to ``base_path/<name>``; return row counts read back.

    With ``replace`` an earlier table at that path is replaced, otherwise it
    is an error. A table listed in ``partitions`` is partitioned by those
    (low-cardinality) columns, so readers filtering on them skip the other
    folders.
    """
    partitions = partitions or {}
    actions = []
    paths = {}
    for name, df in tables.items():
        path = f"{base_path.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite" if replace else "errorifexists").format(fmt)
        if name in partitions:
            writer = writer.partitionBy(*partitions[name])
        actions.append(lambda writer=writer, path=path: writer.save(path))
        paths[name] = path
    run_concurrently(actions)
    counts = []
    for name, path in paths.items():
        counts.append(spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for f in counts[1:]:
        out = out.unionByName(f)
    return out
