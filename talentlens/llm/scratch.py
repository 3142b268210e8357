"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlens.session import run_folder

ROW = "__row"


class Scratch:
    """Tables that one run writes once and reads back.

    Writing cuts the lineage: after an executor is lost, a later step rereads
    the table instead of repeating everything before it. ``drop`` removes a
    table of this run that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def bucketed(self, name: str, df: DataFrame, key: str, buckets: int) -> DataFrame:
        """Like ``table``, with equal keys in one bucket: grouping by ``key`` then reads the table where it lies.

        Spark looks buckets up in its catalog, under a name of this run's own, until ``forget`` takes it out.
        """
        writer = df.write.bucketBy(buckets, key).option("path", f"{self.folder}/{name}").option("compression", "zstd")
        writer.saveAsTable(self._named(name))
        return self.spark.table(self._named(name))

    def forget(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE {self._named(name)}")

    def _named(self, name: str) -> str:
        return re.sub(r"\W", "_", f"{self.folder.rsplit('/', 1)[-1]}_{name}")

    def drop(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def row_key(id_col: str, text_col: str) -> Column:
    """What tells documents apart: the id, which may be null or repeated, with a hash of the text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("mark"))


def first_of_each(df: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``; rows that share it are copies of each other."""
    return df.withColumn("__n", F.row_number().over(Window.partitionBy(key).orderBy(key))).filter("__n = 1").drop("__n")
