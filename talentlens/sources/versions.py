"""Tables that outlive a run.

Every write of a table adds a version folder, and its ``result`` is written
last. The current version is the newest whose result is complete (it holds the
``_SUCCESS`` file that Spark writes at the end), so a failed run leaves the
one before in force. Old versions stay until their owner removes them. A table
should have one writer at a time.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

HOME_SETTING = "spark.talentlens.tables.dir"
RESULT = "result"


def tables_home(spark: SparkSession, data_dir: str) -> str:
    """The folder of the tables built from ``data_dir``.

    It lies in the folder that ``spark.talentlens.tables.dir`` names, or in the
    session's warehouse where that is unset. A cluster session must set one of
    them: Spark's default warehouse is a folder on the machine of the driver.
    """
    sc = spark.sparkContext
    if not (spark.conf.get(HOME_SETTING, None) or sc.master.startswith("local") or sc.getConf().contains("spark.sql.warehouse.dir")):
        raise RuntimeError(f"set {HOME_SETTING} or spark.sql.warehouse.dir to a folder every executor can reach")
    root = spark.conf.get(HOME_SETTING, None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/talentlens"
    source = data_dir.rstrip("/")
    return f"{root.rstrip('/')}/{source.rsplit('/', 1)[-1]}-{hashlib.sha256(source.encode()).hexdigest()[:8]}"


def new_version(home: str, table: str) -> str:
    """A new folder for the next version of ``table``; names sort by time."""
    return f"{home.rstrip('/')}/{table}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, version: str) -> DataFrame:
    """Write ``df`` as the result of ``version``, which makes that the current one; return it read back."""
    df.write.parquet(f"{version}/{RESULT}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{version}/{RESULT}")


def _complete_versions(spark: SparkSession, home: str, table: str) -> list[str]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{home.rstrip('/')}/{table}/version=*/{RESULT}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().getParent().toString() for status in found)


def current_version(spark: SparkSession, home: str, table: str) -> str | None:
    """The folder of the current version of ``table``, if it has one."""
    return max(_complete_versions(spark, home, table), default=None)


def current_parts(spark: SparkSession, home: str, table: str) -> dict[str, str]:
    """For a table whose parts are replaced one by one: the current version of each part, by the part's name."""
    return {folder.rsplit("/", 2)[1]: folder for folder in _complete_versions(spark, home, f"{table}/*")}


def read_current(spark: SparkSession, home: str, table: str, part: str = RESULT) -> DataFrame | None:
    """The current version of ``table``, or the table named ``part`` that was written with it."""
    version = current_version(spark, home, table)
    return spark.read.parquet(f"{version}/{part}") if version else None
