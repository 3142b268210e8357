"""File sources and sinks: headed CSV datasets and JSON-array documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from talentlens.sources.schemas import JOB_DESCRIPTIONS

# ISO-8601 timestamps with microseconds and a zone offset.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": ISO_TIMESTAMP,
    # Keep blanks at either end of a value; the writer trims them by default.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings in string columns by NULL."""
    return df.select(
        *[
            F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_csv_table(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read a headed, double-quoted CSV dataset with a declared schema.

    Quotes inside values are doubled; empty fields (quoted or not) read as
    NULL. ``multi_line`` allows line breaks inside quoted values; each file
    is then parsed by one task, so large extracts should arrive as many
    files.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS).option("mode", "FAILFAST")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return empty_strings_to_null(reader.csv(path))


def write_table(df: DataFrame, path: str, fmt: str = "csv", replace: bool = False) -> None:
    """Write ``df`` to the folder ``path`` as a headed CSV (or JSON/Parquet) dataset.

    With ``replace`` the folder's earlier content is replaced; without it an
    existing folder is an error, so a caller's data is never overwritten by
    accident.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if fmt == "csv":
        writer.options(**_CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.option("timestampFormat", ISO_TIMESTAMP).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_job_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Read job descriptions delivered as one JSON array of documents per file.

    The array is parsed whole (``multiLine``), so whitespace and line breaks
    inside descriptions are kept exactly.
    """
    schema = StructType([f for f in JOB_DESCRIPTIONS.fields if f.name != "updated_at"])
    return spark.read.schema(schema).option("multiLine", "true").json(path)
