"""Data-quality jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.operators import analyses, quality, validation
from talentlens.session import run_folder
from talentlens.sources.tables import Workforce


def raw_tables(w: Workforce) -> dict[str, DataFrame]:
    """Every checked table as given, plus the salary benchmarks built from them."""
    tables = {name: w.table(name) for name in quality.COUNTED_TABLES}
    tables["salary_benchmarks"] = w.salary_benchmarks
    return tables


def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return raw_tables(Workforce(spark, data_dir))


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _inputs(spark, data_dir)
    return quality.check_row_counts({n: tables[n] for n in quality.COUNTED_TABLES})


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_nulls(_inputs(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_ranges(_inputs(spark, data_dir))


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_allowed_values(_inputs(spark, data_dir))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_required_values(_inputs(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_inputs(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_inputs(spark, data_dir))


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_column_limits(_inputs(spark, data_dir))


def kpi_metrics(w: Workforce) -> dict[str, DataFrame]:
    return {
        "salary_gap_staged": analyses.salary_gap_staged(w.roster, w.salary_benchmarks),
        "market_succession_risk": analyses.market_succession_risk(w.roster, w.vacancy_benchmarks),
    }


def check_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_kpis(kpi_metrics(Workforce(spark, data_dir)))


def data_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_suite(_inputs(spark, data_dir))


def _write_split(spark: SparkSession, job: str, flagged: DataFrame, columns: list[str], key: str, order_col: str) -> DataFrame:
    """Write clean and quarantined rows in one pass, split by a partition column.

    Returns the quarantined rows (key, order column, reasons) read back.
    """
    base = run_folder(spark, job)
    status = F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    flagged.select(*columns, "reasons", status.alias("status")).write.mode("overwrite").partitionBy("status").parquet(base)
    return spark.read.parquet(base).filter(F.col("status") == "quarantine").select(key, order_col, "reasons")


def quarantine_invalid_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    flagged = validation.employee_reasons(w.roster, w.occupations, w.region_factors)
    return _write_split(spark, "quarantine_invalid_employees", flagged, w.roster.columns, "employee_id", "extracted_at")


def quarantine_invalid_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    flagged = validation.posting_reasons(w.postings, w.occupations, w.region_factors)
    return _write_split(spark, "quarantine_invalid_postings", flagged, w.postings.columns, "job_id", "fetched_at")
