"""Typed tables for an external database, and the rows that it would refuse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentlens.functions.joins import latest_by_key
from talentlens.operators.quality import MAX_LENGTHS, PRECISION, beyond_precision, quarantine_reasons

#: Declared columns of the tables, in load order: what facts refer to comes first.
LOAD_TYPES = {
    "dim_soc_taxonomy": "soc_code string, soc_title string, category string",
    "dim_ashe_salary": "soc_code string, soc_title string, category string, region string, median_salary bigint, "
    "mean_salary bigint, hourly_median decimal(8,2)",
    "dim_labor_supply": "soc_code string, soc_title string, category string, region string, employed_count bigint, "
    "unemployed_count bigint, retirement_risk_rate decimal(5,3), annual_grad_supply bigint",
    "dim_extracted_skills": "jd_id bigint, job_title string, soc_code string, extracted_skills string, skills_count int",
    "fact_employees": "employee_id string, name string, age int, department string, job_title string, salary bigint, region string, "
    "soc_code string, skills string, tenure_years decimal(4,1), performance_rating int, retirement_risk string, succession_readiness string",
    "fact_market_vacancies": "job_id string, title string, description string, created_date date, company string, region string, "
    "soc_code string, salary_min double, salary_max double, category string, skills_required string, source string",
}
#: The most characters of a text in the lookup tables; the facts have limits of their own.
LOOKUP_LENGTHS = {"soc_code": 10, "soc_title": 150, "job_title": 100, "category": 50, "region": 50, "extracted_skills": 500}
FACT_LIMITS = {"fact_employees": "employees", "fact_market_vacancies": "job_postings"}
REQUIRED = {"fact_market_vacancies": ("soc_code", "category")}


def newest_profiles(profiles: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The skill profile of each occupation's last updated job description."""
    dated = profiles.join(descriptions.select("jd_id", F.struct("updated_at", "jd_id").alias("_order")), "jd_id")
    return latest_by_key(dated, "soc_code", "_order").drop("_order")


def refusals(table: str, columns: list[str]) -> list[tuple[str, Column]]:
    """The rules of ``table`` on its own columns, as (reason, whether a row breaks it)."""
    limits = FACT_LIMITS.get(table)
    lengths = MAX_LENGTHS[limits] if limits else LOOKUP_LENGTHS
    rules = [(f"{c}_too_long", F.length(c) > n) for c, n in lengths.items() if c in columns]
    rules += [(f"{c}_out_of_range", beyond_precision(c, *p)) for c, p in PRECISION.get(limits, {}).items() if c in columns]
    return rules + [(f"{c}_missing", F.col(c).isNull()) for c in REQUIRED.get(table, ())]


def checked_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table in load order with ``reasons``, the names of the rules that a row breaks.

    A fact's occupation must be among the loaded ones.
    """
    checked = {}
    for name, types in LOAD_TYPES.items():
        columns = StructType.fromDDL(types).fieldNames()
        rows, rules = tables[name].select(*columns), refusals(name, columns)
        if name in FACT_LIMITS:
            loaded = checked["dim_soc_taxonomy"].filter(F.size("reasons") == 0).select("soc_code", F.lit(True).alias("_known")).distinct()
            rows = rows.join(loaded, "soc_code", "left")
            rules.append(("soc_code_unknown", F.col("soc_code").isNotNull() & F.col("_known").isNull()))
        checked[name] = rows.select(*columns, quarantine_reasons(rules).alias("reasons"))
    return checked


def typed(rows: DataFrame, table: str) -> DataFrame:
    """The columns of ``table`` in their declared types; rows must have passed its rules."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(LOAD_TYPES[table])])
