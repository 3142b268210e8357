"""Declared schemas of the input tables.

Tables are read with these schemas rather than inferred ones, so a file
that drifts fails at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EMPLOYEES = _schema(
    ("employee_id", StringType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("department", StringType()),
    ("job_title", StringType()),
    ("salary", LongType()),
    ("region", StringType()),
    ("soc_code", StringType()),
    ("skills", StringType()),
    ("tenure_years", DoubleType()),
    ("performance_rating", IntegerType()),
    ("retirement_risk", StringType()),
    ("succession_readiness", StringType()),
    ("extracted_at", TimestampType()),
)

JOB_POSTINGS = _schema(
    ("job_id", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("created", StringType()),
    ("company", StringType()),
    ("region", StringType()),
    ("soc_code", StringType()),
    ("salary_min", DoubleType()),
    ("salary_max", DoubleType()),
    ("category", StringType()),
    ("skills_required", StringType()),
    ("source", StringType()),
    ("fetched_at", TimestampType()),
)

POSTING_RESPONSES = _schema(
    ("response_id", LongType()),
    ("search_term", StringType()),
    ("page", IntegerType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

JOB_DESCRIPTIONS = _schema(
    ("jd_id", LongType()),
    ("soc_code", StringType()),
    ("job_title", StringType()),
    ("description_text", StringType()),
    ("updated_at", TimestampType()),
)

STAT_RESPONSES = _schema(
    ("response_id", LongType()),
    ("dataset", StringType()),
    ("geography_code", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

BENCHMARK_VERSIONS = _schema(
    ("refresh_id", LongType()),
    ("refreshed_at", TimestampType()),
    ("soc_code", StringType()),
    ("region", StringType()),
    ("median_salary", LongType()),
)

OCCUPATIONS = _schema(
    ("soc_code", StringType()),
    ("official_title", StringType()),
    ("role_title", StringType()),
    ("base_salary", LongType()),
    ("role_skills", ArrayType(StringType())),
    ("corporate", BooleanType()),
)

NATIONAL_STATS = _schema(
    ("soc_code", StringType()),
    ("median_pay", LongType()),
    ("vacancies", LongType()),
    ("employed", LongType()),
    ("graduates", LongType()),
    ("retirement_rate", DoubleType()),
)

REGION_FACTORS = _schema(
    ("region", StringType()),
    ("pay_multiplier", DoubleType()),
    ("vacancy_weight", DoubleType()),
    ("supply_share", DoubleType()),
)

SECTOR_RATES = _schema(
    ("category", StringType()),
    ("vacancy_trend", DoubleType()),
    ("unemployment_rate", DoubleType()),
)

TITLE_PHRASES = _schema(
    ("phrase", StringType()),
    ("soc_code", StringType()),
    ("category", StringType()),
)

SKILL_TERMS = _schema(
    ("ordinal", IntegerType()),
    ("term", StringType()),
)

TABLES: dict[str, StructType] = {
    "employees": EMPLOYEES,
    "job_postings": JOB_POSTINGS,
    "posting_responses": POSTING_RESPONSES,
    "job_descriptions": JOB_DESCRIPTIONS,
    "stat_responses": STAT_RESPONSES,
    "benchmark_versions": BENCHMARK_VERSIONS,
    "occupations": OCCUPATIONS,
    "national_stats": NATIONAL_STATS,
    "region_factors": REGION_FACTORS,
    "sector_rates": SECTOR_RATES,
    "title_phrases": TITLE_PHRASES,
    "skill_terms": SKILL_TERMS,
}

# Element schema of the jobs-API ``results`` array and the page envelope.
POSTING_RESULT = StructType(
    [
        StructField("id", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("created", StringType()),
        StructField("company", StructType([StructField("display_name", StringType())])),
        StructField("location", StructType([StructField("area", ArrayType(StringType()))])),
        StructField("salary_min", DoubleType()),
        StructField("salary_max", DoubleType()),
    ]
)

# Element schema of statistics-API observations.
OBSERVATION = StructType(
    [
        StructField("geography", StructType([StructField("description", StringType()), StructField("geogcode", StringType())])),
        StructField("date", StructType([StructField("value", StringType())])),
        StructField("obs_value", StructType([StructField("value", DoubleType())])),
        StructField("obs_status", StructType([StructField("value", StringType())])),
    ]
)
