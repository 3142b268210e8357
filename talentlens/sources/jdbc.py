"""Loading the star data into an external relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Column types of the exported tables, in load order (taxonomy first so the
# facts' references resolve). Text lengths and numeric precisions are those
# the quality checks enforce.
EXPORT_TYPES: dict[str, str] = {
    "dim_soc_taxonomy": "soc_code VARCHAR(10), soc_title VARCHAR(100), category VARCHAR(50)",
    "dim_regions": "region VARCHAR(50), country VARCHAR(50)",
    "dim_ashe_salary": "soc_code VARCHAR(10), soc_title VARCHAR(100), category VARCHAR(50), region VARCHAR(50), "
    "median_salary BIGINT, mean_salary BIGINT, hourly_median DECIMAL(6,2)",
    "dim_labor_supply": "soc_code VARCHAR(10), soc_title VARCHAR(100), category VARCHAR(50), region VARCHAR(50), "
    "employed_count BIGINT, unemployed_count BIGINT, retirement_risk_rate DECIMAL(5,3), annual_grad_supply BIGINT",
    "fact_employees": "employee_id VARCHAR(10), name VARCHAR(100), age INTEGER, department VARCHAR(50), "
    "job_title VARCHAR(100), salary BIGINT, region VARCHAR(50), soc_code VARCHAR(10), skills VARCHAR(500), "
    "tenure_years DECIMAL(4,1), performance_rating INTEGER, retirement_risk VARCHAR(10), succession_readiness VARCHAR(50)",
    "fact_market_vacancies": "job_id VARCHAR(20), title VARCHAR(150), description VARCHAR(500), created_date DATE, "
    "company VARCHAR(100), region VARCHAR(50), soc_code VARCHAR(10), salary_min DOUBLE, "
    "salary_max DOUBLE, category VARCHAR(50), skills_required VARCHAR(500), source VARCHAR(20)",
    "dim_extracted_skills": "jd_id BIGINT, job_title VARCHAR(100), soc_code VARCHAR(10), extracted_skills VARCHAR(4000), "
    "skills_count INTEGER",
}


def export_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    order: Sequence[str] = tuple(EXPORT_TYPES),
) -> dict[str, int]:
    """Recreate and load each table over JDBC in ``order``; return the rows loaded per table.

    Each table is dropped and recreated (``overwrite`` without truncate) with
    the declared column types, then loaded in parallel by the executors.
    """
    loaded: dict[str, int] = {}
    for name in order:
        if name not in tables:
            continue
        df = tables[name]
        columns = [c.split(" ")[0] for c in EXPORT_TYPES[name].split(", ")]
        written = Observation(name)
        df = df.select(*[F.col(c) for c in columns if c in df.columns]).observe(written, F.count(F.lit(1)).alias("rows"))
        (
            df.write.mode("overwrite")
            .option("createTableColumnTypes", EXPORT_TYPES[name])
            .option("truncate", "false")
            .jdbc(url, name, properties=dict(properties or {}))
        )
        loaded[name] = written.get["rows"]
    return loaded
