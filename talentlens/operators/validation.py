"""Row validation: split a fact into clean rows and quarantined rows with reasons.

Membership in the (small, size-checked, broadcast) dimensions is a left join
that adds a flag; every other rule is a row-wise expression, so validation
is a single map-side pass over the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions.columns import iso_date

from talentlens.operators.current import CURRENT_POSTINGS_SQL, CURRENT_ROSTER_SQL
from talentlens.operators.quality import DEPARTMENTS, READINESS, quarantine_reasons

MIN_AGE, MAX_AGE = 18, 67
MIN_PLAUSIBLE_PAY = 1000.0


def _known(df: DataFrame, column: str, flag: str) -> DataFrame:
    return df.select(column).distinct().withColumn(flag, F.lit(True))


def _split(flagged: DataFrame, columns: list[str], key: str, order_col: str) -> tuple[DataFrame, DataFrame]:
    clean = flagged.filter(F.size("reasons") == 0).select(*columns)
    quarantined = flagged.filter(F.size("reasons") > 0).select(key, order_col, "reasons")
    return clean, quarantined


def employee_reasons(roster: DataFrame, occupations: DataFrame, region_factors: DataFrame) -> DataFrame:
    """The roster with a ``reasons`` array naming every rule the row breaks."""
    flagged = roster.join(_known(region_factors, "region", "_region_ok"), "region", "left").join(
        _known(occupations, "soc_code", "_soc_ok"), "soc_code", "left"
    )
    readiness = F.col("succession_readiness")
    reasons = quarantine_reasons(
        [
            ("age_range", ~F.col("age").between(MIN_AGE, MAX_AGE)),
            ("salary_positive", F.col("salary") <= 0),
            ("unknown_region", F.col("_region_ok").isNull()),
            ("unknown_soc", F.col("_soc_ok").isNull()),
            ("bad_department", ~F.coalesce(F.col("department").isin(*DEPARTMENTS), F.lit(False))),
            ("bad_readiness", readiness.isNotNull() & ~readiness.isin(*READINESS)),
        ]
    )
    return flagged.withColumn("reasons", reasons)


def quarantine_employees(
    roster: DataFrame, occupations: DataFrame, region_factors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(clean roster, quarantined ``employee_id, extracted_at, reasons``)."""
    flagged = employee_reasons(roster, occupations, region_factors)
    return _split(flagged, roster.columns, "employee_id", "extracted_at")


def posting_reasons(postings: DataFrame, occupations: DataFrame, region_factors: DataFrame) -> DataFrame:
    """Postings with a ``reasons`` array naming every rule the row breaks."""
    flagged = postings.join(_known(region_factors, "region", "_region_ok"), "region", "left").join(
        _known(occupations, "soc_code", "_soc_ok"), "soc_code", "left"
    )
    lo, hi = F.col("salary_min"), F.col("salary_max")
    reasons = quarantine_reasons(
        [
            ("unknown_region", F.col("_region_ok").isNull()),
            ("unknown_soc", F.col("soc_code").isNotNull() & F.col("_soc_ok").isNull()),
            ("pay_swapped", lo.isNotNull() & hi.isNotNull() & (lo > hi)),
            ("pay_implausible", (lo < MIN_PLAUSIBLE_PAY) | (hi < MIN_PLAUSIBLE_PAY)),
            ("bad_created", iso_date("created").isNull()),
        ]
    )
    return flagged.withColumn("reasons", reasons)


def quarantine_postings(
    postings: DataFrame, occupations: DataFrame, region_factors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(clean postings, quarantined ``job_id, fetched_at, reasons``)."""
    flagged = posting_reasons(postings, occupations, region_factors)
    return _split(flagged, postings.columns, "job_id", "fetched_at")


# The same results stated in SQL (DuckDB dialect) ------------------------------

_DEPTS = ", ".join(f"'{d}'" for d in DEPARTMENTS)
_READY = ", ".join(f"'{r}'" for r in READINESS)

QUARANTINE_INVALID_EMPLOYEES_SQL = f"""
SELECT employee_id, extracted_at, reasons FROM (
  SELECT employee_id, extracted_at, list_filter([
    CASE WHEN NOT (age BETWEEN 18 AND 67) THEN 'age_range' END,
    CASE WHEN salary <= 0 THEN 'salary_positive' END,
    CASE WHEN region NOT IN (SELECT region FROM region_factors WHERE region IS NOT NULL) OR region IS NULL THEN 'unknown_region' END,
    CASE WHEN soc_code NOT IN (SELECT soc_code FROM occupations WHERE soc_code IS NOT NULL) OR soc_code IS NULL THEN 'unknown_soc' END,
    CASE WHEN NOT coalesce(department IN ({_DEPTS}), false) THEN 'bad_department' END,
    CASE WHEN succession_readiness IS NOT NULL AND succession_readiness NOT IN ({_READY}) THEN 'bad_readiness' END
  ], lambda r: r IS NOT NULL) AS reasons
  FROM ({CURRENT_ROSTER_SQL}) e) q
WHERE len(reasons) > 0
"""

QUARANTINE_INVALID_POSTINGS_SQL = f"""
SELECT job_id, fetched_at, reasons FROM (
  SELECT job_id, fetched_at, list_filter([
    CASE WHEN region IS NULL OR region NOT IN (SELECT region FROM region_factors WHERE region IS NOT NULL) THEN 'unknown_region' END,
    CASE WHEN soc_code IS NOT NULL AND soc_code NOT IN (SELECT soc_code FROM occupations WHERE soc_code IS NOT NULL) THEN 'unknown_soc' END,
    CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min > salary_max THEN 'pay_swapped' END,
    CASE WHEN salary_min < 1000 OR salary_max < 1000 THEN 'pay_implausible' END,
    CASE WHEN created IS NULL OR NOT regexp_full_match(substr(created, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              OR try_strptime(substr(created, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_created' END
  ], lambda r: r IS NOT NULL) AS reasons
  FROM ({CURRENT_POSTINGS_SQL}) p) q
WHERE len(reasons) > 0
"""
