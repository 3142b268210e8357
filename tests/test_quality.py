"""Quality checks and quarantines against their expected-result SQL, plus injected faults."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talentlens.operators import quality, validation
from talentlens.plans import checks
from tests.oracle import assert_matches_sql

CASES = [
    (checks.check_row_counts, quality.CHECK_ROW_COUNTS_SQL),
    (checks.check_nulls, quality.CHECK_NULLS_SQL),
    (checks.check_ranges, quality.CHECK_RANGES_SQL),
    (checks.check_allowed_values, quality.CHECK_ALLOWED_VALUES_SQL),
    (checks.check_required_values, quality.CHECK_REQUIRED_VALUES_SQL),
    (checks.check_unique, quality.CHECK_UNIQUE_SQL),
    (checks.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (checks.check_column_limits, quality.CHECK_COLUMN_LIMITS_SQL),
    (checks.check_kpis, quality.CHECK_KPIS_SQL),
    (checks.data_quality_suite, quality.DATA_QUALITY_SUITE_SQL),
    (checks.quarantine_invalid_employees, validation.QUARANTINE_INVALID_EMPLOYEES_SQL),
    (checks.quarantine_invalid_postings, validation.QUARANTINE_INVALID_POSTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_matches_sql(spark, job, sql, folder, sf01, odd):
    data_dir = sf01 if folder == "sf0.01" else odd
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_each_rule_catches_an_injected_fault(spark):
    # Made-up roster rows for the test: one clean, one breaking several rules.
    rows = [
        ("E-1", "Ann", 30, "Digital Services", "Dev", 100, "London", "2133", "Python", 1.5, 3, "Low", "Ready Now"),
        ("E-1", "Bob", 90, "Sales", "Dev", -5, "Londn", "9999", None, 1.25, 9, "Huge", "Soon"),
        (None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    cols = [
        "employee_id", "name", "age", "department", "job_title", "salary", "region", "soc_code", "skills",
        "tenure_years", "performance_rating", "retirement_risk", "succession_readiness",
    ]
    emp = spark.createDataFrame(rows, cols)
    tables = {"employees": emp}
    ranges = {r["column_name"]: r for r in quality.check_ranges(tables).collect()}
    assert ranges["age"]["violations"] == 2 and ranges["salary"]["violations"] == 2
    assert ranges["performance_rating"]["violations"] == 2
    nulls = {r["column_name"]: r["violations"] for r in quality.check_nulls(tables).collect()}
    assert nulls["employee_id"] == 1
    allowed = {
        r["column_name"]: (r["observed"], r["violations"])
        for r in quality.check_allowed_values(
            tables, {"employees": {"department": quality.DEPARTMENTS, "retirement_risk": quality.RETIREMENT_BANDS}}
        ).collect()
    }
    assert allowed["department"] == (1, 2) and allowed["retirement_risk"] == (1, 2)
    unique = quality.check_unique(tables, {"employees": ("employee_id",)}).collect()[0]
    assert (unique["observed"], unique["violations"]) == (1, 2)
    limits = {r["column_name"]: r["violations"] for r in quality.check_column_limits(
        {"employees": emp.withColumn("name", F.when(F.col("name") == "Bob", F.lit("x" * 101)).otherwise(F.col("name")))}
    ).collect()}
    assert limits["name"] == 1 and limits["tenure_years"] == 1


def test_missing_kpi_cohort_fails(spark):
    empty = spark.createDataFrame([], "soc_code string, job_title string, region string, salary_gap_percentage double")
    risk = spark.createDataFrame([("8124", "Plant Control Operator", 25.0)], "soc_code string, job_title string, pct_retirement_risk_5yr double")
    out = {r["kpi"]: r for r in quality.check_kpis({"salary_gap_staged": empty, "market_succession_risk": risk}).collect()}
    assert out["platform_developer_london_gap"]["observed"] is None
    assert out["platform_developer_london_gap"]["passed"] is False
    assert out["plant_operator_retirement_floor"]["passed"] is True


def test_quarantine_splits_every_current_row_once(spark, odd):
    from talentlens.sources.tables import Workforce

    w = Workforce(spark, odd)
    clean, bad = validation.quarantine_employees(w.roster, w.occupations, w.region_factors)
    assert clean.count() + bad.count() == w.roster.count()
    assert clean.join(bad, "employee_id", "left_semi").count() == 0
    clean, bad = validation.quarantine_postings(w.postings, w.occupations, w.region_factors)
    assert clean.count() + bad.count() == w.postings.count()
    assert bad.filter(F.size("reasons") == 0).count() == 0
