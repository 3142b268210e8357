"""Reports, dimensions and benchmarks against their expected-result SQL."""

from __future__ import annotations

import pytest

from talentlens.operators import analyses, benchmarks, dimensions, measures, skills, text
from talentlens.plans import reports
from tests.oracle import assert_matches_sql

CASES = [
    (reports.occupation_dim, dimensions.OCCUPATION_DIM_SQL),
    (reports.region_dim, dimensions.REGION_DIM_SQL),
    (reports.salary_benchmarks, benchmarks.SALARY_BENCHMARKS_SQL),
    (reports.vacancy_benchmarks, benchmarks.VACANCY_BENCHMARKS_SQL),
    (reports.supply_benchmarks, benchmarks.SUPPLY_BENCHMARKS_SQL),
    (reports.benchmark_drift, benchmarks.BENCHMARK_DRIFT_SQL),
    (reports.salary_gap, analyses.SALARY_GAP_SQL),
    (reports.salary_gap_staged, analyses.SALARY_GAP_STAGED_SQL),
    (reports.succession_risk, analyses.SUCCESSION_RISK_SQL),
    (reports.market_succession_risk, analyses.MARKET_SUCCESSION_RISK_SQL),
    (reports.vacancy_demand, analyses.VACANCY_DEMAND_SQL),
    (reports.skill_prevalence, analyses.SKILL_PREVALENCE_SQL),
    (reports.category_gap_summary, analyses.CATEGORY_GAP_SUMMARY_SQL),
    (reports.top_risk_roles, analyses.TOP_RISK_ROLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, folder, sf01, odd):
    data_dir = sf01 if folder == "sf0.01" else odd
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


TEXT_CASES = [
    (reports.canonical_casing, text.CANONICAL_CASING_SQL),
    (reports.term_counts, text.TERM_COUNTS_SQL),
    (reports.tfidf_scores, text.TFIDF_SCORES_SQL),
    (reports.skill_profiles, text.SKILL_PROFILES_SQL),
    (reports.regex_skill_profiles, text.REGEX_SKILL_PROFILES_SQL),
    (reports.top_skill_profiles, text.TOP_SKILL_PROFILES_SQL),
    (reports.explode_skills, skills.EXPLODE_SKILLS_SQL),
    (reports.required_skill_counts, skills.REQUIRED_SKILL_COUNTS_SQL),
    (reports.skill_matrix, skills.SKILL_MATRIX_SQL),
    (reports.skills_gap, skills.SKILLS_GAP_SQL),
    (reports.top_no_successor_roles, skills.TOP_NO_SUCCESSOR_ROLES_SQL),
]


@pytest.mark.parametrize("job,sql", TEXT_CASES, ids=[c[0].__name__ for c in TEXT_CASES])
def test_text_matches_sql(spark, job, sql, sf01):
    assert_matches_sql(job(spark, sf01), sql, sf01)


MEASURE_CASES = [
    (reports.pay_measures, measures.PAY_MEASURES_SQL),
    (reports.retirement_measures, measures.RETIREMENT_MEASURES_SQL),
    (reports.succession_measures, measures.SUCCESSION_MEASURES_SQL),
    (reports.vacancy_measures, measures.VACANCY_MEASURES_SQL),
    (reports.workforce_overview, measures.WORKFORCE_OVERVIEW_SQL),
    (reports.age_brackets, measures.AGE_BRACKETS_SQL),
    (reports.department_summary, measures.DEPARTMENT_SUMMARY_SQL),
    (reports.regional_audit, measures.REGIONAL_AUDIT_SQL),
    (reports.role_pay_comparison, measures.ROLE_PAY_COMPARISON_SQL),
    (reports.risk_matrix, measures.RISK_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", MEASURE_CASES, ids=[c[0].__name__ for c in MEASURE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_measure_matches_sql(spark, job, sql, folder, sf01, odd):
    data_dir = sf01 if folder == "sf0.01" else odd
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_measures_agree_with_reports_at_equal_grain(spark, sf01):
    from pyspark.sql import functions as F

    from talentlens.sources.tables import Workforce

    w = Workforce(spark, sf01)
    by_role_region = measures.pay_measures(w.roster, w.occupation_dim, w.salary_benchmarks, by=("soc_code", "region"))
    gaps = analyses.salary_gap(w.roster, w.occupation_dim, w.salary_benchmarks)
    # At role-and-region grain the measure's benchmark is the report's market median.
    joined = gaps.join(by_role_region, ["soc_code", "region"])
    assert joined.count() == gaps.count()
    assert joined.filter(F.col("avg_benchmark_median") != F.col("ons_median_salary")).count() == 0
    risk = analyses.succession_risk(w.roster, w.occupation_dim)
    total = risk.agg(F.sum("total_employees")).first()[0]
    staffed = w.roster.join(w.occupation_dim.select("soc_code"), "soc_code", "left_semi").count()
    assert total == staffed


def test_slicers_reach_facts_through_dimensions(spark, sf01):
    from pyspark.sql import functions as F

    from talentlens.sources.tables import Workforce

    w = Workforce(spark, sf01)
    london = measures.role_pay_comparison(
        w.roster, w.occupation_dim, w.salary_benchmarks, filters={"region": ["London"], "category": ["Tech"]}, region_dim=w.region_dim
    )
    assert {r.category for r in london.select("category").distinct().collect()} == {"Tech"}
    exp = (
        w.roster.filter(F.col("region") == "London")
        .join(w.occupation_dim.filter(F.col("category") == "Tech"), "soc_code")
        .groupBy("soc_code")
        .agg((F.sum("salary") / F.count("salary")).alias("m"))
    )
    got = {r.soc_code: r.avg_internal_salary for r in london.collect() if r.avg_internal_salary is not None}
    assert got == {r.soc_code: r.m for r in exp.collect()}
    dept = measures.retirement_measures(w.roster, filters={"department": ["Digital Services"]})
    assert [r.department for r in dept.collect()] == ["Digital Services"]
    bench_only = measures.pay_measures(w.roster, w.occupation_dim, w.salary_benchmarks, filters={"department": ["Digital Services"]})
    full = measures.pay_measures(w.roster, w.occupation_dim, w.salary_benchmarks)
    # A department slicer leaves the benchmark side untouched.
    assert {r.category: r.avg_benchmark_median for r in bench_only.collect() if r.avg_benchmark_median is not None} == {
        r.category: r.avg_benchmark_median for r in full.collect() if r.avg_benchmark_median is not None
    }
