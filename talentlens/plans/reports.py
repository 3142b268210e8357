"""Report jobs: each reads the tables of a data folder and returns its result.

Every function here takes ``(spark, data_dir)``; ``data_dir`` holds one
Parquet file per input table. The functions only wire tables to operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlens.operators import analyses, benchmarks, dimensions, measures, skills, text
from talentlens.sources import versions
from talentlens.sources.tables import Workforce


def occupation_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.occupation_dim(Workforce(spark, data_dir).occupations)


def region_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.region_dim(Workforce(spark, data_dir).region_factors)


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workforce(spark, data_dir).salary_benchmarks


def vacancy_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workforce(spark, data_dir).vacancy_benchmarks


def supply_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workforce(spark, data_dir).supply_benchmarks


def benchmark_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmarks.benchmark_drift(Workforce(spark, data_dir).table("benchmark_versions"))


def salary_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return analyses.salary_gap(w.roster, w.occupation_dim, w.salary_benchmarks)


def _published(spark: SparkSession, df: DataFrame, view: str) -> DataFrame:
    """Publish ``df`` as a temporary view (replacing one of the same name) and read it back."""
    df.createOrReplaceTempView(view)
    return spark.table(view)


def salary_gap_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged salary gap, published as the view ``v_salary_gap_analysis``."""
    w = Workforce(spark, data_dir)
    return _published(spark, analyses.salary_gap_staged(w.roster, w.salary_benchmarks), "v_salary_gap_analysis")


def succession_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return analyses.succession_risk(w.roster, w.occupation_dim)


def market_succession_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-adjusted succession risk, published as the view ``v_succession_risk_scoring``."""
    w = Workforce(spark, data_dir)
    risk = analyses.market_succession_risk(w.roster, w.vacancy_benchmarks)
    return _published(spark, risk, "v_succession_risk_scoring")


def vacancy_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return analyses.vacancy_demand(w.postings, w.occupation_dim)


def skill_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.skill_prevalence(Workforce(spark, data_dir).roster)


def category_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.category_gap_summary(salary_gap_staged(spark, data_dir))


def top_risk_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_risk_roles(market_succession_risk(spark, data_dir))




# Text and skills -------------------------------------------------------------


def canonical_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.canonical_casing(Workforce(spark, data_dir).skill_terms)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return text.term_counts(w.job_descriptions, w.skill_terms)


def tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return text.tfidf_scores(w.job_descriptions, w.skill_terms)


def skill_profiles(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Extract the skill profiles and replace the extracted-skills table under ``home``; return it."""
    version = versions.new_version(home or versions.tables_home(spark, data_dir), "extracted_skills")
    return versions.publish(Workforce(spark, data_dir).skill_profiles, version)


def regex_skill_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return text.regex_skill_profiles(w.job_descriptions, w.skill_terms)


def top_skill_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_skill_profiles(Workforce(spark, data_dir).skill_profiles)


def explode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.explode_skills(Workforce(spark, data_dir).roster)


def required_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.required_skill_counts(Workforce(spark, data_dir).skill_profiles)


def skill_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return skills.skill_matrix(w.roster, w.skill_profiles)


def skills_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return skills.skills_gap(w.roster, w.skill_profiles)


def top_no_successor_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return skills.top_no_successor_roles(w.roster, w.skill_profiles)


# Dashboard measures ----------------------------------------------------------


def pay_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return measures.pay_measures(w.roster, w.occupation_dim, w.salary_benchmarks)


def retirement_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.retirement_measures(Workforce(spark, data_dir).roster)


def succession_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.succession_measures(Workforce(spark, data_dir).roster)


def vacancy_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return measures.vacancy_measures(w.postings, w.region_dim)


def workforce_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return measures.workforce_overview(w.roster, w.occupation_dim)


def age_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.age_brackets(Workforce(spark, data_dir).roster)


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.department_summary(Workforce(spark, data_dir).roster)


def regional_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return measures.regional_audit(w.roster, w.postings, w.region_dim, w.salary_benchmarks)


def role_pay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return measures.role_pay_comparison(w.roster, w.occupation_dim, w.salary_benchmarks)


def risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.risk_matrix(Workforce(spark, data_dir).roster)
