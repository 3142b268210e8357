"""Posting, roster and market jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlens.operators import analyses, history, merge, postings, roster, skills
from talentlens.session import run_folder
from talentlens.sources import versions
from talentlens.sources.tables import Workforce


def retirement_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster.retirement_band(Workforce(spark, data_dir).roster)


def expected_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return roster.expected_pay(w.roster, w.occupations)


def succession_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return roster.succession_watchlist(w.roster, analyses.market_succession_risk(w.roster, w.vacancy_benchmarks))


def classify_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return postings.classify_postings(w.postings, w.title_phrases)


def sample_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.sample_postings(Workforce(spark, data_dir).postings)


def conform_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.conform_postings(Workforce(spark, data_dir).postings)


def posting_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.posting_pay_quantiles(Workforce(spark, data_dir).postings)


def distinct_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.distinct_hiring_companies(Workforce(spark, data_dir).postings)


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.top_hiring_companies(Workforce(spark, data_dir).postings)


def monthly_vacancy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.monthly_vacancy_trend(Workforce(spark, data_dir).postings)


def posting_seniority_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return postings.posting_seniority_pay(w.postings, w.title_phrases)


def market_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.market_skill_demand(Workforce(spark, data_dir).postings)


def skill_supply_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return postings.skill_supply_demand_gap(w.postings, w.roster)


def market_pay_vs_internal(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return postings.market_pay_vs_internal(w.roster, w.postings)


def _upsert(
    spark: SparkSession, home: str, table: str, updates: DataFrame, key: str, order_col: str
) -> DataFrame:
    merged = merge.merge_latest(versions.read_current(spark, home, table), updates, key, order_col)
    return versions.publish(merged, versions.new_version(home, table))


def roster_upsert(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Merge the roster extracts of ``data_dir`` into the roster table under ``home``; return the table."""
    employees = Workforce(spark, data_dir).employees
    return _upsert(spark, home or versions.tables_home(spark, data_dir), "roster", employees, "employee_id", "extracted_at")


def roster_history(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Replace the history of every employee's record under ``home``; return it."""
    periods = history.roster_history(Workforce(spark, data_dir).employees)
    return versions.publish(periods, versions.new_version(home or versions.tables_home(spark, data_dir), "roster_history"))


def successor_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return skills.successor_shortlist(w.roster, w.skill_profiles)


def replacement_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return roster.replacement_outlook(w.roster, w.supply_benchmarks, w.vacancy_benchmarks)


def postings_upsert(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Merge the fetched postings of ``data_dir`` into the postings fact under ``home``; return the table."""
    fetched = Workforce(spark, data_dir).job_postings
    return _upsert(spark, home or versions.tables_home(spark, data_dir), "postings", fetched, "job_id", "fetched_at")


def predict_posting_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation codes for jobs-API postings and for held-out scraped ones."""
    from talentlens.operators.predict import predict_posting_occupation as predict

    # Indexing, fitting and scoring each read the current postings, so these are reduced and written once.
    path = f"{run_folder(spark, 'occupation_model')}/postings"
    current = Workforce(spark, data_dir).postings.select("job_id", "title", "description", "soc_code", "source")
    current.write.parquet(path)
    return predict(spark.read.schema(current.schema).parquet(path))


def employee_compa_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return roster.employee_compa_ratio(w.roster, w.salary_benchmarks)


def tenure_pay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return roster.tenure_pay_curve(w.roster, w.salary_benchmarks)


def posting_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.posting_fetch_lag(Workforce(spark, data_dir).postings)


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.skill_demand_trend(Workforce(spark, data_dir).postings)


def regional_pay_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return roster.regional_pay_dispersion(w.roster, w.salary_benchmarks)


def hiring_pressure_index(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return postings.hiring_pressure_index(w.postings, w.roster, w.vacancy_benchmarks)


def successor_readiness_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster.successor_readiness_mix(Workforce(spark, data_dir).roster)


def attrition_risk_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Workforce(spark, data_dir)
    return postings.attrition_risk_watch(w.roster, w.postings, w.salary_benchmarks)
