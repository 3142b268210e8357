"""The full refresh and its stages: landing, staging, views, star schema, verification, reports.

Every stage writes a new version of its tables under a lasting home (see
:mod:`talentlens.sources.versions`) and returns what it wrote, counted by
reading it back. The new version replaces the one before once all of it is
written. Named tables and views point at the newest run. Earlier runs' files
are never deleted by a later one.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.operators import analyses, quality, skills
from talentlens.plans.checks import kpi_metrics
from talentlens.session import run_folder
from talentlens.sources import catalog, files, responses, versions
from talentlens.sources.schemas import EMPLOYEES, JOB_POSTINGS
from talentlens.sources.tables import Workforce

# Date given to postings whose page does not say when they were created.
AS_OF = "2026-12-31"

STAGING_TABLES = (
    "stg_internal_workforce",
    "stg_adzuna_vacancies",
    "stg_ons_ashe",
    "stg_ons_vacancies",
    "stg_ons_labor_supply",
    "stg_extracted_skills",
)


class VerificationError(RuntimeError):
    """An error-severity check failed, so the run stops before reports are written."""


# Landing ---------------------------------------------------------------------


def normalize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.normalize_postings(Workforce(spark, data_dir).posting_responses, AS_OF).drop("fetched_at", "place")


def unnest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.unnest_observations(Workforce(spark, data_dir).stat_responses)


def land_posting_responses(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Append landed API postings to the staged postings under ``home``; quarantine unreadable pages.

    Returns the rows this run appended.
    """
    base = f"{home or versions.tables_home(spark, data_dir)}/landing"
    rows, bad = responses.land_postings(Workforce(spark, data_dir).posting_responses, AS_OF)
    # Each landing adds its own batch folder to the staged postings.
    batch = f"{base}/staged_postings/batch={uuid.uuid4().hex[:12]}"
    rows.write.parquet(batch)
    bad.write.mode("append").parquet(f"{base}/quarantined_pages")
    return spark.read.schema(JOB_POSTINGS).parquet(batch)


# Files -----------------------------------------------------------------------


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings as a headed CSV dataset and read it back with its schema."""
    path = f"{run_folder(spark, 'write_table')}/job_postings"
    files.write_table(Workforce(spark, data_dir).job_postings, path, replace=True)
    return files.read_csv_table(spark, path, JOB_POSTINGS)


# Staging, views, star schema -------------------------------------------------


def staging_inputs(w: Workforce) -> dict[str, DataFrame]:
    return {
        "stg_internal_workforce": w.employees,
        "stg_adzuna_vacancies": w.job_postings,
        "stg_ons_ashe": w.salary_benchmarks,
        "stg_ons_vacancies": w.vacancy_benchmarks,
        "stg_ons_labor_supply": w.supply_benchmarks,
        "stg_extracted_skills": w.skill_profiles,
    }


# Star facts partitioned by a low-cardinality column that dashboards filter on.
STAR_PARTITIONS = {"fact_market_vacancies": ("source",)}


def _stage(spark: SparkSession, w: Workforce, base: str) -> DataFrame:
    # The staged facts hold every extract row, so they are not bucketed by key:
    # a key repeated across many extracts would make one bucket, one writing
    # task and one reading task carry its whole share of the rows.
    return catalog.stage_tables(spark, staging_inputs(w), f"{base}/staging")


class StagedWorkforce(Workforce):
    """Inputs read back from the staging tables under ``staging`` once they are written.

    Later stages start from the written tables instead of recomputing the
    benchmarks and the TF-IDF profiles, which also cuts their lineage.
    """

    def __init__(self, spark: SparkSession, data_dir: str, staging: str):
        super().__init__(spark, data_dir)
        self.staging = staging

    def staged(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.staging}/{name}")

    @cached_property
    def employees(self) -> DataFrame:
        return self.staged("stg_internal_workforce")

    @cached_property
    def job_postings(self) -> DataFrame:
        return self.staged("stg_adzuna_vacancies")

    @cached_property
    def salary_benchmarks(self) -> DataFrame:
        return self.staged("stg_ons_ashe")

    @cached_property
    def vacancy_benchmarks(self) -> DataFrame:
        return self.staged("stg_ons_vacancies")

    @cached_property
    def supply_benchmarks(self) -> DataFrame:
        return self.staged("stg_ons_labor_supply")

    @cached_property
    def skill_profiles(self) -> DataFrame:
        return self.staged("stg_extracted_skills")


class ReducedWorkforce(StagedWorkforce):
    """Staged inputs whose current roster and postings are read from the written fact tables."""

    def __init__(self, spark: SparkSession, data_dir: str, staging: str, folder: str):
        super().__init__(spark, data_dir, staging)
        self.folder = folder

    @cached_property
    def roster(self) -> DataFrame:
        return self.spark.read.schema(EMPLOYEES).parquet(f"{self.folder}/fact_employees")

    @cached_property
    def postings(self) -> DataFrame:
        return self.spark.read.schema(JOB_POSTINGS).parquet(f"{self.folder}/fact_market_vacancies")


def _write_facts(spark: SparkSession, w: Workforce, folder: str) -> DataFrame:
    """Reduce each fact to its current rows, once for all later stages."""
    facts = {"fact_employees": w.roster, "fact_market_vacancies": w.postings}
    return catalog.write_tables(spark, facts, folder, partitions=STAR_PARTITIONS)


def _version(spark: SparkSession, data_dir: str, home: str | None, job: str) -> str:
    return versions.new_version(home or versions.tables_home(spark, data_dir), job)


def stage_tables(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Write the six staging tables and publish them by name."""
    base = _version(spark, data_dir, home, "staging")
    return versions.publish(_stage(spark, Workforce(spark, data_dir), base), base)


def published_views(w: Workforce) -> dict[str, DataFrame]:
    return {
        "v_salary_gap_analysis": analyses.salary_gap_staged(w.roster, w.salary_benchmarks),
        "v_succession_risk_scoring": analyses.market_succession_risk(w.roster, w.vacancy_benchmarks),
    }


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.register_views(spark, published_views(Workforce(spark, data_dir)))


def star_tables(w: Workforce) -> dict[str, DataFrame]:
    return {
        "fact_employees": w.roster,
        "fact_market_vacancies": w.postings,
        "dim_soc_taxonomy": w.occupation_dim,
        "dim_regions": w.region_dim,
        "dim_ashe_salary": w.salary_benchmarks,
        "dim_labor_supply": w.supply_benchmarks,
        "dim_extracted_skills": w.skill_profiles,
    }


def export_star_schema(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Replace the seven tables of the star schema under ``home``; return their row counts."""
    base = _version(spark, data_dir, home, "star")
    return versions.publish(catalog.write_tables(spark, star_tables(Workforce(spark, data_dir)), base, partitions=STAR_PARTITIONS), base)


# Reports ---------------------------------------------------------------------


def report_queries(w: Workforce) -> dict[str, DataFrame]:
    return {
        "Salary Gap Analysis": analyses.salary_gap(w.roster, w.occupation_dim, w.salary_benchmarks),
        "Succession & Retirement Risk Scoring": analyses.succession_risk(w.roster, w.occupation_dim),
        "Market Vacancy Demand": analyses.vacancy_demand(w.postings, w.occupation_dim),
        "Skills Mismatch Analysis": analyses.skill_prevalence(w.roster),
        "Skills Gap Analysis": skills.skills_gap(w.roster, w.skill_profiles),
    }


def _export_reports(spark: SparkSession, w: Workforce, base: str) -> DataFrame:
    """Write each report as a headed CSV dataset named after it, rows in the report's order."""
    reports = report_queries(w)
    paths = {name: f"{base}/reports/{name}" for name in reports}
    catalog.run_concurrently(
        [lambda df=df, path=paths[name]: files.write_table(df, path, replace=True) for name, df in reports.items()]
    )
    counts = []
    for name, df in reports.items():
        path = paths[name]
        counts.append(
            files.read_csv_table(spark, path, df.schema)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("report_name"), "row_count")
        )
    out = counts[0]
    for f in counts[1:]:
        out = out.unionByName(f)
    return out


def export_reports(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Replace the five reports under ``home``; return their row counts."""
    base = _version(spark, data_dir, home, "reports")
    return versions.publish(_export_reports(spark, Workforce(spark, data_dir), base), base)


# Verification ----------------------------------------------------------------


def _verify(w: StagedWorkforce) -> DataFrame:
    non_empty = [
        w.staged(name)
        .agg(F.count(F.lit(1)).cast("double").alias("observed"))
        .select(
            F.lit(f"non_empty:{name}").alias("check_name"),
            "observed",
            (F.col("observed") > 0).alias("passed"),
            F.lit("error").alias("severity"),
        )
        for name in STAGING_TABLES
    ]
    kpis = quality.check_kpis(kpi_metrics(w)).select(
        F.col("kpi").alias("check_name"), "observed", "passed", "severity"
    )
    out = non_empty[0]
    for f in non_empty[1:] + [kpis]:
        out = out.unionByName(f)
    return out


def summary_tables(w: Workforce) -> dict[str, DataFrame]:
    """The summaries produced alongside verification."""
    views = published_views(w)
    return {
        "category_gap_summary": analyses.category_gap_summary(views["v_salary_gap_analysis"]),
        "top_risk_roles": analyses.top_risk_roles(views["v_succession_risk_scoring"]),
        "top_skill_profiles": analyses.top_skill_profiles(w.skill_profiles),
    }


def verify_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging tables apart from the published ones, then check them and the KPI targets; one row per check.

    Raises :class:`VerificationError` if a check of severity error fails.
    """
    base = run_folder(spark, "verify")
    staging = f"{base}/staging"
    catalog.write_tables(spark, staging_inputs(Workforce(spark, data_dir)), staging)
    _write_facts(spark, StagedWorkforce(spark, data_dir, staging), f"{base}/facts")
    w = ReducedWorkforce(spark, data_dir, staging, f"{base}/facts")
    files.write_table(_verify(w), f"{base}/verification", fmt="parquet", replace=True)
    checks = spark.read.parquet(f"{base}/verification")
    require_passed(checks)
    catalog.write_tables(spark, summary_tables(w), f"{base}/summaries", replace=True)
    return checks


def require_passed(checks: DataFrame) -> None:
    """Raise :class:`VerificationError` if any error-severity check failed."""
    failed = checks.filter((F.col("severity") == "error") & ~F.coalesce(F.col("passed"), F.lit(False)))
    names = [r.check_name for r in failed.select("check_name").limit(100).collect()]
    if names:
        raise VerificationError(f"failed checks: {', '.join(names)}")


def workforce_full_refresh(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Rebuild everything from the raw tables and list what was written.

    Order: staging tables, views, star schema, verification (stopping on an
    error), reports. Returns one row per artifact with its row count.
    """
    base = _version(spark, data_dir, home, "refresh")
    staged = _stage(spark, Workforce(spark, data_dir), base)
    facts = _write_facts(spark, StagedWorkforce(spark, data_dir, f"{base}/staging"), f"{base}/star")
    w = ReducedWorkforce(spark, data_dir, f"{base}/staging", f"{base}/star")
    views = catalog.register_views(spark, published_views(w))
    dimensions = {name: table for name, table in star_tables(w).items() if name.startswith("dim_")}
    star = facts.unionByName(catalog.write_tables(spark, dimensions, f"{base}/star"))
    checks = _verify(w)
    files.write_table(checks, f"{base}/verification", fmt="parquet", replace=True)
    require_passed(spark.read.parquet(f"{base}/verification"))
    catalog.write_tables(spark, summary_tables(w), f"{base}/summaries", replace=True)
    reports = _export_reports(spark, w, base)
    parts = [
        staged.select(F.lit("staging table").alias("artifact_kind"), F.col("table_name").alias("artifact_name"), "row_count"),
        views.select(F.lit("view").alias("artifact_kind"), F.col("view_name").alias("artifact_name"), "row_count"),
        star.select(F.lit("star table").alias("artifact_kind"), F.col("table_name").alias("artifact_name"), "row_count"),
        reports.select(F.lit("report").alias("artifact_kind"), F.col("report_name").alias("artifact_name"), "row_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return versions.publish(out, base)


# Benchmarks ------------------------------------------------------------------


def refresh_benchmarks(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Replace the three regional benchmark tables and land the regional-index observations."""
    w = Workforce(spark, data_dir)
    base = _version(spark, data_dir, home, "benchmarks")
    counts = catalog.write_tables(
        spark,
        {"ashe_salaries": w.salary_benchmarks, "vacancies": w.vacancy_benchmarks, "labor_supply": w.supply_benchmarks},
        base,
    )
    files.write_table(responses.unnest_observations(w.stat_responses), f"{base}/regional_index", fmt="parquet")
    return versions.publish(counts, base)


# The same results stated in SQL (DuckDB dialect) ------------------------------


def _count_rows(label_sql: str, source: str) -> str:
    return f"SELECT {label_sql}, count(*) AS row_count FROM ({source}) t"


def _result_sql() -> dict[str, str]:
    from talentlens.operators.analyses import (
        MARKET_SUCCESSION_RISK_SQL,
        SALARY_GAP_SQL,
        SALARY_GAP_STAGED_SQL,
        SKILL_PREVALENCE_SQL,
        SUCCESSION_RISK_SQL,
        VACANCY_DEMAND_SQL,
    )
    from talentlens.operators.benchmarks import SALARY_BENCHMARKS_SQL, SUPPLY_BENCHMARKS_SQL, VACANCY_BENCHMARKS_SQL
    from talentlens.operators.current import CURRENT_POSTINGS_SQL, CURRENT_ROSTER_SQL
    from talentlens.operators.quality import CHECK_KPIS_SQL
    from talentlens.operators.skills import SKILLS_GAP_SQL

    staging = {
        "stg_internal_workforce": "SELECT * FROM employees",
        "stg_adzuna_vacancies": "SELECT * FROM job_postings",
        "stg_ons_ashe": SALARY_BENCHMARKS_SQL,
        "stg_ons_vacancies": VACANCY_BENCHMARKS_SQL,
        "stg_ons_labor_supply": SUPPLY_BENCHMARKS_SQL,
        "stg_extracted_skills": "SELECT * FROM job_descriptions",
    }
    views = {"v_salary_gap_analysis": SALARY_GAP_STAGED_SQL, "v_succession_risk_scoring": MARKET_SUCCESSION_RISK_SQL}
    star = {
        "fact_employees": CURRENT_ROSTER_SQL,
        "fact_market_vacancies": CURRENT_POSTINGS_SQL,
        "dim_soc_taxonomy": "SELECT * FROM occupations",
        "dim_regions": "SELECT * FROM region_factors",
        "dim_ashe_salary": SALARY_BENCHMARKS_SQL,
        "dim_labor_supply": SUPPLY_BENCHMARKS_SQL,
        "dim_extracted_skills": "SELECT * FROM job_descriptions",
    }
    reports = {
        "Salary Gap Analysis": SALARY_GAP_SQL,
        "Succession & Retirement Risk Scoring": SUCCESSION_RISK_SQL,
        "Market Vacancy Demand": VACANCY_DEMAND_SQL,
        "Skills Mismatch Analysis": SKILL_PREVALENCE_SQL,
        "Skills Gap Analysis": SKILLS_GAP_SQL,
    }
    benchmarks = {"ashe_salaries": SALARY_BENCHMARKS_SQL, "vacancies": VACANCY_BENCHMARKS_SQL, "labor_supply": SUPPLY_BENCHMARKS_SQL}

    def union(items, label):
        return "\nUNION ALL\n".join(_count_rows(f"'{n.replace(chr(39), chr(39) * 2)}' AS {label}", sql) for n, sql in items.items())

    def kind(items, k):
        return "\nUNION ALL\n".join(
            _count_rows(f"'{k}' AS artifact_kind, '{n}' AS artifact_name", sql) for n, sql in items.items()
        )

    non_empty = "\nUNION ALL\n".join(
        f"SELECT 'non_empty:{n}' AS check_name, CAST(count(*) AS DOUBLE) AS observed, count(*) > 0 AS passed, "
        f"'error' AS severity FROM ({sql}) t"
        for n, sql in staging.items()
    )
    return {
        "stage_tables": union(staging, "table_name"),
        "register_views": union(views, "view_name"),
        "export_star_schema": union(star, "table_name"),
        "export_reports": union(reports, "report_name"),
        "refresh_benchmarks": union(benchmarks, "table_name"),
        "workforce_full_refresh": "\nUNION ALL\n".join(
            [kind(staging, "staging table"), kind(views, "view"), kind(star, "star table"), kind(reports, "report")]
        ),
        "verify_database": non_empty
        + "\nUNION ALL\n"
        + f"SELECT kpi AS check_name, observed, passed, severity FROM ({CHECK_KPIS_SQL}) k",
    }


_SQL = _result_sql()
STAGE_TABLES_SQL = _SQL["stage_tables"]
REGISTER_VIEWS_SQL = _SQL["register_views"]
EXPORT_STAR_SCHEMA_SQL = _SQL["export_star_schema"]
EXPORT_REPORTS_SQL = _SQL["export_reports"]
REFRESH_BENCHMARKS_SQL = _SQL["refresh_benchmarks"]
WORKFORCE_FULL_REFRESH_SQL = _SQL["workforce_full_refresh"]
VERIFY_DATABASE_SQL = _SQL["verify_database"]
