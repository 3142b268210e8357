"""The workforce reports: pay gaps, succession risk, market demand, skills held.

Each report aggregates the (large) fact first, on keys that include every
join key, and only then joins the (small, size-checked, broadcast) lookup
side, so one shuffle of partially aggregated rows carries the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions.columns import count_where, round_half_away, safe_ratio

from talentlens.operators.benchmarks import (
    NATIONAL_REGION,
    SALARY_BENCHMARKS_SQL,
    VACANCY_BENCHMARKS_SQL,
)
from talentlens.operators.current import CURRENT_POSTINGS_SQL, CURRENT_ROSTER_SQL
from talentlens.operators.dimensions import OCCUPATION_DIM_SQL
from talentlens.operators.sql_text import round_sql

NO_SUCCESSOR = "No Successor"
RETIREMENT_AGE = 55  # "retires within five years"
SUCCESSION_AGE = 50  # age from which a missing successor is critical

# Weights of the 50/50 succession score and the 40/40/20 market score.
SUCCESSION_WEIGHTS = (0.5, 0.5)
MARKET_WEIGHTS = (0.4, 0.4, 0.2)
VACANCY_PRESSURE_DIVISOR = 150.0
VACANCY_PRESSURE_CAP = 100.0

# Skills whose holders are counted per role, with their output column.
WATCHED_SKILLS = (
    ("has_python", "Python"),
    ("has_react", "React"),
    ("has_scada", "SCADA"),
    ("has_nmc_pin", "NMC Pin"),
    ("has_aws", "AWS"),
    ("has_autocad", "AutoCAD"),
)


def _pay_groups(roster: DataFrame) -> DataFrame:
    """Headcount and exact integer pay total per occupation, title and region."""
    return roster.groupBy("soc_code", "job_title", "region").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("salary").alias("salary_total"),
    )


def salary_gap(roster: DataFrame, occupation_dim: DataFrame, salary_benchmarks: DataFrame) -> DataFrame:
    """Headcount, mean pay and gap to the market median; worst gap first."""
    groups = _pay_groups(roster)
    occ = occupation_dim.select("soc_code", "category")
    bench = salary_benchmarks.select("soc_code", "region", "median_salary")
    m = F.col("salary_total") / F.col("employee_count")
    b = F.col("median_salary")
    return (
        groups.join(occ, "soc_code")
        .join(bench, ["soc_code", "region"])
        .select(
            "soc_code",
            "job_title",
            "category",
            "region",
            "employee_count",
            round_half_away(m).alias("avg_internal_salary"),
            b.alias("ons_median_salary"),
            round_half_away(m - b).alias("salary_difference"),
            round_half_away(safe_ratio(m - b, b) * F.lit(100.0), 1).alias("salary_gap_percentage"),
        )
        .orderBy("salary_gap_percentage", "soc_code", "job_title", "region")
    )


def salary_gap_staged(roster: DataFrame, salary_benchmarks: DataFrame) -> DataFrame:
    """Salary gap with the mean rounded first and category from the benchmark."""
    groups = _pay_groups(roster).select(
        "soc_code",
        "job_title",
        "region",
        "employee_count",
        round_half_away(F.col("salary_total") / F.col("employee_count")).alias("avg_internal_salary"),
    )
    bench = salary_benchmarks.select("soc_code", "region", "category", "median_salary")
    a = F.col("avg_internal_salary")
    b = F.col("median_salary")
    return groups.join(bench, ["soc_code", "region"]).select(
        "soc_code",
        "job_title",
        "category",
        "region",
        "employee_count",
        "avg_internal_salary",
        b.alias("ons_median_salary"),
        (a - b).alias("salary_difference"),
        round_half_away(safe_ratio(a - b, b) * F.lit(100.0), 1).alias("salary_gap_percentage"),
    )


def _risk_counts(roster: DataFrame) -> DataFrame:
    """Headcount, staff aged 55+ and staff aged 50+ without a successor per role."""
    age = F.col("age")
    return roster.groupBy("soc_code", "job_title").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(age >= RETIREMENT_AGE).alias("c55"),
        count_where((age >= SUCCESSION_AGE) & (F.col("succession_readiness") == NO_SUCCESSOR)).alias("ns"),
    )


def _pct(count: str) -> F.Column:
    return F.col(count) * F.lit(100) / F.col("n")


def succession_risk(roster: DataFrame, occupation_dim: DataFrame) -> DataFrame:
    """Retirement share, successor gaps and a 50/50 risk score per role; highest first."""
    w_retire, w_successor = SUCCESSION_WEIGHTS
    occ = occupation_dim.select("soc_code", "category")
    return (
        _risk_counts(roster)
        .join(occ, "soc_code")
        .select(
            "soc_code",
            "job_title",
            "category",
            F.col("n").alias("total_employees"),
            F.col("c55").alias("retirement_risk_count_5yr"),
            round_half_away(_pct("c55"), 1).alias("retirement_risk_pct"),
            F.col("ns").alias("critical_no_successor_count"),
            round_half_away(F.lit(w_retire) * _pct("c55") + F.lit(w_successor) * _pct("ns"), 1).alias(
                "composite_succession_risk_score"
            ),
        )
        .orderBy(F.desc("composite_succession_risk_score"), "soc_code", "job_title")
    )


def national_vacancy_pressure(vacancy_benchmarks: DataFrame) -> DataFrame:
    """National vacancies and mean growth rate per occupation."""
    return (
        vacancy_benchmarks.filter(F.col("region") == NATIONAL_REGION)
        .groupBy("soc_code")
        .agg(F.sum("vacancies_2024").alias("v"), F.avg("growth_rate").alias("g"))
    )


def market_succession_risk(roster: DataFrame, vacancy_benchmarks: DataFrame) -> DataFrame:
    """40/40/20 risk score adding capped national vacancy pressure per role.

    The score is NULL for a role without a vacancy benchmark rather than
    scored as if the capped term were at its maximum.
    """
    w_retire, w_successor, w_vacancy = MARKET_WEIGHTS
    pressure = national_vacancy_pressure(vacancy_benchmarks)
    r = round_half_away(_pct("c55"), 1)
    v = F.col("v")
    capped = F.least(v / F.lit(VACANCY_PRESSURE_DIVISOR), F.lit(VACANCY_PRESSURE_CAP))
    score = F.when(
        v.isNotNull(),
        round_half_away(F.lit(w_retire) * r + F.lit(w_successor) * _pct("ns") + F.lit(w_vacancy) * capped, 1),
    )
    return (
        _risk_counts(roster)
        .join(pressure, "soc_code", "left")
        .select(
            "soc_code",
            "job_title",
            F.col("n").alias("total_employees"),
            F.col("c55").alias("age_55_plus_count"),
            r.alias("pct_retirement_risk_5yr"),
            F.col("ns").alias("critical_no_successor_count"),
            v.alias("national_vacancies_2024"),
            round_half_away(F.col("g") * F.lit(100.0), 1).alias("vacancy_growth_pct"),
            score.alias("composite_risk_score"),
        )
    )


def vacancy_demand(postings: DataFrame, occupation_dim: DataFrame) -> DataFrame:
    """Posting count and mean advertised pay bounds per occupation and region."""
    regional = postings.filter(F.col("region").isNotNull() & (F.col("region") != NATIONAL_REGION))
    groups = regional.groupBy("soc_code", "region").agg(
        F.count(F.lit(1)).alias("active_postings_count"),
        F.avg("salary_min").alias("min_mean"),
        F.avg("salary_max").alias("max_mean"),
    )
    occ = occupation_dim.select("soc_code", "soc_title", "category")
    return (
        groups.join(occ, "soc_code")
        .select(
            "soc_code",
            "soc_title",
            "category",
            "region",
            "active_postings_count",
            round_half_away(F.col("min_mean")).alias("avg_market_min_salary"),
            round_half_away(F.col("max_mean")).alias("avg_market_max_salary"),
        )
        .orderBy(F.desc("active_postings_count"), "soc_code", "region")
    )


def skill_prevalence(roster: DataFrame, watched=WATCHED_SKILLS) -> DataFrame:
    """Per role, staff count and holders of each watched skill (substring, any case)."""
    lowered = F.lower(F.col("skills"))
    counts = [count_where(F.instr(lowered, F.lit(term.lower())) > 0).alias(name) for name, term in watched]
    return roster.groupBy("soc_code", "job_title").agg(F.count(F.lit(1)).alias("total_staff"), *counts)


def category_gap_summary(staged_gaps: DataFrame) -> DataFrame:
    """Per category: gap rows and unweighted means of the staged gap metrics."""
    return (
        staged_gaps.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("emp_count"),
            round_half_away(F.avg("avg_internal_salary")).alias("avg_internal"),
            round_half_away(F.avg("ons_median_salary")).alias("avg_ons_median"),
            round_half_away(F.avg("salary_difference")).alias("avg_diff"),
            round_half_away(F.avg("salary_gap_percentage"), 1).alias("avg_gap_pct"),
        )
        .orderBy("avg_gap_pct", "category")
    )


def top_risk_roles(market_risk: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` roles with the highest market-adjusted score, NULL last."""
    return (
        market_risk.orderBy(F.desc_nulls_last("composite_risk_score"), "soc_code", "job_title")
        .limit(k)
        .select(
            "soc_code",
            "job_title",
            "total_employees",
            "pct_retirement_risk_5yr",
            "critical_no_successor_count",
            "composite_risk_score",
        )
    )


def top_skill_profiles(profiles: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` job-description profiles with the most extracted skills."""
    return profiles.orderBy(F.desc("skills_count"), "jd_id").limit(k).select(
        "jd_id", "soc_code", "job_title", "skills_count", "extracted_skills"
    )


# The same results stated in SQL (DuckDB dialect) ------------------------------

_PAY_GROUPS_SQL = f"""
  SELECT soc_code, job_title, region, count(*) AS employee_count,
    sum(salary) / count(*) AS m
  FROM ({CURRENT_ROSTER_SQL}) e GROUP BY soc_code, job_title, region
"""

SALARY_GAP_SQL = f"""
SELECT g.soc_code, g.job_title, o.category, g.region, g.employee_count,
  {round_sql("g.m")} AS avg_internal_salary,
  b.median_salary AS ons_median_salary,
  {round_sql("(g.m - b.median_salary)")} AS salary_difference,
  {round_sql("((g.m - b.median_salary) / b.median_salary * 100.0::DOUBLE)", 1)} AS salary_gap_percentage
FROM ({_PAY_GROUPS_SQL}) g
JOIN ({OCCUPATION_DIM_SQL}) o ON o.soc_code = g.soc_code
JOIN ({SALARY_BENCHMARKS_SQL}) b ON b.soc_code = g.soc_code AND b.region = g.region
"""

SALARY_GAP_STAGED_SQL = f"""
SELECT soc_code, job_title, category, region, employee_count, a AS avg_internal_salary,
  median_salary AS ons_median_salary, a - median_salary AS salary_difference,
  {round_sql("((a - median_salary) / median_salary * 100.0::DOUBLE)", 1)} AS salary_gap_percentage
FROM (
  SELECT g.soc_code, g.job_title, b.category, g.region, g.employee_count,
    {round_sql("g.m")} AS a, b.median_salary
  FROM ({_PAY_GROUPS_SQL}) g
  JOIN ({SALARY_BENCHMARKS_SQL}) b ON b.soc_code = g.soc_code AND b.region = g.region) t
"""

_RISK_COUNTS_SQL = f"""
  SELECT soc_code, job_title, count(*) AS n,
    count(*) FILTER (WHERE age >= 55) AS c55,
    count(*) FILTER (WHERE age >= 50 AND succession_readiness = 'No Successor') AS ns
  FROM ({CURRENT_ROSTER_SQL}) e GROUP BY soc_code, job_title
"""

SUCCESSION_RISK_SQL = f"""
SELECT c.soc_code, c.job_title, o.category, c.n AS total_employees,
  c.c55 AS retirement_risk_count_5yr,
  {round_sql("(c.c55 * 100 / c.n)", 1)} AS retirement_risk_pct,
  c.ns AS critical_no_successor_count,
  {round_sql("(0.5::DOUBLE * (c.c55 * 100 / c.n) + 0.5::DOUBLE * (c.ns * 100 / c.n))", 1)}
    AS composite_succession_risk_score
FROM ({_RISK_COUNTS_SQL}) c JOIN ({OCCUPATION_DIM_SQL}) o ON o.soc_code = c.soc_code
"""

MARKET_SUCCESSION_RISK_SQL = f"""
SELECT soc_code, job_title, n AS total_employees, c55 AS age_55_plus_count,
  r AS pct_retirement_risk_5yr, ns AS critical_no_successor_count,
  v AS national_vacancies_2024,
  {round_sql("(g * 100.0::DOUBLE)", 1)} AS vacancy_growth_pct,
  CASE WHEN v IS NULL THEN NULL ELSE
    {round_sql("(0.4::DOUBLE * r + 0.4::DOUBLE * (ns * 100 / n) + 0.2::DOUBLE * least(v / 150.0::DOUBLE, 100.0::DOUBLE))", 1)}
  END AS composite_risk_score
FROM (
  SELECT c.*, {round_sql("(c.c55 * 100 / c.n)", 1)} AS r, p.v, p.g
  FROM ({_RISK_COUNTS_SQL}) c
  LEFT JOIN (SELECT soc_code, CAST(sum(vacancies_2024) AS BIGINT) AS v, avg(growth_rate) AS g
             FROM ({VACANCY_BENCHMARKS_SQL}) vb WHERE region = 'United Kingdom' GROUP BY soc_code) p
  ON p.soc_code = c.soc_code) t
"""

VACANCY_DEMAND_SQL = f"""
SELECT p.soc_code, o.soc_title, o.category, p.region,
  count(*) AS active_postings_count,
  {round_sql("avg(p.salary_min)")} AS avg_market_min_salary,
  {round_sql("avg(p.salary_max)")} AS avg_market_max_salary
FROM ({CURRENT_POSTINGS_SQL}) p JOIN ({OCCUPATION_DIM_SQL}) o ON o.soc_code = p.soc_code
WHERE p.region IS NOT NULL AND p.region <> 'United Kingdom'
GROUP BY p.soc_code, o.soc_title, o.category, p.region
"""

SKILL_PREVALENCE_SQL = f"""
SELECT soc_code, job_title, count(*) AS total_staff,
  {", ".join(f"count(*) FILTER (WHERE contains(lower(skills), '{t.lower()}')) AS {n}" for n, t in WATCHED_SKILLS)}
FROM ({CURRENT_ROSTER_SQL}) e GROUP BY soc_code, job_title
"""

CATEGORY_GAP_SUMMARY_SQL = f"""
SELECT category, count(*) AS emp_count,
  {round_sql("avg(avg_internal_salary)")} AS avg_internal,
  {round_sql("avg(ons_median_salary)")} AS avg_ons_median,
  {round_sql("avg(salary_difference)")} AS avg_diff,
  {round_sql("avg(salary_gap_percentage)", 1)} AS avg_gap_pct
FROM ({SALARY_GAP_STAGED_SQL}) s GROUP BY category
"""

TOP_RISK_ROLES_SQL = f"""
SELECT soc_code, job_title, total_employees, pct_retirement_risk_5yr,
  critical_no_successor_count, composite_risk_score
FROM ({MARKET_SUCCESSION_RISK_SQL}) m
ORDER BY composite_risk_score DESC NULLS LAST, soc_code, job_title LIMIT 5
"""
