"""Per-employee derivations: retirement band, pay-model audit, succession watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions.columns import safe_ratio
from talentlens.operators.analyses import MARKET_SUCCESSION_RISK_SQL, NO_SUCCESSOR, SUCCESSION_AGE
from talentlens.operators.benchmarks import NATIONAL_REGION
from talentlens.operators.current import CURRENT_ROSTER_SQL

# Retirement bands by age: High from 58, Medium from 50, else Low.
HIGH_BAND_AGE = 58
MEDIUM_BAND_AGE = 50

# Pay model: location factor by region, market lag by department, tenure
# uplift per year, and the ratio band inside which pay is on-model.
LOCATION_FACTORS = {"London": 1.15, "South East": 1.05}
DEFAULT_LOCATION_FACTOR = 0.98
LAG_FACTORS = {"Digital Services": 0.88}
DEFAULT_LAG_FACTOR = 1.02
TENURE_UPLIFT = 0.015
ON_MODEL_LOW, ON_MODEL_HIGH = 0.96, 1.04

WATCHLIST_THRESHOLD = 20.0


def retirement_band(roster: DataFrame) -> DataFrame:
    """Retirement-risk band from age, beside the band recorded at the last review."""
    band = (
        F.when(F.col("age") >= HIGH_BAND_AGE, F.lit("High"))
        .when(F.col("age") >= MEDIUM_BAND_AGE, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
    return roster.select("employee_id", "age", band.alias("retirement_band"), F.col("retirement_risk").alias("recorded_band"))


def _factor(column: str, table: dict[str, float], default: float) -> F.Column:
    out = F.lit(default)
    for key, value in table.items():
        out = F.when(F.col(column) == key, F.lit(value)).otherwise(out)
    return out


def expected_pay(roster: DataFrame, occupations: DataFrame) -> DataFrame:
    """Model pay, actual-to-model ratio and off-model flag per current employee."""
    base = occupations.select("soc_code", "base_salary")
    model = (
        F.col("base_salary")
        * _factor("region", LOCATION_FACTORS, DEFAULT_LOCATION_FACTOR)
        * (F.lit(1.0) + F.lit(TENURE_UPLIFT) * F.col("tenure_years"))
        * _factor("department", LAG_FACTORS, DEFAULT_LAG_FACTOR)
    )
    ratio = safe_ratio(F.col("salary"), F.col("model_pay"))
    return (
        roster.join(base, "soc_code")
        .select("employee_id", "soc_code", "salary", model.alias("model_pay"))
        .withColumn("pay_ratio", ratio)
        .withColumn("off_model", (F.col("pay_ratio") < ON_MODEL_LOW) | (F.col("pay_ratio") > ON_MODEL_HIGH))
    )


def succession_watchlist(roster: DataFrame, market_risk: DataFrame, threshold: float = WATCHLIST_THRESHOLD) -> DataFrame:
    """Staff aged 50+ without a successor in roles scoring at or above ``threshold``."""
    risky = market_risk.filter(F.col("composite_risk_score") >= threshold).select("soc_code", "job_title", "composite_risk_score")
    critical = roster.filter((F.col("age") >= SUCCESSION_AGE) & (F.col("succession_readiness") == NO_SUCCESSOR))
    return critical.join(risky, ["soc_code", "job_title"]).select(
        "employee_id", "name", "soc_code", "job_title", "age", "composite_risk_score"
    )


# The same results stated in SQL (DuckDB dialect) ------------------------------

RETIREMENT_BAND_SQL = f"""
SELECT employee_id, age,
  CASE WHEN age >= 58 THEN 'High' WHEN age >= 50 THEN 'Medium' ELSE 'Low' END AS retirement_band,
  retirement_risk AS recorded_band
FROM ({CURRENT_ROSTER_SQL}) e
"""

EXPECTED_PAY_SQL = f"""
SELECT employee_id, soc_code, salary, model_pay, salary / model_pay AS pay_ratio,
  (salary / model_pay < 0.96::DOUBLE OR salary / model_pay > 1.04::DOUBLE) AS off_model
FROM (
  SELECT e.employee_id, e.soc_code, e.salary,
    o.base_salary
      * CASE WHEN e.region = 'London' THEN 1.15::DOUBLE WHEN e.region = 'South East' THEN 1.05::DOUBLE ELSE 0.98::DOUBLE END
      * (1.0::DOUBLE + 0.015::DOUBLE * e.tenure_years)
      * CASE WHEN e.department = 'Digital Services' THEN 0.88::DOUBLE ELSE 1.02::DOUBLE END AS model_pay
  FROM ({CURRENT_ROSTER_SQL}) e JOIN occupations o USING (soc_code)) x
"""

SUCCESSION_WATCHLIST_SQL = f"""
SELECT e.employee_id, e.name, e.soc_code, e.job_title, e.age, m.composite_risk_score
FROM ({CURRENT_ROSTER_SQL}) e JOIN ({MARKET_SUCCESSION_RISK_SQL}) m
  ON m.soc_code = e.soc_code AND m.job_title = e.job_title
WHERE e.age >= 50 AND e.succession_readiness = 'No Successor' AND m.composite_risk_score >= 20.0::DOUBLE
"""


# Compa-ratio bands used in pay reviews: below 0.9, 0.9 to 1.1, above 1.1.
COMPA_LOW, COMPA_HIGH = 0.9, 1.1

# Tenure bands in years: label and lower bound (inclusive).
TENURE_BANDS = (("0-2", 0.0), ("2-5", 2.0), ("5-10", 5.0), ("10+", 10.0))


def employee_compa_ratio(roster: DataFrame, salary_benchmarks: DataFrame) -> DataFrame:
    """Each employee's pay over the benchmark median of their occupation and region, with its band."""
    bench = salary_benchmarks.select("soc_code", "region", "median_salary")
    ratio = safe_ratio(F.col("salary"), F.col("median_salary"))
    band = F.when(ratio < COMPA_LOW, F.lit("below")).when(ratio > COMPA_HIGH, F.lit("above")).otherwise(F.lit("within"))
    return roster.join(bench, ["soc_code", "region"]).select(
        "employee_id", "soc_code", "region", "salary", "median_salary", ratio.alias("compa_ratio"), band.alias("pay_band")
    )


def tenure_band(tenure: F.Column) -> F.Column:
    out = F.lit(None).cast("string")
    for label, low in TENURE_BANDS:
        out = F.when(tenure >= low, F.lit(label)).otherwise(out)
    return out


def tenure_pay_curve(roster: DataFrame, salary_benchmarks: DataFrame) -> DataFrame:
    """Mean pay per occupation and tenure band against the national benchmark median."""
    national = salary_benchmarks.filter(F.col("region") == "United Kingdom").select(
            "soc_code", F.col("median_salary").alias("national_median")
        )
    groups = (
        roster.withColumn("tenure_band", tenure_band(F.col("tenure_years")))
        .filter(F.col("tenure_band").isNotNull())
        .groupBy("soc_code", "tenure_band")
        .agg(F.count(F.lit(1)).alias("headcount"), (F.sum("salary") / F.count("salary")).alias("avg_salary"))
    )
    return groups.join(national, "soc_code", "left").select(
        "soc_code",
        "tenure_band",
        "headcount",
        "avg_salary",
        "national_median",
        safe_ratio(F.col("avg_salary"), F.col("national_median")).alias("pay_to_median"),
    )


def _compa_sql() -> str:
    from talentlens.operators.benchmarks import SALARY_BENCHMARKS_SQL

    return f"""
SELECT e.employee_id, e.soc_code, e.region, e.salary, b.median_salary,
  e.salary / b.median_salary AS compa_ratio,
  CASE WHEN e.salary / b.median_salary < 0.9::DOUBLE THEN 'below'
       WHEN e.salary / b.median_salary > 1.1::DOUBLE THEN 'above' ELSE 'within' END AS pay_band
FROM ({CURRENT_ROSTER_SQL}) e JOIN ({SALARY_BENCHMARKS_SQL}) b ON b.soc_code = e.soc_code AND b.region = e.region
"""


def _tenure_sql() -> str:
    from talentlens.operators.benchmarks import SALARY_BENCHMARKS_SQL

    return f"""
SELECT g.soc_code, g.tenure_band, g.headcount, g.avg_salary, n.median_salary AS national_median,
  g.avg_salary / n.median_salary AS pay_to_median
FROM (
  SELECT soc_code, tenure_band, count(*) AS headcount, sum(salary) / count(salary) AS avg_salary FROM (
    SELECT *, CASE WHEN tenure_years >= 10 THEN '10+' WHEN tenure_years >= 5 THEN '5-10'
                   WHEN tenure_years >= 2 THEN '2-5' WHEN tenure_years >= 0 THEN '0-2' END AS tenure_band
    FROM ({CURRENT_ROSTER_SQL}) e) t
  WHERE tenure_band IS NOT NULL GROUP BY soc_code, tenure_band) g
LEFT JOIN (SELECT soc_code, median_salary FROM ({SALARY_BENCHMARKS_SQL}) b WHERE region = 'United Kingdom') n
  ON n.soc_code = g.soc_code
"""


EMPLOYEE_COMPA_RATIO_SQL = _compa_sql()
TENURE_PAY_CURVE_SQL = _tenure_sql()


def regional_pay_dispersion(roster: DataFrame, salary_benchmarks: DataFrame) -> DataFrame:
    """Per occupation, the spread of internal mean pay across regions against the spread of the
    regional benchmark medians (population standard deviations; national row excluded).
    Staff of a region without a benchmark, such as a misspelt one, are left out."""
    regions = salary_benchmarks.filter(F.col("region") != "United Kingdom").select("region").distinct()
    internal = (
        roster.join(regions, "region", "left_semi")
        .groupBy("soc_code", "region")
        .agg((F.sum("salary") / F.count("salary")).alias("m"))
        .groupBy("soc_code")
        .agg(F.count(F.lit(1)).alias("regions_staffed"), F.stddev_pop("m").alias("internal_pay_spread"))
    )
    market = (
        salary_benchmarks.filter(F.col("region") != "United Kingdom")
        .groupBy("soc_code")
        .agg(F.stddev_pop("median_salary").alias("benchmark_pay_spread"))
    )
    return internal.join(market, "soc_code").select(
        "soc_code",
        "regions_staffed",
        "internal_pay_spread",
        "benchmark_pay_spread",
        safe_ratio(F.col("internal_pay_spread"), F.col("benchmark_pay_spread")).alias("spread_ratio"),
    )


def _dispersion_sql() -> str:
    from talentlens.operators.benchmarks import SALARY_BENCHMARKS_SQL

    return f"""
SELECT i.soc_code, i.regions_staffed, i.internal_pay_spread, b.benchmark_pay_spread,
  i.internal_pay_spread / b.benchmark_pay_spread AS spread_ratio
FROM (SELECT soc_code, count(*) AS regions_staffed, stddev_pop(m) AS internal_pay_spread
      FROM (SELECT soc_code, region, sum(salary) / count(salary) AS m FROM ({CURRENT_ROSTER_SQL}) e
            WHERE region IN (SELECT region FROM ({SALARY_BENCHMARKS_SQL}) k WHERE region <> 'United Kingdom')
            GROUP BY soc_code, region) r GROUP BY soc_code) i
JOIN (SELECT soc_code, stddev_pop(median_salary) AS benchmark_pay_spread FROM ({SALARY_BENCHMARKS_SQL}) s
      WHERE region <> 'United Kingdom' GROUP BY soc_code) b ON b.soc_code = i.soc_code
"""


REGIONAL_PAY_DISPERSION_SQL = _dispersion_sql()


def successor_readiness_mix(roster: DataFrame) -> DataFrame:
    """Per department and occupation, how staff aged 50+ split across readiness states.

    NULL readiness forms its own group; ``share`` is the group's fraction of
    the department-and-occupation's staff aged 50+.
    """
    older = roster.filter(F.col("age") >= SUCCESSION_AGE)
    groups = older.groupBy("department", "soc_code", "succession_readiness").agg(F.count(F.lit(1)).alias("staff"))
    totals = older.groupBy("department", "soc_code").agg(F.count(F.lit(1)).alias("_total"))
    return groups.join(totals, ["department", "soc_code"]).select(
        "department", "soc_code", "succession_readiness", "staff", (F.col("staff") / F.col("_total")).alias("share")
    )


SUCCESSOR_READINESS_MIX_SQL = f"""
SELECT g.department, g.soc_code, g.succession_readiness, g.staff, g.staff / t.n AS share
FROM (SELECT department, soc_code, succession_readiness, count(*) AS staff FROM ({CURRENT_ROSTER_SQL}) e
      WHERE age >= 50 GROUP BY department, soc_code, succession_readiness) g
JOIN (SELECT department, soc_code, count(*) AS n FROM ({CURRENT_ROSTER_SQL}) e WHERE age >= 50
      GROUP BY department, soc_code) t ON t.department = g.department AND t.soc_code = g.soc_code
"""


RETIREMENT_AGE = 55


def replacement_outlook(roster: DataFrame, supply: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Staff near retirement beside the labour supply and the vacancies of their occupation and region.

    One row per benchmarked occupation and region, also where nobody works.
    ``candidates_per_vacancy`` sets the unemployed and the year's graduates against the vacancies.
    """
    pair = ["soc_code", "region"]
    staff = roster.groupBy(*pair).agg(F.count("*").alias("staff"), F.count_if(F.col("age") >= RETIREMENT_AGE).alias("staff_55_plus"))
    rows = supply.filter(F.col("region") != NATIONAL_REGION).join(vacancies.select(*pair, "vacancies_2024"), pair).join(staff, pair, "left")
    return rows.select(
        *pair,
        F.coalesce("staff", F.lit(0)).alias("staff"),
        F.coalesce("staff_55_plus", F.lit(0)).alias("staff_55_plus"),
        "unemployed_count",
        "annual_grad_supply",
        "vacancies_2024",
        safe_ratio(F.col("unemployed_count") + F.col("annual_grad_supply"), F.col("vacancies_2024")).alias("candidates_per_vacancy"),
    )
