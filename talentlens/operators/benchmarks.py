"""Regional market benchmarks expanded from national figures.

Each benchmark is the grid of benchmarked occupations (``national_stats``)
by regions (``region_factors``, the national row ``United Kingdom``
included). Both inputs are fixed lookup tables; the grid is built as a
broadcast product after their sizes are checked, and everything after it is
row-wise arithmetic in doubles, truncated to whole numbers as stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens.functions.columns import round_half_away, safe_ratio

from talentlens.operators.dimensions import sector_category
from talentlens.operators.sql_text import round_sql
from talentlens.sources.responses import UNNEST_OBSERVATIONS_SQL

NATIONAL_REGION = "United Kingdom"

# Defaults used when a lookup value is missing.
DEFAULT_MEDIAN_PAY = 40000
DEFAULT_PAY_MULTIPLIER = 1.0
DEFAULT_VACANCIES = 2000
DEFAULT_VACANCY_WEIGHT = 0.1
DEFAULT_VACANCY_TREND = 0.0
DEFAULT_EMPLOYED = 50000
DEFAULT_GRADUATES = 1000
DEFAULT_SUPPLY_SHARE = 0.08
DEFAULT_UNEMPLOYMENT_RATE = 0.02
DEFAULT_RETIREMENT_RATE = 0.15

# Pay model constants: mean-to-median ratio, weeks per year, hours per week.
MEAN_TO_MEDIAN = 1.12
WEEKS_PER_YEAR = 52.0
HOURS_PER_WEEK = 37.5

# Smallest regional vacancy count allocated to any region.
MIN_REGIONAL_VACANCIES = 5



def _grid(national_stats: DataFrame, region_factors: DataFrame, occupations: DataFrame) -> DataFrame:
    """Occupation x region grid with the occupation's title and category."""
    occ = occupations.select(
        "soc_code",
        F.col("official_title").alias("soc_title"),
        sector_category(F.col("soc_code"), F.col("corporate")).alias("category"),
    )
    stats = national_stats.join(occ, "soc_code", "left")
    regions = region_factors
    return stats.crossJoin(regions)


def _trunc_long(c):
    # Casting a double to bigint truncates toward zero.
    return c.cast("bigint")


def recorded_multiplier() -> Column:
    """Regional over national pay by the recorded factors."""
    recorded = F.coalesce(F.col("pay_multiplier"), F.lit(DEFAULT_PAY_MULTIPLIER))
    return F.when(F.col("region") == NATIONAL_REGION, F.lit(1.0)).otherwise(recorded)


def salary_benchmarks(national_stats: DataFrame, region_factors: DataFrame, occupations: DataFrame) -> DataFrame:
    """Median, mean and hourly median pay per occupation and region."""
    grid = _grid(national_stats, region_factors, occupations)
    base = F.coalesce(F.col("median_pay"), F.lit(DEFAULT_MEDIAN_PAY)).cast("double")
    median = _trunc_long(base * recorded_multiplier())
    return (
        grid.select("soc_code", "soc_title", "category", "region", median.alias("median_salary"))
        .withColumn("mean_salary", _trunc_long(F.col("median_salary") * F.lit(MEAN_TO_MEDIAN)))
        .withColumn(
            "hourly_median",
            round_half_away(F.col("median_salary") / F.lit(WEEKS_PER_YEAR) / F.lit(HOURS_PER_WEEK), 2),
        )
    )


def vacancy_benchmarks(
    national_stats: DataFrame, region_factors: DataFrame, sector_rates: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Vacancies per occupation and region this year, back-cast to last year."""
    grid = _grid(national_stats, region_factors, occupations)
    trends = sector_rates.select("category", "vacancy_trend")
    grid = grid.join(trends, "category", "left")
    base = F.coalesce(F.col("vacancies"), F.lit(DEFAULT_VACANCIES))
    weight = F.coalesce(F.col("vacancy_weight"), F.lit(DEFAULT_VACANCY_WEIGHT))
    trend = F.coalesce(F.col("vacancy_trend"), F.lit(DEFAULT_VACANCY_TREND))
    v24 = F.when(F.col("region") == NATIONAL_REGION, base).otherwise(
        F.greatest(F.lit(MIN_REGIONAL_VACANCIES).cast("bigint"), _trunc_long(base.cast("double") * weight))
    )
    return grid.select(
        "soc_code",
        "soc_title",
        "category",
        "region",
        _trunc_long(safe_ratio(v24, F.lit(1.0) + trend)).alias("vacancies_2023"),
        v24.cast("bigint").alias("vacancies_2024"),
        round_half_away(trend, 3).alias("growth_rate"),
    )


def supply_benchmarks(
    national_stats: DataFrame, region_factors: DataFrame, sector_rates: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Employment, unemployment and graduate supply per occupation and region."""
    grid = _grid(national_stats, region_factors, occupations)
    rates = sector_rates.select("category", "unemployment_rate")
    grid = grid.join(rates, "category", "left")
    employed = F.coalesce(F.col("employed"), F.lit(DEFAULT_EMPLOYED))
    grads = F.coalesce(F.col("graduates"), F.lit(DEFAULT_GRADUATES))
    share = F.coalesce(F.col("supply_share"), F.lit(DEFAULT_SUPPLY_SHARE))
    rate = F.coalesce(F.col("unemployment_rate"), F.lit(DEFAULT_UNEMPLOYMENT_RATE))
    national = F.col("region") == NATIONAL_REGION
    employed_count = F.when(national, employed).otherwise(_trunc_long(employed.cast("double") * share))
    grad_supply = F.when(national, grads).otherwise(_trunc_long(grads.cast("double") * share))
    return grid.select(
        "soc_code",
        "soc_title",
        "category",
        "region",
        employed_count.cast("bigint").alias("employed_count"),
        _trunc_long(employed_count.cast("double") * rate).alias("unemployed_count"),
        F.coalesce(F.col("retirement_rate"), F.lit(DEFAULT_RETIREMENT_RATE)).alias("retirement_risk_rate"),
        grad_supply.cast("bigint").alias("annual_grad_supply"),
    )


_GRID_SQL = """
  SELECT n.*, o.official_title AS soc_title,
    CASE WHEN o.soc_code IS NULL THEN NULL
         WHEN o.corporate THEN 'Corporate'
         WHEN starts_with(n.soc_code, '213') OR n.soc_code = '3131' THEN 'Tech'
         WHEN starts_with(n.soc_code, '212') OR n.soc_code IN ('3112', '8124') THEN 'Green Energy'
         ELSE 'Healthcare' END AS category,
    r.*
  FROM national_stats n LEFT JOIN occupations o USING (soc_code) CROSS JOIN region_factors r
"""

SALARY_BENCHMARKS_SQL = f"""
SELECT soc_code, soc_title, category, region, median_salary,
  CAST(trunc(median_salary * 1.12::DOUBLE) AS BIGINT) AS mean_salary,
  {round_sql("(median_salary / 52.0::DOUBLE / 37.5::DOUBLE)", 2)} AS hourly_median
FROM (
  SELECT soc_code, soc_title, category, region,
    CAST(trunc(CAST(coalesce(median_pay, 40000) AS DOUBLE)
      * CASE WHEN region = 'United Kingdom' THEN 1.0::DOUBLE ELSE coalesce(pay_multiplier, 1.0::DOUBLE) END) AS BIGINT) AS median_salary
  FROM ({_GRID_SQL}) g) t
"""

VACANCY_BENCHMARKS_SQL = f"""
SELECT soc_code, soc_title, category, region,
  CAST(trunc(v24 / (1.0::DOUBLE + trend)) AS BIGINT) AS vacancies_2023,
  CAST(v24 AS BIGINT) AS vacancies_2024,
  {round_sql("trend", 3)} AS growth_rate
FROM (
  SELECT g.soc_code, g.soc_title, g.category, g.region,
    coalesce(s.vacancy_trend, 0.0::DOUBLE) AS trend,
    CASE WHEN g.region = 'United Kingdom' THEN coalesce(g.vacancies, 2000)
         ELSE greatest(5, CAST(trunc(coalesce(g.vacancies, 2000) * coalesce(g.vacancy_weight, 0.1::DOUBLE)) AS BIGINT)) END AS v24
  FROM ({_GRID_SQL}) g LEFT JOIN sector_rates s ON s.category = g.category) t
"""

SUPPLY_BENCHMARKS_SQL = f"""
SELECT soc_code, soc_title, category, region,
  CAST(employed_count AS BIGINT) AS employed_count,
  CAST(trunc(employed_count * rate) AS BIGINT) AS unemployed_count,
  retirement_risk_rate,
  CAST(annual_grad_supply AS BIGINT) AS annual_grad_supply
FROM (
  SELECT g.soc_code, g.soc_title, g.category, g.region,
    coalesce(s.unemployment_rate, 0.02::DOUBLE) AS rate,
    coalesce(g.retirement_rate, 0.15::DOUBLE) AS retirement_risk_rate,
    CASE WHEN g.region = 'United Kingdom' THEN coalesce(g.employed, 50000)
         ELSE CAST(trunc(coalesce(g.employed, 50000) * coalesce(g.supply_share, 0.08::DOUBLE)) AS BIGINT) END AS employed_count,
    CASE WHEN g.region = 'United Kingdom' THEN coalesce(g.graduates, 1000)
         ELSE CAST(trunc(coalesce(g.graduates, 1000) * coalesce(g.supply_share, 0.08::DOUBLE)) AS BIGINT) END AS annual_grad_supply
  FROM ({_GRID_SQL}) g LEFT JOIN sector_rates s ON s.category = g.category) t
"""


def benchmark_drift(versions: DataFrame) -> DataFrame:
    """How each occupation's regional median moves from one refresh of the benchmark to the next.

    Repeated rows count once and missing medians are passed over, so a version is compared with
    the last one that had a figure. The first version of each occupation and region has no row.
    """
    known = versions.groupBy("soc_code", "region", "refresh_id").agg(
        F.max("refreshed_at").alias("refreshed_at"), F.max("median_salary").alias("median_salary")
    )
    order = Window.partitionBy("soc_code", "region").orderBy("refreshed_at", "refresh_id")
    change = F.col("median_salary") - F.col("previous_median")
    previous = F.when(F.col("previous_median") != 0, F.col("previous_median"))
    return (
        known.filter("median_salary IS NOT NULL")
        .withColumn("previous_refresh_id", F.lag("refresh_id").over(order))
        .withColumn("previous_median", F.lag("median_salary").over(order))
        .filter("previous_median IS NOT NULL")
        .select(
            "soc_code",
            "region",
            "refresh_id",
            "refreshed_at",
            "previous_refresh_id",
            "previous_median",
            "median_salary",
            change.alias("change"),
            (change / previous * 100).alias("change_pct"),
        )
    )


BENCHMARK_DRIFT_SQL = """
WITH v AS (
  SELECT DISTINCT refresh_id, refreshed_at, soc_code, region, median_salary
  FROM benchmark_versions WHERE median_salary IS NOT NULL),
p AS (
  SELECT *, lag(refresh_id) OVER w AS previous_refresh_id, lag(median_salary) OVER w AS previous_median
  FROM v WINDOW w AS (PARTITION BY soc_code, region ORDER BY refreshed_at, refresh_id))
SELECT soc_code, region, refresh_id, refreshed_at, previous_refresh_id, previous_median, median_salary,
  median_salary - previous_median AS change,
  (median_salary - previous_median)::DOUBLE / nullif(previous_median, 0) * 100 AS change_pct
FROM p WHERE previous_median IS NOT NULL
"""


# Versions of the pay benchmark --------------------------------------------------


def benchmark_changes(new: DataFrame, history: DataFrame) -> DataFrame:
    """The new regional medians beside the last known ones of ``history``, and what became of each.

    A pair of occupation and region is ``new`` when no median was known before,
    ``withdrawn`` when the new version lacks it or its median, else ``changed`` or ``unchanged``.
    """
    known = history.filter("median_salary IS NOT NULL").groupBy("soc_code", "region")
    known = known.agg(F.max_by("median_salary", F.struct("refreshed_at", "refresh_id")).alias("previous_median"))
    both = new.select("soc_code", "region", "median_salary").join(known, ["soc_code", "region"], "full")
    median, previous = F.col("median_salary"), F.col("previous_median")
    status = F.when(previous.isNull(), "new").when(median.isNull(), "withdrawn").when(median == previous, "unchanged").otherwise("changed")
    return both.select("soc_code", "region", "median_salary", "previous_median", status.alias("status"))


# The pay benchmark by a published index -----------------------------------------

EARNINGS_INDEX = "regional_earnings_index"


def regional_index(observations: DataFrame) -> DataFrame:
    """Each region's latest index value over the national one of the same period.

    Of repeated observations, the one published last counts. ``observations`` are
    rows of :func:`talentlens.sources.responses.dated_observations`.
    """
    usable = observations.filter((F.col("dataset") == EARNINGS_INDEX) & (F.col("obs_value") > 0))
    usable = usable.filter("geography IS NOT NULL AND period IS NOT NULL").groupBy("geography", "period")
    values = usable.agg(F.max_by("obs_value", F.struct("fetched_at", "response_id", "place")).alias("value"))
    national = values.filter(F.col("geography") == NATIONAL_REGION).select("period", F.col("value").alias("national"))
    both = values.join(national, "period").groupBy(F.col("geography").alias("region"))
    newest = both.agg(F.max(F.struct("period", (F.col("value") / F.col("national")).alias("ratio"))).alias("n"))
    return newest.select("region", F.col("n")["period"].alias("index_period"), F.col("n")["ratio"].alias("indexed"))


def indexed_pay_benchmarks(national_stats: DataFrame, region_factors: DataFrame, observations: DataFrame) -> DataFrame:
    """Regional median pay by the published earnings index, beside that by the recorded factors.

    Regions that the index lacks keep their recorded factor.
    """
    base = F.coalesce(F.col("median_pay"), F.lit(DEFAULT_MEDIAN_PAY)).cast("double")
    grid = national_stats.crossJoin(region_factors.join(regional_index(observations), "region", "left"))
    multiplier = F.coalesce("indexed", recorded_multiplier())
    return grid.select(
        "soc_code",
        "region",
        "index_period",
        multiplier.alias("multiplier"),
        _trunc_long(base * multiplier).alias("median_salary"),
        _trunc_long(base * recorded_multiplier()).alias("recorded_median"),
    )


INDEXED_PAY_BENCHMARKS_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY response_id) AS place FROM ({UNNEST_OBSERVATIONS_SQL})),
v AS (
  SELECT geography, period, obs_value FROM o JOIN stat_responses r USING (response_id)
  WHERE o.dataset = 'regional_earnings_index' AND obs_value > 0 AND geography IS NOT NULL AND period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY geography, period ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1),
i AS (
  SELECT v.geography AS region, v.period AS index_period, v.obs_value / n.obs_value AS indexed
  FROM v JOIN v n ON n.period = v.period AND n.geography = 'United Kingdom'
  QUALIFY row_number() OVER (PARTITION BY v.geography ORDER BY v.period DESC) = 1)
SELECT soc_code, f.region, index_period,
  coalesce(indexed, CASE WHEN f.region = 'United Kingdom' THEN 1.0::DOUBLE ELSE coalesce(pay_multiplier, 1.0::DOUBLE) END) AS multiplier,
  CAST(trunc(coalesce(median_pay, 40000)::DOUBLE * multiplier) AS BIGINT) AS median_salary, b.median_salary AS recorded_median
FROM national_stats n CROSS JOIN region_factors f LEFT JOIN i ON i.region = f.region
JOIN ({SALARY_BENCHMARKS_SQL}) b USING (soc_code) WHERE b.region = f.region
"""
