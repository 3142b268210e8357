"""Dashboard measures and the tables behind the dashboard visuals.

Measures span several facts (roster, postings, benchmarks). Filters flow
only from the dimensions, so each fact is aggregated on its own to the
grain of the report and the small aggregates are joined afterwards; joining
facts first would multiply rows. Ratios are fractions, 0 on an empty
denominator; a pay gap with one side missing is NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions.columns import count_where, ratio_or_zero, safe_ratio

from talentlens.operators.analyses import NO_SUCCESSOR, RETIREMENT_AGE, SUCCESSION_AGE
from talentlens.operators.benchmarks import SALARY_BENCHMARKS_SQL
from talentlens.operators.current import CURRENT_POSTINGS_SQL, CURRENT_ROSTER_SQL
from talentlens.operators.dimensions import OCCUPATION_DIM_SQL, REGION_DIM_SQL

# Age brackets of the workforce profile: label and lower bound (inclusive).
AGE_BRACKETS = (("<20", None), ("20-29", 20), ("30-39", 30), ("40-49", 40), ("50-59", 50), ("60+", 60))


def _mean(c: str) -> F.Column:
    """Exact mean of an integer column: integer sum over count."""
    return F.sum(c) / F.count(c)


def _aged(age: int) -> F.Column:
    return F.col("age") >= age


def _no_successor() -> F.Column:
    return _aged(SUCCESSION_AGE) & (F.col("succession_readiness") == NO_SUCCESSOR)


def _gap_columns(internal: str, benchmark: str) -> list[F.Column]:
    gap = F.col(internal) - F.col(benchmark)
    return [gap.alias("pay_gap"), safe_ratio(gap, F.col(benchmark)).alias("pay_gap_ratio")]


OCCUPATION_ATTRIBUTES = ("soc_code", "soc_title", "category")
# Columns that reach both the roster and the benchmarks.
PAY_GROUPINGS = ("category", "soc_code", "region")
REGION_ATTRIBUTES = ("region", "country")


def filter_by_dimensions(
    fact: DataFrame,
    filters: Mapping[str, Sequence[str]] | None,
    occupation_dim: DataFrame | None = None,
    region_dim: DataFrame | None = None,
) -> DataFrame:
    """Apply dashboard slicers to one fact.

    A slicer on an occupation attribute (code, title, category) or a region
    attribute (region, country) reaches the fact through its dimension, as a
    semi-join on ``soc_code`` or ``region``. A slicer on any other column
    (department, job title) applies only to facts that carry that column.
    """
    if not filters:
        return fact
    out = fact
    occ = {k: v for k, v in filters.items() if k in OCCUPATION_ATTRIBUTES}
    reg = {k: v for k, v in filters.items() if k in REGION_ATTRIBUTES}
    if occ and occupation_dim is not None and "soc_code" in fact.columns:
        dim = occupation_dim
        for column, values in occ.items():
            dim = dim.filter(F.col(column).isin(*values))
        out = out.join(dim.select("soc_code").distinct(), "soc_code", "left_semi")
    if reg and region_dim is not None and "region" in fact.columns:
        dim = region_dim
        for column, values in reg.items():
            dim = dim.filter(F.col(column).isin(*values))
        out = out.join(dim.select("region").distinct(), "region", "left_semi")
    for column, values in filters.items():
        if column not in OCCUPATION_ATTRIBUTES and column not in REGION_ATTRIBUTES and column in fact.columns:
            out = out.filter(F.col(column).isin(*values))
    return out


def pay_measures(
    roster: DataFrame,
    occupation_dim: DataFrame,
    salary_benchmarks: DataFrame,
    by: Sequence[str] = ("category",),
    filters: Mapping[str, Sequence[str]] | None = None,
    region_dim: DataFrame | None = None,
) -> DataFrame:
    """Mean internal pay, mean benchmark median, gap and relative gap per ``by``.

    ``by`` may hold ``category``, ``soc_code`` and ``region``, which both
    the roster and the benchmarks carry.
    """
    by = list(by)
    unknown = set(by) - set(PAY_GROUPINGS)
    if unknown:
        raise ValueError(f"pay measures group only by {PAY_GROUPINGS}, which both facts carry; got {sorted(unknown)}")
    occ = occupation_dim.select("soc_code", "category")
    staff = filter_by_dimensions(roster, filters, occupation_dim, region_dim).join(occ, "soc_code")
    internal = staff.groupBy(*by).agg(_mean("salary").alias("avg_internal_salary"))
    bench = (
        filter_by_dimensions(salary_benchmarks, filters, occupation_dim, region_dim)
        .groupBy(*by)
        .agg(F.avg("median_salary").alias("avg_benchmark_median"))
    )
    return internal.join(bench, by, "full").select(
        *by, "avg_internal_salary", "avg_benchmark_median", *_gap_columns("avg_internal_salary", "avg_benchmark_median")
    )


def retirement_measures(
    roster: DataFrame,
    by: Sequence[str] = ("department",),
    filters: Mapping[str, Sequence[str]] | None = None,
    occupation_dim: DataFrame | None = None,
    region_dim: DataFrame | None = None,
) -> DataFrame:
    """Headcount, staff aged 55+ and their ratio per ``by``."""
    staff = filter_by_dimensions(roster, filters, occupation_dim, region_dim)
    return (
        staff.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("headcount"), count_where(_aged(RETIREMENT_AGE)).alias("age_55_plus"))
        .withColumn("retirement_ratio", ratio_or_zero(F.col("age_55_plus"), F.col("headcount")))
    )


def succession_measures(
    roster: DataFrame,
    by: Sequence[str] = ("department",),
    filters: Mapping[str, Sequence[str]] | None = None,
    occupation_dim: DataFrame | None = None,
    region_dim: DataFrame | None = None,
) -> DataFrame:
    """Staff aged 50+, those without a successor and the succession gap per ``by``."""
    staff = filter_by_dimensions(roster, filters, occupation_dim, region_dim)
    return (
        staff.groupBy(*by)
        .agg(count_where(_aged(SUCCESSION_AGE)).alias("age_50_plus"), count_where(_no_successor()).alias("no_successor"))
        .withColumn("succession_gap", ratio_or_zero(F.col("no_successor"), F.col("age_50_plus")))
    )


def vacancy_measures(
    postings: DataFrame,
    region_dim: DataFrame,
    by: Sequence[str] = ("region",),
    filters: Mapping[str, Sequence[str]] | None = None,
    occupation_dim: DataFrame | None = None,
) -> DataFrame:
    """Current posting count per ``by`` (posting columns), over postings whose region is in the dimension."""
    known = postings.join(region_dim.select("region").distinct(), "region", "left_semi")
    counts = filter_by_dimensions(known, filters, occupation_dim, region_dim).groupBy(*by)
    return counts.agg(F.count(F.lit(1)).alias("active_postings"))


def workforce_overview(roster: DataFrame, occupation_dim: DataFrame) -> DataFrame:
    """Headcount, mean pay and retirement ratio per category and overall (category NULL)."""
    occ = occupation_dim.select("soc_code", "category")
    return (
        roster.join(occ, "soc_code")
        .rollup("category")
        .agg(
            F.count(F.lit(1)).alias("headcount"),
            _mean("salary").alias("avg_salary"),
            count_where(_aged(RETIREMENT_AGE)).alias("age_55_plus"),
        )
        .select(
            "category", "headcount", "avg_salary", ratio_or_zero(F.col("age_55_plus"), F.col("headcount")).alias("retirement_ratio")
        )
    )


def age_brackets(roster: DataFrame) -> DataFrame:
    """Headcount per age bracket; every bracket appears, empty ones with 0.

    One global aggregate counts all brackets in a single pass; the counts
    are then turned into rows.
    """
    counts = []
    bounds = [b for _, b in AGE_BRACKETS[1:]]
    for i, (label, low) in enumerate(AGE_BRACKETS):
        high = bounds[i] if i < len(bounds) else None
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("age") >= low)
        if high is not None:
            cond = cond & (F.col("age") < high)
        counts.append(F.struct(F.lit(label).alias("age_bracket"), count_where(cond).alias("headcount")))
    return roster.agg(F.array(*counts).alias("b")).select(F.inline("b"))


def department_summary(roster: DataFrame) -> DataFrame:
    """Headcount, mean age and succession gap per department."""
    return (
        roster.groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("headcount"),
            _mean("age").alias("avg_age"),
            count_where(_aged(SUCCESSION_AGE)).alias("a50"),
            count_where(_no_successor()).alias("ns"),
        )
        .select("department", "headcount", "avg_age", ratio_or_zero(F.col("ns"), F.col("a50")).alias("succession_gap"))
    )


def regional_audit(
    roster: DataFrame,
    postings: DataFrame,
    region_dim: DataFrame,
    salary_benchmarks: DataFrame,
    filters: Mapping[str, Sequence[str]] | None = None,
    occupation_dim: DataFrame | None = None,
) -> DataFrame:
    """Per region of the dimension: posting count beside internal-versus-benchmark pay."""

    def sliced(fact: DataFrame) -> DataFrame:
        return filter_by_dimensions(fact, filters, occupation_dim, region_dim)

    regions = sliced(region_dim.select("region"))
    posts = sliced(postings).groupBy("region").agg(F.count(F.lit(1)).alias("active_postings"))
    internal = sliced(roster).groupBy("region").agg(_mean("salary").alias("avg_internal_salary"))
    bench = sliced(salary_benchmarks).groupBy("region").agg(F.avg("median_salary").alias("avg_benchmark_median"))
    return (
        regions.join(posts, "region", "left")
        .join(internal, "region", "left")
        .join(bench, "region", "left")
        .select(
            "region",
            F.coalesce(F.col("active_postings"), F.lit(0).cast("bigint")).alias("active_postings"),
            "avg_internal_salary",
            "avg_benchmark_median",
            *_gap_columns("avg_internal_salary", "avg_benchmark_median"),
        )
    )


def role_pay_comparison(
    roster: DataFrame,
    occupation_dim: DataFrame,
    salary_benchmarks: DataFrame,
    filters: Mapping[str, Sequence[str]] | None = None,
    region_dim: DataFrame | None = None,
) -> DataFrame:
    """Per occupation: internal mean pay against the benchmark median, below-market flag.

    Slicing by region restricts both the staff and the benchmark rows;
    slicing by category restricts the occupations listed.
    """

    def sliced(fact: DataFrame) -> DataFrame:
        return filter_by_dimensions(fact, filters, occupation_dim, region_dim)

    internal = sliced(roster).groupBy("soc_code").agg(_mean("salary").alias("avg_internal_salary"))
    bench = sliced(salary_benchmarks).groupBy("soc_code").agg(F.avg("median_salary").alias("avg_benchmark_median"))
    return (
        sliced(occupation_dim).join(internal, "soc_code", "left")
        .join(bench, "soc_code", "left")
        .select(
            "soc_code",
            "soc_title",
            "category",
            "avg_internal_salary",
            "avg_benchmark_median",
            *_gap_columns("avg_internal_salary", "avg_benchmark_median"),
            (F.col("avg_internal_salary") < F.col("avg_benchmark_median")).alias("below_market"),
        )
    )


def risk_matrix(roster: DataFrame) -> DataFrame:
    """Department > job title hierarchy with subtotals and a grand total.

    ``level`` is the grouping id: 0 for department and title, 1 for a
    department subtotal, 3 for the grand total.
    """
    return (
        roster.rollup("department", "job_title")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.count(F.lit(1)).alias("headcount"),
            count_where(_aged(RETIREMENT_AGE)).alias("c55"),
            count_where(_aged(SUCCESSION_AGE)).alias("a50"),
            count_where(_no_successor()).alias("ns"),
        )
        .select(
            "department",
            "job_title",
            "level",
            "headcount",
            ratio_or_zero(F.col("c55"), F.col("headcount")).alias("retirement_ratio"),
            ratio_or_zero(F.col("ns"), F.col("a50")).alias("succession_gap"),
        )
    )


# The same results stated in SQL (DuckDB dialect) ------------------------------

_R = f"({CURRENT_ROSTER_SQL})"
_NS = "age >= 50 AND succession_readiness = 'No Successor'"


def _ratio0(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif({den}, 0), 0.0::DOUBLE)"


PAY_MEASURES_SQL = f"""
SELECT coalesce(i.category, b.category) AS category, i.avg_internal_salary, b.avg_benchmark_median,
  i.avg_internal_salary - b.avg_benchmark_median AS pay_gap,
  (i.avg_internal_salary - b.avg_benchmark_median) / b.avg_benchmark_median AS pay_gap_ratio
FROM (SELECT o.category, sum(e.salary) / count(e.salary) AS avg_internal_salary
      FROM {_R} e JOIN ({OCCUPATION_DIM_SQL}) o USING (soc_code) GROUP BY o.category) i
FULL OUTER JOIN (SELECT category, avg(median_salary) AS avg_benchmark_median
                 FROM ({SALARY_BENCHMARKS_SQL}) s GROUP BY category) b ON b.category = i.category
"""

RETIREMENT_MEASURES_SQL = f"""
SELECT department, count(*) AS headcount, count(*) FILTER (WHERE age >= 55) AS age_55_plus,
  {_ratio0("count(*) FILTER (WHERE age >= 55)", "count(*)")} AS retirement_ratio
FROM {_R} e GROUP BY department
"""

SUCCESSION_MEASURES_SQL = f"""
SELECT department, count(*) FILTER (WHERE age >= 50) AS age_50_plus,
  count(*) FILTER (WHERE {_NS}) AS no_successor,
  {_ratio0(f"count(*) FILTER (WHERE {_NS})", "count(*) FILTER (WHERE age >= 50)")} AS succession_gap
FROM {_R} e GROUP BY department
"""

VACANCY_MEASURES_SQL = f"""
SELECT p.region, count(*) AS active_postings
FROM ({CURRENT_POSTINGS_SQL}) p JOIN ({REGION_DIM_SQL}) r ON r.region = p.region GROUP BY p.region
"""

WORKFORCE_OVERVIEW_SQL = f"""
SELECT o.category, count(*) AS headcount, sum(e.salary) / count(e.salary) AS avg_salary,
  {_ratio0("count(*) FILTER (WHERE e.age >= 55)", "count(*)")} AS retirement_ratio
FROM {_R} e JOIN ({OCCUPATION_DIM_SQL}) o USING (soc_code) GROUP BY ROLLUP (o.category)
"""

AGE_BRACKETS_SQL = f"""
SELECT b.age_bracket, count(e.age) AS headcount
FROM (VALUES ('<20', -2147483648, 20), ('20-29', 20, 30), ('30-39', 30, 40), ('40-49', 40, 50),
             ('50-59', 50, 60), ('60+', 60, 2147483647)) b(age_bracket, lo, hi)
LEFT JOIN {_R} e ON e.age >= b.lo AND (e.age < b.hi OR b.hi = 2147483647)
GROUP BY b.age_bracket
"""

DEPARTMENT_SUMMARY_SQL = f"""
SELECT department, count(*) AS headcount, sum(age) / count(age) AS avg_age,
  {_ratio0(f"count(*) FILTER (WHERE {_NS})", "count(*) FILTER (WHERE age >= 50)")} AS succession_gap
FROM {_R} e GROUP BY department
"""

REGIONAL_AUDIT_SQL = f"""
SELECT r.region, coalesce(p.n, 0) AS active_postings, i.m AS avg_internal_salary,
  b.m AS avg_benchmark_median, i.m - b.m AS pay_gap, (i.m - b.m) / b.m AS pay_gap_ratio
FROM ({REGION_DIM_SQL}) r
LEFT JOIN (SELECT region, count(*) AS n FROM ({CURRENT_POSTINGS_SQL}) x GROUP BY region) p USING (region)
LEFT JOIN (SELECT region, sum(salary) / count(salary) AS m FROM {_R} e GROUP BY region) i USING (region)
LEFT JOIN (SELECT region, avg(median_salary) AS m FROM ({SALARY_BENCHMARKS_SQL}) s GROUP BY region) b USING (region)
"""

ROLE_PAY_COMPARISON_SQL = f"""
SELECT o.soc_code, o.soc_title, o.category, i.m AS avg_internal_salary, b.m AS avg_benchmark_median,
  i.m - b.m AS pay_gap, (i.m - b.m) / b.m AS pay_gap_ratio, i.m < b.m AS below_market
FROM ({OCCUPATION_DIM_SQL}) o
LEFT JOIN (SELECT soc_code, sum(salary) / count(salary) AS m FROM {_R} e GROUP BY soc_code) i USING (soc_code)
LEFT JOIN (SELECT soc_code, avg(median_salary) AS m FROM ({SALARY_BENCHMARKS_SQL}) s GROUP BY soc_code) b USING (soc_code)
"""

RISK_MATRIX_SQL = f"""
SELECT department, job_title, CAST(grouping(department, job_title) AS INTEGER) AS level,
  count(*) AS headcount,
  {_ratio0("count(*) FILTER (WHERE age >= 55)", "count(*)")} AS retirement_ratio,
  {_ratio0(f"count(*) FILTER (WHERE {_NS})", "count(*) FILTER (WHERE age >= 50)")} AS succession_gap
FROM {_R} e GROUP BY ROLLUP (department, job_title)
"""
