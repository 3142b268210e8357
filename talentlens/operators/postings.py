"""Job-posting derivations and market reports.

Postings are the largest fact and one company may hold a large share of
them, so groups are reduced in each map task before the shuffle, and titles
are classified once each, not once per posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens.functions.columns import iso_date, safe_ratio
from talentlens.functions.skills import split_skills
from talentlens.operators.benchmarks import NATIONAL_REGION
from talentlens.operators.current import CURRENT_POSTINGS_SQL

DESCRIPTION_LIMIT = 450
SENIORITY_LEVELS = ("Junior", "Senior", "Lead", "Principal")


def classify_titles(postings: DataFrame, title_phrases: DataFrame) -> DataFrame:
    """Add ``soc_code_pred``, ``category_pred`` and ``seniority`` from the title.

    Among phrases found in the title (substring, any case) the longest wins;
    ties go to the lowest code, then the lowest phrase. Seniority is a
    leading Junior, Senior, Lead or Principal, in any case.
    """
    title = F.lower("title")
    first = F.split(title, " ").getItem(0)
    levels = F.create_map(*[x for level in SENIORITY_LEVELS for x in (F.lit(level.lower()), F.lit(level))])
    found = postings.withColumn("seniority", F.try_element_at(levels, first).cast("string"))
    best = _phrase_in_title(postings.select(title.alias("_title")).distinct(), title_phrases)
    columns = [*postings.columns, F.col("_best.soc_code").alias("soc_code_pred"), F.col("_best.category").alias("category_pred")]
    return found.join(best, title == F.col("_title"), "left").select(*columns, "seniority")


def _phrase_in_title(titles: DataFrame, title_phrases: DataFrame) -> DataFrame:
    """The best phrase of each distinct title, by looking up every stretch as long as some phrase."""
    ranked = F.struct((-F.length("phrase")).alias("neg_len"), "soc_code", "phrase", "category")
    phrases = title_phrases.select(F.lower("phrase").alias("_part"), ranked.alias("_rank"))
    lengths = phrases.agg(F.collect_set(F.length("_part")).alias("_lengths"))
    spans = titles.crossJoin(F.broadcast(lengths)).withColumn("_n", F.explode("_lengths")).filter("_n <= length(_title)")
    starts = F.explode(F.sequence(F.lit(1), F.length("_title") - F.col("_n") + 1))
    parts = spans.withColumn("_at", starts).select("_title", F.substring("_title", F.col("_at"), F.col("_n")).alias("_part"))
    return parts.join(phrases, "_part").groupBy("_title").agg(F.min("_rank").alias("_best"))


def classify_postings(postings: DataFrame, title_phrases: DataFrame) -> DataFrame:
    """Occupation, sector and seniority of each posting from its title."""
    return classify_titles(postings.select("job_id", "title"), title_phrases).select(
        "job_id", "title", "soc_code_pred", "category_pred", "seniority"
    )


def sample_postings(postings: DataFrame, source: str = "scraped_mock", n: int = 600, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, available)`` postings of ``source``, chosen by a seeded hash of the key.

    The choice depends only on the keys and the seed, never on partitioning
    or row order; the top-n is taken per partition before one merge.
    """
    rank = F.xxhash64(F.lit(seed), F.col("job_id"))
    chosen = postings.filter(F.col("source") == source).select("job_id").orderBy(rank, "job_id").limit(n)
    return postings.join(chosen, "job_id", "left_semi").select(postings.columns)


def conform_postings(postings: DataFrame) -> DataFrame:
    """Description cut to 450 characters (NULL becomes ''), created parsed to a date."""
    return postings.select(
        "job_id",
        "title",
        F.coalesce(F.substring("description", 1, DESCRIPTION_LIMIT), F.lit("")).alias("description"),
        iso_date("created").alias("created_date"),
        "company",
        "region",
        "soc_code",
        "salary_min",
        "salary_max",
        "category",
        "skills_required",
        "source",
    )


def posting_pay_quantiles(postings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of advertised maximum pay per occupation and region.

    Each group keeps a quantile sketch whose rank error is ``1 / accuracy`` of
    its size, so memory per group stays bounded however many postings it has.
    """
    used = postings.filter(
        (F.col("source") == "scraped_mock") & F.col("salary_max").isNotNull() & (F.col("region") != NATIONAL_REGION)
    )
    q = F.percentile_approx("salary_max", [0.5, 0.9], accuracy)
    return used.groupBy("soc_code", "region").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "soc_code", "region", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def distinct_hiring_companies(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Current postings and an approximate distinct company count per region."""
    return postings.groupBy("region").agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct("company", rsd).cast("double").alias("companies_estimate"),
    )


def top_hiring_companies(postings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` companies with the most current postings in each region.

    Counts are combined map-side per (region, company); the per-region rank
    is a row-number limit that Spark applies within each partition before
    the final shuffle.
    """
    counts = (
        postings.filter(F.col("region").isNotNull() & F.col("company").isNotNull())
        .groupBy("region", "company")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    order = Window.partitionBy("region").orderBy(F.desc("postings"), F.asc("company"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("region", F.col("rank").cast("int").alias("rank"), "company", "postings")
    )


def monthly_vacancy_trend(postings: DataFrame) -> DataFrame:
    """Posting count and mean advertised minimum pay per month and category."""
    dated = postings.filter(F.col("category").isNotNull()).withColumn("_d", iso_date("created")).filter(F.col("_d").isNotNull())
    return dated.groupBy(F.date_format("_d", "yyyy-MM").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("salary_min").alias("avg_salary_min")
    )


def posting_seniority_pay(postings: DataFrame, title_phrases: DataFrame) -> DataFrame:
    """Advertised pay by predicted sector and seniority."""
    classified = classify_titles(postings.select("title", "salary_min", "salary_max"), title_phrases)
    return (
        classified.filter(F.col("category_pred").isNotNull())
        .groupBy("category_pred", "seniority")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.avg("salary_min").alias("avg_salary_min"),
            F.avg("salary_max").alias("avg_salary_max"),
        )
    )


def market_skill_demand(postings: DataFrame) -> DataFrame:
    """Postings per occupation asking for each skill, and their share."""
    used = postings.filter(F.col("soc_code").isNotNull())
    totals = used.groupBy("soc_code").agg(F.count(F.lit(1)).alias("_n"))
    asks = (
        used.select("soc_code", F.explode(split_skills("skills_required", drop_blank=True)).alias("skill"))
        .groupBy("soc_code", "skill")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return asks.join(totals, "soc_code").select(
        "soc_code", "skill", "postings", (F.col("postings") / F.col("_n")).alias("posting_share")
    )


def skill_supply_demand_gap(postings: DataFrame, roster: DataFrame) -> DataFrame:
    """Share of postings asking for a skill against the share of staff holding it."""
    demand = market_skill_demand(postings).select("soc_code", "skill", F.col("posting_share").alias("demand_share"))
    staff = roster.groupBy("soc_code").agg(F.count(F.lit(1)).alias("_staff"))
    holders = (
        roster.select("soc_code", F.explode(split_skills("skills", drop_blank=True)).alias("skill"))
        .groupBy("soc_code", "skill")
        .agg(F.count(F.lit(1)).alias("_holders"))
    )
    supply = holders.join(staff, "soc_code").select(
        "soc_code", "skill", (F.col("_holders") / F.col("_staff")).alias("supply_share")
    )
    both = demand.join(supply, ["soc_code", "skill"], "full")
    d = F.coalesce(F.col("demand_share"), F.lit(0.0))
    s = F.coalesce(F.col("supply_share"), F.lit(0.0))
    return both.select("soc_code", "skill", d.alias("demand_share"), s.alias("supply_share"), (d - s).alias("gap"))


def market_pay_vs_internal(roster: DataFrame, postings: DataFrame) -> DataFrame:
    """Internal mean pay against the mean advertised midpoint per occupation and region."""
    market = (
        postings.filter(
            F.col("soc_code").isNotNull()
            & F.col("salary_min").isNotNull()
            & F.col("salary_max").isNotNull()
            & (F.col("region") != NATIONAL_REGION)
        )
        .groupBy("soc_code", "region")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.avg((F.col("salary_min") + F.col("salary_max")) / F.lit(2.0)).alias("market_mid"),
        )
    )
    internal = roster.groupBy("soc_code", "region").agg(
        F.count(F.lit(1)).alias("employees"), (F.sum("salary") / F.count("salary")).alias("internal_mean")
    )
    return internal.join(market, ["soc_code", "region"]).select(
        "soc_code",
        "region",
        "employees",
        "postings",
        "internal_mean",
        "market_mid",
        (safe_ratio(F.col("internal_mean") - F.col("market_mid"), F.col("market_mid")) * 100).alias("gap_pct"),
    )


# The same results stated in SQL (DuckDB dialect) ------------------------------

_P = f"({CURRENT_POSTINGS_SQL})"

CLASSIFY_POSTINGS_SQL = f"""
SELECT p.job_id, p.title, b.soc_code AS soc_code_pred, b.category AS category_pred,
  CASE lower(split_part(p.title, ' ', 1))
    WHEN 'junior' THEN 'Junior' WHEN 'senior' THEN 'Senior' WHEN 'lead' THEN 'Lead' WHEN 'principal' THEN 'Principal'
  END AS seniority
FROM {_P} p
LEFT JOIN (
  SELECT job_id, soc_code, category FROM (
    SELECT p.job_id, t.soc_code, t.category,
      row_number() OVER (PARTITION BY p.job_id ORDER BY length(t.phrase) DESC, t.soc_code, t.phrase) AS rn
    FROM {_P} p JOIN title_phrases t ON contains(lower(p.title), lower(t.phrase))) x
  WHERE rn = 1) b ON b.job_id = p.job_id
"""

CONFORM_POSTINGS_SQL = f"""
SELECT job_id, title, coalesce(substr(description, 1, 450), '') AS description,
  CASE WHEN regexp_full_match(substr(created, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE) END AS created_date,
  company, region, soc_code, salary_min, salary_max, category, skills_required, source
FROM {_P} p
"""

TOP_HIRING_COMPANIES_SQL = f"""
SELECT region, CAST(rn AS INTEGER) AS rank, company, postings FROM (
  SELECT region, company, count(*) AS postings,
    row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, company) AS rn
  FROM {_P} p WHERE region IS NOT NULL AND company IS NOT NULL GROUP BY region, company) x
WHERE rn <= 3
"""

MONTHLY_VACANCY_TREND_SQL = f"""
SELECT strftime(d, '%Y-%m') AS month, category, count(*) AS postings, avg(salary_min) AS avg_salary_min
FROM (SELECT *, CASE WHEN regexp_full_match(substr(created, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE) END AS d FROM {_P} p) x
WHERE category IS NOT NULL AND d IS NOT NULL
GROUP BY month, category
"""

POSTING_SENIORITY_PAY_SQL = f"""
SELECT c.category_pred, c.seniority, count(*) AS postings, avg(p.salary_min) AS avg_salary_min,
  avg(p.salary_max) AS avg_salary_max
FROM ({CLASSIFY_POSTINGS_SQL}) c JOIN {_P} p USING (job_id)
WHERE c.category_pred IS NOT NULL
GROUP BY c.category_pred, c.seniority
"""

_SKILLS_SQL = (
    "list_distinct(list_filter(list_transform(list_filter(string_split({col}, ';'), lambda t: t <> ''),"
    " lambda t: trim(t, ' ')), lambda t: t <> ''))"
)

MARKET_SKILL_DEMAND_SQL = f"""
SELECT a.soc_code, a.skill, count(*) AS postings, count(*) / any_value(t.n) AS posting_share
FROM (SELECT soc_code, unnest({_SKILLS_SQL.format(col="skills_required")}) AS skill
      FROM {_P} p WHERE soc_code IS NOT NULL) a
JOIN (SELECT soc_code, count(*) AS n FROM {_P} p WHERE soc_code IS NOT NULL GROUP BY soc_code) t USING (soc_code)
GROUP BY a.soc_code, a.skill
"""


def _supply_sql() -> str:
    from talentlens.operators.current import CURRENT_ROSTER_SQL

    return f"""
SELECT h.soc_code, h.skill, count(*) / any_value(s.n) AS supply_share
FROM (SELECT soc_code, unnest({_SKILLS_SQL.format(col="skills")}) AS skill FROM ({CURRENT_ROSTER_SQL}) e) h
JOIN (SELECT soc_code, count(*) AS n FROM ({CURRENT_ROSTER_SQL}) e GROUP BY soc_code) s USING (soc_code)
GROUP BY h.soc_code, h.skill
"""


SKILL_SUPPLY_DEMAND_GAP_SQL = f"""
SELECT coalesce(d.soc_code, s.soc_code) AS soc_code, coalesce(d.skill, s.skill) AS skill,
  coalesce(d.posting_share, 0.0::DOUBLE) AS demand_share, coalesce(s.supply_share, 0.0::DOUBLE) AS supply_share,
  coalesce(d.posting_share, 0.0::DOUBLE) - coalesce(s.supply_share, 0.0::DOUBLE) AS gap
FROM ({MARKET_SKILL_DEMAND_SQL}) d FULL OUTER JOIN ({_supply_sql()}) s
  ON s.soc_code = d.soc_code AND s.skill = d.skill
"""


def _pay_vs_internal_sql() -> str:
    from talentlens.operators.current import CURRENT_ROSTER_SQL

    return f"""
SELECT i.soc_code, i.region, i.employees, m.postings, i.internal_mean, m.market_mid,
  (i.internal_mean - m.market_mid) / m.market_mid * 100.0::DOUBLE AS gap_pct
FROM (SELECT soc_code, region, count(*) AS employees, sum(salary) / count(salary) AS internal_mean
      FROM ({CURRENT_ROSTER_SQL}) e GROUP BY soc_code, region) i
JOIN (SELECT soc_code, region, count(*) AS postings, avg((salary_min + salary_max) / 2.0::DOUBLE) AS market_mid
      FROM {_P} p WHERE soc_code IS NOT NULL AND salary_min IS NOT NULL AND salary_max IS NOT NULL
        AND region <> 'United Kingdom' GROUP BY soc_code, region) m
  ON m.soc_code = i.soc_code AND m.region = i.region
"""


MARKET_PAY_VS_INTERNAL_SQL = _pay_vs_internal_sql()


# A posting fetched more than this many days after its creation date is late.
LATE_AFTER_DAYS = 20


def posting_fetch_lag(postings: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per source and creation month: postings, how many were fetched late, and the longest lag."""
    created = iso_date("created")
    lag = F.datediff(F.to_date("fetched_at"), created)
    dated = postings.select("source", created.alias("_d"), lag.alias("_lag")).filter(F.col("_d").isNotNull())
    return dated.groupBy("source", F.date_format("_d", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("_lag") > late_after_days).alias("late_postings"),
        (F.count_if(F.col("_lag") > late_after_days) / F.count(F.lit(1))).alias("late_share"),
        F.max("_lag").alias("max_lag_days"),
    )


POSTING_FETCH_LAG_SQL = f"""
SELECT source, strftime(d, '%Y-%m') AS month, count(*) AS postings,
  count(*) FILTER (WHERE lag > 20) AS late_postings,
  count(*) FILTER (WHERE lag > 20) / count(*) AS late_share,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (
  SELECT source, d, CAST(CAST(fetched_at AS DATE) - d AS INTEGER) AS lag FROM (
    SELECT *, CASE WHEN regexp_full_match(substr(created, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM {_P} p) x
  WHERE d IS NOT NULL) y
GROUP BY source, month
"""


def skill_demand_trend(postings: DataFrame) -> DataFrame:
    """Per creation month and occupation, the share of postings asking for each skill."""
    dated = postings.filter(F.col("soc_code").isNotNull()).withColumn("_d", iso_date("created")).filter(
        F.col("_d").isNotNull()
    )
    dated = dated.withColumn("month", F.date_format("_d", "yyyy-MM"))
    totals = dated.groupBy("month", "soc_code").agg(F.count(F.lit(1)).alias("_n"))
    asks = (
        dated.select("month", "soc_code", F.explode(split_skills("skills_required", drop_blank=True)).alias("skill"))
        .groupBy("month", "soc_code", "skill")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return asks.join(totals, ["month", "soc_code"]).select(
        "month", "soc_code", "skill", "postings", (F.col("postings") / F.col("_n")).alias("posting_share")
    )


SKILL_DEMAND_TREND_SQL = f"""
WITH d AS (
  SELECT *, strftime(CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE), '%Y-%m') AS month
  FROM {_P} p
  WHERE soc_code IS NOT NULL AND regexp_full_match(substr(created, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(substr(created, 1, 10), '%Y-%m-%d') IS NOT NULL)
SELECT a.month, a.soc_code, a.skill, count(*) AS postings, count(*) / any_value(t.n) AS posting_share
FROM (SELECT month, soc_code, unnest({_SKILLS_SQL.format(col="skills_required")}) AS skill FROM d) a
JOIN (SELECT month, soc_code, count(*) AS n FROM d GROUP BY month, soc_code) t USING (month, soc_code)
GROUP BY a.month, a.soc_code, a.skill
"""


def hiring_pressure_index(postings: DataFrame, roster: DataFrame, vacancy_benchmarks: DataFrame) -> DataFrame:
    """Per occupation and region with current postings: postings per internal employee,
    beside the regional benchmark vacancy count."""
    market = (
        postings.filter(F.col("soc_code").isNotNull() & (F.col("region") != NATIONAL_REGION))
        .groupBy("soc_code", "region")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    staff = roster.groupBy("soc_code", "region").agg(F.count(F.lit(1)).alias("employees"))
    bench = vacancy_benchmarks.select("soc_code", "region", F.col("vacancies_2024").alias("benchmark_vacancies"))
    employees = F.coalesce(F.col("employees"), F.lit(0).cast("bigint"))
    return (
        market.join(staff, ["soc_code", "region"], "left")
        .join(bench, ["soc_code", "region"], "left")
        .select(
            "soc_code",
            "region",
            "postings",
            employees.alias("employees"),
            F.try_divide(F.col("postings").cast("double"), employees.cast("double")).alias("postings_per_employee"),
            "benchmark_vacancies",
        )
    )


def _pressure_sql() -> str:
    from talentlens.operators.benchmarks import VACANCY_BENCHMARKS_SQL
    from talentlens.operators.current import CURRENT_ROSTER_SQL

    return f"""
SELECT m.soc_code, m.region, m.postings, coalesce(s.employees, 0) AS employees,
  CASE WHEN coalesce(s.employees, 0) = 0 THEN NULL ELSE m.postings / s.employees END AS postings_per_employee,
  b.vacancies_2024 AS benchmark_vacancies
FROM (SELECT soc_code, region, count(*) AS postings FROM {_P} p
      WHERE soc_code IS NOT NULL AND region <> 'United Kingdom' GROUP BY soc_code, region) m
LEFT JOIN (SELECT soc_code, region, count(*) AS employees FROM ({CURRENT_ROSTER_SQL}) e GROUP BY soc_code, region) s
  ON s.soc_code = m.soc_code AND s.region = m.region
LEFT JOIN ({VACANCY_BENCHMARKS_SQL}) b ON b.soc_code = m.soc_code AND b.region = m.region
"""


HIRING_PRESSURE_INDEX_SQL = _pressure_sql()


# Open postings for an occupation and region from which underpaid staff are at risk.
ATTRITION_MIN_POSTINGS = 10


def attrition_risk_watch(
    roster: DataFrame, postings: DataFrame, salary_benchmarks: DataFrame, min_postings: int = ATTRITION_MIN_POSTINGS
) -> DataFrame:
    """Staff paid below their occupation's regional benchmark median, in occupations and
    regions with at least ``min_postings`` current market postings: an early retention warning."""
    market = (
        postings.filter(F.col("soc_code").isNotNull() & (F.col("region") != NATIONAL_REGION))
        .groupBy("soc_code", "region")
        .agg(F.count(F.lit(1)).alias("open_postings"))
        .filter(F.col("open_postings") >= min_postings)
    )
    bench = salary_benchmarks.select("soc_code", "region", "median_salary")
    underpaid = roster.join(bench, ["soc_code", "region"]).filter(F.col("salary") < F.col("median_salary"))
    return underpaid.join(market, ["soc_code", "region"]).select(
        "employee_id",
        "soc_code",
        "region",
        "salary",
        "median_salary",
        safe_ratio(F.col("salary"), F.col("median_salary")).alias("compa_ratio"),
        "open_postings",
    )


def _attrition_sql() -> str:
    from talentlens.operators.benchmarks import SALARY_BENCHMARKS_SQL
    from talentlens.operators.current import CURRENT_ROSTER_SQL

    return f"""
SELECT e.employee_id, e.soc_code, e.region, e.salary, b.median_salary, e.salary / b.median_salary AS compa_ratio,
  m.open_postings
FROM ({CURRENT_ROSTER_SQL}) e
JOIN ({SALARY_BENCHMARKS_SQL}) b ON b.soc_code = e.soc_code AND b.region = e.region
JOIN (SELECT soc_code, region, count(*) AS open_postings FROM {_P} p
      WHERE soc_code IS NOT NULL AND region <> 'United Kingdom' GROUP BY soc_code, region
      HAVING count(*) >= 10) m ON m.soc_code = e.soc_code AND m.region = e.region
WHERE e.salary < b.median_salary
"""


ATTRITION_RISK_WATCH_SQL = _attrition_sql()
