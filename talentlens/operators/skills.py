"""Skills held against skills required.

Required skills are a small table: one row per occupation holding the set of
distinct skills its job descriptions name (at most one entry per vocabulary
term). It is broadcast after a size check, and each employee's comparison is
a row-wise array operation, so the roster is never fanned out and regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens.functions.columns import count_where, round_half_away

from talentlens.functions.skills import split_skills
from talentlens.operators.analyses import NO_SUCCESSOR, SUCCESSION_AGE
from talentlens.operators.current import CURRENT_ROSTER_SQL
from talentlens.operators.sql_text import round_sql
from talentlens.operators.text import SKILL_PROFILES_SQL

FULL_MATCH = "None (100% Match)"
MISSING_SEPARATOR = "; "



def explode_skills(roster: DataFrame, key: str = "employee_id", column: str = "skills") -> DataFrame:
    """One row per key and distinct, trimmed skill of its delimited list."""
    return roster.select(key, F.explode(split_skills(column)).alias("skill"))


def required_skills(profiles: DataFrame) -> DataFrame:
    """Per occupation, the sorted set of distinct skills its profiles require."""
    pairs = profiles.select("soc_code", F.explode(split_skills("extracted_skills")).alias("skill")).distinct()
    return pairs.groupBy("soc_code").agg(F.array_sort(F.collect_set("skill")).alias("required"))


def required_skill_counts(profiles: DataFrame) -> DataFrame:
    """Number of distinct required skills per occupation."""
    return required_skills(profiles).select("soc_code", F.size("required").cast("bigint").alias("total_required"))


def _with_required(roster: DataFrame, profiles: DataFrame) -> DataFrame:
    required = required_skills(profiles)
    held = F.coalesce(split_skills("skills"), F.array().cast("array<string>"))
    return roster.join(required, "soc_code").withColumn("held", held)


def skill_matrix(roster: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per employee and required skill of their occupation, with ``has_skill`` 0/1."""
    return _with_required(roster, profiles).select(
        "employee_id",
        F.col("name").alias("employee_name"),
        "job_title",
        "department",
        "soc_code",
        F.explode("required").alias("required_skill"),
        "held",
    ).select(
        "employee_id",
        "employee_name",
        "job_title",
        "department",
        "soc_code",
        "required_skill",
        F.array_contains("held", F.col("required_skill")).cast("int").alias("has_skill"),
    )


def _match_pct() -> Column:
    """The percentage of an employee's required skills that they hold."""
    matched = F.size(F.array_intersect("required", "held")).cast("bigint")
    return round_half_away(matched * F.lit(100) / F.size("required").cast("bigint"), 1)


def skills_gap(roster: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per employee: required, matched and missing skills and the match percentage."""
    rows = _with_required(roster, profiles)
    required_n = F.size("required").cast("bigint")
    matched_n = F.size(F.array_intersect("required", "held")).cast("bigint")
    missing = F.array_sort(F.array_except("required", "held"))
    return (
        rows.select(
            "employee_id",
            F.col("name").alias("employee_name"),
            "job_title",
            "department",
            required_n.alias("required_skills_count"),
            matched_n.alias("matched_skills_count"),
            _match_pct().alias("skills_match_pct"),
            F.when(F.size(missing) == 0, F.lit(FULL_MATCH))
            .otherwise(F.array_join(missing, MISSING_SEPARATOR))
            .alias("missing_skills"),
        )
        .orderBy("skills_match_pct", "employee_id")
    )


def successor_shortlist(roster: DataFrame, profiles: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best candidates for each occupation and region where older staff lack a successor.

    Candidates are younger colleagues with a skill comparison, ranked by matching
    skills, rating and tenure, then id. A group without candidates gives one row of
    rank 0. Spark keeps ``k`` candidates a group in each task before it moves them.
    """
    group = ["soc_code", "region"]
    senior = F.col("age") >= SUCCESSION_AGE
    lacking = roster.filter(senior & (F.col("succession_readiness") == NO_SUCCESSOR))
    lacking = lacking.groupBy(*group).agg(F.count("*").alias("without_successor"))
    candidates = _with_required(roster.filter(~senior), profiles).withColumn("skills_match_pct", _match_pct())
    best_first = [F.desc("skills_match_pct"), F.desc_nulls_last("performance_rating"), F.desc("tenure_years"), F.asc("employee_id")]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))
    ranked = candidates.withColumn("candidate_rank", rank).filter(F.col("candidate_rank") <= k)
    found = lacking.join(ranked.select(*group, "candidate_rank", "employee_id", "skills_match_pct"), group, "left")
    return found.select(*group, "without_successor", F.coalesce("candidate_rank", F.lit(0)).alias("candidate_rank"), "employee_id", "skills_match_pct")


def top_no_successor_roles(roster: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` roles with the most staff aged 50+ lacking a successor, with required skills."""
    critical = (F.col("age") >= SUCCESSION_AGE) & (F.col("succession_readiness") == NO_SUCCESSOR)
    top = (
        roster.groupBy("soc_code", "job_title")
        .agg(F.count(F.lit(1)).alias("headcount"), count_where(critical).alias("no_successor_count"))
        .orderBy(F.desc("no_successor_count"), "soc_code", "job_title")
        .limit(k)
    )
    required = required_skills(profiles).select(
        "soc_code", F.array_join("required", MISSING_SEPARATOR).alias("required_skills")
    )
    return (
        top.join(required, "soc_code", "left")
        .select("soc_code", "job_title", "headcount", "no_successor_count", "required_skills")
        .orderBy(F.desc("no_successor_count"), "soc_code", "job_title")
    )


# The same results stated in SQL (DuckDB dialect) ------------------------------


def _split_sql(expr: str) -> str:
    """DuckDB text of :func:`split_skills`."""
    return (
        f"list_distinct(list_transform(list_filter(string_split({expr}, ';'), lambda t: t <> ''),"
        f" lambda t: trim(t, ' ')))"
    )


EXPLODE_SKILLS_SQL = f"""
SELECT DISTINCT employee_id, unnest({_split_sql("skills")}) AS skill FROM ({CURRENT_ROSTER_SQL}) e
"""

_REQUIRED_SQL = f"""
  SELECT soc_code, list_sort(list(DISTINCT skill)) AS required FROM (
    SELECT soc_code, unnest({_split_sql("extracted_skills")}) AS skill FROM ({SKILL_PROFILES_SQL}) p) s
  GROUP BY soc_code
"""

REQUIRED_SKILL_COUNTS_SQL = f"""
SELECT soc_code, CAST(len(required) AS BIGINT) AS total_required FROM ({_REQUIRED_SQL}) r
"""

SKILL_MATRIX_SQL = f"""
SELECT employee_id, employee_name, job_title, department, soc_code, required_skill,
  CAST(list_contains(held, required_skill) AS INTEGER) AS has_skill
FROM (
  SELECT e.employee_id, e.name AS employee_name, e.job_title, e.department, e.soc_code,
    unnest(r.required) AS required_skill, coalesce({_split_sql("e.skills")}, []) AS held
  FROM ({CURRENT_ROSTER_SQL}) e JOIN ({_REQUIRED_SQL}) r ON r.soc_code = e.soc_code) m
"""

SKILLS_GAP_SQL = f"""
SELECT employee_id, employee_name, job_title, department,
  count(*) AS required_skills_count,
  CAST(sum(has_skill) AS BIGINT) AS matched_skills_count,
  {round_sql("(sum(has_skill) * 100 / count(*))", 1)} AS skills_match_pct,
  coalesce(string_agg(CASE WHEN has_skill = 0 THEN required_skill END, '; ' ORDER BY required_skill),
           'None (100% Match)') AS missing_skills
FROM ({SKILL_MATRIX_SQL}) m
GROUP BY employee_id, employee_name, job_title, department
"""

TOP_NO_SUCCESSOR_ROLES_SQL = f"""
SELECT t.soc_code, t.job_title, t.headcount, t.no_successor_count,
  array_to_string(r.required, '; ') AS required_skills
FROM (
  SELECT soc_code, job_title, count(*) AS headcount,
    count(*) FILTER (WHERE age >= 50 AND succession_readiness = 'No Successor') AS no_successor_count
  FROM ({CURRENT_ROSTER_SQL}) e GROUP BY soc_code, job_title
  ORDER BY no_successor_count DESC, soc_code, job_title LIMIT 10) t
LEFT JOIN ({_REQUIRED_SQL}) r ON r.soc_code = t.soc_code
ORDER BY t.no_successor_count DESC, t.soc_code, t.job_title
"""
