"""Current versions of re-extracted facts.

The roster arrives as repeated extracts and postings are re-fetched, so the
analyses work on the newest row of each employee or posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from talentlens.functions.joins import latest_by_key


def current_roster(employees: DataFrame) -> DataFrame:
    """One row per ``employee_id``: the one with the greatest ``extracted_at``."""
    return latest_by_key(employees, "employee_id", "extracted_at")


def current_postings(job_postings: DataFrame) -> DataFrame:
    """One row per ``job_id``: the one with the greatest ``fetched_at``."""
    return latest_by_key(job_postings, "job_id", "fetched_at")


# SQL (DuckDB dialect) for the current roster and postings; rows tied on
# the order column are identical, so any of them will do.
CURRENT_ROSTER_SQL = """
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn_
  FROM employees) WHERE rn_ = 1
"""

CURRENT_POSTINGS_SQL = """
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC) AS rn_
  FROM job_postings) WHERE rn_ = 1
"""
