"""Histories: periods in which a record kept its values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_periods(extracts: DataFrame, key: str, taken_at: str) -> DataFrame:
    """One row per period in which the extracts of ``key`` agree in all other columns.

    ``valid_from`` is the time of the period's first extract, ``valid_to`` that of
    the next period, NULL for the last one. Values that come back after a change
    start a new period. Repeated extracts are equal to the one before and change
    nothing, so they need not be removed first. Each key is sorted by itself: it has as
    many rows as extracts were taken, however large the roster.
    """
    in_time = Window.partitionBy(key).orderBy(taken_at)
    values = F.struct(*[c for c in extracts.columns if c not in (key, taken_at)])
    changed = F.lag(values).over(in_time).isNull() | ~values.eqNullSafe(F.lag(values).over(in_time))
    periods = extracts.withColumn("_changed", changed).filter("_changed").drop("_changed")
    return periods.withColumn("valid_to", F.lead(taken_at).over(in_time)).withColumnRenamed(taken_at, "valid_from")


def roster_history(employees: DataFrame) -> DataFrame:
    """Every state of every employee's record, and when it held."""
    periods = value_periods(employees, "employee_id", "extracted_at")
    return periods.select(*[c for c in periods.columns if not c.startswith("valid_")], "valid_from", "valid_to")


ROSTER_HISTORY_SQL = """
WITH extracts AS (SELECT DISTINCT * FROM employees),
marked AS (
  SELECT *, row(name, age, department, job_title, salary, region, soc_code, skills, tenure_years,
                performance_rating, retirement_risk, succession_readiness) AS v,
    lag(v) OVER t AS before, row_number() OVER t AS n
  FROM extracts WINDOW t AS (PARTITION BY employee_id ORDER BY extracted_at))
SELECT * EXCLUDE (extracted_at, v, before, n), extracted_at AS valid_from,
  lead(extracted_at) OVER (PARTITION BY employee_id ORDER BY extracted_at) AS valid_to
FROM marked WHERE n = 1 OR v IS DISTINCT FROM before
"""
