"""Vacancies that are advertised again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens.functions.columns import iso_date
from talentlens.sources.responses import DEFAULT_COMPANY

VACANCY = ("company", "region", "title")


def readvertised_vacancies(postings: DataFrame, longest_break: int = 30) -> DataFrame:
    """Campaigns: adverts of one vacancy, each at most ``longest_break`` days after the one before.

    A vacancy is a company, a region and a title, in lower case and without outer
    blanks. Postings of unnamed companies or without a creation date are left out.
    Postings are first counted by vacancy and day, in each task, so the sort over a
    vacancy's days stays short even if most postings are of one vacancy.
    """
    named = postings.filter(F.col("company") != DEFAULT_COMPANY)
    days = named.select("company", "region", F.lower(F.trim("title")).alias("title"), iso_date("created").alias("day"))
    days = days.filter("day IS NOT NULL").groupBy(*VACANCY, "day").agg(F.count("*").alias("postings"))
    in_time = Window.partitionBy(*VACANCY).orderBy("day")
    gap = F.datediff("day", F.lag("day").over(in_time))
    days = days.withColumn("starts", (gap > longest_break).cast("int"))
    days = days.withColumn("campaign", F.sum(F.coalesce("starts", F.lit(0))).over(in_time))
    first, last = F.min("day"), F.max("day")
    return days.groupBy(*VACANCY, "campaign").agg(
        first.alias("first_created"), last.alias("last_created"), F.sum("postings").alias("postings"), F.datediff(last, first).alias("days_advertised")
    ).drop("campaign")


READVERTISED_VACANCIES_SQL = """
WITH latest AS (
  SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC) = 1),
dated AS (
  SELECT company, region, lower(trim(title, ' ')) AS title,
    CASE WHEN regexp_full_match(substr(created, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM latest WHERE company <> 'Confidential'),
marked AS (
  SELECT *, coalesce(d - lag(d) OVER (PARTITION BY company, region, title ORDER BY d) > 30, false) AS starts
  FROM dated WHERE d IS NOT NULL),
numbered AS (SELECT *, sum(starts::int) OVER (PARTITION BY company, region, title ORDER BY d) AS n FROM marked)
SELECT company, region, title, min(d) AS first_created, max(d) AS last_created, count(*) AS postings,
  CAST(max(d) - min(d) AS INTEGER) AS days_advertised
FROM numbered GROUP BY company, region, title, n
"""
