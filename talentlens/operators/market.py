"""The postings fact of the market: stored and freshly landed postings together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions.joins import latest_by_key
from talentlens.operators.benchmarks import NATIONAL_REGION
from talentlens.operators.postings import classify_titles
from talentlens.operators.validation import posting_reasons

#: What decides between rows of one posting. Stored postings have no page, so landed ones win a tie.
ORDER = ("fetched_at", "response_id", "place")


def merge_postings(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per ``job_id``: the last fetched, then the landed one of the last page and place.

    Landed rows without an id are left out: nothing tells them apart.
    """
    rows = stored.unionByName(landed.filter("job_id != ''"), allowMissingColumns=True)
    return latest_by_key(rows.withColumn("_order", F.struct(*ORDER)), "job_id", "_order").drop("_order")


def fill_occupations(postings: DataFrame, title_phrases: DataFrame) -> DataFrame:
    """Give postings without an occupation the one that their title names, with its sector; NULL if it names none."""
    found = classify_titles(postings, title_phrases)
    missing = F.col("soc_code").isNull()
    return found.select(
        *[c for c in postings.columns if c not in ("soc_code", "category")],
        F.coalesce("soc_code", "soc_code_pred").alias("soc_code"),
        F.when(missing, F.col("category_pred")).otherwise(F.col("category")).alias("category"),
    )


def checked_postings(postings: DataFrame, title_phrases: DataFrame, occupations: DataFrame, region_factors: DataFrame) -> DataFrame:
    """Postings with their occupation, the ``reasons`` that rule them out, and ``valid`` where there are none."""
    flagged = posting_reasons(fill_occupations(postings, title_phrases), occupations, region_factors)
    return flagged.select(*postings.columns, "reasons", (F.size("reasons") == 0).alias("valid"))


def market_demand(postings: DataFrame) -> DataFrame:
    """Postings, those from the jobs API, and mean pay bounds per occupation and region.

    Postings without an occupation or known only to be in the country as a whole are left out.
    """
    placed = postings.filter(F.col("soc_code").isNotNull() & (F.col("region") != NATIONAL_REGION))
    return placed.groupBy("soc_code", "region").agg(
        F.count("*").alias("postings"),
        F.count_if(F.col("source") == "adzuna_api").alias("api_postings"),
        F.avg("salary_min").alias("avg_salary_min"),
        F.avg("salary_max").alias("avg_salary_max"),
    )
