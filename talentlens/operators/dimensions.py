"""Dimension tables of the star schema: occupations and regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Occupation-code prefixes and codes that decide the sector category.
TECH_PREFIXES = ("213",)
TECH_CODES = ("3131",)
GREEN_PREFIXES = ("212",)
GREEN_CODES = ("3112", "8124")

# Regions that are their own country; every other region, the national
# total included, belongs to England.
OWN_COUNTRY_REGIONS = ("Scotland", "Wales")
DEFAULT_COUNTRY = "England"


def _starts_with_any(code: Column, prefixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | code.startswith(p)
    return cond


def sector_category(soc_code: Column, corporate: Column) -> Column:
    """Sector category of an occupation code, compared as text."""
    return (
        F.when(corporate, F.lit("Corporate"))
        .when(_starts_with_any(soc_code, TECH_PREFIXES) | soc_code.isin(*TECH_CODES), F.lit("Tech"))
        .when(_starts_with_any(soc_code, GREEN_PREFIXES) | soc_code.isin(*GREEN_CODES), F.lit("Green Energy"))
        .otherwise(F.lit("Healthcare"))
    )


def occupation_dim(occupations: DataFrame) -> DataFrame:
    """Occupation taxonomy: ``soc_code``, in-house ``soc_title`` and ``category``."""
    return occupations.select(
        "soc_code",
        F.col("role_title").alias("soc_title"),
        sector_category(F.col("soc_code"), F.col("corporate")).alias("category"),
    )


def region_dim(region_factors: DataFrame) -> DataFrame:
    """Region dimension: each region (national total included) and its country."""
    country = F.lit(DEFAULT_COUNTRY)
    for region in reversed(OWN_COUNTRY_REGIONS):
        country = F.when(F.col("region") == region, F.lit(region)).otherwise(country)
    return region_factors.select("region", country.alias("country"))


OCCUPATION_DIM_SQL = """
SELECT soc_code, role_title AS soc_title,
  CASE WHEN corporate THEN 'Corporate'
       WHEN starts_with(soc_code, '213') OR soc_code = '3131' THEN 'Tech'
       WHEN starts_with(soc_code, '212') OR soc_code IN ('3112', '8124') THEN 'Green Energy'
       ELSE 'Healthcare' END AS category
FROM occupations
"""

REGION_DIM_SQL = """
SELECT region,
  CASE WHEN region = 'Scotland' THEN 'Scotland' WHEN region = 'Wales' THEN 'Wales' ELSE 'England' END AS country
FROM region_factors
"""
