"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from talentlens.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Workforce:
    """The input tables of one data folder, read lazily and once.

    Attribute access returns a DataFrame for each table; derived inputs
    shared by many jobs (current roster, current postings, dimensions and
    benchmarks) are built once per instance so one plan reuses them.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @cached_property
    def job_postings(self) -> DataFrame:
        return self.table("job_postings")

    @cached_property
    def posting_responses(self) -> DataFrame:
        return self.table("posting_responses")

    @cached_property
    def job_descriptions(self) -> DataFrame:
        return self.table("job_descriptions")

    @cached_property
    def stat_responses(self) -> DataFrame:
        return self.table("stat_responses")

    @cached_property
    def occupations(self) -> DataFrame:
        return self.table("occupations")

    @cached_property
    def national_stats(self) -> DataFrame:
        return self.table("national_stats")

    @cached_property
    def region_factors(self) -> DataFrame:
        return self.table("region_factors")

    @cached_property
    def sector_rates(self) -> DataFrame:
        return self.table("sector_rates")

    @cached_property
    def title_phrases(self) -> DataFrame:
        return self.table("title_phrases")

    @cached_property
    def skill_terms(self) -> DataFrame:
        return self.table("skill_terms")

    # Derived inputs -------------------------------------------------------

    @cached_property
    def roster(self) -> DataFrame:
        from talentlens.operators.current import current_roster

        return current_roster(self.employees)

    @cached_property
    def postings(self) -> DataFrame:
        from talentlens.operators.current import current_postings

        return current_postings(self.job_postings)

    @cached_property
    def occupation_dim(self) -> DataFrame:
        from talentlens.operators.dimensions import occupation_dim

        return occupation_dim(self.occupations)

    @cached_property
    def region_dim(self) -> DataFrame:
        from talentlens.operators.dimensions import region_dim

        return region_dim(self.region_factors)

    @cached_property
    def salary_benchmarks(self) -> DataFrame:
        from talentlens.operators.benchmarks import salary_benchmarks

        return salary_benchmarks(self.national_stats, self.region_factors, self.occupations)

    @cached_property
    def vacancy_benchmarks(self) -> DataFrame:
        from talentlens.operators.benchmarks import vacancy_benchmarks

        return vacancy_benchmarks(self.national_stats, self.region_factors, self.sector_rates, self.occupations)

    @cached_property
    def supply_benchmarks(self) -> DataFrame:
        from talentlens.operators.benchmarks import supply_benchmarks

        return supply_benchmarks(self.national_stats, self.region_factors, self.sector_rates, self.occupations)

    @cached_property
    def skill_profiles(self) -> DataFrame:
        from talentlens.operators.text import skill_profiles

        return skill_profiles(self.job_descriptions, self.skill_terms)
