"""Market jobs: the postings fact, vacancies, skills and pay in adverts, benchmark versions, the database load."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.operators import benchmarks, bundles, campaigns, load_set, market, pay_model
from talentlens.operators.postings import conform_postings
from talentlens.plans.pipeline import AS_OF
from talentlens.session import run_folder
from talentlens.sources import responses, versions
from talentlens.sources.tables import Workforce

FACT, PAGES = "postings", "unreadable_pages"
REFRESHED_AT = "2027-01-01"


def market_postings_refresh(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Merge stored and newly landed postings into the market fact under ``home``; return demand by occupation and region.

    The fact keeps the newest row of every posting, the invalid ones with their
    reasons and apart from the others, so that an older row can't come back for
    them. Merging the same input again changes nothing. Read it with :func:`market_postings`.
    """
    w, home = Workforce(spark, data_dir), home or versions.tables_home(spark, data_dir)
    before = versions.read_current(spark, home, "market", FACT)
    stored = w.job_postings if before is None else w.job_postings.unionByName(before.drop("reasons", "valid"), allowMissingColumns=True)
    merged = market.merge_postings(stored, responses.landed_rows(w.posting_responses, AS_OF))
    version = versions.new_version(home, "market")
    checked = market.checked_postings(merged, w.title_phrases, w.occupations, w.region_factors)
    checked.write.partitionBy("valid").parquet(f"{version}/{FACT}")
    responses.unreadable_pages(w.posting_responses).write.parquet(f"{version}/{PAGES}")
    fact = spark.read.schema(checked.schema).parquet(f"{version}/{FACT}").filter("valid")
    return versions.publish(market.market_demand(fact), version)


def market_postings(spark: SparkSession, home: str, valid: bool = True) -> DataFrame:
    """The market fact under ``home``, or the postings kept out of it, with the reasons."""
    rows = versions.read_current(spark, home, "market", FACT)
    if rows is None:
        raise ValueError(f"no market postings under {home}")
    return rows.filter(F.col("valid") == valid).drop("valid", *(["reasons"] if valid else []))


def readvertised_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.readvertised_vacancies(Workforce(spark, data_dir).postings)


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of skills that at least 2% of the postings ask for together."""
    # Counting, item frequencies and set growth each read the lists, so these are written once.
    path = f"{run_folder(spark, 'skill_bundles')}/lists"
    bundles.skill_lists(Workforce(spark, data_dir).postings).write.parquet(path)
    return bundles.skill_bundles(spark.read.parquet(path))


def posting_pay_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay estimates for postings that don't state it, and for every tenth one that does, by which to judge them."""
    path = f"{run_folder(spark, 'pay_estimates')}/postings"
    current = Workforce(spark, data_dir).postings.select("job_id", "title", "region", "soc_code", "salary_min", "salary_max")
    current.write.parquet(path)
    return pay_model.posting_pay_estimates(spark.read.schema(current.schema).parquet(path), F.col("job_id").endswith("0"))


def benchmark_version_refresh(spark: SparkSession, data_dir: str, home: str | None = None, refreshed_at: str = REFRESHED_AT) -> DataFrame:
    """Add a dated version of the pay benchmark to the history under ``home``; return what it changes.

    The history is ``benchmark_versions`` and what earlier runs added. A run for a
    date that has a version replaces that version only, once it is written whole.
    """
    w, home = Workforce(spark, data_dir), home or versions.tables_home(spark, data_dir)
    day = datetime.fromisoformat(refreshed_at)
    history = benchmark_history(spark, data_dir, home, without=day)
    greatest = history.agg(F.max("refresh_id")).first()[0] or 0
    new = w.salary_benchmarks.select(
        F.lit(greatest + 1).cast("long").alias("refresh_id"), F.lit(day.isoformat()).cast("timestamp").alias("refreshed_at"), "soc_code", "region", "median_salary"
    )
    new = versions.publish(new, versions.new_version(f"{home}/benchmark_history", _part(day)))
    return benchmarks.benchmark_changes(new, history)


def _part(day: datetime) -> str:
    return f"refreshed={day:%Y%m%dT%H%M%S}"


def benchmark_history(spark: SparkSession, data_dir: str, home: str, without: datetime | None = None) -> DataFrame:
    """All versions of the pay benchmark, except the one that a run added for the time ``without``."""
    rows = Workforce(spark, data_dir).table("benchmark_versions")
    for part, version in versions.current_parts(spark, home, "benchmark_history").items():
        if without is None or part != _part(without):
            rows = rows.unionByName(spark.read.parquet(f"{version}/{versions.RESULT}"))
    return rows


def latest_benchmark(spark: SparkSession, home: str) -> DataFrame:
    """The pay benchmark of the latest date for which a version was added under ``home``."""
    parts = versions.current_parts(spark, home, "benchmark_history")
    if not parts:
        raise ValueError(f"no benchmark version under {home}")
    return spark.read.parquet(f"{parts[max(parts)]}/{versions.RESULT}")


def database_load_set(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Write the six typed tables for the external database, refused rows apart; return the row counts.

    Each version under ``home`` holds ``loaded/<table>`` in the declared types and
    ``rejected/<table>`` with the reasons.
    """
    w = Workforce(spark, data_dir)
    tables = {
        "dim_soc_taxonomy": w.occupation_dim,
        "dim_ashe_salary": w.salary_benchmarks,
        "dim_labor_supply": w.supply_benchmarks,
        "dim_extracted_skills": load_set.newest_profiles(w.skill_profiles, w.job_descriptions),
        "fact_employees": w.roster,
        "fact_market_vacancies": conform_postings(w.postings).filter(F.col("source") == "scraped_mock"),
    }
    version = versions.new_version(home or versions.tables_home(spark, data_dir), "database_load")
    counts = []
    for order, (name, rows) in enumerate(load_set.checked_tables(tables).items(), 1):
        rows = rows.persist(StorageLevel.DISK_ONLY)
        good = F.size("reasons") == 0
        load_set.typed(rows.filter(good), name).write.parquet(f"{version}/loaded/{name}")
        rows.filter(~good).write.parquet(f"{version}/rejected/{name}")
        loaded, rejected = rows.agg(F.count_if(good), F.count_if(~good)).first()
        rows.unpersist()
        counts.append((order, name, loaded, rejected))
    return versions.publish(spark.createDataFrame(counts, "load_order int, table_name string, loaded_rows long, rejected_rows long"), version)
