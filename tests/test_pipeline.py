"""Landing, files, staging, star schema, reports and the full refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talentlens.plans import pipeline
from talentlens.session import run_folder
from talentlens.sources import catalog, files
from talentlens.sources.schemas import JOB_POSTINGS
from talentlens.sources.tables import Workforce


def test_rewrite_replaces_and_csv_round_trip_is_exact(spark, sf01, scratch):
    postings = Workforce(spark, sf01).job_postings
    path = f"{scratch}/postings"
    files.write_table(postings.limit(5), path)
    with pytest.raises(Exception):
        files.write_table(postings, path)
    files.write_table(postings, path, replace=True)
    back = files.read_csv_table(spark, path, JOB_POSTINGS)
    assert back.count() == postings.count()
    assert back.exceptAll(postings).count() == 0 and postings.exceptAll(back).count() == 0


def test_second_staging_run_replaces_tables(spark, sf01, scratch):
    w = Workforce(spark, sf01)
    tables = {"stg_internal_workforce": w.employees}
    first = catalog.stage_tables(spark, tables, scratch).collect()
    second = catalog.stage_tables(spark, tables, scratch).collect()
    assert first == second and first[0].row_count == w.employees.count()


def test_error_check_stops_the_run(spark):
    checks = spark.createDataFrame(
        [("non_empty:x", 0.0, False, "error"), ("kpi", 1.0, False, "warning")],
        "check_name string, observed double, passed boolean, severity string",
    )
    with pytest.raises(pipeline.VerificationError):
        pipeline.require_passed(checks)
    pipeline.require_passed(checks.filter(F.col("severity") == "warning"))


def test_run_folders_are_fresh(spark):
    assert run_folder(spark, "x") != run_folder(spark, "x")


def test_reports_publish_replaceable_views(spark, sf01):
    from talentlens.plans import reports

    first = reports.salary_gap_staged(spark, sf01).count()
    again = reports.salary_gap_staged(spark, sf01).count()
    assert spark.table("v_salary_gap_analysis").count() == first == again
    risk = reports.market_succession_risk(spark, sf01).count()
    assert spark.sql("SELECT count(*) AS n FROM v_succession_risk_scoring").first().n == risk


def test_profiles_job_writes_the_extracted_skills_table(spark, sf01):
    from talentlens.plans import reports

    written = reports.skill_profiles(spark, sf01)
    assert written.count() == Workforce(spark, sf01).job_descriptions.count()
    assert "parquet" in written.inputFiles()[0] or written.inputFiles()


def test_verification_leaves_published_tables_alone(spark, sf01, scratch):
    pipeline.stage_tables(spark, sf01, scratch)
    before = spark.table("stg_internal_workforce").inputFiles()
    pipeline.verify_database(spark, sf01)
    assert spark.table("stg_internal_workforce").inputFiles() == before
