"""Lasting tables: replaced as a whole, kept when a run fails, and merged in any order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentlens.plans import pipeline, postings, reports
from talentlens.sources import versions
from talentlens.sources.jdbc import EXPORT_TYPES
from talentlens.sources.tables import Workforce
from tests.oracle import frames_equal


def test_a_failed_write_leaves_the_version_before(spark, scratch):
    assert versions.read_current(spark, scratch, "t") is None
    versions.publish(spark.range(3), versions.new_version(scratch, "t"))
    fails = spark.range(5).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception):
        versions.publish(fails, versions.new_version(scratch, "t"))
    assert versions.read_current(spark, scratch, "t").count() == 3
    versions.publish(spark.range(4), versions.new_version(scratch, "t"))
    assert versions.read_current(spark, scratch, "t").count() == 4


def test_a_second_run_replaces_the_tables(spark, sf001, scratch):
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in pipeline.export_star_schema(spark, sf001, scratch).collect()}
        skills = reports.skill_profiles(spark, sf001, scratch).count()
    assert versions.read_current(spark, scratch, "star", "fact_employees").count() == counts["fact_employees"]
    assert versions.read_current(spark, scratch, "extracted_skills").count() == skills == counts["dim_extracted_skills"]


@pytest.mark.parametrize("job,table", [(postings.roster_upsert, "employees"), (postings.postings_upsert, "job_postings")])
def test_extracts_merge_in_any_order(spark, sf001, scratch, job, table):
    rows = Workforce(spark, sf001).table(table)
    day = F.dayofmonth("extracted_at" if table == "employees" else "fetched_at") % 2
    for part in (0, 1):
        rows.filter(day == part).write.parquet(f"{scratch}/{part}/{table}.parquet")
    for order in ((0, 1), (1, 0, 1)):
        for part in order:
            merged = job(spark, f"{scratch}/{part}", f"{scratch}/home{order[0]}")
        frames_equal(merged.toPandas(), job(spark, sf001).toPandas())


def test_landing_appends_to_the_staged_postings(spark, sf001, scratch):
    landed = [pipeline.land_posting_responses(spark, sf001, scratch).count() for _ in range(2)]
    assert spark.read.parquet(f"{scratch}/landing/staged_postings").count() == sum(landed) > 0


def test_database_column_types_parse():
    for types in EXPORT_TYPES.values():
        assert len(StructType.fromDDL(types)) == len(types.split(", "))
