"""Market jobs against plain recounts and made-up cases."""

from __future__ import annotations

import datetime
import itertools
import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentlens.operators import benchmarks, bundles, campaigns, load_set, pay_model
from talentlens.plans import market
from talentlens.sources import versions
from talentlens.sources.schemas import JOB_POSTINGS, POSTING_RESPONSES
from talentlens.sources.tables import Workforce
from tests.oracle import assert_matches_sql

LOOKUPS = ("title_phrases", "occupations", "region_factors")


def day(text):
    return datetime.datetime.fromisoformat(text)


def posting(job_id, fetched, pay=(30000.0, 40000.0), **values):
    row = dict.fromkeys(JOB_POSTINGS.fieldNames())
    row |= {"job_id": job_id, "title": "Staff Nurse", "created": "2026-11-01", "region": "London", "soc_code": "2232", "category": "Healthcare"}
    return row | {"source": "scraped_mock", "fetched_at": day(fetched), "salary_min": pay[0], "salary_max": pay[1]} | values


def page(number, fetched, *elements, body=None):
    """A made-up page of the jobs API."""
    found = [{"id": i, "title": "Staff Nurse", "created": "2026-11-02", "location": {"area": ["London"]}, "salary_min": lo, "salary_max": hi} for i, lo, hi in elements]
    return (number, "nurse", 1, day(fetched), 200, json.dumps({"results": found}) if body is None else body)


def folder(spark, path, lookups, postings, pages):
    for name in LOOKUPS:
        Workforce(spark, lookups).table(name).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([tuple(p.values()) for p in postings], JOB_POSTINGS).write.parquet(f"{path}/job_postings.parquet")
    spark.createDataFrame(pages, POSTING_RESPONSES).write.parquet(f"{path}/posting_responses.parquet")


def test_stored_and_landed_postings_make_one_fact(spark, sf001, scratch):
    stored = [
        posting("1", "2026-12-01", (10000.0, 20000.0)),
        posting("2", "2026-12-05"),
        posting("3", "2026-12-01"),
        posting("4", "2026-12-01", soc_code=None, category=None, title="no such job"),
        posting("5", "2026-12-01", region="United Kingdom"),
    ]
    pages = [
        page(7, "2026-12-01", ("1", 20000, 30000), ("1", 30000, 40000)),  # the same time as the stored row, and twice in the page
        page(6, "2026-12-01", ("1", 50000, 60000)),  # an earlier page of the same time
        page(8, "2026-12-04", ("2", 70000, 80000), ("", 1, 2)),  # older than the stored row; without an id
        page(9, "2026-12-09", ("3", 40000, 30000), ("6", 50000, None)),  # swapped bounds; a new posting
        page(10, "2026-12-09", body='{"results": ['),
    ]
    folder(spark, f"{scratch}/data", sf001, stored, pages)
    for _ in range(2):
        demand = market.market_postings_refresh(spark, f"{scratch}/data", f"{scratch}/home").collect()
        assert [tuple(r) for r in demand] == [("2232", "London", 3, 2, pytest.approx(110000 / 3), 40000)]
        fact = {r.job_id: (r.salary_min, r.soc_code) for r in market.market_postings(spark, f"{scratch}/home").collect()}
        assert fact == {"1": (30000, "2232"), "2": (30000, "2232"), "4": (30000, None), "5": (30000, "2232"), "6": (50000, "2232")}
        out = market.market_postings(spark, f"{scratch}/home", valid=False).collect()
        assert [(r.job_id, r.reasons) for r in out] == [("3", ["pay_swapped"])]
        bad = versions.read_current(spark, f"{scratch}/home", "market", market.PAGES).collect()
        assert [(r.response_id, r.reason) for r in bad] == [(10, "invalid_json")]
    # An older, valid row of the posting that was ruled out does not bring it back.
    folder(spark, f"{scratch}/later", sf001, [posting("3", "2026-12-02")], [])
    market.market_postings_refresh(spark, f"{scratch}/later", f"{scratch}/home")
    assert {r.job_id for r in market.market_postings(spark, f"{scratch}/home").collect()} == set(fact)


def test_campaigns_end_after_thirty_days(spark, sf01, odd):
    rows = [("A", "2026-01-01"), ("a ", "2026-01-31"), (" a", "2026-03-03"), ("a", "2026-03-03T10:00"), ("a", None), ("a", "2026-02-30"), ("b", "2026-01-01")]
    adverts = spark.createDataFrame([("X", "London", *r) for r in rows] + [("Confidential", "London", "a", "2026-01-01"), (None, "London", "a", "2026-01-01")], "company string, region string, title string, created string")
    found = campaigns.readvertised_vacancies(adverts).collect()
    got = sorted((r.title, str(r.first_created), str(r.last_created), r.postings, r.days_advertised) for r in found)
    assert got == [("a", "2026-01-01", "2026-01-31", 2, 30), ("a", "2026-03-03", "2026-03-03", 2, 0), ("b", "2026-01-01", "2026-01-01", 1, 0)]
    for data_dir in (sf01, odd):
        assert_matches_sql(market.readvertised_vacancies(spark, data_dir), campaigns.READVERTISED_VACANCIES_SQL, data_dir)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_bundles_match_all_subsets(spark, name, sf01, odd):
    data_dir = sf01 if name == "sf0.01" else odd
    lists = [sorted(r.skills) for r in bundles.skill_lists(Workforce(spark, data_dir).postings).collect()]
    counts = Counter(s for x in lists for n in range(2, len(x) + 1) for s in itertools.combinations(x, n))
    expected = {";".join(s): n for s, n in counts.items() if 50 * n >= len(lists)}
    found = market.skill_bundles(spark, data_dir).collect()
    assert {r.skills: r.postings for r in found} == expected and len(found) == len(expected)
    assert all(r.share == r.postings / len(lists) for r in found)


def test_bundles_of_any_size_and_exact_limit(spark):
    # 9 skills together in exactly 2% of 350 postings; one posting fewer would not do.
    wide = ";".join("abcdefghi")
    rows = [(wide,)] * 7 + [("x; y ;;x",)] * 6 + [("z",)] * 337 + [(None,), (" ; ",)]
    lists = bundles.skill_lists(spark.createDataFrame(rows, "skills_required string"))
    found = {r.skills: r.postings for r in bundles.skill_bundles(lists).collect()}
    assert found[wide] == 7 and len(found) == 2**9 - 10 and set(found.values()) == {7}
    assert bundles.skill_bundles(lists.limit(0)).count() == 0


def test_pay_estimates_beat_the_median(spark, sf01):
    current = Workforce(spark, sf01).postings
    rows = {r.job_id: r for r in current.select("*", pay_model.stated_pay().alias("pay")).collect()}
    held_out = {i for i, r in rows.items() if i.endswith("0") and r.pay is not None}
    lacking = {i for i, r in rows.items() if r.salary_min is None or r.salary_max is None}
    found = market.posting_pay_estimates(spark, sf01).collect()
    assert {r.job_id for r in found if r.held_out} == held_out and {r.job_id for r in found if not r.held_out} == lacking
    assert all(r.pay_estimate > 0 for r in found)
    median = np.median([r.pay for i, r in rows.items() if r.pay is not None and i not in held_out])
    error = lambda guess: np.mean([abs(guess(r) - rows[r.job_id].pay) for r in found if r.held_out])
    assert error(lambda r: r.pay_estimate) <= 0.65 * error(lambda r: median)


def test_held_out_pay_is_never_learnt_from(spark):
    rows = [(f"{i}", "nurse", "London", "1", 30000.0, 30000.0) for i in range(1, 10)] + [(f"{i}0", "nurse", "London", "1", 9e6, 9e6) for i in range(1, 10)]
    postings = spark.createDataFrame(rows, "job_id string, title string, region string, soc_code string, salary_min double, salary_max double")
    found = pay_model.posting_pay_estimates(postings, F.col("job_id").endswith("0")).collect()
    assert len(found) == 9 and all(r.pay_estimate == pytest.approx(30000, rel=0.01) for r in found)


def test_benchmark_changes_name_every_status(spark):
    past = [(1, "2026-01-01", "a", 10), (2, "2026-02-01", "a", 20), (2, "2026-02-01", "b", 20), (2, "2026-02-01", "c", 20), (3, "2026-03-01", "b", None), (1, "2026-01-01", "e", None)]
    history = spark.createDataFrame([(i, day(t), soc, "London", pay) for i, t, soc, pay in past], "refresh_id long, refreshed_at timestamp, soc_code string, region string, median_salary long")
    new = spark.createDataFrame([("a", "London", 25), ("b", "London", 20), ("d", "London", 5), ("e", "London", 5)], "soc_code string, region string, median_salary long")
    found = {r.soc_code: (r.median_salary, r.previous_median, r.status) for r in benchmarks.benchmark_changes(new, history).collect()}
    assert found == {"a": (25, 20, "changed"), "b": (20, 20, "unchanged"), "c": (None, 20, "withdrawn"), "d": (5, None, "new"), "e": (5, None, "new")}


def test_a_benchmark_date_is_replaced_alone(spark, sf001, scratch, monkeypatch):
    run = lambda at: market.benchmark_version_refresh(spark, sf001, scratch, at).collect()
    given = Workforce(spark, sf001).table("benchmark_versions")
    first, size = sorted(run("2027-01-01")), Workforce(spark, sf001).salary_benchmarks.count()
    assert sorted(run("2027-01-01")) == first
    later = run("2027-02-01")
    assert {r.status for r in later} <= {"unchanged", "withdrawn"}
    history = market.benchmark_history(spark, sf001, scratch)
    greatest = given.agg(F.max("refresh_id")).first()[0]
    added = history.filter(F.col("refresh_id") > greatest).groupBy("refresh_id", "refreshed_at").count().collect()
    assert {(r.refresh_id, r.refreshed_at, r["count"]) for r in added} == {(greatest + 1, day("2027-01-01"), size), (greatest + 2, day("2027-02-01"), size)}
    assert history.count() == given.count() + 2 * size
    assert market.latest_benchmark(spark, scratch).first().refreshed_at == day("2027-02-01")
    # A run that fails while it writes leaves all versions as they were.
    broken = Workforce.salary_benchmarks.func
    monkeypatch.setattr(Workforce, "salary_benchmarks", property(lambda w: broken(w).withColumn("median_salary", F.raise_error(F.lit("made up for the test")).cast("long"))))
    with pytest.raises(Exception, match="made up"):
        run("2027-02-01")
    assert market.benchmark_history(spark, sf001, scratch).count() == given.count() + 2 * size


def test_refused_rows_name_their_reasons(spark):
    occupations = spark.createDataFrame([("1", "Nurse", "Healthcare"), ("2", "x" * 151, "Tech")], "soc_code string, soc_title string, category string")
    people = [("E-1", "n" * 101, "1", 4.25), ("E-2", None, "1", 4.2), ("E-3", "Ann", "2", 4.2), ("E-4", "Ann", "1 ", None)]
    columns = lambda table: StructType.fromDDL(load_set.LOAD_TYPES[table])
    blank = lambda table, /, **given: [given.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in columns(table)]
    staff = spark.createDataFrame(people, "employee_id string, name string, soc_code string, tenure_years double")
    facts = staff.select(blank("fact_employees", **{c: F.col(c) for c in staff.columns}))
    adverts = spark.createDataFrame([("1", "Tech"), ("1", None), (None, "Tech")], "soc_code string, category string")
    tables = {name: spark.range(0).select(blank(name)) for name in load_set.LOAD_TYPES}
    tables |= {"dim_soc_taxonomy": occupations, "fact_employees": facts, "fact_market_vacancies": adverts.select(blank("fact_market_vacancies", soc_code=F.col("soc_code"), category=F.col("category")))}
    checked = load_set.checked_tables(tables)
    assert list(checked) == list(load_set.LOAD_TYPES)
    assert [r.reasons for r in checked["dim_soc_taxonomy"].orderBy("soc_code").collect()] == [[], ["soc_title_too_long"]]
    assert {r.employee_id: r.reasons for r in checked["fact_employees"].collect()} == {
        "E-1": ["name_too_long", "tenure_years_out_of_range"], "E-2": [], "E-3": ["soc_code_unknown"], "E-4": ["soc_code_unknown"]
    }
    assert sorted(r.reasons for r in checked["fact_market_vacancies"].collect()) == [[], ["category_missing"], ["soc_code_missing"]]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_loaded_and_rejected_rows_add_up(spark, name, sf01, odd, scratch):
    w = Workforce(spark, sf01 if name == "sf0.01" else odd)
    for _ in range(2):
        counts = {r.table_name: r for r in market.database_load_set(spark, w.data_dir, scratch).collect()}
    sources = {
        "dim_soc_taxonomy": w.occupations, "dim_ashe_salary": w.salary_benchmarks, "dim_labor_supply": w.supply_benchmarks,
        "dim_extracted_skills": w.job_descriptions.select("soc_code").distinct(), "fact_employees": w.employees.select("employee_id").distinct(),
        "fact_market_vacancies": w.postings.filter("source = 'scraped_mock'"),
    }
    version = versions.current_version(spark, scratch, "database_load")
    for order, (table, source) in enumerate(sources.items(), 1):
        row, loaded = counts[table], spark.read.parquet(f"{version}/loaded/{table}")
        assert row.load_order == order and row.loaded_rows + row.rejected_rows == source.count()
        assert loaded.count() == row.loaded_rows and spark.read.parquet(f"{version}/rejected/{table}").count() == row.rejected_rows
    assert dict(spark.read.parquet(f"{version}/loaded/fact_employees").dtypes)["tenure_years"] == "decimal(4,1)"
