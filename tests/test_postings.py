"""Posting, roster and market jobs against their expected-result SQL and brute-force checks."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from talentlens.operators import current, merge, postings, roster
from talentlens.plans import postings as jobs
from talentlens.sources.tables import Workforce
from tests.oracle import assert_matches_sql, duck, frames_equal

CASES = [
    (jobs.retirement_band, roster.RETIREMENT_BAND_SQL),
    (jobs.expected_pay, roster.EXPECTED_PAY_SQL),
    (jobs.succession_watchlist, roster.SUCCESSION_WATCHLIST_SQL),
    (jobs.classify_postings, postings.CLASSIFY_POSTINGS_SQL),
    (jobs.conform_postings, postings.CONFORM_POSTINGS_SQL),
    (jobs.top_hiring_companies, postings.TOP_HIRING_COMPANIES_SQL),
    (jobs.monthly_vacancy_trend, postings.MONTHLY_VACANCY_TREND_SQL),
    (jobs.posting_seniority_pay, postings.POSTING_SENIORITY_PAY_SQL),
    (jobs.market_skill_demand, postings.MARKET_SKILL_DEMAND_SQL),
    (jobs.skill_supply_demand_gap, postings.SKILL_SUPPLY_DEMAND_GAP_SQL),
    (jobs.market_pay_vs_internal, postings.MARKET_PAY_VS_INTERNAL_SQL),
    (jobs.roster_upsert, current.CURRENT_ROSTER_SQL),
    (jobs.postings_upsert, current.CURRENT_POSTINGS_SQL),
    (jobs.employee_compa_ratio, roster.EMPLOYEE_COMPA_RATIO_SQL),
    (jobs.tenure_pay_curve, roster.TENURE_PAY_CURVE_SQL),
    (jobs.posting_fetch_lag, postings.POSTING_FETCH_LAG_SQL),
    (jobs.skill_demand_trend, postings.SKILL_DEMAND_TREND_SQL),
    (jobs.regional_pay_dispersion, roster.REGIONAL_PAY_DISPERSION_SQL),
    (jobs.hiring_pressure_index, postings.HIRING_PRESSURE_INDEX_SQL),
    (jobs.successor_readiness_mix, roster.SUCCESSOR_READINESS_MIX_SQL),
    (jobs.attrition_risk_watch, postings.ATTRITION_RISK_WATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder, sf01, odd):
    data_dir = sf01 if folder == "sf0.01" else odd
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_sample_is_exact_reproducible_and_partition_free(spark, sf01):
    w = Workforce(spark, sf01)
    a = {r.job_id for r in postings.sample_postings(w.postings).collect()}
    b = {r.job_id for r in postings.sample_postings(w.postings.repartition(7)).collect()}
    available = w.postings.filter(F.col("source") == "scraped_mock").count()
    assert len(a) == min(600, available) and a == b
    small = {r.job_id for r in postings.sample_postings(w.postings, n=available + 50).collect()}
    assert len(small) == available


def _exact_quantile(values, q):
    v = np.sort(np.asarray(values))
    n = len(v)
    for x in v:
        if (v <= x).sum() >= q * n:
            return x
    return v[-1]


def test_pay_quantiles_within_two_percent(spark, sf01):
    got = jobs.posting_pay_quantiles(spark, sf01).toPandas()
    con = duck(sf01)
    raw = con.execute(
        f"SELECT soc_code, region, salary_max FROM ({current.CURRENT_POSTINGS_SQL}) p "
        "WHERE source = 'scraped_mock' AND salary_max IS NOT NULL AND region <> 'United Kingdom'"
    ).fetchdf()
    groups = {k: g["salary_max"].to_numpy() for k, g in raw.groupby(["soc_code", "region"], dropna=False)}
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = groups[(row.soc_code, row.region)]
        assert row.n == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            exact = _exact_quantile(values, q)
            assert abs(est - exact) <= 0.02 * abs(exact)


def test_distinct_companies_within_five_percent(spark, sf01):
    got = jobs.distinct_hiring_companies(spark, sf01).toPandas()
    exp = duck(sf01).execute(
        f"SELECT region, count(*) AS postings, count(DISTINCT company) AS n FROM ({current.CURRENT_POSTINGS_SQL}) p GROUP BY region"
    ).fetchdf()
    merged = got.merge(exp, on="region", how="outer")
    assert len(merged) == len(got) == len(exp)
    assert (merged["postings_x"] == merged["postings_y"]).all()
    assert (abs(merged["companies_estimate"] - merged["n"]) <= 0.05 * merged["n"]).all()


def test_merge_is_idempotent_and_order_free(spark, sf01):
    emp = Workforce(spark, sf01).employees
    once = merge.merge_latest(None, emp, "employee_id", "extracted_at")
    halves = emp.randomSplit([0.5, 0.5], seed=3)
    stepwise = merge.merge_latest(merge.merge_latest(None, halves[1], "employee_id", "extracted_at"), halves[0], "employee_id", "extracted_at")
    replayed = merge.merge_latest(once, emp, "employee_id", "extracted_at")
    base = once.toPandas()
    frames_equal(stepwise.toPandas(), base)
    frames_equal(replayed.toPandas(), base)


def test_classification_prefers_longest_phrase(spark):
    # Made-up titles and phrases for the test.
    phrases = spark.createDataFrame(
        [("Engineer", "1", "A"), ("Data Engineer", "2", "B"), ("Data Engineer", "0", "C"), ("Nurse", "3", "D")],
        "phrase string, soc_code string, category string",
    )
    posts = spark.createDataFrame(
        [("1", "senior data engineering lead"), ("2", "LEAD Nurse"), ("3", "Gardener"), ("4", "Principal")],
        "job_id string, title string",
    )
    got = {r.job_id: (r.soc_code_pred, r.category_pred, r.seniority) for r in postings.classify_postings(posts, phrases).collect()}
    assert got == {"1": ("0", "C", "Senior"), "2": ("3", "D", "Lead"), "3": (None, None, None), "4": (None, None, "Principal")}


def test_occupation_prediction_held_out_accuracy(spark, sf01):
    pred = jobs.predict_posting_occupation(spark, sf01)
    w = Workforce(spark, sf01)
    truth = w.postings.select("job_id", "soc_code", "source")
    held = pred.filter("held_out").join(truth, "job_id")
    assert held.filter(F.col("source") != "scraped_mock").count() == 0
    assert held.filter(~F.col("job_id").endswith("0")).count() == 0
    accuracy = held.agg(F.avg((F.col("soc_code") == F.col("soc_code_pred")).cast("double"))).first()[0]
    assert accuracy >= 0.85
    api = w.postings.filter(F.col("source") == "adzuna_api").count()
    assert pred.filter(~F.col("held_out")).count() == api
    labels = {r.soc_code for r in w.postings.filter(F.col("soc_code").isNotNull()).select("soc_code").distinct().collect()}
    assert {r.soc_code_pred for r in pred.select("soc_code_pred").distinct().collect()} <= labels


def test_zero_pay_and_equal_medians_give_no_ratio(spark):
    staff = spark.createDataFrame([("1", "London", 100)], "soc_code string, region string, salary long")
    adverts = spark.createDataFrame([("1", "London", 0.0, 0.0, "scraped_mock")], "soc_code string, region string, salary_min double, salary_max double, source string")
    assert [r.gap_pct for r in postings.market_pay_vs_internal(staff, adverts).collect()] == [None]
    medians = spark.createDataFrame([("1", "London", 5), ("1", "Wales", 5)], "soc_code string, region string, median_salary long")
    assert [r.spread_ratio for r in roster.regional_pay_dispersion(staff, medians).collect()] == [None]
