"""Known answers on small hand-made inputs, and invariants of the operators.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from talentlens.operators import analyses, benchmarks, dimensions, skills, text
from talentlens.sources.schemas import (
    EMPLOYEES,
    JOB_DESCRIPTIONS,
    NATIONAL_STATS,
    OCCUPATIONS,
    REGION_FACTORS,
    SECTOR_RATES,
    SKILL_TERMS,
)
from talentlens.sources.tables import Workforce

TS = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def employees(spark, rows):
    """rows: dicts with any employee columns; the rest take plain defaults."""
    base = {
        "name": "A", "age": 30, "department": "Digital Services", "job_title": "Platform Developer",
        "salary": 40000, "region": "London", "soc_code": "2133", "skills": None, "tenure_years": 1.0,
        "performance_rating": 3, "retirement_risk": "Low", "succession_readiness": "Ready Now", "extracted_at": TS,
    }
    full = [{**base, "employee_id": f"E-{i:08d}", **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f.name] for f in EMPLOYEES.fields) for r in full], EMPLOYEES)


def lookups(spark, median_pay=65040, vacancies=2000, region="London", multiplier=1.0, trend=0.0):
    occupations = spark.createDataFrame(
        [("2133", "Software developers", "Platform Developer", 47000, ["Python"], False),
         ("4158", None, "Office Coordinator", 25000, ["Excel"], True)],
        OCCUPATIONS,
    )
    national = spark.createDataFrame([("2133", median_pay, vacancies, 400000, 17000, 0.07)], NATIONAL_STATS)
    regions = spark.createDataFrame(
        [("United Kingdom", 1.0, 1.0, 1.0), (region, multiplier, 0.29, 0.21)], REGION_FACTORS
    )
    rates = spark.createDataFrame([("Tech", trend, 0.027)], SECTOR_RATES)
    return occupations, national, regions, rates


def test_salary_gap_rounds_half_away_and_staged_rounds_first(spark):
    occ, nat, reg, _ = lookups(spark, median_pay=51343)
    roster = employees(spark, [{"salary": s} for s in (40601, 40602, 40601, 40602)])
    bench = benchmarks.salary_benchmarks(nat, reg, occ)
    gap = analyses.salary_gap(roster, dimensions.occupation_dim(occ), bench).collect()
    assert [(r.avg_internal_salary, r.salary_difference, r.salary_gap_percentage) for r in gap] == [(40602.0, -10742.0, -20.9)]
    staged = analyses.salary_gap_staged(roster, bench).collect()
    assert [(r.avg_internal_salary, r.salary_difference) for r in staged] == [(40602.0, -10741.0)]


def test_salary_gap_eleven_staff(spark):
    occ, nat, reg, _ = lookups(spark, median_pay=65040)
    roster = employees(spark, [{"salary": 47907}] * 11)
    r = analyses.salary_gap(roster, dimensions.occupation_dim(occ), benchmarks.salary_benchmarks(nat, reg, occ)).first()
    assert (r.employee_count, r.salary_difference, r.salary_gap_percentage) == (11, -17133.0, -26.3)


def test_benchmark_formulas(spark):
    occ, nat, reg, rates = lookups(spark, median_pay=65040)
    b = benchmarks.salary_benchmarks(nat, reg, occ).filter(F.col("region") == "London").first()
    assert (b.median_salary, b.mean_salary, b.hourly_median) == (65040, 72844, 33.35)
    occ, nat, reg, rates = lookups(spark, vacancies=4500, trend=-0.12)
    reg = spark.createDataFrame([("North East", 0.93, 0.32, 0.22)], REGION_FACTORS)
    v = benchmarks.vacancy_benchmarks(nat, reg, rates, occ).first()
    assert (v.vacancies_2024, v.vacancies_2023, v.growth_rate) == (1440, 1636, -0.12)
    nat = spark.createDataFrame([("2133", 50000, 2000, 145000, 4200, None)], NATIONAL_STATS)
    rates = spark.createDataFrame([("Tech", 0.0, 0.024)], SECTOR_RATES)
    s = benchmarks.supply_benchmarks(nat, reg, rates, occ).first()
    assert (s.employed_count, s.annual_grad_supply, s.unemployed_count, s.retirement_risk_rate) == (31900, 924, 765, 0.15)


def _risk_roster(spark, n, aged55, critical):
    rows = []
    for i in range(n):
        age = 56 if i < aged55 else 40
        ready = "No Successor" if i < critical else "Ready Now"
        rows.append({"age": age, "succession_readiness": ready})
    return employees(spark, rows)


def test_succession_scores(spark):
    occ, nat, reg, rates = lookups(spark, vacancies=2600)
    roster = _risk_roster(spark, 39, 16, 11)
    r = analyses.succession_risk(roster, dimensions.occupation_dim(occ)).first()
    assert (r.retirement_risk_pct, r.composite_succession_risk_score) == (41.0, 34.6)
    m = analyses.market_succession_risk(roster, benchmarks.vacancy_benchmarks(nat, reg, rates, occ)).first()
    assert m.composite_risk_score == 31.1
    occ, nat, reg, rates = lookups(spark, vacancies=19500)
    m = analyses.market_succession_risk(_risk_roster(spark, 53, 14, 14), benchmarks.vacancy_benchmarks(nat, reg, rates, occ)).first()
    assert m.composite_risk_score == 41.1


def test_role_without_benchmark_has_null_score(spark):
    occ, nat, reg, rates = lookups(spark)
    roster = employees(spark, [{"soc_code": "4158", "job_title": "Office Coordinator", "age": 60}])
    m = analyses.market_succession_risk(roster, benchmarks.vacancy_benchmarks(nat, reg, rates, occ)).first()
    assert m.national_vacancies_2024 is None and m.composite_risk_score is None


def test_skill_prevalence_is_a_substring_test_in_any_case(spark):
    roster = employees(spark, [{"skills": "python;Employment Laws"}, {"skills": None}])
    r = analyses.skill_prevalence(roster).first()
    assert (r.total_staff, r.has_python, r.has_aws, r.has_react) == (2, 1, 1, 0)


def test_skills_gap_is_case_sensitive_and_keeps_null_skills(spark):
    roster = employees(
        spark,
        [{"skills": "Python;SQL;Git;JavaScript"}, {"soc_code": "9999", "skills": None}, {"soc_code": "4158", "skills": "x"}],
    )
    profiles = spark.createDataFrame(
        [(1, "Platform Developer", "2133", "Javascript;Git;Python;SQL", 4), (2, "Other", "9999", "A;B", 2),
         (3, "Empty", "4158", "", 0)],
        "jd_id long, job_title string, soc_code string, extracted_skills string, skills_count int",
    )
    got = {r.employee_id: r for r in skills.skills_gap(roster, profiles).collect()}
    assert len(got) == 2
    a, b = got["E-00000000"], got["E-00000001"]
    assert (a.required_skills_count, a.matched_skills_count, a.skills_match_pct, a.missing_skills) == (4, 3, 75.0, "Javascript")
    assert (b.required_skills_count, b.matched_skills_count, b.skills_match_pct, b.missing_skills) == (2, 0, 0.0, "A; B")


def test_blank_skill_token_survives_as_empty_skill(spark):
    roster = employees(spark, [{"skills": "Python;;  ; SQL ;python"}])
    got = sorted(r.skill for r in skills.explode_skills(roster).collect())
    assert got == ["", "Python", "SQL", "python"]


def _docs(spark, texts):
    return spark.createDataFrame(
        [(i, "2133", "Role", t, TS) for i, t in enumerate(texts)], JOB_DESCRIPTIONS
    )


def test_tfidf_ties_keep_vocabulary_order(spark):
    vocab = spark.createDataFrame([(0, "javascript"), (1, "git"), (2, "python"), (3, "sql")], SKILL_TERMS)
    docs = _docs(spark, ["Uses JavaScript, git; Python and SQL daily.", "python sql"])
    profiles = {r.jd_id: r for r in text.skill_profiles(docs, vocab).collect()}
    assert profiles[0].extracted_skills == "Javascript;Git;Python;SQL" and profiles[0].skills_count == 4


def test_punctuated_terms_match_only_literally(spark):
    vocab = spark.createDataFrame([(0, "html"), (1, "css"), (2, "ui/ux"), (3, "wordpress"), (4, "java")], SKILL_TERMS)
    docs = _docs(spark, ["Build pages in HTML, CSS, UI/UX and WordPress.", "No skills here, only javascript-free text"])
    tfidf = {r.jd_id: r for r in text.skill_profiles(docs, vocab).collect()}
    regex = {r.jd_id: r for r in text.regex_skill_profiles(docs, vocab).collect()}
    assert tfidf[0].extracted_skills == "HTML;CSS;WordPress"
    assert regex[0].extracted_skills == "HTML;CSS;UI/UX;WordPress"
    assert (tfidf[1].extracted_skills, tfidf[1].skills_count) == ("", 0)
    assert (regex[1].extracted_skills, regex[1].skills_count) == ("", 0)


def test_canonical_casing_overrides(spark):
    vocab = spark.createDataFrame(
        [(0, "x-ray"), (1, "ci/cd"), (2, "nmc pin"), (3, "node.js"), (4, "javascript"), (5, "health & safety")], SKILL_TERMS
    )
    got = [r.cased for r in text.canonical_casing(vocab).orderBy("ordinal").collect()]
    assert got == ["X-Ray", "CI/CD", "NMC Pin", "Node.js", "Javascript", "Health & Safety"]


def test_nested_terms_both_count_and_short_tokens_drop(spark):
    vocab = spark.createDataFrame([(0, "medication administration"), (1, "administration"), (2, "x")], SKILL_TERMS)
    docs = _docs(spark, ["Medication  administration, x administration; café"])
    counts = {r.term: r.term_count for r in text.term_counts(docs, vocab).collect()}
    assert counts == {"medication administration": 1, "administration": 2}


# Invariants -------------------------------------------------------------------


@pytest.fixture(scope="module")
def w(spark, sf01):
    return Workforce(spark, sf01)


def test_matched_plus_missing_is_required(w):
    for r in skills.skills_gap(w.roster, w.skill_profiles).collect():
        missing = 0 if r.missing_skills == "None (100% Match)" else len(r.missing_skills.split("; "))
        assert r.matched_skills_count + missing == r.required_skills_count


def test_squared_scores_sum_to_one(w):
    sums = text.tfidf_scores(w.job_descriptions, w.skill_terms).groupBy("jd_id").agg(F.sum(F.col("score") ** 2).alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_results_do_not_depend_on_partitioning(w):
    a = analyses.salary_gap(w.roster, w.occupation_dim, w.salary_benchmarks).collect()
    b = analyses.salary_gap(w.roster.repartition(7, "region"), w.occupation_dim, w.salary_benchmarks).collect()
    assert a == b
    c = skills.skills_gap(w.roster.repartition(3), w.skill_profiles).collect()
    assert c == skills.skills_gap(w.roster, w.skill_profiles).collect()


def test_no_python_evaluation_in_plans(spark, sf01):
    import contextlib
    import io

    from talentlens.plans import checks, postings, reports

    jobs = [reports.salary_gap, reports.skills_gap, reports.skill_profiles, reports.regex_skill_profiles,
            reports.pay_measures, checks.data_quality_suite, postings.classify_postings, postings.top_hiring_companies]
    for job in jobs:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            job(spark, sf01).explain()
        plan = buf.getvalue()
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
            assert node not in plan, (job.__name__, node)


def test_literal_matching_takes_any_number_of_terms(spark):
    terms = [*(f"data tool{i}" for i in range(20_000)), "c++", ".net", "++", "café au lait"]
    vocab = spark.createDataFrame(list(enumerate(terms)), "ordinal int, term string")
    texts = ["Data Tool7, data tool77x and DATA tool19999", "C++ or asp.net", "use .NET (c++17)", "CAFÉ au lait", "", "i ++ j"]
    docs = spark.createDataFrame([(i, "1", "x", t) for i, t in enumerate(texts)], "jd_id long, soc_code string, job_title string, description_text string")
    found = {r.jd_id: r.extracted_skills for r in text.regex_skill_profiles(docs, vocab).collect()}
    assert found == {0: "Data Tool7;Data Tool19999", 1: "C++", 2: ".net", 3: "Café Au Lait", 4: "", 5: "++"}
