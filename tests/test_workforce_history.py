"""Roster history, successor shortlists and the replacement outlook, on made-up rows and the sample tables."""

from __future__ import annotations

import pytest

from talentlens.operators import history, roster, skills
from talentlens.plans import postings as jobs
from talentlens.sources.tables import Workforce
from tests.oracle import assert_matches_sql, frames_equal


def test_values_that_return_start_a_new_period(spark):
    rows = [("a", 1, 10, None), ("a", 2, 10, None), ("a", 2, 10, None), ("a", 3, 20, None), ("a", 5, 10, None), ("a", 6, 10, "x"), ("b", 4, 1, "y")]
    extracts = spark.createDataFrame(rows, "id string, at int, pay int, note string").repartition(3)
    found = sorted((r.id, r.valid_from, r.valid_to, r.pay, r.note) for r in history.value_periods(extracts, "id", "at").collect())
    assert found == [("a", 1, 3, 10, None), ("a", 3, 5, 20, None), ("a", 5, 6, 10, None), ("a", 6, None, 10, "x"), ("b", 4, None, 1, "y")]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_ends_in_the_current_roster(spark, name, sf01, odd, scratch):
    data_dir = sf01 if name == "sf0.01" else odd
    periods = jobs.roster_history(spark, data_dir, scratch)
    assert_matches_sql(periods, history.ROSTER_HISTORY_SQL, data_dir)
    current = Workforce(spark, data_dir).roster.drop("extracted_at")
    frames_equal(periods.filter("valid_to IS NULL").select(current.columns).toPandas(), current.toPandas())


STAFF = "employee_id string, name string, age int, department string, job_title string, region string, soc_code string, skills string, tenure_years double, performance_rating int, succession_readiness string"


def person(number, age, held="", rating=3, tenure=1.0, region="London", soc="1", readiness=None):
    return (f"E-{number}", "Ann", age, "Ops", "Nurse", region, soc, held, tenure, rating, readiness)


def test_best_candidates_come_first_and_empty_groups_stay(spark):
    lost = {"readiness": "No Successor"}
    people = [
        person(1, 50, **lost), person(2, 60, **lost), person(3, 49, "a;b", **lost), person(4, 30, "a", None), person(5, 30, "a", 1),
        person(6, 30, "a", 1, 2.0), person(7, 30, "a", 1, 2.0), person(8, 51, "a;b"), person(9, 30, "a;b", region="Wales"),
        person(10, 55, region="Wales", soc="2", **lost), person(11, 30, region="Wales", soc="2"),
    ]
    profiles = spark.createDataFrame([("1", "a;b")], "soc_code string, extracted_skills string")
    found = skills.successor_shortlist(spark.createDataFrame(people, STAFF), profiles).collect()
    assert sorted(tuple(r) for r in found if r.soc_code == "1") == [
        ("1", "London", 2, 1, "E-3", 100.0), ("1", "London", 2, 2, "E-6", 50.0), ("1", "London", 2, 3, "E-7", 50.0)
    ]
    # Nobody can be compared where no job description names a skill.
    assert [tuple(r) for r in found if r.soc_code == "2"] == [("2", "Wales", 1, 0, None, None)]


def test_outlook_covers_places_without_staff(spark):
    supply = spark.createDataFrame([("1", r, 30, 10) for r in ("London", "Wales", "United Kingdom")], "soc_code string, region string, unemployed_count long, annual_grad_supply long")
    vacancies = spark.createDataFrame([("1", "London", 16), ("1", "Wales", 0), ("1", "United Kingdom", 9)], "soc_code string, region string, vacancies_2024 long")
    people = spark.createDataFrame([person(1, 54), person(2, 55), person(3, 60, region="wales"), person(4, 60, soc="9")], STAFF)
    found = roster.replacement_outlook(people, supply, vacancies).collect()
    assert sorted((tuple(r) for r in found), key=str) == [("1", "London", 2, 1, 30, 10, 16, 2.5), ("1", "Wales", 0, 0, 30, 10, 0, None)]
