"""Pay jobs and the vacancy forecast against SQL and made-up cases."""

from __future__ import annotations

import datetime
import random

import pytest

from talentlens.operators import offers, pay_gaps


def at(text):
    return datetime.datetime.fromisoformat(text)


def test_gap_history_knows_only_the_roster_of_its_day(spark):
    staff = [
        ("a", "2026-01-01 10:00:05", "1", "N", 100),
        ("a", "2026-01-01 10:00:05", "1", "N", 100),
        ("b", "2026-01-01 10:00:40", "1", "N", 300),
        ("a", "2026-02-01 00:00:00", "1", "S", 500),
    ]
    medians = [(1, "2026-01-01 10:00:05", 50), (2, "2026-01-01 10:00:39", 0), (3, "2026-01-31 00:00:00", 100), (4, "2026-02-01 00:00:00", 100), (0, "2025-01-01 00:00:00", 9), (5, "2026-03-01 00:00:00", None)]
    employees = spark.createDataFrame([(e, at(t), s, r, p) for e, t, s, r, p in staff], "employee_id string, extracted_at timestamp, soc_code string, region string, salary long")
    published = spark.createDataFrame([(i, at(t), "1", r, m) for i, t, m in medians for r in "NSS"], "refresh_id long, refreshed_at timestamp, soc_code string, region string, median_salary long")
    found = {(r.refresh_id, r.region): (r.employees, r.mean_salary, r.gap_pct) for r in pay_gaps.salary_gap_history(employees, published).collect()}
    assert found == {(1, "N"): (1, 100, 100), (2, "N"): (1, 100, None), (3, "N"): (2, 200, 100), (4, "N"): (1, 300, 200), (4, "S"): (1, 500, 400)}


def test_uplift_plan_orders_ties_and_adds_up(spark, scratch):
    rng = random.Random(3)
    staff = [(f"e{i}", "1", "N", rng.choice([50, 50, 50, 0, 70, 100, 120, rng.randrange(1, 100)])) for i in range(2000)]
    roster = spark.createDataFrame(staff, "employee_id string, soc_code string, region string, salary long")
    medians = spark.createDataFrame([("1", "N", 100)], "soc_code string, region string, median_salary long")
    found = pay_gaps.pay_uplift_plan(roster.repartition(7), medians, f"{scratch}/ranked").orderBy("priority").collect()
    expected = sorted((s, e) for e, _, _, s in staff if 0 < s < 100)
    assert [(r.salary, r.employee_id) for r in found] == expected and [r.priority for r in found] == list(range(1, len(expected) + 1))
    assert [r.total_cost for r in found] == [sum(100 - s for s, _ in expected[: i + 1]) for i in range(len(expected))]


def test_offers_need_every_skill_and_higher_pay(spark):
    staff = [("a", " SQL;python;;Sql", 100), ("b", "sql", 100), ("c", None, 1), ("d", "python; sql ;R", 299)]
    adverts = [("SQL", 100.0), ("sql;SQL", 100.5), ("Python;SQL", 300.0), ("Python;Go", 900.0), ("", 900.0), (None, 900.0), ("sql", None)]
    roster = spark.createDataFrame([(e, "1", "N", p, s) for e, s, p in staff], "employee_id string, soc_code string, region string, salary long, skills string")
    postings = spark.createDataFrame([("1", r, s, p) for s, p in adverts for r in ("N", "S")], "soc_code string, region string, skills_required string, salary_min double")
    people = offers.staff_skills(roster)
    found = offers.better_paid_offers(people, offers.better_offers(people, postings)).collect()
    assert {r.employee_id: (r.offers, r.best_salary_min) for r in found} == {"a": (2, 300.0), "b": (1, 100.5), "d": (1, 300.0)}
