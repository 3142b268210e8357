"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from talentlens.plans import checks, postings, reports


def _plan(df) -> str:
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    # Adaptive plans print the final plan, then the initial one; keep the final.
    return buf.getvalue().split("== Initial Plan ==")[0]


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_newest_row_reduction_combines_before_the_shuffle(spark, sf01):
    plan = _plan(reports.salary_gap(spark, sf01))
    shuffle = plan.find("Exchange hashpartitioning(employee_id")
    assert shuffle != -1 and "WindowGroupLimit" in plan[shuffle:]


def test_pay_reports_read_only_the_columns_they_use(spark, sf01):
    plan = _plan(reports.vacancy_demand(spark, sf01))
    posting_scans = [s for s in _scans(plan) if "job_id" in s]
    assert posting_scans and all("description" not in s and "skills_required" not in s for s in posting_scans)
    roster_scans = [s for s in _scans(_plan(reports.salary_gap(spark, sf01))) if "employee_id" in s]
    assert roster_scans and all("skills" not in s and "name" not in s.replace("FileScan", "") for s in roster_scans)


def test_lookups_are_broadcast_and_facts_never_sort_merge_joined(spark, sf01):
    for job in (reports.salary_gap, reports.vacancy_demand, reports.succession_risk, reports.market_succession_risk):
        plan = _plan(job(spark, sf01))
        assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
        assert "SortMergeJoin" not in plan, job.__name__


def test_top_companies_limit_within_partitions_before_the_shuffle(spark, sf01):
    plan = _plan(postings.top_hiring_companies(spark, sf01))
    lines = [line.strip() for line in plan.splitlines()]
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    assert len(limits) >= 2
    between = lines[limits[0] : limits[-1]]
    assert any(re.search(r"Exchange hashpartitioning\(region", line) for line in between)


def test_domain_rules_scan_each_table_once(spark, sf01):
    plan = _plan(checks.check_allowed_values(spark, sf01))
    scans = _scans(plan)
    assert len(scans) == 2 and "Generate" in plan
