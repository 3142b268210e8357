"""Internal pay against the market: how the gap developed, and what closing it costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens.functions.columns import safe_ratio
from talentlens.functions.ranking import ranked_with_total
from talentlens.operators.benchmarks import SALARY_BENCHMARKS_SQL
from talentlens.operators.current import CURRENT_ROSTER_SQL

PLACE = ["soc_code", "region"]


def roster_changes(employees: DataFrame) -> DataFrame:
    """What each extract adds to the headcount and pay of an occupation and region, or takes away.

    The first extract of an employee adds the employee. Each later one adds the new
    record and takes back the one before, so sums up to any time describe the roster known then.
    """
    record = F.struct(*PLACE, "salary")
    known = employees.groupBy("employee_id", "extracted_at").agg(F.first(record).alias("new"))
    known = known.withColumn("old", F.lag("new").over(Window.partitionBy("employee_id").orderBy("extracted_at")))
    signed = lambda c, sign: F.struct(c.alias("record"), F.lit(sign).cast("long").alias("sign"))
    changes = known.select(F.col("extracted_at").alias("at"), F.explode(F.array(signed(F.col("new"), 1), signed(F.col("old"), -1))).alias("c"))
    changes = changes.filter("c.record IS NOT NULL").select("c.record.soc_code", "c.record.region", "at", F.col("c.sign").alias("staff"), (F.col("c.record.salary") * F.col("c.sign")).alias("pay"))
    return changes.groupBy(*PLACE, "at").agg(F.sum("staff").alias("staff"), F.sum("pay").alias("pay"))


def salary_gap_history(employees: DataFrame, versions: DataFrame) -> DataFrame:
    """At every refresh of the pay benchmark: the pay known then against the medians published then.

    Changes of the roster are summed by minute before they are put in order, so a
    place with most of the staff has no long sort. Only those of a refresh's own
    minute are compared with it one by one.
    """
    minute = lambda c: F.date_trunc("minute", c)
    published = versions.filter("median_salary IS NOT NULL").dropDuplicates(["refresh_id", *PLACE])
    published = published.select("refresh_id", "refreshed_at", *PLACE, "median_salary", minute("refreshed_at").alias("minute"))
    changes = roster_changes(employees).withColumn("minute", minute("at"))
    sums = changes.groupBy(*PLACE, "minute").agg(F.sum("staff").alias("staff"), F.sum("pay").alias("pay"))
    earlier = Window.partitionBy(*PLACE).orderBy("minute", F.col("refresh_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = published.unionByName(sums, allowMissingColumns=True)
    both = both.withColumns({c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("staff", "pay")}).filter("refresh_id IS NOT NULL")
    late = published.join(changes, [*PLACE, "minute"]).filter("at <= refreshed_at")
    late = late.groupBy("refresh_id", *PLACE).agg(F.sum("staff").alias("late_staff"), F.sum("pay").alias("late_pay"))
    found = both.join(late, ["refresh_id", *PLACE], "left")
    staff = F.col("staff") + F.coalesce("late_staff", F.lit(0))
    mean = (F.col("pay") + F.coalesce("late_pay", F.lit(0))) / F.col("employees")
    found = found.withColumn("employees", staff).filter("employees > 0").withColumn("mean_salary", mean)
    gap = safe_ratio(F.col("mean_salary") - F.col("median_salary"), F.col("median_salary")) * 100
    return found.select("refresh_id", "refreshed_at", *PLACE, "employees", "mean_salary", "median_salary", gap.alias("gap_pct"))


def pay_uplift_plan(roster: DataFrame, benchmarks: DataFrame, path: str) -> DataFrame:
    """Staff paid below the market median, worst gap first, with the cost of raising all pay down to each row.

    For any budget, the rows with ``total_cost`` up to it are the ones it pays for.
    ``path`` takes the rows while they are ranked.
    """
    below = roster.select("employee_id", *PLACE, "salary").join(benchmarks.select(*PLACE, "median_salary"), PLACE)
    below = below.filter("salary > 0 AND salary < median_salary").withColumn("uplift", F.col("median_salary") - F.col("salary"))
    below = below.withColumn("gap_pct", F.col("uplift") / F.col("median_salary") * 100)
    ranked = ranked_with_total(below, [F.desc("gap_pct"), F.asc("employee_id")], "uplift", path)
    return ranked.select(
        F.col("rank").cast("long").alias("priority"), "employee_id", *PLACE, "salary", "median_salary", "uplift", "gap_pct", F.col("running_total").alias("total_cost")
    )


SALARY_GAP_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM benchmark_versions WHERE median_salary IS NOT NULL),
known AS (
  SELECT t.refreshed_at, e.* FROM (SELECT DISTINCT refreshed_at FROM v) t JOIN employees e ON e.extracted_at <= t.refreshed_at
  QUALIFY row_number() OVER (PARTITION BY t.refreshed_at, employee_id ORDER BY extracted_at DESC) = 1)
SELECT refresh_id, v.refreshed_at, v.soc_code, v.region, count(*) AS employees, avg(salary) AS mean_salary, median_salary,
  (avg(salary) - median_salary) / nullif(median_salary, 0) * 100 AS gap_pct
FROM v JOIN known k ON k.refreshed_at = v.refreshed_at AND k.soc_code = v.soc_code AND k.region = v.region
GROUP BY refresh_id, v.refreshed_at, v.soc_code, v.region, median_salary
"""

PAY_UPLIFT_PLAN_SQL = f"""
WITH below AS (
  SELECT employee_id, e.soc_code, e.region, salary, median_salary, median_salary - salary AS uplift,
    (median_salary - salary)::DOUBLE / median_salary * 100 AS gap_pct
  FROM ({CURRENT_ROSTER_SQL}) e JOIN ({SALARY_BENCHMARKS_SQL}) b ON b.soc_code = e.soc_code AND b.region = e.region
  WHERE salary > 0 AND salary < median_salary)
SELECT row_number() OVER w AS priority, *, CAST(sum(uplift) OVER w AS BIGINT) AS total_cost
FROM below WINDOW w AS (ORDER BY gap_pct DESC, employee_id)
"""
