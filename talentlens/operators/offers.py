"""Adverts that could draw staff away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens.functions.skills import split_skills
from talentlens.operators.current import CURRENT_POSTINGS_SQL, CURRENT_ROSTER_SQL

PLACE = ["soc_code", "region"]


def skill_set(listed: str) -> Column:
    """A skill list in lower case and in order, so that equal sets are equal values."""
    return F.array_sort(split_skills(F.lower(listed), drop_blank=True))


def staff_skills(roster: DataFrame) -> DataFrame:
    """Employees with the set of their skills."""
    return roster.select("employee_id", *PLACE, "salary", skill_set("skills").alias("held"))


def matching_sets(staff: DataFrame, asked: DataFrame) -> DataFrame:
    """Each set of skills held in an occupation and region with the sets asked for there that it covers.

    A set asked for is looked up by one of its skills only: the one that the fewest
    sets held contain. Sets with a skill that nobody holds are not looked up at all.
    """
    held = staff.filter(F.size("held") > 0).select(*PLACE, "held").distinct()
    by_skill = held.select(*PLACE, "held", F.explode("held").alias("skill"))
    holders = by_skill.groupBy(*PLACE, "skill").agg(F.count("*").alias("holders"))
    wanted = asked.select(*PLACE, "asked").distinct()
    found = wanted.select(*PLACE, "asked", F.explode("asked").alias("skill")).join(holders, [*PLACE, "skill"])
    rarest = found.groupBy(*PLACE, "asked").agg(F.min(F.struct("holders", "skill"))["skill"].alias("skill"), F.count("*").alias("known"))
    rarest = rarest.filter(F.col("known") == F.size("asked")).drop("known")
    return rarest.join(by_skill, [*PLACE, "skill"]).filter(F.size(F.array_except("asked", "held")) == 0).drop("skill")


def better_offers(staff: DataFrame, postings: DataFrame) -> DataFrame:
    """For each set of skills and salary among ``staff``: how many adverts ask for no other skill and pay more, and the best pay.

    Adverts and staff are counted by pay first, so the sort over a set's pay levels stays short.
    """
    adverts = postings.select(*PLACE, skill_set("skills_required").alias("asked"), F.col("salary_min").alias("pay"))
    adverts = adverts.filter((F.size("asked") > 0) & F.col("pay").isNotNull()).groupBy(*PLACE, "asked", "pay").agg(F.count("*").alias("offers"))
    levels = matching_sets(staff, adverts).join(adverts, [*PLACE, "asked"]).groupBy(*PLACE, "held", "pay").agg(F.sum("offers").alias("offers"))
    paid = staff.select(*PLACE, "held", "salary", F.col("salary").cast("double").alias("pay")).distinct()
    # At equal pay, staff come first, as such an advert doesn't pay more.
    higher = Window.partitionBy(*PLACE, "held").orderBy(F.desc("pay"), F.col("salary").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = paid.unionByName(levels, allowMissingColumns=True)
    advertised = F.when(F.col("salary").isNull(), F.col("pay"))
    both = both.withColumns({"offers": F.sum("offers").over(higher), "best_salary_min": F.max(advertised).over(higher)})
    return both.filter("salary IS NOT NULL AND offers > 0").drop("pay")


def better_paid_offers(staff: DataFrame, offers: DataFrame) -> DataFrame:
    """Employees with at least one advert of their occupation and region that they could fill and that pays more."""
    found = staff.join(offers, [*PLACE, "held", "salary"])
    return found.select("employee_id", *PLACE, "salary", "offers", "best_salary_min")


_SKILLS_SQL = "list_distinct(list_filter(list_transform(string_split(lower({}), ';'), lambda x: trim(x, ' ')), lambda x: x <> ''))"

BETTER_PAID_OFFERS_SQL = f"""
SELECT employee_id, e.soc_code, e.region, salary, count(*) AS offers, max(salary_min) AS best_salary_min
FROM (SELECT *, {_SKILLS_SQL.format("skills")} AS held FROM ({CURRENT_ROSTER_SQL})) e
JOIN (SELECT *, {_SKILLS_SQL.format("skills_required")} AS asked FROM ({CURRENT_POSTINGS_SQL})) p
  ON p.soc_code = e.soc_code AND p.region = e.region AND salary_min > salary AND len(asked) > 0 AND list_has_all(held, asked)
GROUP BY ALL
"""
