"""Skills that employers ask for together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions.skills import split_skills


def skill_lists(postings: DataFrame) -> DataFrame:
    """The distinct skills of each posting that names any."""
    return postings.select(split_skills("skills_required", drop_blank=True).alias("skills")).filter(F.size("skills") > 0)


def skill_bundles(baskets: DataFrame, percent: int = 2) -> DataFrame:
    """Every set of two or more skills that at least ``percent`` of the ``baskets`` hold together.

    ``baskets`` comes from :func:`skill_lists` and is read three times. The sets are
    grown from prefix trees, in which equal lists are one path, so what is moved
    follows the number of different lists. The driver holds the single skills that
    are frequent: at most 100 / ``percent`` times the mean length of a list.
    """
    total = baskets.count()
    least = -(-total * percent // 100)
    # Half a posting below the limit, so that no rounding of the share decides.
    model = FPGrowth(itemsCol="skills", minSupport=max(least - 0.5, 0.5) / max(total, 1)).fit(baskets)
    skills = F.array_join(F.array_sort("items"), ";").alias("skills")
    found = model.freqItemsets.filter(F.size("items") > 1)
    return found.select(skills, F.col("freq").alias("postings"), (F.col("freq") / F.lit(total)).alias("share"))
