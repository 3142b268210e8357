"""Advertised pay, learnt from the postings that state it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 12
LEAST_PAY = 1000


def stated_pay() -> Column:
    """The middle of a posting's pay bounds, where both are given, in order and yearly; else NULL."""
    plausible = (F.col("salary_min") >= LEAST_PAY) & (F.col("salary_min") <= F.col("salary_max"))
    return F.when(plausible, (F.col("salary_min") + F.col("salary_max")) / 2)


def _signs() -> Column:
    """What a posting says about its pay: the words and word pairs of its title, its region and its occupation."""
    words = F.filter(F.split(F.lower("title"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.transform(words, lambda w, i: F.concat(F.coalesce(F.get(words, i - 1), F.lit("")), F.lit(" "), w))
    fields = [F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit(""))) for c in ("region", "soc_code")]
    return F.concat(words, pairs, F.array(*fields))


def posting_pay_estimates(postings: DataFrame, held_out: Column) -> DataFrame:
    """Estimated yearly pay of postings that lack a bound, and of the labelled ones that are ``held_out``.

    Pay is a product of what occupation, seniority and region do to it, so its
    logarithm is a sum, which a linear regression learns from hashed words. The held-out
    postings are never learnt from. ``postings`` is read in every pass of the
    fit, so it should be a written table. At least one posting must state its pay.
    """
    rows = postings.select("job_id", _signs().alias("signs"), F.log(stated_pay()).alias("label"), held_out.alias("held_out"), "salary_min", "salary_max")
    known = rows.filter("label IS NOT NULL AND NOT held_out")
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=1e-4, solver="l-bfgs", maxIter=100)
    model = Pipeline(stages=[HashingTF(inputCol="signs", outputCol="features", numFeatures=FEATURES), regression]).fit(known)
    asked = rows.withColumn("held_out", F.col("held_out") & F.col("label").isNotNull())
    asked = asked.filter("held_out OR salary_min IS NULL OR salary_max IS NULL")
    return model.transform(asked).select("job_id", F.exp("prediction").alias("pay_estimate"), "held_out")
