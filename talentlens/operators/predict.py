"""Predicting occupation codes for postings that lack one.

A multinomial Naive Bayes model (Spark ML) is trained on scraped postings,
whose codes are known, and applied to jobs-API postings. Features are
hashed tokens of the title (words and word pairs, weighted up because the
title names the job) and of the description. Training is one aggregation
pass over the labelled rows, so it scales with the cluster; the model holds
one weight per class and hash bucket.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens.functions.text import ngrams, tokens

HASH_BUCKETS = 1 << 16
TITLE_WEIGHT = 3
SMOOTHING = 0.5


def _tagged(toks: Column, tag: str) -> Column:
    return F.transform(toks, lambda t: F.concat(F.lit(tag), t))


def posting_features(postings: DataFrame) -> DataFrame:
    """Add a ``terms`` array: tagged title words and pairs (repeated) and description words."""
    title = tokens(F.coalesce(F.col("title"), F.lit("")))
    desc = tokens(F.coalesce(F.col("description"), F.lit("")))
    title_terms = F.concat(_tagged(title, "t:"), _tagged(ngrams(title, 2), "b:"))
    repeated = F.flatten(F.array_repeat(title_terms, TITLE_WEIGHT))
    return postings.withColumn("terms", F.concat(repeated, _tagged(desc, "d:")))


def occupation_model(buckets: int = HASH_BUCKETS, smoothing: float = SMOOTHING) -> Pipeline:
    """Unfitted pipeline: hashed term counts, label index, Naive Bayes, label decoding."""
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=buckets)
    label = StringIndexer(inputCol="soc_code", outputCol="label", handleInvalid="error")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tf, label, nb])


def predict_posting_occupation(postings: DataFrame, held_out_suffix: str = "0") -> DataFrame:
    """Train on scraped postings (holding out ids ending in ``held_out_suffix``); predict
    held-out rows and jobs-API postings. Returns ``job_id, soc_code_pred, held_out``."""
    labelled = postings.filter((F.col("source") == "scraped_mock") & F.col("soc_code").isNotNull())
    held = F.col("job_id").endswith(held_out_suffix)
    train = posting_features(labelled.filter(~held).select("job_id", "title", "description", "soc_code"))
    model = occupation_model().fit(train)
    labels = model.stages[1].labels
    targets = postings.filter(
        ((F.col("source") == "scraped_mock") & F.col("soc_code").isNotNull() & held) | (F.col("source") == "adzuna_api")
    ).select("job_id", "title", "description", (F.col("source") == "scraped_mock").alias("held_out"))
    scored = model.transform(posting_features(targets))
    decode = IndexToString(inputCol="prediction", outputCol="soc_code_pred", labels=labels)
    return decode.transform(scored).select("job_id", "soc_code_pred", "held_out")
