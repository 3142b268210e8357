"""From raw documents to training sequences, in five stages.

Each stage takes all documents that the one before kept and returns a
DataFrame, which is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlens.llm import exact, jobs, minhash, mixing, packing, quality
from talentlens.llm.scratch import Scratch


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that similar labelled ones vote to be good."""
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score(model) >= jobs.QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact.drop_copies(docs, Scratch(spark, "distinct-documents"))


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies: 80% of five-word shingles or more in common."""
    return minhash.drop_near_copies(docs, Scratch(spark, "unlike-documents"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources by weight, repeating documents of small ones."""
    return mixing.mixed_documents(docs, Scratch(spark, "mixed-documents"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and cut them into pieces that fill sequences."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", unlike_documents),
    ("source mix", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.table(f"stage-{number}", stage(spark, docs, sf_dir))
    return docs
