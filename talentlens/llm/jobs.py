"""Corpus jobs of ``(spark, data_dir)``: each reads its whole table and returns one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm import exact, filter_audit, forest, markov, minhash, mixing, packing, passages, quality, runs, shards, surrogates
from talentlens.llm.scratch import ROW, Scratch, row_key

#: The score from which a document counts as good.
QUALITY = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    docs = table(spark, data_dir, "documents")
    groups = exact.copy_groups(docs, Scratch(spark, "exact-copies"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")
    rows = docs.select("doc_id", digest, row_key("doc_id", "text").alias(ROW)).join(groups, ROW)
    return rows.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    docs = table(spark, data_dir, "documents")
    groups = minhash.near_groups(docs, Scratch(spark, "near-copies"), words=3, percent=85)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    docs = table(spark, data_dir, "documents")
    taken = mixing.mix_sources(docs, Scratch(spark, "source-mix"))
    return taken.select(F.col(f"{ROW}.id").alias("doc_id"), "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut into training sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select(
        F.col("id").alias("doc_id"), "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def checksum(column: str) -> Column:
    """The CRC-32 of an id written out as text, by which rows are held out from training."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityVote:
    """The quality vote of the labelled documents, without the quarter of ids that is held out.

    The sample (``quality.SAMPLE`` labels at most) is drawn by a hash of the id
    before texts are joined, so the labels that are broadcast never exceed it.
    """
    shown = labels.filter((checksum("doc_id") % 4 != 2) & F.col("quality").isNotNull())
    shown = shown.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label")
    return quality.QualityVote.fit(docs.select("doc_id", "text").join(F.broadcast(shown.limit(quality.SAMPLE)), "doc_id"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from the labels of similar ones."""
    docs = table(spark, data_dir, "documents")
    score = quality.quality_score(quality_model(docs, table(spark, data_dir, "labels")))
    held_out = (checksum("doc_id") % 4 == 2).alias("held_out")
    scores = docs.select("doc_id", held_out, score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= QUALITY).cast("int"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a hidden Markov model; a fifth of the ids is held out."""
    docs = table(spark, data_dir, "documents")
    scores = markov.score_texts(docs, Scratch(spark, "text-likelihood"), checksum("doc_id") % 5 != 1)
    scores = scores.withColumn("doc_id", F.col(f"{ROW}.id"))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", (checksum("doc_id") % 5 == 1).alias("held_out"), *columns)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    links = forest.linked_vectors(table(spark, data_dir, "embeddings"), Scratch(spark, "near-vectors"))
    kept = (F.col("id") == F.col("component")).alias("kept")
    return links.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards with nearly equal bytes, copies in one shard."""
    placed = shards.balanced_shards(table(spark, data_dir, "documents"), Scratch(spark, "document-shards"), 24)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", law, "shard", "slot", grown)


def private_texts(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """All documents with personal data and secrets replaced; ``key`` is a secret of your own."""
    return surrogates.replace_entities(table(spark, data_dir, "documents"), Scratch(spark, "private-texts"), key)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per language, step by step, in all 120 orders."""
    documents = table(spark, data_dir, "documents")
    stream = spark.readStream.schema(documents.schema).option("maxBytesPerTrigger", str(filter_audit.BATCH_BYTES))
    docs = stream.parquet(f"{data_dir.rstrip('/')}/documents.parquet*")
    counts = filter_audit.count_failures(
        docs, table(spark, data_dir, "labels"), Scratch(spark, "filter-audit"), keys=1 + documents.count() // 256
    )
    return filter_audit.audit_filters(counts)


def run_report(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, its longest one, and digests of all runs and of the text without them."""
    found = runs.text_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    listed = F.array_join(F.transform("runs", line), "")
    length, period = -longest["less"], longest["period"]
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses because an earlier one holds the same 50 words in a row, and a digest of the rest."""
    found = passages.drop_repeats(table(spark, data_dir, "documents"), Scratch(spark, "repeated-passages"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["length"])
    digest = F.sha2(F.col("kept").cast("binary"), 256)
    return found.select(F.col("id").alias("doc_id"), "n_words", removed.alias("n_removed"), digest.alias("kept_sha256"))
