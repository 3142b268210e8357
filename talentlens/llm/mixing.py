"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens.llm.prefix import running_total
from talentlens.llm.scratch import ROW, Scratch, row_key

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, scratch: Scratch, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``source, source_size, target`` from one row per source with its ``source_size``.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the total of all sizes by them. A source gives at most ``most`` times
    its size; what it can't give is shared among the others, again by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    shares = scratch.table("weights", sizes.withColumn("weight", weight))
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    limit, rate = F.col("source_size") * most, 0.0
    while True:
        is_full = limit <= F.col("weight") * rate
        full, free = shares.agg(F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("weight")))).first()
        new = (total - (full or 0)) / free if free else rate
        if new <= rate:
            break
        rate = new
    return shares.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * rate).alias("target"))


def mix_sources(
    docs: DataFrame,
    scratch: Scratch,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (1, 2, 3),
    most: int = 3,
    seed: int = 0,
) -> DataFrame:
    """How many words of each document a mix takes, so that each source meets its target.

    Every document gets a random key from its id, text and ``seed``. Within its
    source, documents are ordered by that key and the words before each one are
    summed. A source is taken whole as often as its target allows; the last
    time only up to the exact word where the target is met.

    Returns one row per row of ``docs``: ``__row`` (id and text hash), ``size``
    (words), ``source_size``, ``target`` and ``taken``. A null text has no words;
    a null source is a source of its own.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    key = row_key(id_col, text_col)
    rows = docs.select(key.alias(ROW), F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(F.lit(seed), key).alias("key"))
    rows = running_total(rows, "source", "key", "size", scratch, "sizes")
    rows = scratch.table("ordered", rows)
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = scratch.table("targets", source_targets(totals, scratch, weights, most)).withColumnRenamed("source", "of")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size") - F.col("before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return rows.select(ROW, "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that a mix takes, each as often as it takes them; all columns stay.

    Documents stay whole: one of which the mix takes a part is taken once more
    if that part is at least half of it. Documents without words are left out.
    """
    taken = mix_sources(docs, scratch, id_col, text_col, **settings)
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = taken.filter("taken > 0").select(ROW, times.alias("__times")).filter("__times > 0").dropDuplicates([ROW])
    rows = docs.withColumn(ROW, row_key(id_col, text_col)).join(taken, ROW)
    copies = rows.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
    return copies.select(*[F.col(f"`{c}`") for c in docs.columns])
