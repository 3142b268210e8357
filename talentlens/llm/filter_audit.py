"""What each quality filter removes, in every order in which the filters can be applied."""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from talentlens.llm.scratch import Scratch

#: The filters, by the condition under which a text fails.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80% of the words are distinct",
    "C": "more than 10% of the characters are capitals from A to Z",
    "D": "any of the characters # $ % & * |",
    "E": "equal to the text of a row with a smaller id",
}
COPY = 1 << list(FILTERS).index("E")
SYMBOLS, CAPITALS = re.compile(r"[#$%&*|]"), bytes(range(65, 91))
#: Input for one micro-batch; 1 TB keeps a thousand executors busy.
BATCH_BYTES = 1 << 40
KIND = ["part", "good", "toxic", "fails"]
COUNTS = "part string, good boolean, toxic boolean, fails int, n long"
ROWS = "digest binary, doc_id long, part string, good boolean, toxic boolean, fails int"


def audit_filters(counts: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: how many documents the step keeps and removes.

    ``counts`` comes from :func:`count_failures`. ``redundant`` documents fail the
    step's filter but were removed before; ``unique_fails`` fail no other.
    ``good_lost`` and ``toxic_lost`` are the removed ones with that label. ``shapley``
    is what the filter removes in all orders together: a document that fails k
    filters is removed first by each of them in one k-th of the orders.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    bit = F.create_map(*[x for i, f in enumerate(FILTERS) for x in (F.lit(f), F.lit(1 << i))])
    rows = counts.groupBy("part", "good", "toxic", "fails").agg(F.sum("n").alias("n"))
    rows = rows.groupBy("part").agg(F.collect_list(F.struct("good", "toxic", "fails", "n")).alias("kinds"))
    steps = rows.select("part", "kinds", F.explode(F.array(*map(F.lit, orders))).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    letters = F.split("filter_order", "")
    own = bit[F.get(letters, F.col("step") - 1)]
    before = F.aggregate(F.slice(letters, 1, F.col("step") - 1), F.lit(0), lambda total, f: total + bit[f])
    steps = steps.select("part", "filter_order", "step", "kinds", own.alias("own"), before.alias("before"))

    def total(condition, weight=lambda k: k["n"]):
        return F.aggregate("kinds", F.lit(0).cast("long"), lambda t, k: t + F.when(condition(k), weight(k)).otherwise(0))

    fails = lambda k: k["fails"].bitwiseAND(F.col("own")) != 0
    gone = lambda k: k["fails"].bitwiseAND(F.col("before")) != 0
    removed = lambda k: fails(k) & ~gone(k)
    return steps.select(
        "part",
        "filter_order",
        "step",
        total(lambda k: ~gone(k) & ~fails(k)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda k: fails(k) & gone(k)).alias("redundant"),
        total(lambda k: k["fails"] == F.col("own")).alias("unique_fails"),
        total(lambda k: removed(k) & k["good"]).alias("good_lost"),
        total(lambda k: removed(k) & k["toxic"]).alias("toxic_lost"),
        total(fails, lambda k: k["n"] * (len(orders) / F.bit_count(k["fails"])).cast("long")).alias("shapley"),
    )


def count_failures(docs: DataFrame, labels: DataFrame, scratch: Scratch, keys: int = 1 << 20) -> DataFrame:
    """How many documents of each part fail which filters, from a stream of documents.

    ``docs`` is a streaming table with ``doc_id`` (an integer), ``text`` and ``lang``
    (the part; null counts as empty). It is read to its end in micro-batches. Whether
    a text repeats one with a smaller id can change until the last file is read, so the
    row with the smallest id of each text is kept as state. When a smaller one arrives,
    the count of the earlier row as a first one is taken back, and it counts as a copy.

    The state has ``keys`` keys, to which texts are dealt by their hash. Some hundred
    texts a key let Spark hand them to Python together. Each micro-batch writes its
    changes of the counters under its own number, so a batch that is repeated after a
    failure replaces them. Rows of one text are combined before the shuffle: a text may
    have any share of the rows.

    A null text counts as empty. Of rows that repeat an id and a text, one counts as
    first. A null id is greater than all others. ``labels`` has ``doc_id`` (once each),
    ``quality`` and ``toxic``; documents without labels are neither good nor toxic. An
    empty table has no counts.
    """
    marked = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    marked = marked.mapInPandas(partial(_marked, keys=keys), "doc_id long, part string, key long, digest binary, fails int")
    yes = lambda c: F.coalesce(F.col(c) == 1, F.lit(False))
    labelled = marked.join(labels.select("doc_id", "quality", "toxic"), "doc_id", "left")
    last = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id")
    labelled = labelled.select("key", "digest", last, "part", yes("quality").alias("good"), yes("toxic").alias("toxic"), "fails")
    combined = labelled.mapInPandas(_combined, f"key long, {ROWS}, copy boolean, n long")
    changes = combined.groupBy("key").applyInPandasWithState(_changes, COUNTS, "firsts binary", "append", GroupStateTimeout.NoTimeout)
    folder = f"{scratch.folder}/counts"

    def write(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy(*KIND).agg(F.sum("n").alias("n"))
        counts.write.mode("overwrite").parquet(f"{folder}/batch={number}")

    spark = docs.sparkSession
    write(spark.createDataFrame([], COUNTS), -1)
    stream = changes.writeStream.option("checkpointLocation", f"{scratch.folder}/progress").foreachBatch(write)
    stream.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(COUNTS).parquet(f"{folder}/batch=*")


def _marked(frames: Iterator[pd.DataFrame], keys: int) -> Iterator[pd.DataFrame]:
    """Which filters each text fails by itself, a digest of it, and the digest's state key."""
    for frame in frames:
        rows = []
        for text in frame["text"]:
            text = text or ""
            raw = text.encode("utf-8", "surrogatepass")
            words = raw.split()
            capitals = len(raw) - len(raw.translate(None, CAPITALS))
            fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), bool(SYMBOLS.search(text)))
            digest = hashlib.sha256(raw).digest()
            rows.append((int.from_bytes(digest[:7]) % keys, digest, sum(f << i for i, f in enumerate(fails))))
        marks = pd.DataFrame(rows, columns=["key", "digest", "fails"])
        yield pd.concat([frame[["doc_id", "part"]].reset_index(drop=True), marks], axis=1)


def _combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first row of each text, and the number of others by kind."""
    for frame in frames:
        frame = frame.sort_values("doc_id", kind="stable")
        copy = frame.duplicated("digest")
        yield frame[~copy].assign(copy=False, n=1)
        others = frame[copy].groupby(["key", "digest", *KIND], as_index=False)
        yield others.agg(doc_id=("doc_id", "first"), n=("key", "size"))[[*frame.columns, "n"]].assign(copy=True)[[*frame.columns, "copy", "n"]]


def _changes(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters from new rows; the state holds the first row of each text."""
    firsts = pd.read_feather(io.BytesIO(state.get[0])) if state.exists else None
    columns = ["digest", "doc_id", *KIND]
    for frame in frames:
        new = frame.loc[~frame["copy"], columns].assign(old=False)
        rows = new if firsts is None else pd.concat([firsts.assign(old=True), new])
        rows = rows.sort_values("doc_id", kind="stable", ignore_index=True)
        copy, old = rows.duplicated("digest"), rows["old"].astype(bool)
        as_copy = lambda some: some.assign(fails=some["fails"] | COPY)
        changes = [
            rows[~copy & ~old].assign(n=1),
            as_copy(rows[copy]).assign(n=1),
            rows[copy & old].assign(n=-1),
            as_copy(frame[frame["copy"]]),
        ]
        firsts = rows.loc[~copy, columns].reset_index(drop=True)
        yield pd.concat([c[[*KIND, "n"]] for c in changes]).groupby(KIND, as_index=False)["n"].sum()
    held = io.BytesIO()
    firsts.to_feather(held)
    state.update((held.getvalue(),))
