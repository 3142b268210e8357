"""Exact duplicates found by naming text blocks with integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.scratch import ROW, Scratch, first_of_each, row_key

BLOCK_BYTES = 4096


def copy_groups(
    docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Groups of documents whose texts are equal byte for byte.

    Texts are cut into blocks of ``block_bytes``. All blocks are sorted and
    equal ones get one integer name; then neighbouring names are paired and
    the pairs named in the same way, until each document has a single name.
    Two texts get the same name after the same number of steps exactly if they
    are equal, so no hash decides.

    Returns one row per document: ``__row`` (its id and text hash),
    ``keep_id`` (the largest id of the group), ``group_size`` and ``kept``.
    A null text counts as empty. Rows that repeat both id and text count as
    one document. A null id is an id of its own, smaller than all others.
    """
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    width = F.greatest(F.ceil(F.octet_length(raw) / block_bytes), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.substring(raw, i * block_bytes + 1, F.lit(block_bytes)))
    values = docs.select(row_key(id_col, text_col).alias(ROW), width.alias("width"), F.posexplode(cut).alias("pos", "value"))
    done, step = None, 0
    while True:
        names = _names(values, scratch, f"names-{step}")
        whole = names.filter("width = 1").select(ROW, F.lit(step).alias("step"), "name")
        done = whole if done is None else done.union(whole)
        if (names.agg(F.max("width")).first()[0] or 1) == 1:
            break
        half = F.floor(F.col("pos") / 2).cast("int").alias("pos")
        side = lambda k: F.max(F.when(F.col("pos") % 2 == k, F.col("name")))
        pairs = names.filter("width > 1").groupBy(ROW, F.ceil(F.col("width") / 2).cast("int").alias("width"), half)
        value = F.concat_ws(":", side(0), side(1)).cast("binary").alias("value")
        values, step = pairs.agg(value).select(ROW, "width", "pos", "value"), step + 1
    done = scratch.table("identities", done.distinct())
    groups = done.groupBy("step", "name").agg(F.max(f"{ROW}.id").alias("keep_id"), F.count("*").alias("group_size"))
    kept = F.col(f"{ROW}.id").eqNullSafe(F.col("keep_id")).alias("kept")
    return done.join(groups, ["step", "name"]).select(ROW, "keep_id", "group_size", kept)


def drop_copies(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id; all columns stay."""
    kept = copy_groups(docs, scratch, id_col, text_col).filter("kept").select(ROW)
    rows = docs.withColumn(ROW, row_key(id_col, text_col)).join(kept, ROW, "left_semi")
    return first_of_each(rows, ROW).drop(ROW)


def _names(values: DataFrame, scratch: Scratch, table: str) -> DataFrame:
    """Replace ``value`` by an integer ``name`` that equal values share.

    The sort starts with a hash of the value, which spreads common beginnings,
    and ends with the row, so that a value of any number of rows is spread
    over several tasks. Each task numbers the runs of equal values it sees;
    runs that cross into the next task are then given one name. Only these, at
    most a few for each task, are broadcast.
    """
    order = [F.xxhash64("value").alias("mark"), ROW, "pos"]
    rows = values.select("*", order[0]).repartitionByRange("mark", ROW, "pos").sortWithinPartitions("mark", "value", ROW, "pos")
    row_type = values.schema[ROW].dataType.simpleString()
    numbered = rows.select(ROW, "width", "pos", "mark", "value").mapInArrow(
        _number_runs, f"{ROW} {row_type}, width int, pos int, name long, edge binary"
    )
    numbered = scratch.table(table, numbered)
    edges = numbered.filter("edge IS NOT NULL")
    first = edges.groupBy("edge").agg(F.min("name").alias("first"))
    renamed = edges.join(first, "edge").filter("name != first").select("name", "first").distinct()
    names = numbered.filter("edge IS NULL").join(F.broadcast(renamed), "name", "left")
    return names.select(ROW, "width", "pos", F.coalesce("first", "name").alias("name"))


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal values in one sorted partition, starting from the partition's own range.

    The last batch holds the values that may go on in another partition: those
    that share the first or the last hash.
    """
    name, last, first_mark, heads, tails = TaskContext.get().partitionId() << 40, None, None, [], []
    schema = None
    for batch in batches:
        if not batch.num_rows:
            continue
        value, marks = batch.column("value"), batch.column("mark").to_numpy()
        new = np.ones(len(value), dtype=bool)
        new[1:] = pc.not_equal(value[1:], value[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or value[0].as_py() != last
        names = name + np.cumsum(new)
        name, last = int(names[-1]), value[-1].as_py()
        first_mark = marks[0] if first_mark is None else first_mark
        at = lambda mark: [(int(names[i]), value[int(i)].as_py()) for i in np.flatnonzero(new & (marks == mark))]
        heads += at(first_mark)
        tails = [x for x in tails if x[2] == marks[-1]] + [(*x, marks[-1]) for x in at(marks[-1])]
        columns = [batch.column(ROW), batch.column("width"), batch.column("pos"), pa.array(names), pa.nulls(len(value), pa.binary())]
        out = pa.RecordBatch.from_arrays(columns, names=[ROW, "width", "pos", "name", "edge"])
        schema = out.schema
        yield out
    if schema:
        edges = {n: v for n, v, *_ in [*heads, *tails]}
        blank = [pa.nulls(len(edges), schema.field(c).type) for c in (ROW, "width", "pos")]
        yield pa.RecordBatch.from_arrays([*blank, pa.array(list(edges), pa.int64()), pa.array(list(edges.values()), pa.binary())], schema=schema)
