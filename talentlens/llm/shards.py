"""Dealing documents to shards of nearly equal size."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.prefix import running_total
from talentlens.llm.scratch import Scratch


def best_fit(sizes: list[tuple[int, int]], capacity: int, most: int) -> list[tuple[int, int, int]] | None:
    """Bins for items given as ``(size, count)``, largest first, always the fullest bin that still has room.

    Returns ``(size, bin, count)`` in the order of packing, or None if more than
    ``most`` bins are needed. The room left in each bin is kept in order, so the
    tightest fit is found by halving. It stays the tightest while items of the
    same size fit in, so they enter it together.
    """
    rooms: list[tuple[int, int]] = []
    placed = []
    for size, count in sizes:
        while count:
            at = bisect_left(rooms, (size, -1))
            if at == len(rooms) == most:
                return None
            room, chosen = rooms.pop(at) if at < len(rooms) else (capacity, len(rooms))
            taken = min(count, room // size)
            placed.append((size, chosen, taken))
            insort(rooms, (room - taken * size, chosen))
            count -= taken
    return placed


def fill(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """``best_fit`` for sizes in falling order, at the smallest capacity for which ``shards`` bins suffice.

    An item above an equal share gets a bin of its own, and the others share the rest.
    """
    left, alone, rest = sum(s * n for s, n in sizes), [], list(sizes)
    while rest and len(alone) < shards - 1 and rest[0][0] * (shards - len(alone)) > left:
        size, count = rest[0]
        alone.append((size, len(alone), 1))
        left -= size
        rest[:1] = [(size, count - 1)] if count > 1 else []
    if not rest:
        return alone
    bins = shards - len(alone)
    low = max(rest[0][0], -(-left // bins))
    high = 2 * low + rest[0][0]
    while low < high:
        middle = (low + high) // 2
        if best_fit(rest, middle, bins):
            high = middle
        else:
            low = middle + 1
    return alone + [(size, len(alone) + b, n) for size, b, n in best_fit(rest, high, bins)]


def balanced_shards(docs: DataFrame, scratch: Scratch, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put documents into ``shards`` shards of nearly equal size; equal texts stay together.

    A document's size is its UTF-8 bytes plus 8. Groups of equal texts are
    packed best fit decreasing. What is packed are sizes with the number of
    groups that have them; the groups of a size are then dealt to its bins by
    number. So the packed list holds distinct sizes only: at most the square
    root of twice the corpus's bytes, however many groups there are.

    Returns one row per row of ``docs``: ``id``, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, which numbers the rows of a shard from 0. A null text
    counts as empty. Null and repeated ids change nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    size = (F.octet_length(text) + 8).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), size.alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("group"))
    rows, one = scratch.table("rows", rows), F.lit(1).cast("long").alias("one")
    groups = rows.groupBy("group").agg(F.sum("size").alias("group_size"))
    groups = groups.select("group", "group_size", F.xxhash64("group").alias("order"), one)
    numbered = running_total(groups, "group_size", "order", "one", scratch, "groups")
    counted = scratch.table("sizes", numbered.groupBy("group_size").agg(F.count("*").alias("groups")))
    packed = fill([tuple(x) for x in counted.orderBy(F.desc("group_size")).collect()], shards)
    dealt: dict[int, int] = {}
    bins = []
    for item, chosen, count in packed:
        first = dealt.get(item, 0)
        dealt[item] = first + count
        bins.append((item, chosen, first, first + count))
    bins = docs.sparkSession.createDataFrame(bins, "group_size long, shard int, first long, end long")
    placed = numbered.join(bins, "group_size").filter("before >= first AND before < end").select("group", "shard")
    # Written, so that Spark can split the join where one group holds many rows.
    found = rows.join(scratch.table("placed", placed), "group")
    order = F.xxhash64("id", "text_crc32").alias("order")
    found = found.select("id", "size", "text_crc32", "shard", order, one)
    slots = running_total(found, "shard", "order", "one", scratch, "slots")
    return slots.select("id", "size", "text_crc32", "shard", F.col("before").alias("slot"))
