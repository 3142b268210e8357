"""Near-duplicate texts by one-permutation hashing."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens.llm.components import connected_components
from talentlens.llm.scratch import Scratch, first_of_each
from talentlens.llm.words import Shingler, mixed

BANDS, BAND_ROWS = 48, 8
# Buckets with more members are compared as blocks of about this many, by matrix operations.
BLOCK = 256
# What is kept of each bin to compare sketches: whether it is filled, and four bits of its smallest hash.
PLANES = 5


def near_groups(
    docs: DataFrame,
    scratch: Scratch,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Group documents whose sets of word shingles overlap by ``percent`` or more.

    Each set is sketched with a single hash function: the hash range is divided
    into ``bands * band_rows`` bins, each keeping its smallest hash, and an empty
    bin borrows from a filled one chosen by a fixed random order. Documents that
    agree on all bins of a band share a bucket. With the default bands a pair
    that overlaps by 80% is missed about once in 7,000 times, one by 85%
    less than once in a million.

    Documents with equal sets are one class and are compared once. Each bucket's
    smallest id is compared with all others of the bucket; where that leaves
    several components, the members of different ones are compared, too. The
    overlap is always counted on the full sets.

    Returns one row per id: ``id``, ``n_shingles`` and ``component`` (the
    smallest id that links lead to, itself included). Texts without words link
    with nothing. Where rows share an id, the id gets the largest set size and
    the smallest component of its texts. Rows without an id are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    id_type = rows.schema["id"].dataType.simpleString()
    sketch = partial(_sketches, words=words, bands=bands, band_rows=band_rows)
    sketches = scratch.table(
        "sketches", rows.mapInPandas(sketch, f"id {id_type}, n int, digest binary, bands array<bigint>, bits array<bigint>")
    )
    classes = scratch.table("classes", sketches.filter("n > 0").groupBy("digest").agg(F.min("id").alias("rep")))
    is_rep = [F.col("digest") == F.col("of"), F.col("id") == F.col("rep")]
    reps = classes.withColumnRenamed("digest", "of")
    reps_only = sketches.join(reps, is_rep, "left_semi")
    slots = reps_only.select("id", F.posexplode("bands").alias("band", "hash"))
    crowded = slots.groupBy("band", "hash").agg(F.count("*").alias("size")).filter("size > 1").select("band", "hash")
    members = scratch.table("slots", slots.join(crowded, ["band", "hash"]))
    members = scratch.table("members", members.join(reps_only.select("id", "n", "bits"), "id"))
    texts = rows.join(members.select("id").distinct(), "id", "left_semi")
    sets = texts.mapInPandas(partial(_sets, words=words), f"id {id_type}, digest binary, shingles array<bigint>")
    sets = scratch.table("sets", sets.join(reps, is_rep, "left_semi").select("id", "shingles"))
    parts = _compare(members, sets, scratch, percent, bands * band_rows)
    named = classes.join(parts, F.col("rep") == F.col("node"), "left")
    named = scratch.table("named", named.select("digest", F.coalesce("component", "rep").alias("component")))
    component = F.min(F.coalesce("component", "id")).alias("component")
    return sketches.join(named, "digest", "left").groupBy("id").agg(F.max("n").cast("long").alias("n_shingles"), component)


def drop_near_copies(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest id; all columns stay.

    Rows without an id have no group and stay.
    """
    groups = near_groups(docs, scratch, id_col, text_col, **settings)
    others = groups.filter("id != component").select(F.col("id").alias("__id"))
    left = docs.join(others, F.col(id_col) == F.col("__id"), "left_anti")
    return first_of_each(left.filter(F.col(id_col).isNotNull()), id_col).unionByName(left.filter(F.col(id_col).isNull()))


def _compare(members: DataFrame, sets: DataFrame, scratch: Scratch, percent: int, bins: int) -> DataFrame:
    """``node, component`` for the members of buckets: first stars, then what these leave apart."""
    bucket = ["band", "hash"]
    first = F.min(F.struct("id", "n", "bits")).alias("c")
    centres = members.groupBy(*bucket).agg(first).select(*bucket, "c.*")
    stars = _candidates(members, scratch.table("centres", centres), F.col("id") != F.col("other_id"), percent, bins)
    links = scratch.table("star-links", _overlapping(stars, sets, percent))
    parts = connected_components(links, scratch, "stars").toDF("id", "component")
    known = members.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    known = scratch.table("known", known)
    apart = known.groupBy(*bucket).agg(F.count("*").alias("size"), F.min("component").alias("x"), F.max("component").alias("y"))
    rest = scratch.table("rest", known.join(apart.filter("x != y").select(*bucket, "size"), bucket))
    small = rest.filter(F.col("size") <= BLOCK).drop("size")
    differ = (F.col("id") < F.col("other_id")) & (F.col("component") != F.col("other_component"))
    pairs = _candidates(small, small, differ, percent, bins).union(_blockwise(rest.filter(F.col("size") > BLOCK), percent))
    more = _overlapping(pairs, sets, percent)
    return connected_components(links.union(more), scratch, "all")


def _candidates(members: DataFrame, others: DataFrame, condition: Column, percent: int, bins: int) -> DataFrame:
    """Pairs ``a, b`` of one bucket whose set sizes and sketches allow the overlap.

    Of the bins that either set fills, a share equal to the overlap has the
    same smallest hash in both. These bins are a draw without return from the
    joint set, so for short texts the share is nearly exact. Four standard
    deviations are let pass: one linked pair in 30,000 is missed in a bucket.
    """
    others = others.toDF(*[f"other_{c}" for c in others.columns])
    same = (F.col("band") == F.col("other_band")) & (F.col("hash") == F.col("other_hash"))
    sizes = F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent
    share, width = percent / 100, -(-bins // 64)
    differ = lambda i: F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])
    unlike = [F.bit_count(reduce(Column.bitwiseOR, map(differ, range(i, PLANES * width, width)))) for i in range(width)]
    filled = reduce(add, [F.bit_count(F.col("bits")[i].bitwiseOR(F.col("other_bits")[i])) for i in range(width)])
    undrawn = F.greatest(F.lit(0.0), 1 - filled * (1 + share) / (F.col("n") + F.col("other_n")))
    allowed = (1 - share) * filled + 4 * F.sqrt(share * (1 - share) * filled * undrawn) + 1
    pairs = members.join(others, same & condition & sizes & (reduce(add, unlike) <= allowed))
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))


def _blockwise(members: DataFrame, percent: int) -> DataFrame:
    """The same pairs for large buckets, each pair from the first of these that it shares."""
    slots = members.groupBy("id").agg(F.sort_array(F.collect_list(F.xxhash64("band", "hash"))).alias("slots"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = members.join(slots, "id").withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn("here", F.xxhash64("band", "hash"))
    dealt = dealt.withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
    kind = members.schema["id"].dataType.simpleString()
    dealt = dealt.select("here", "x", "y", "own", "id", "n", "bits", "component", "slots")
    return dealt.groupBy("here", "x", "y").applyInPandas(partial(_block_pairs, share=percent / 100), f"a {kind}, b {kind}")


def _block_pairs(frame: pd.DataFrame, share: float) -> pd.DataFrame:
    """Likely pairs between two blocks of a bucket, or inside one, by the rule of ``_candidates``."""
    frame = frame.sort_values("id", ignore_index=True)
    here, apart = frame["here"][0], frame["x"][0] != frame["y"][0]
    n, own = frame["n"].to_numpy(), frame["own"].to_numpy()
    part = pd.factorize(frame["component"])[0]
    planes = np.stack(frame["bits"].to_list()).reshape(len(frame), PLANES, -1)
    rows = []
    for i in range(len(frame) - 1):
        rest = slice(i + 1, None)
        unlike = np.bitwise_count(np.bitwise_or.reduce(planes[i] ^ planes[rest], axis=1)).sum(axis=1, dtype=np.int64)
        filled = np.bitwise_count(planes[i, 0] | planes[rest, 0]).sum(axis=1, dtype=np.int64)
        undrawn = np.maximum(0, 1 - filled * (1 + share) / (n[i] + n[rest]))
        near = unlike <= (1 - share) * filled + 4 * np.sqrt(share * (1 - share) * filled * undrawn) + 1
        near &= (part[i] != part[rest]) & (np.minimum(n[i], n[rest]) >= share * np.maximum(n[i], n[rest]) - 1e-6)
        if apart:
            near &= own[i] != own[rest]
        rows += [(i, i + 1 + j) for j in np.flatnonzero(near)]
    slots = [{x for x in slots if x < here} for slots in frame["slots"]]
    rows = [(i, j) for i, j in rows if slots[i].isdisjoint(slots[j])]
    ids = frame["id"]
    return pd.DataFrame({"a": ids.iloc[[i for i, _ in rows]].to_numpy(), "b": ids.iloc[[j for _, j in rows]].to_numpy()})


def _overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that overlap by ``percent`` on their full sets."""
    pairs = pairs.distinct()
    both = F.size(F.array_intersect("left", "right"))
    enough = both * 100 >= (F.size("left") + F.size("right") - both) * percent
    return pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").filter(enough).select("a", "b")


def _sketches(frames: Iterator[pd.DataFrame], words: int, bands: int, band_rows: int) -> Iterator[pd.DataFrame]:
    """Size, digest and band hashes of each text's shingle set."""
    shingler, bins = Shingler(words), bands * band_rows
    probes = np.random.default_rng(0)
    tries = [np.arange(bins)]
    weight = mixed(np.arange(1, band_rows + 1, dtype=np.uint64))
    for frame in frames:
        sets = [shingler.distinct(t) for t in frame["text"]]
        sketch = np.zeros((len(sets), bins), dtype=np.uint64)
        filled = np.zeros((len(sets), bins), dtype=bool)
        for row, hashes in enumerate(sets):
            # Hashes are sorted, so the first in a bin is its smallest.
            at, first = np.unique((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32), return_index=True)
            sketch[row, at], filled[row, at] = hashes[first], True
        planes = np.zeros((len(sets), PLANES, -(-bins // 64) * 64), dtype=bool)
        planes[:, 0, :bins] = filled
        for i in range(1, PLANES):
            planes[:, i, :bins] = sketch >> np.uint64(i - 1) & np.uint64(1)
        bits = np.packbits(planes.reshape(len(sets), -1), axis=1).view(np.int64)
        doc, slot = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        step = 1
        while len(doc):
            if step == len(tries):
                tries.append(probes.integers(0, bins, bins))
            source = tries[step][slot]
            hit = filled[doc, source]
            sketch[doc[hit], slot[hit]] = sketch[doc[hit], source[hit]]
            doc, slot, step = doc[~hit], slot[~hit], step + 1
        hashes = mixed((sketch.reshape(len(sets), bands, band_rows) * weight).sum(axis=2, dtype=np.uint64)).view(np.int64)
        digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
        yield pd.DataFrame({"id": frame["id"], "n": [len(x) for x in sets], "digest": digests, "bands": list(hashes), "bits": list(bits)})


def _sets(frames: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    """Digest and members of each text's shingle set."""
    shingler = Shingler(words)
    for frame in frames:
        sets = [shingler.distinct(t) for t in frame["text"]]
        digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
        yield pd.DataFrame({"id": frame["id"], "digest": digests, "shingles": [x.view(np.int64) for x in sets]})
