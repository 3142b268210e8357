"""Near-duplicate vectors found with a forest of random splits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.components import connected_components
from talentlens.llm.scratch import Scratch

TREES, LEAF = 6, 512
NODE = ["tree", "part", "node"]


def linked_vectors(
    vectors: DataFrame,
    scratch: Scratch,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
    trees: int = TREES,
    leaf: int = LEAF,
) -> DataFrame:
    """Links between vectors of one label whose cosine is ``cosine`` or more.

    In each tree, vectors are split at the median of their projection on a
    random direction, again and again, until a leaf holds at most ``leaf`` of
    them. Those close to the median go to both sides. All vectors of a leaf are
    compared in double precision. A leaf that splits no further, as its vectors
    are nearly the same, is compared block by block in several tasks. A pair
    that meets in many leaves counts in the first one only, so counts are added
    up and no pairs are written.

    Returns one row per id: ``id``, ``n_links`` (other vectors linked directly)
    and ``component`` (the smallest id that links lead to, itself included).
    Vectors without a label, and those that are null, zero or hold a null or
    non-finite number, link with nothing. Equal vectors are compared once and
    counted as often as they occur. Only vectors of one length are compared.
    Where rows share an id, it gets the most links and the smallest component.
    Rows without an id are left out.
    """
    v = F.col(vector_col).cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) | ~F.exists(v, lambda x: x != 0)
    usable = F.coalesce(~odd, F.lit(False)) & F.col(label_col).isNotNull()
    part = F.concat_ws(":", F.size(v), F.col(label_col).cast("string"))
    rows = vectors.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.when(usable, part).alias("part"), v.alias("v"))
    groups = rows.filter("part IS NOT NULL").groupBy("part", "v").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    groups = scratch.table("vectors", groups)
    kind = groups.schema["rep"].dataType.simpleString()

    columns = f"tree int, part string, node long, size long, rep {kind}, copies long, v array<double>, p double"
    reach = float(np.sqrt(2 - 2 * cosine))
    start = groups.select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "part", F.lit(1).cast("long").alias("node"), F.lit(2**62).alias("size"), "rep", "copies", "v")
    state, leaves, level = start, None, 0
    while True:
        state = scratch.table(f"level-{level}", state.mapInPandas(partial(_projected, level=level), columns))
        sizes = state.groupBy(*NODE).agg(F.count("*").alias("n"), F.percentile_approx("p", 0.5).alias("middle"), F.max("size").alias("was"))
        # A node nearly as large as the one before holds vectors that no split parts.
        closed = (F.col("n") <= leaf) | (F.col("n") > 0.8 * F.col("was"))
        sizes = scratch.table(f"sizes-{level}", sizes.withColumn("closed", closed))
        known = state.drop("size").join(sizes, NODE)
        done = known.filter("closed").select(*NODE, F.col("n").alias("size"), "rep", "copies", "v")
        leaves = done if leaves is None else leaves.union(done)
        if sizes.filter("NOT closed").isEmpty():
            break
        # A linked pair's projections differ by a normal deviate of this width; each side takes one width more.
        margin = reach / F.sqrt(F.size("v"))
        left = F.when(F.col("p") <= F.col("middle") + margin, F.col("node") * 2)
        right = F.when(F.col("p") > F.col("middle") - margin, F.col("node") * 2 + 1)
        sides = F.explode(F.array_compact(F.array(left, right))).alias("node")
        state = known.filter("NOT closed").select("tree", "part", sides, F.col("n").alias("size"), "rep", "copies", "v")
        level += 1
    leaves = scratch.table("leaves", leaves.withColumn("leaf", F.struct("tree", "node")))

    places = scratch.table("places", leaves.groupBy("rep").agg(F.sort_array(F.collect_set(F.xxhash64("leaf"))).alias("leaves")))
    blocks = F.ceil(F.col("size") / leaf).cast("int")
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    dealt = leaves.join(places, "rep").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("part", F.xxhash64("leaf").alias("here"), F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "rep", "copies", "v", "leaves")
    found = dealt.groupBy("part", "here", "x", "y").applyInPandas(partial(_compared, cosine=cosine), f"rep {kind}, links long, centre {kind}")
    found = scratch.table("found", found)
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("rep").alias("a"), F.col("centre").alias("b")), scratch, "links").toDF("rep", "component")
    named = groups.join(counts, "rep", "left").join(parts, "rep", "left")
    links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    named = scratch.table("named", named.select("part", "v", links, F.coalesce("component", "rep").alias("component")))
    result = rows.join(named, ["part", "v"], "left")
    return result.groupBy("id").agg(F.max(F.coalesce("links", F.lit(0))).alias("n_links"), F.min(F.coalesce("component", "id")).alias("component"))


def _projected(frames: Iterator[pd.DataFrame], level: int) -> Iterator[pd.DataFrame]:
    """Each vector's length along the random direction of its tree and level."""
    directions: dict[tuple[int, int], np.ndarray] = {}
    for frame in frames:
        out = np.empty(len(frame))
        for i, (tree, v) in enumerate(zip(frame["tree"], frame["v"], strict=True)):
            key = (tree, len(v))
            if key not in directions:
                d = np.random.default_rng([tree, level, len(v)]).standard_normal(len(v))
                directions[key] = d / np.linalg.norm(d)
            largest = np.abs(v).max()
            scaled = v / largest
            out[i] = scaled @ directions[key] / np.linalg.norm(scaled)
        yield frame.assign(p=out)


def _compared(frame: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links inside one leaf or between two of its blocks.

    ``links`` counts the linked vectors that met in no earlier leaf; ``centre``
    is the smallest vector that links inside this frame lead to.
    """
    frame = frame.sort_values("rep", ignore_index=True)
    v = np.stack(frame["v"].to_list())
    v = v / np.abs(v).max(axis=1, keepdims=True)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T >= cosine
    np.fill_diagonal(near, False)
    if frame["x"][0] != frame["y"][0]:
        own = frame["own"].to_numpy()
        near &= own[:, None] != own[None, :]
    here, rows = frame["here"][0], np.flatnonzero(near.any(axis=1))
    frame, near = frame.iloc[rows], near[np.ix_(rows, rows)]
    earlier = [[x for x in leaves if x < here] for leaves in frame["leaves"]]
    number = {x: i for i, x in enumerate(sorted({x for leaves in earlier for x in leaves}))}
    met = np.zeros((len(rows), len(number)), dtype=np.float32)
    for i, leaves in enumerate(earlier):
        met[i, [number[x] for x in leaves]] = 1
    new = near & (met @ met.T == 0)
    centre = np.arange(len(rows))
    while len(rows):
        least = np.minimum(centre, np.where(near, centre[None, :], len(rows)).min(axis=1))
        if (least == centre).all():
            break
        centre = least
    reps = frame["rep"].to_numpy()
    return pd.DataFrame({"rep": reps, "links": new @ frame["copies"].to_numpy(), "centre": reps[centre]})
