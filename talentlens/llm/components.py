"""Connected components of a graph that is never held by one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    A component is named by its smallest node. Each pass hangs every node's
    larger neighbours, then its smaller ones, on the smallest node next to it,
    until each component is a star around that node. The minima are combined
    before the shuffle and the joins can be split where one node has most of
    the links, so a component may hold any share of the rows. Links with a
    null end or from a node to itself say nothing and are left out.
    """
    big, small = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = links.filter("a != b").select(big, small).distinct()
    before, step = None, 0
    while True:
        edges = scratch.table(f"{name}-{step}", edges)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if step > 1:
            scratch.drop(f"{name}-{step - 2}")
        if now == before or now[0] == 0:
            break
        before, step = now, step + 1
        edges = _inward(_outward(edges))
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())


def _outward(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node in its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _inward(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", "m")).distinct()
