"""Merging new extracts into a current-state table (newest row per key wins).

The merge is a union followed by a latest-per-key reduction, which is
idempotent (replaying an extract changes nothing) and independent of the
order in which extracts arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from talentlens.functions.joins import latest_by_key


def merge_latest(existing: DataFrame | None, updates: DataFrame, keys: str | Sequence[str], order_col: str) -> DataFrame:
    """The table after merging ``updates`` into ``existing`` by key."""
    rows = updates if existing is None else existing.unionByName(updates)
    return latest_by_key(rows, keys, order_col)
