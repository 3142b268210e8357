"""Delimited skill lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_skills(c: Column | str, drop_blank: bool = False) -> Column:
    """Split a ``;``-joined skill list into a distinct array of skills.

    Empty tokens are dropped before trimming, so a token made only of spaces
    survives as the empty skill ``''`` unless ``drop_blank`` is set. Spaces
    are trimmed from both ends; case is kept. NULL input gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    parts = F.filter(F.split(col, ";"), lambda t: t != F.lit(""))
    trimmed = F.transform(parts, lambda t: F.trim(t))
    if drop_blank:
        trimmed = F.filter(trimmed, lambda t: t != F.lit(""))
    return F.array_distinct(trimmed)
