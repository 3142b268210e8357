"""Column-level helpers: rounding, text, skill lists, dates and joins.

Everything here returns a ``Column`` (or a DataFrame for the join helpers)
built from Spark's built-in expressions, so it stays inside whole-stage
code generation and needs no Python worker.
"""

from talentlens.functions.columns import (
    count_where,
    iso_date,
    ratio_or_zero,
    round_half_away,
    safe_ratio,
)
from talentlens.functions.joins import latest_by_key
from talentlens.functions.skills import split_skills
from talentlens.functions.text import canonical_case, ngrams, tokens

__all__ = [
    "canonical_case",
    "count_where",
    "iso_date",
    "latest_by_key",
    "ngrams",
    "ratio_or_zero",
    "round_half_away",
    "safe_ratio",
    "split_skills",
    "tokens",
]
