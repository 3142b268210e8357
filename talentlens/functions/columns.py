"""Scalar column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with halves away from zero.

    Written as ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d`` on doubles so the
    result is the same in any engine that follows IEEE arithmetic. Adding
    ``0.0`` turns a negative zero into zero.
    """
    x = _col(c)
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when ``den`` is 0 or NULL."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def iso_date(c: Column | str) -> Column:
    """The date written in the first 10 characters (``YYYY-MM-DD``), else NULL."""
    text = F.substring(_col(c), 1, 10)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(text, "yyyy-MM-dd"),
    )
