"""Helpers for the SQL (DuckDB dialect) that states each operator's result, kept beside it.

Each operator module holds, as a top-level constant, SQL that states what
the operator returns over the raw tables registered as views. The tests run
that SQL in DuckDB and compare it with the Spark result.
"""

from __future__ import annotations


def round_sql(expr: str, digits: int = 0) -> str:
    """DuckDB text of ``round_half_away``: halves away from zero, no negative zero."""
    scale = float(10**digits)
    return (
        f"(sign({expr}) * floor(abs({expr}) * {scale}::DOUBLE + 0.5::DOUBLE)"
        f" / {scale}::DOUBLE + 0.0::DOUBLE)"
    )
