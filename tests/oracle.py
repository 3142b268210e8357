"""Compare a Spark result with expected-result SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{data_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        col = out[c]
        if col.dtype == object and len(col) and any(isinstance(v, (list, np.ndarray)) for v in col):
            out[c] = col.map(lambda v: None if v is None else tuple(v))
        elif str(col.dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(col, utc=True)
        elif col.dtype == object and any(isinstance(v, datetime.date) for v in col):
            out[c] = pd.to_datetime(col, utc=True)
    return out


def _plain(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, np.generic):
        return v.item()
    return v


def frames_equal(got: pd.DataFrame, exp: pd.DataFrame, ordered: bool = False, rtol: float = 1e-9) -> None:
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    g, e = _normalise(got), _normalise(exp)
    if not ordered:
        cols = list(g.columns)
        g = g.sort_values(cols, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
        e = e.sort_values(cols, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            np.testing.assert_allclose(
                a.astype(float).to_numpy(), b.astype(float).to_numpy(), rtol=rtol, atol=1e-9, equal_nan=True, err_msg=c
            )
        else:
            left = [_plain(v) for v in a]
            right = [_plain(v) for v in b]
            assert left == right, f"column {c} differs"


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    got = df.toPandas()
    exp = duck(data_dir).execute(sql).fetchdf()
    frames_equal(got, exp, ordered=ordered)
