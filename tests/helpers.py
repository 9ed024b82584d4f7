"""Comparison helpers for Spark results against DuckDB SQL and brute force."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "project", "logistics", "inventory", "logistics_item", "inventory_item", "item",
    "leadtime_history", "turnover_history",
)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con


def _text(v) -> str | None:
    if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (dt.date, pd.Timestamp, np.datetime64)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat(sep=" ")
    return str(v)


def _canon(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in cols:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s, errors="coerce").astype("float64")
        else:
            out[c] = s.map(_text)
    keys = [c for c in cols]
    return out.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same multiset of rows over the expected columns; floats compared with a relative tolerance."""
    cols = list(expected.columns)
    missing = set(cols) - set(actual.columns)
    assert not missing, f"missing columns {missing}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, b = _canon(actual, cols), _canon(expected, cols)
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype == "float64" and y.dtype == "float64":
            both_nan = x.isna() & y.isna()
            close = np.isclose(x.fillna(0), y.fillna(0), rtol=rel, atol=1e-9) & (x.isna() == y.isna())
            bad = ~(both_nan | close)
        else:
            bad = ~((x == y) | (x.isna() & y.isna()))
        assert not bad.any(), f"column {c} differs:\n{pd.concat([a[bad].head(), b[bad].head()], axis=1)}"
