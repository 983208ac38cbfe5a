"""Comparison helpers: DuckDB views over a tables folder and order-free frame equality."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        s = s.dt.tz_localize("UTC") if s.dt.tz is None else s.dt.tz_convert("UTC")
        s = s.dt.as_unit("us")
        return pd.Series([None if pd.isna(v) else v.value // 1000 for v in s], dtype=object)
    return s


def _plain(values: list) -> list:
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA:
            out.append(None)
        elif isinstance(v, (np.integer, bool, np.bool_)):
            out.append(int(v))
        else:
            out.append(v)
    return out


def frame_problems(a: pd.DataFrame, b: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6) -> list[str]:
    """Order-insensitive comparison; an empty list means equal."""
    if list(a.columns) != list(b.columns):
        return [f"columns {list(a.columns)} != {list(b.columns)}"]
    if len(a) != len(b):
        return [f"rows {len(a)} != {len(b)}"]
    a, b = a.apply(_norm), b.apply(_norm)
    keys = list(a.columns)
    a = a.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    b = b.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    problems = []
    for c in keys:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yf = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            close = np.isclose(xf, yf, rtol=rtol, atol=atol, equal_nan=True)
            if not close.all():
                bad = np.where(~close)[0][:3]
                problems.append(f"{c}: e.g. {[(xf[i], yf[i]) for i in bad]}")
        else:
            xs, ys = _plain(x.tolist()), _plain(y.tolist())
            if xs != ys:
                problems.append(f"{c}: e.g. {[(p, q) for p, q in zip(xs, ys) if p != q][:3]}")
    return problems
