"""Comparing a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = ("entities", "filings", "receipts", "disbursements", "balance_sheet",
                 "fund_balances", "accrual_balances", "line_catalog")


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over views named after the source tables of ``data_dir``."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v) if not isinstance(v, float)
                  else f"{v:030.9f}") for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key, columns=None,
                     rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Same set of rows, matched on ``key``, with floats equal within tolerance."""
    columns = list(columns or actual.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected result lacks columns {missing}"
    key_idx = [columns.index(k) for k in key]
    a = sorted(_rows(actual, columns), key=lambda r: _sort_key([r[i] for i in key_idx]))
    e = sorted(_rows(expected, columns), key=lambda r: _sort_key([r[i] for i in key_idx]))
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    keys_a = [tuple(r[i] for i in key_idx) for r in a]
    assert len(set(keys_a)) == len(keys_a), "key is not unique in the result"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y, rel, abs_), f"{c}: {x!r} != {y!r} in row {ra} vs {re_}"
