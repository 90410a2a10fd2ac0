"""Helpers to compare a Spark result with a reference result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "apple_feed",
    "cable_feed",
    "google_feed",
    "title_contracts",
    "recoup_costs",
    "country_regions",
    "currency_rates",
    "tax_regimes",
    "city_statistics",
    "store_measures",
]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _instant(v: dt.date) -> str:
    """Dates and timestamps as one comparable text (DuckDB hands dates back as timestamps)."""
    if isinstance(v, dt.datetime):
        return v.isoformat(sep="T", timespec="microseconds")
    return dt.datetime(v.year, v.month, v.day).isoformat(sep="T", timespec="microseconds")


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, 0.0))
        elif isinstance(v, float):
            key.append((1, v))
        elif isinstance(v, (dt.date, dt.datetime)):
            key.append((2, _instant(v)))
        elif isinstance(v, (int, bool)):
            key.append((1, float(v)))
        else:
            key.append((3, repr(v)))
    return tuple(key)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return _instant(a) == _instant(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_bag(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    columns: list[str] | None = None,
    rel: float = 1e-9,
    abs_: float = 1e-6,
) -> None:
    """Assert both frames hold the same rows (as a bag), floats within tolerance."""
    columns = columns or list(expected.columns)
    assert list(actual.columns) == list(expected.columns) or set(columns) <= set(actual.columns)
    a = sorted(_rows(actual, columns), key=_sort_key)
    b = sorted(_rows(expected, columns), key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def spark_pandas(df) -> pd.DataFrame:
    """Collect a small Spark result to pandas without Arrow type surprises."""
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)
