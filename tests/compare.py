"""Helpers to compare a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["plant_registry", "scada", "nwp", "weather_payloads", "generation_data", "grid_pages",
          "curtailment_orders", "rain_gauge", "irradiance_archive", "master_history"]


def duck_query(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, float)
                 else (False, "f", round(v, 6)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6) -> None:
    """Same multiset of rows (column names from ``expected``), floats within tolerance."""
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    a = sorted(rows_of(actual, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(ve, float) or isinstance(va, float):
                if va is None or ve is None:
                    assert va is None and ve is None, f"{c}: {va!r} != {ve!r} in {ra} vs {re_}"
                else:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_), f"{c}: {va} != {ve} in {ra} vs {re_}"
            else:
                assert va == ve, f"{c}: {va!r} != {ve!r} in {ra} vs {re_}"
