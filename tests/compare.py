"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("readings", "reading_lines", "device_feed", "bronze_prior", "silver_prior", "gold_prior")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(f"{float(v):.9g}")
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return sorted((tuple(_value(v) for v in rec) for rec in df[cols].itertuples(index=False, name=None)), key=_key)


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    cols = list(want.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    a, b = rows_of(got, cols), rows_of(want, cols)
    if a != b:
        sa, sb = set(a), set(b)
        extra = [r for r in a if r not in sb][:5]
        missing = [r for r in b if r not in sa][:5]
        raise AssertionError(f"got {len(a)} rows, want {len(b)}; extra={extra} missing={missing}")
