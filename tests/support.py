"""Helpers shared by the tests: DuckDB reference runs and result comparison."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import pandas as pd

RETAIL_TABLES = ("sales_daily", "shops", "categories", "item_catalog", "forecast_pairs",
                 "holidays")


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    """Run reference SQL with each retail table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RETAIL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v)
                 for v in row)


def assert_same_rows(spark_df, sql: str, base_dir: str, rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> int:
    """Spark result and reference SQL give the same multiset of rows."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, base_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(rows_of(got, got.columns), key=_key)
    w = sorted(rows_of(want, want.columns), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, got.columns):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, a, b)
            else:
                assert x == y, (c, a, b)
    return len(g)
