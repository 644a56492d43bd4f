"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["retail_orders", "titles", "passengers", "shoppers", "daily_prices", "houses",
          "house_requests", "housing_blocks"]


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.time() == datetime.time(0) and v.tzinfo is None:
            return v.date()
        return v.replace(tzinfo=None)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9,
              abs_tol: float = 1e-9) -> tuple[bool, str]:
    """Order-insensitive equality with a float tolerance; returns (ok, message)."""
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return False, f"row count differs: {len(got)} vs {len(want)}"
    a = sorted(_rows(got), key=_key)
    b = sorted(_rows(want), key=_key)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    if va is not vb:
                        return False, f"row differs: {ra} vs {rb}"
                    continue
                if not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row differs: {ra} vs {rb}"
            elif hasattr(va, "date") and hasattr(vb, "date") and not isinstance(va, str):
                if str(va)[:19] != str(vb)[:19]:
                    return False, f"row differs: {ra} vs {rb}"
            elif isinstance(va, (list, tuple)) or isinstance(vb, (list, tuple)):
                if list(va) != list(vb):
                    return False, f"row differs: {ra} vs {rb}"
            elif va != vb:
                if va is not None and vb is not None and str(va) == str(vb):
                    continue
                return False, f"row differs: {ra} vs {rb}"
    return True, ""


def check(spark_df, sql: str, folder: str, **tol):
    got = spark_df.toPandas()
    want = duck(sql, folder)
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    ok, msg = same_rows(got, want, **tol)
    assert ok, msg
