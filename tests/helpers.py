"""Small helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pyarrow.parquet as pq


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(df, cols=None, places=6):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c], places) for c in cols) for r in df.collect()), key=repr)


def duck_rows(data_dir: str, sql: str, tables: list[str], places=6):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    return sorted((tuple(norm(v, places) for v in r) for r in rel.fetchall()), key=repr)


def close(a, b, tol=0.0100001):
    """Equal, or both floats within ``tol`` (decimal rounding ties may go either way)."""
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b
