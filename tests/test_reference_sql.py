"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from bookwise.plans import jobs, queries
from bookwise.plans.reference_sql import all_sql

SQL = all_sql()

TABLES = ["instruments", "feeds", "depth_snapshots", "deliveries", "minute_bars", "predictions"]
JOB_QUERIES = {"build_minute_bars": jobs.build_minute_bars, "backfill_bars": jobs.backfill_all_days}


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """Comparable form of a cell: numbers as rounded floats, NaN and null alike, naive UTC times."""
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return None if math.isnan(v) else round(float(v), 9) + 0.0
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    return v


def frame_rows(df: pd.DataFrame, cols) -> list:
    rows = [tuple(_norm(x) for x in rec) for rec in df[cols].itertuples(index=False)]
    return sorted(rows, key=repr)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-7 * max(1.0, abs(a))
    return a == b


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    fn = JOB_QUERIES.get(name) or getattr(queries, name)
    got = fn(spark, root).toPandas()
    want = duck(root, SQL[name])
    cols = list(got.columns)
    assert set(cols) == set(want.columns), (cols, list(want.columns))
    g, w = frame_rows(got, cols), frame_rows(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    bad = [(x, y) for x, y in zip(g, w) if not all(close(a, b) for a, b in zip(x, y))]
    assert not bad, bad[:3]
