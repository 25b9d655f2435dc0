"""Tick operators checked against brute-force pandas and NumPy over the same rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from bookwise.operators import ticks as TK
from bookwise.operators.scans import with_trailing_rows
from bookwise.sources import tables as T

SCALES = ["sf0.001", "odd"]


def _ticks(root: str) -> pd.DataFrame:
    """Ticks as the operators define them: earliest-landed copy per (feed_id, seq), in (received_at, seq) order."""
    snaps = pd.read_parquet(os.path.join(root, "depth_snapshots.parquet"))
    snaps = snaps.sort_values(["feed_id", "seq", "landed_at"], kind="stable")
    snaps = snaps.drop_duplicates(["feed_id", "seq"], keep="first")
    return snaps.sort_values(["feed_id", "received_at", "seq"], kind="stable").reset_index(drop=True)


def _levels(side, n=10):
    """(prices, sizes) arrays of shape (n,), zero-padded and cut at n."""
    lst = list(side) if side is not None else []
    p = np.zeros(n)
    s = np.zeros(n)
    for i, lv in enumerate(lst[:n]):
        p[i] = lv["price"] if lv["price"] is not None else np.nan
        s[i] = lv["size"] if lv["size"] is not None else np.nan
    return p, s


def _close(a, b, tol=1e-7):
    if a is None or (isinstance(a, float) and np.isnan(a)):
        return b is None or (isinstance(b, float) and np.isnan(b))
    if b is None or (isinstance(b, float) and np.isnan(b)):
        return False
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("scale", SCALES)
def test_vpin_matches_brute_force(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    ticks = _ticks(root)
    want = {}
    for fid, g in ticks.groupby("feed_id", sort=False):
        b1 = np.array([_levels(b)[1][0] for b in g["bids"]])
        a1 = np.array([_levels(a)[1][0] for a in g["asks"]])
        buy = np.concatenate([[0.0], np.maximum(np.diff(b1), 0.0)])
        sell = np.concatenate([[0.0], np.maximum(np.diff(a1), 0.0)])
        bucket = np.floor(np.cumsum(buy + sell) / 100000.0).astype("int64")
        imb = pd.Series(np.abs(buy - sell)).groupby(bucket).sum()
        order = list(imb.index)
        for seq, bk in zip(g["seq"], bucket):
            k = order.index(bk)
            v = imb.iloc[max(0, k - 49): k + 1].sum() / (50 * 100000.0) if k + 1 >= 10 else 0.0
            want[(fid, seq)] = (int(bk), v)
    got = TK.vpin(T.read_snapshots(spark, root)).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        wb, wv = want[(r.feed_id, r.seq)]
        assert r.bucket == wb
        assert _close(r.vpin, wv), (r, wv)


def test_trailing_rows_give_whole_series_frames(spark):
    # Made-up series: random values in blocks of random length (many shorter
    # than the frame), numbered in time order with gaps, as time buckets are.
    rnd = random.Random(3)
    rows = []
    for key in range(3):
        blk = 0
        for i in range(400):
            if rnd.random() < 0.2:
                blk += rnd.choice([1, 1, 2, 5])
            rows.append((key, i, blk, rnd.random()))
    df = spark.createDataFrame(rows, "k long, t long, blk long, x double")
    n = 12
    framed = with_trailing_rows(df, ["k"], "blk", ["t"], n)
    w = Window.partitionBy("k", "blk").orderBy("t").rowsBetween(-(n - 1), 0)
    got = framed.select("k", "t", "_copy", F.sum("x").over(w).alias("s"), F.count("x").over(w).alias("c")) \
        .filter(~F.col("_copy")).toPandas()
    ref = df.toPandas().sort_values(["k", "t"])
    ref["s"] = ref.groupby("k")["x"].transform(lambda v: v.rolling(n, min_periods=1).sum())
    ref["c"] = ref.groupby("k")["x"].transform(lambda v: v.rolling(n, min_periods=1).count())
    merged = got.merge(ref[["k", "t", "s", "c"]], on=["k", "t"], suffixes=("", "_want"))
    assert len(merged) == len(ref) == len(got)
    assert np.allclose(merged["s"], merged["s_want"])
    assert (merged["c"] == merged["c_want"]).all()
