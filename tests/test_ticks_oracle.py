"""Tick queries against row-by-row computations over the same snapshots."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from bookwise.plans import queries
from test_book_shape import _levels, _ticks
from test_series_oracle import compare
from test_trades_oracle import _got

SCALES = ["sf0.001", "sf0.01", "odd"]


def flat(ticks: pd.DataFrame, levels=10) -> pd.DataFrame:
    out = ticks[["feed_id", "seq", "received_at", "instrument"]].copy()
    out["received_at"] = out["received_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    out["minute"] = out["received_at"].dt.floor("min")
    for side, col in (("bid", "bids"), ("ask", "asks")):
        arr = [_levels(v, levels) for v in ticks[col]]
        for i in range(levels):
            out[f"{side}_price_{i + 1}"] = [a[0][i] for a in arr]
            out[f"{side}_size_{i + 1}"] = [a[1][i] for a in arr]
    return out.reset_index(drop=True)


def feed_instrument(ticks: pd.DataFrame) -> pd.Series:
    """Each feed's instrument: the code most of its ticks carry, ties to the smallest."""
    counts = ticks.groupby(["feed_id", "instrument"]).size().reset_index(name="n")
    counts = counts.sort_values(["feed_id", "n", "instrument"], ascending=[True, False, True])
    return counts.drop_duplicates("feed_id").set_index("feed_id")["instrument"]


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_book(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    snaps = pd.read_parquet(os.path.join(root, "depth_snapshots.parquet"))
    want = flat(snaps)
    g = _got(queries.flatten_book(spark, root))
    assert len(g) == len(want)
    cols = [c for c in g.columns if c.startswith(("bid_", "ask_"))]
    def ordered(df):
        return df.sort_values(["feed_id", "seq", *cols]).reset_index(drop=True)

    a, b = ordered(g), ordered(want[g.columns])
    assert np.allclose(a[cols].to_numpy(float), b[cols].to_numpy(float), equal_nan=True)


@pytest.mark.parametrize("scale", SCALES)
def test_weighted_imbalance_and_buckets(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    f = flat(_ticks(root))
    rows = []
    for r in f.itertuples(index=False):
        mid = (r.bid_price_1 + r.ask_price_1) / 2
        vals = [getattr(r, f"{s}_{k}_{i}") for s in ("bid", "ask") for k in ("price", "size") for i in range(1, 6)]
        if np.isnan(vals).any():
            rows.append({"feed_id": r.feed_id, "seq": r.seq, "imbalance": None})
            continue
        liq = {s: sum(getattr(r, f"{s}_size_{i}") / (abs(getattr(r, f"{s}_price_{i}") - mid) + 1e-10)
                      for i in range(1, 6)) for s in ("bid", "ask")}
        imb = (liq["bid"] - liq["ask"]) / (liq["bid"] + liq["ask"] + 1e-10)
        rows.append({"feed_id": r.feed_id, "seq": r.seq, "imbalance": min(max(imb, -1.0), 1.0)})
    compare(_got(queries.weighted_imbalance(spark, root)), pd.DataFrame(rows), ["imbalance"], keys=("feed_id", "seq"))
    buckets = []
    for fid, g in f.groupby("feed_id", sort=False):
        b1, a1 = g["bid_size_1"].to_numpy(), g["ask_size_1"].to_numpy()
        buy = np.concatenate([[0.0], np.maximum(np.diff(b1), 0.0)])
        sell = np.concatenate([[0.0], np.maximum(np.diff(a1), 0.0)])
        bucket = np.floor(np.cumsum(buy + sell) / 100000.0).astype("int64")
        for bk in np.unique(bucket):
            sel = bucket == bk
            buckets.append({"feed_id": fid, "bucket": int(bk), "imbalance": float(np.abs(buy - sell)[sel].sum()),
                            "volume": float((buy + sell)[sel].sum()), "ticks": int(sel.sum())})
    compare(_got(queries.volume_buckets(spark, root)), pd.DataFrame(buckets), ["imbalance", "volume", "ticks"],
            keys=("feed_id", "bucket"))


@pytest.mark.parametrize("scale", SCALES)
def test_pip_movement(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    ticks = _ticks(root)
    f = flat(ticks, 1)
    pip = pd.read_parquet(os.path.join(root, "instruments.parquet")).set_index("instrument")["pip_size"]
    inst = feed_instrument(ticks)
    rows = []
    for fid, g in f.groupby("feed_id", sort=False):
        g = g.reset_index(drop=True)
        mid = (g["bid_price_1"] + g["ask_price_1"]) / 2
        dm, db, da = mid.diff(), g["bid_price_1"].diff().abs(), g["ask_price_1"].diff().abs()
        dm[0] = db[0] = da[0] = 0.0
        g = g.assign(_mid=mid, _dm=dm, _db=db, _da=da)
        p = pip[inst[fid]]
        for minute, m in g.groupby("minute"):
            # A NaN price makes the minute's sums and std NaN, as in the bars.
            net, bm, am = (m[c].sum(skipna=False) for c in ("_dm", "_db", "_da"))
            tot = bm + am
            sd = m["_mid"].std(skipna=False) if len(m) > 1 else None
            if sd is not None and m["_mid"].nunique(dropna=False) == 1:
                sd = 0.0
            rows.append({"feed_id": fid, "minute": minute, "net_move": net, "bid_move": bm, "ask_move": am,
                         "total_move": tot, "net_move_pips": net / p, "total_move_pips": tot / p,
                         "move_imbalance": (bm - am) / tot if tot != 0 and not pd.isna(tot) else None,
                         "mid_std": sd,
                         "net_over_std": net / sd if sd not in (None, 0.0) and not pd.isna(sd) else None,
                         "mean_move": tot / len(m)})
    cols = ["net_move", "bid_move", "ask_move", "total_move", "net_move_pips", "total_move_pips", "move_imbalance",
            "mid_std", "net_over_std", "mean_move"]
    compare(_got(queries.pip_movement(spark, root)), pd.DataFrame(rows), cols, tol=1e-6)


@pytest.mark.parametrize("scale", SCALES)
def test_slot_liquidity(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    f = flat(_ticks(root), 3)
    sizes = [f"{s}_size_{i}" for s in ("bid", "ask") for i in (1, 2, 3)]
    f["vol"] = f[sizes].sum(axis=1)
    f["slot"] = f["received_at"].dt.second // 10
    rows = []
    for fid, g in f.groupby("feed_id", sort=False):
        g = g.reset_index(drop=True)
        for minute, m in g.groupby("minute"):
            running = 0.0
            for k in range(6):
                sl = m[m["slot"] == k]
                r = {"feed_id": fid, "minute": minute, "slot": k, "ticks": len(sl), "volume": float(sl["vol"].sum())}
                running += r["volume"]
                r["running_volume"] = running
                if len(sl):
                    for c in sizes:
                        r[f"mean_{c}"] = float(sl[c].mean())
                else:
                    start = minute + pd.Timedelta(seconds=10 * k)
                    before = g[g["received_at"] < start]
                    for c in sizes:
                        r[f"mean_{c}"] = float(before[c].iloc[-1]) if len(before) else None
                rows.append(r)
    cols = ["ticks", "volume", "running_volume", *[f"mean_{c}" for c in sizes]]
    compare(_got(queries.slot_liquidity(spark, root)), pd.DataFrame(rows), cols, keys=("feed_id", "minute", "slot"))
