"""Trade, evaluation and flush-gate queries against row-by-row simulations over the same tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from bookwise.plans import jobs, queries
from test_series_oracle import _num, classify, compare, ewm_rec

SCALES = ["sf0.001", "sf0.01", "odd"]


def _utc(s: pd.Series) -> pd.Series:
    return s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s


def predictions(root: str) -> pd.DataFrame:
    p = pd.read_parquet(os.path.join(root, "predictions.parquet"))
    p["minute"] = _utc(p["minute"])
    p = p.drop_duplicates(["strategy", "feed_id", "minute"], keep="first")
    return p.sort_values(["strategy", "feed_id", "minute"]).reset_index(drop=True)


def top(prob):
    if prob is None or len(prob) == 0 or any(x is None or (isinstance(x, float) and math.isnan(x)) for x in prob):
        return None, None
    best = max(prob)
    return list(prob).index(best), float(best)


def simulate(root: str):
    """Signals, kept entries and closed trades, walking each book minute by minute."""
    pip = pd.read_parquet(os.path.join(root, "instruments.parquet")).set_index("instrument")["pip_size"]
    kept, trades = [], []
    for (strategy, fid), g in predictions(root).groupby(["strategy", "feed_id"], sort=False):
        g = g.reset_index(drop=True)
        last = None
        for i, r in g.iterrows():
            cls, conf = top(r["probability"])
            if conf is None or conf <= 0.5 or cls not in (1, 2, 3, 4):
                continue
            if last is not None and (r["minute"] - last).total_seconds() < 300:
                continue
            last = r["minute"]
            direction = "long" if cls in (3, 4) else "short"
            entry = r["open_ask"] if direction == "long" else r["open_bid"]
            kept.append({"strategy": strategy, "instrument": r["instrument"], "feed_id": fid, "minute": r["minute"],
                         "direction": direction, "entry_price": entry})
            later = g[g["minute"] >= r["minute"] + pd.Timedelta(seconds=300)]
            if len(later) == 0:
                continue
            x = later.iloc[0]
            exit_price = x["close_bid"] if direction == "long" else x["close_ask"]
            pnl = exit_price - entry if direction == "long" else entry - exit_price
            trades.append({"strategy": strategy, "instrument": r["instrument"], "feed_id": fid,
                           "entry_time": r["minute"], "exit_time": x["minute"], "direction": direction,
                           "entry_price": entry, "exit_price": exit_price, "pnl": pnl,
                           "pips": pnl / pip[r["instrument"]]})
    return pd.DataFrame(kept), pd.DataFrame(trades)


def _got(df):
    out = df.toPandas()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = _utc(out[c])
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_entries_and_trades(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    kept, trades = simulate(root)
    g = _got(queries.non_overlapping_entries(spark, root))
    compare(g, kept, ["entry_price"], keys=("strategy", "feed_id", "minute", "direction", "instrument"))
    g = _got(queries.trade_pnl(spark, root))
    compare(g, trades, ["entry_price", "exit_price", "pnl"],
            keys=("strategy", "feed_id", "entry_time", "exit_time", "direction", "instrument"))


@pytest.mark.parametrize("scale", SCALES)
def test_equity_summary_and_report(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    _, t = simulate(root)
    t = t.sort_values(["strategy", "feed_id", "exit_time", "entry_time"])
    t["cum_pips"] = t.groupby(["strategy", "feed_id"])["pips"].cumsum()
    compare(_got(queries.equity_curve(spark, root)), t, ["pips", "cum_pips"],
            keys=("strategy", "feed_id", "entry_time", "exit_time"))
    summ = t.groupby(["strategy", "feed_id"]).agg(trades=("pnl", "size"), wins=("pnl", lambda v: int((v > 0).sum())),
                                                  total_pips=("pips", "sum")).reset_index()
    summ["win_rate"] = 100.0 * summ["wins"] / summ["trades"]
    compare(_got(queries.trade_summary(spark, root)), summ, ["trades", "wins", "win_rate", "total_pips"],
            keys=("strategy", "feed_id"))
    rep = t.groupby(["strategy", "instrument"]).agg(
        trades=("pnl", "size"), wins=("pnl", lambda v: int((v > 0).sum())), total_pips=("pips", "sum"),
        first_entry=("entry_time", "min"), last_exit=("exit_time", "max")).reset_index()
    rep["win_rate"] = 100.0 * rep["wins"] / rep["trades"]
    compare(_got(jobs.backtest_job(spark, root)), rep, ["trades", "wins", "win_rate", "total_pips"],
            keys=("strategy", "instrument", "first_entry", "last_exit"))


def scored(root: str) -> pd.DataFrame:
    rows = []
    for _, g in predictions(root).groupby(["strategy", "feed_id"], sort=False):
        g = g.reset_index(drop=True)
        brk = (g["minute"].diff() != pd.Timedelta(minutes=1)).cumsum()
        for _, s in g.groupby(brk, sort=False):
            s = s.reset_index(drop=True)
            cb, oa = [_num(x) for x in s["close_bid"]], [_num(x) for x in s["open_ask"]]
            d = [cb[i + 5] - oa[i] if i + 5 < len(s) and cb[i + 5] is not None and oa[i] is not None else None
                 for i in range(len(s))]
            ms = ewm_rec(d)
            for i in range(len(s)):
                actual = classify(d[i], *ms[i])
                pred, _ = top(s["probability"][i])
                if actual is None or pred is None:
                    continue
                rows.append({"strategy": s["strategy"][i], "actual": actual, "predicted": pred,
                             "p": list(s["probability"][i])})
    return pd.DataFrame(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_min_tick_gate(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    s = pd.read_parquet(os.path.join(root, "depth_snapshots.parquet"))
    s = s.sort_values(["feed_id", "seq", "landed_at"], kind="stable").drop_duplicates(["feed_id", "seq"])
    s["minute"] = _utc(s["received_at"]).dt.floor("min")
    rows = []
    for fid, g in s.groupby("feed_id"):
        buf = []
        for minute, m in g.groupby("minute"):
            buf += [(seq, minute) for seq in m["seq"]]
            if len(buf) > 1:
                rows += [{"feed_id": fid, "seq": q, "minute": mm, "flush_minute": minute} for q, mm in buf]
                buf = []
    want = pd.DataFrame(rows)
    g = _got(queries.min_tick_gate(spark, root))
    assert len(g) == len(want)
    m = g.merge(want, on=["feed_id", "seq"], suffixes=("", "_w"))
    assert len(m) == len(want)
    assert (m["minute"] == m["minute_w"]).all() and (m["flush_minute"] == m["flush_minute_w"]).all()
