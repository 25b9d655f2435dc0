"""Whole jobs against plain walks over the same tables: pair samples, backtest from bars, audit, feature table, entries."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pandas as pd
import pytest

from bookwise.operators import trades as K
from bookwise.plans import jobs, queries, training

MINUTE = pd.Timedelta(minutes=1)


def latest(root: str, table: str, key: str) -> pd.DataFrame:
    b = pd.read_parquet(os.path.join(root, f"{table}.parquet"))
    b["minute"] = b["minute"].dt.tz_localize(None) if b["minute"].dt.tz is None else b["minute"].dt.tz_convert(None)
    return b.sort_values("total_ticks", kind="stable").drop_duplicates([key, "minute"], keep="last") \
        .sort_values([key, "minute"]).reset_index(drop=True)


def split_of(n: int) -> list[str]:
    late = int(np.floor(0.1 * n))
    return ["train"] * (n - late) + ["validation"] * late


def plain_label(d: list[float]) -> int:
    """The class of the last delta against the recursive mean and deviation of all of them."""
    s = pd.Series(d).ewm(span=20, adjust=False)
    m, sd = s.mean().iloc[-1], max(s.std().iloc[-1], 1e-8)
    x = d[-1]
    return 4 if x >= m + 1.7 * sd else 3 if x >= m + 0.5 * sd else 0 if x > m - 0.5 * sd else 1 if x > m - 1.7 * sd else 2


def softmax_of_inputs(columns: int):
    """A made-up model: the chance of each class grows with the first columns of the newest minute."""
    def load():
        def predict(x):
            seen = np.clip(x, -5, 5)
            power = np.exp(seen[:, -1] * np.arange(1, 6) + seen[:, 0])
            return power / power.sum(axis=1, keepdims=True)
        return predict
    return load


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_training_samples_match_plain_walk(spark, data_dir, scale):
    """Labels, chosen columns and their scaling, window by window."""
    root = os.path.join(data_dir, scale)
    b = latest(root, "minute_bars", "feed_id")
    cols = ["meaningful_ratio", "r", "total_ticks_log", "d_lag_5", "m_lag_5", "s_lag_5", "hour_sin", "density_gradient_20_30"]
    want, held = {}, []
    for fid, g in b.groupby("feed_id"):
        g = g.reset_index(drop=True)
        split = split_of(len(g))
        d = (g["close_bid"].shift(-5) - g["open_ask"]).to_numpy()
        p = np.log((g["close_bid"] + g["close_ask"]).where(lambda v: v > 0) / 2)
        frame = pd.DataFrame({"meaningful_ratio": g["meaningful_ratio"], "r": p.diff(), "total_ticks_log": np.log1p(g["total_ticks"]),
                              "hour_sin": np.sin(g["minute"].dt.hour * 2 * np.pi / 24)})
        for i in np.flatnonzero(g["minute"].diff(46) == 46 * MINUTE):
            s = i - 46
            if split[s] != split[i] or np.isnan(d[s + 41]):
                continue
            rows = frame.iloc[s + 24:s + 42].copy()
            rows["d_lag_5"] = d[s + 19:s + 37]
            known = [pd.Series(d[k - 24:k - 4]).ewm(span=20, adjust=False) for k in range(s + 24, s + 42)]
            if not np.isnan(d[s:s + 42]).any():
                rows["m_lag_5"], rows["s_lag_5"] = [e.mean().iloc[-1] for e in known], [max(e.std().iloc[-1], 1e-8) for e in known]
            gradient = g["density_gradient_20_30"].iloc[s:s + 42].ffill(limit=24)
            rows["density_gradient_20_30"] = gradient.iloc[24:]
            label = plain_label(list(d[s:s + 42])) if not np.isnan(d[s:s + 42]).any() else None
            want[fid, g["minute"][s]] = split[s], label, rows
            held += [rows] if split[s] == "train" else []
    chosen, inputs = training.training_set(
        training.training_minutes(spark.read.parquet(os.path.join(root, "minute_bars.parquet")),
                                  spark.read.parquet(os.path.join(root, "instruments.parquet"))), cols)
    got = {(r["feed_id"], pd.Timestamp(r["window_start"])): r for r in chosen.collect()}
    assert got.keys() == want.keys() and len(got) > 0
    q = pd.concat(held)[["meaningful_ratio", "r", "density_gradient_20_30", "d_lag_5"]].quantile([0.25, 0.5, 0.75])
    fitted = {i.feature: (i.center, i.scale) for i in inputs}
    assert fitted["hour_sin"] == (0.0, 1.0) and [i.feature for i in inputs] == cols
    for c in q:
        np.testing.assert_allclose(fitted[c], (q.at[0.5, c], q.at[0.75, c] - q.at[0.25, c]), rtol=1e-9)
    center, scale = (np.array([fitted[c][k] for c in cols]) for k in (0, 1))
    for key, (split, label, rows) in want.items():
        assert got[key]["split"] == split and (label is None or got[key]["y"] == label)
        if label is not None:
            x = (rows[cols].to_numpy() - center) / scale
            np.testing.assert_allclose(got[key]["x"], np.nan_to_num(x), rtol=1e-6, atol=1e-7)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_matches_pandas(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    b = latest(root, "minute_bars", "feed_id")
    b["split"] = b.groupby("feed_id")["minute"].transform(lambda s: split_of(len(s)))
    prices = queries.price_features(spark, root).toPandas()
    b = b.merge(prices, on=["feed_id", "minute"])
    plain = ["meaningful_ratio", *[c for c in b if c.startswith("density")], "p", "r", "hl", "oc", "spr"]
    x = b[plain].astype(float).assign(**{c: np.log1p(b[c]) for c in ("total_ticks", "meaningful_ticks")})
    q = x[b["split"] == "train"].quantile([0.25, 0.5, 0.75])
    x = (x - q.loc[0.5]) / (q.loc[0.75] - q.loc[0.25]).replace(0, 1)
    want = {}
    for split, g in x.groupby(b["split"]):
        corr = g.corr().abs().to_numpy(copy=True)
        np.fill_diagonal(corr, 0)
        for i, c in enumerate(g):
            v = g[c]
            q25, q75, q95, q999 = v.quantile([0.25, 0.75, 0.95, 0.999])
            tail = abs(q999 / q95) if q95 else 0
            rules = {"missing": (v.isna().sum(), v.isna().any()), "variance": (v.var(), v.var() < 1e-4),
                     "iqr": (q75 - q25, q75 == q25), "max_abs": (v.abs().max(), v.abs().max() > 7),
                     "tail_ratio": (tail, tail > 10), "duplicate": (np.nanmax(corr[i]), np.nanmax(corr[i]) > 0.99999)}
            want |= {(split, c, rule): value for rule, (value, broken) in rules.items() if broken}
    got = {(r["split"], r["feature"], r["rule"]): r["value"] for r in queries.scaled_feature_audit(spark, root).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    np.testing.assert_allclose([got[k] for k in want], list(want.values()), rtol=1e-6)


@pytest.mark.parametrize("hold", [60, 300, 450, 3600])
def test_entries_of_a_book_that_always_signals(spark, hold):
    """Made-up signals: one book signals every minute for ten days, another at random with gaps of days."""
    start = datetime.datetime(2026, 3, 1, 0, 3)
    rng = np.random.default_rng(5)
    offsets = {"always": np.arange(14_400), "sparse": np.unique(rng.integers(0, 14_400, 900))}
    offsets["sparse"] = offsets["sparse"][(offsets["sparse"] // 1440) % 3 != 1]
    rows = [(b, "EURUSD", 1, start + datetime.timedelta(minutes=int(m)), "long", 1.0) for b, ms in offsets.items() for m in ms]
    signals = spark.createDataFrame(
        pd.DataFrame(rows, columns=["strategy", "instrument", "feed_id", "minute", "direction", "entry_price"]))
    want = set()
    for book, minutes in offsets.items():
        free = 0
        for m in minutes:
            if m * 60 >= free:
                want.add((book, start + datetime.timedelta(minutes=int(m))))
                free = m * 60 + hold
    got = [(r["strategy"], r["minute"]) for r in K.non_overlapping_entries(signals, hold).collect()]
    assert len(got) == len(want) and set(got) == want
