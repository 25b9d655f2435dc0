"""Bar-series queries against plain-Python recursions over the same bars.

Each expected value is computed row by row, the way the formula reads, per
feed and gap-free segment of the latest bars.
"""

from __future__ import annotations

import math
import os
import zoneinfo

import numpy as np
import pandas as pd
import pytest

from bookwise.plans import queries

SCALES = ["sf0.001", "sf0.01", "odd"]
KEY_COLS = ["total_ticks", "instrument", "meaningful_ticks", "meaningful_ratio", "open_bid", "high_bid", "low_bid",
            "close_bid", "open_ask", "high_ask", "low_ask", "close_ask"]
NY = zoneinfo.ZoneInfo("America/New_York")


def latest_bars(root: str) -> pd.DataFrame:
    """One bar per (feed_id, minute): greatest total_ticks, ties to the greatest whole row."""
    b = pd.read_parquet(os.path.join(root, "minute_bars.parquet"))
    b["minute"] = b["minute"].dt.tz_convert("UTC").dt.tz_localize(None)
    b = b.sort_values(["feed_id", "minute", *KEY_COLS], ascending=[True, True] + [False] * len(KEY_COLS),
                      na_position="last", kind="stable")
    return b.drop_duplicates(["feed_id", "minute"], keep="first").reset_index(drop=True)


def segments(b: pd.DataFrame):
    """Yield each feed's gap-free runs (steps of exactly 60 s) in minute order."""
    for _, g in b.sort_values(["feed_id", "minute"]).groupby("feed_id", sort=False):
        brk = g["minute"].diff() != pd.Timedelta(minutes=1)
        for _, s in g.groupby(brk.cumsum(), sort=False):
            yield s.reset_index(drop=True)


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def ewm_rec(xs, span=20, min_periods=20, floor=1e-8):
    """Recursive mean and bias-corrected std over the non-null values; nulls carry the state."""
    a = 2.0 / (span + 1)
    b = 1 - a
    m = v = None
    n = 0
    sq = 0.0
    out = []
    for x in xs:
        if x is not None:
            if n == 0:
                m, v, sq = x, 0.0, 1.0
            else:
                d = x - m
                m = m + a * d
                v = b * (v + a * d * d)
                sq = b * b * sq + a * a
            n += 1
        if n >= min_periods:
            s = math.sqrt(v / (1 - sq)) if n >= 2 else None
            out.append((m, None if s is None else max(s, floor)))
        else:
            out.append((None, None))
    return out


def classify(d, m, s, z_mild=0.5, z_strong=1.7):
    if d is None or m is None or s is None or s <= 0:
        return None
    if d >= m + z_strong * s:
        return 4
    if d >= m + z_mild * s:
        return 3
    if d > m - z_mild * s:
        return 0
    if d > m - z_strong * s:
        return 1
    return 2


def labelled(root):
    rows = []
    for seg, s in enumerate(segments(latest_bars(root))):
        cb, oa = [_num(x) for x in s["close_bid"]], [_num(x) for x in s["open_ask"]]
        d = [cb[i + 5] - oa[i] if i + 5 < len(s) and cb[i + 5] is not None and oa[i] is not None else None
             for i in range(len(s))]
        ms = ewm_rec(d)
        for i in range(len(s)):
            rows.append({"feed_id": s["feed_id"][i], "minute": s["minute"][i], "d": d[i], "m": ms[i][0],
                         "s": ms[i][1], "label": classify(d[i], *ms[i]), "_seg": seg, "_i": i})
    return pd.DataFrame(rows)


def got(spark, name, root):
    df = getattr(queries, name)(spark, root).toPandas()
    df["minute"] = pd.to_datetime(df["minute"]).dt.tz_localize(None) if df["minute"].dt.tz is None else \
        df["minute"].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def compare(g: pd.DataFrame, w: pd.DataFrame, cols, keys=("feed_id", "minute"), tol=1e-9):
    assert len(g) == len(w), (len(g), len(w))
    m = g.merge(w, on=list(keys), suffixes=("", "_w"), how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    for c in cols:
        for a, b in zip(m[c], m[c + "_w"]):
            a, b = _num(a), _num(b)
            if a is None or b is None:
                assert a is None and b is None, (c, a, b)
            else:
                assert abs(a - b) <= tol * max(1.0, abs(a), abs(b)), (c, a, b)


@pytest.mark.parametrize("scale", SCALES)
def test_direction_label(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    compare(got(spark, "direction_label", root), labelled(root), ["d", "m", "s", "label"])


@pytest.mark.parametrize("scale", SCALES)
def test_delta_history_and_lagged_labels(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    lab = labelled(root)
    rows = []
    for _, s in lab.groupby("_seg", sort=False):
        s = s.reset_index(drop=True)
        for i in range(len(s)):
            r = {"feed_id": s["feed_id"][i], "minute": s["minute"][i]}
            j = i - 5
            r["d_lag_5"], r["m_lag_5"], r["s_lag_5"] = (s["d"][j], s["m"][j], s["s"][j]) if j >= 0 else (None,) * 3
            prev = s["d"][j - 1] if j - 1 >= 0 else None
            r["d_lag_5_diff"] = (r["d_lag_5"] - prev) if _num(r["d_lag_5"]) is not None and _num(prev) is not None \
                else None
            for k in range(5, 11):
                r[f"label_lag_{k}"] = s["label"][i - k] if i - k >= 0 else None
            rows.append(r)
    want = pd.DataFrame(rows)
    compare(got(spark, "delta_history", root), want, ["d_lag_5", "m_lag_5", "s_lag_5", "d_lag_5_diff"])
    compare(got(spark, "lagged_labels", root), want, [f"label_lag_{k}" for k in range(5, 11)])


@pytest.mark.parametrize("scale", SCALES)
def test_threshold_scan(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    lab = labelled(root)
    rows = []
    for zm in (0.3, 0.5, 0.7):
        for zs in (1.2, 1.7, 2.2):
            labels = [classify(_num(d), _num(m), _num(s), zm, zs) for d, m, s in zip(lab["d"], lab["m"], lab["s"])]
            for lb, n in pd.Series(labels, dtype="object").value_counts(dropna=False).items():
                rows.append((zm, zs, None if lb is None or (isinstance(lb, float) and math.isnan(lb)) else int(lb),
                             int(n)))
    g = queries.threshold_scan(spark, root).toPandas()
    got_rows = sorted(((r.z_mild, r.z_strong, None if pd.isna(r.label) else int(r.label), int(r.count))
                       for r in g.itertuples(index=False)), key=repr)
    assert got_rows == sorted(rows, key=repr)


def _kept(root, *required):
    b = latest_bars(root)
    for c in required:
        b = b[b[c].notna()]
    return b


@pytest.mark.parametrize("scale", SCALES)
def test_ewm_stats(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rows = []
    for s in segments(_kept(root, "close_bid")):
        for i, (m, sd) in enumerate(ewm_rec([float(x) for x in s["close_bid"]])):
            rows.append({"feed_id": s["feed_id"][i], "minute": s["minute"][i], "ewm_mean": m, "ewm_std": sd})
    compare(got(spark, "ewm_stats", root), pd.DataFrame(rows), ["ewm_mean", "ewm_std"])


@pytest.mark.parametrize("scale", SCALES)
def test_ema_crossover_and_macd(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    ema_rows, macd_rows = [], []
    for s in segments(_kept(root, "close_bid")):
        x = [float(v) for v in s["close_bid"]]

        def adjusted(span):
            b = 1 - 2.0 / (span + 1)
            return [sum(b ** (t - i) * x[i] for i in range(t + 1)) / sum(b ** (t - i) for i in range(t + 1))
                    for t in range(len(x))]

        def rec(vals, span):
            a = 2.0 / (span + 1)
            e = None
            out = []
            for v in vals:
                e = v if e is None else e + a * (v - e)
                out.append(e)
            return out

        f, sl = adjusted(5), adjusted(20)
        e12, e26 = rec(x, 12), rec(x, 26)
        macd = [e12[i] - e26[i] if i >= 25 else None for i in range(len(x))]
        sig_rec = rec([v for v in macd if v is not None], 9)
        for i in range(len(x)):
            key = {"feed_id": s["feed_id"][i], "minute": s["minute"][i]}
            ema_rows.append({**key, "ema_fast": f[i], "ema_slow": sl[i], "crossover": f[i] - sl[i]})
            sig = sig_rec[i - 25] if i >= 33 else None
            macd_rows.append({**key, "macd": macd[i], "signal": sig,
                              "hist": None if sig is None else macd[i] - sig})
    compare(got(spark, "ema_crossover", root), pd.DataFrame(ema_rows), ["ema_fast", "ema_slow", "crossover"])
    compare(got(spark, "macd", root), pd.DataFrame(macd_rows), ["macd", "signal", "hist"])


@pytest.mark.parametrize("scale", SCALES)
def test_rsi_and_atr(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rsi_rows = []
    for s in segments(_kept(root, "close_bid")):
        x = [float(v) for v in s["close_bid"]]
        up = down = 0.0
        for i in range(len(x)):
            ch = 0.0 if i == 0 else x[i] - x[i - 1]
            up += (max(ch, 0.0) - up) / 14
            down += (max(-ch, 0.0) - down) / 14
            r = 100.0 if down == 0 else 100 - 100 / (1 + up / down)
            rsi_rows.append({"feed_id": s["feed_id"][i], "minute": s["minute"][i], "rsi": r})
    compare(got(spark, "rsi", root), pd.DataFrame(rsi_rows), ["rsi"], tol=1e-7)
    atr_rows = []
    for s in segments(_kept(root, "high_bid", "low_bid", "close_bid")):
        h, lo, c = (list(map(float, s[k])) for k in ("high_bid", "low_bid", "close_bid"))
        trs, atr = [], None
        for i in range(len(h)):
            tr = h[i] - lo[i] if i == 0 else max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1]))
            trs.append(tr)
            if i == 13:
                atr = sum(trs) / 14
            elif i > 13:
                atr = atr * 13 / 14 + tr / 14
            atr_rows.append({"feed_id": s["feed_id"][i], "minute": s["minute"][i], "tr": tr,
                             "atr": atr if i >= 13 else None})
    compare(got(spark, "atr", root), pd.DataFrame(atr_rows), ["tr", "atr"], tol=1e-7)


@pytest.mark.parametrize("scale", SCALES)
def test_rolling_fft(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rows = []
    for s in segments(latest_bars(root)):
        for i in range(9, len(s)):
            frames = {c: [_num(v) for v in s[c][i - 9:i + 1]] for c in ("close_bid", "meaningful_ratio")}
            if any(v is None for f in frames.values() for v in f):
                continue
            r = {"feed_id": s["feed_id"][i], "minute": s["minute"][i]}
            for c, f in frames.items():
                spec = np.fft.fft(np.array(f))
                for k in (1, 2, 3):
                    r[f"{c}_fft_{k}"] = float(abs(spec[k - 1]))
            rows.append(r)
    cols = [f"{c}_fft_{k}" for c in ("close_bid", "meaningful_ratio") for k in (1, 2, 3)]
    compare(got(spark, "rolling_fft", root), pd.DataFrame(rows), cols, tol=1e-8)


@pytest.mark.parametrize("scale", SCALES)
def test_cyclical_encode(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    inst = pd.read_parquet(os.path.join(root, "instruments.parquet")).set_index("instrument")["session"]
    rows = []
    for r in latest_bars(root).itertuples(index=False):
        ts = r.minute.to_pydatetime().replace(tzinfo=zoneinfo.ZoneInfo("UTC"))
        local = ts.astimezone(NY)
        sess = ((local.hour * 60 + local.minute - 1035) % 1440) + 1 if inst.get(r.instrument) == "ny1700" else None
        vals = {"hour": (ts.hour, 24), "weekday": (ts.weekday(), 7), "day": (ts.day, 31), "session": (sess, 1425)}
        out = {"feed_id": r.feed_id, "minute": r.minute}
        for k, (x, p) in vals.items():
            out[f"{k}_sin"] = None if x is None else math.sin(2 * math.pi * x / p)
            out[f"{k}_cos"] = None if x is None else math.cos(2 * math.pi * x / p)
        rows.append(out)
    cols = [f"{k}_{f}" for k in ("hour", "weekday", "day", "session") for f in ("sin", "cos")]
    compare(got(spark, "cyclical_encode", root), pd.DataFrame(rows), cols)


@pytest.mark.parametrize("decay", [0.5, 0.9, 0.99])
def test_linear_scan_equals_recursion_across_blocks(spark, decay):
    # Made-up series: random inputs, some skipped steps (u = 0, same step), three partitions.
    from pyspark.sql import functions as F

    from bookwise.functions.recursive import scan_block, with_linear_scan

    rng = np.random.default_rng(5)
    rows, want = [], {}
    k_len = scan_block(decay)
    for key in range(3):
        y, step = 0.0, -1
        for t in range(int(k_len * 4.5) + key * 7):
            skip = t > 0 and rng.random() < 0.1
            u = 0.0 if skip else float(rng.normal(0, 1) * (1 + 1000 * (t % 97 == 0)))
            if not skip:
                step += 1
                y = decay * y + u
            rows.append((key, t, step, u))
            want[(key, t)] = y
    df = spark.createDataFrame(rows, "k long, t long, step long, u double")
    got = with_linear_scan(df, F.col("u"), decay, ["k"], ["t"], F.col("step"), "y").toPandas()
    for r in got.itertuples(index=False):
        w = want[(r.k, r.t)]
        assert abs(r.y - w) <= 1e-9 * max(1.0, abs(w)), (r, w)


def test_single_block_scan_equals_blocked_scan(spark):
    # Made-up short partitions: the one-block path and the blocked path agree.
    from pyspark.sql import functions as F

    from bookwise.functions.recursive import with_linear_scan

    rng = np.random.default_rng(11)
    rows = [(k, t, t, float(rng.normal())) for k in range(4) for t in range(47)]
    df = spark.createDataFrame(rows, "k long, t long, step long, u double")
    a = with_linear_scan(df, F.col("u"), 0.9, ["k"], ["t"], F.col("step"), "y").toPandas()
    b = with_linear_scan(df, F.col("u"), 0.9, ["k"], ["t"], F.col("step"), "y", max_steps=47).toPandas()
    m = a.merge(b, on=["k", "t"])
    assert len(m) == len(rows)
    assert np.allclose(m["y_x"], m["y_y"], rtol=1e-12, atol=1e-15)
