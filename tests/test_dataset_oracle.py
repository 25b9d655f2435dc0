"""Window, scaling, label-weight and bar-quality queries against pandas and NumPy over the same bars."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from bookwise.plans import queries
from test_series_oracle import compare, labelled, latest_bars, segments
from test_trades_oracle import _got

SCALES = ["sf0.001", "sf0.01", "odd"]
PRICES = ["open_bid", "high_bid", "low_bid", "close_bid", "open_ask", "high_ask", "low_ask", "close_ask"]
GRADIENTS = [f"density_gradient_{s}_{s + 10}" for s in range(0, 60, 10)]
NUMERIC = ["total_ticks", "meaningful_ticks", "meaningful_ratio"] + PRICES + GRADIENTS


def windows(root):
    """(feed_id, window_start, minutes, trimmed length) of every 47-bar run."""
    out = []
    for s in segments(latest_bars(root)):
        bad = s[PRICES + GRADIENTS].isna().any(axis=1).to_numpy()
        for i in range(len(s) - 46):
            lead = 0
            while lead < 47 and bad[i + lead]:
                lead += 1
            out.append((s["feed_id"][i], s["minute"][i], list(s["minute"][i:i + 47]), 47 - lead))
    return out


def modal(lengths):
    counts = pd.Series(lengths).value_counts()
    best = counts.max()
    return max(int(k) for k, v in counts.items() if v == best)


@pytest.mark.parametrize("scale", SCALES)
def test_sliding_windows_and_shapes(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    ws = windows(root)
    rows = [(f, w, p, m) for f, w, ms, _ in ws for p, m in enumerate(ms)]
    g = _got(queries.sliding_windows(spark, root))
    assert sorted(map(tuple, g[["feed_id", "window_start", "pos", "minute"]].itertuples(index=False))) == sorted(rows)
    lengths = [n for *_, n in ws]
    if not lengths:
        assert _got(queries.window_shapes(spark, root)).empty
        return
    mode = modal(lengths)
    shapes = pd.Series(lengths).value_counts()
    want = sorted((int(k), int(v), int(k) == mode) for k, v in shapes.items())
    g = _got(queries.window_shapes(spark, root))
    assert sorted((int(r.length), int(r.windows), bool(r.modal)) for r in g.itertuples(index=False)) == want
    keep = sorted((f, w, n) for f, w, _, n in ws if n == mode)
    g = _got(queries.uniform_windows(spark, root))
    assert sorted((r.feed_id, r.window_start, int(r.length)) for r in g.itertuples(index=False)) == keep


def split_bars(root):
    b = latest_bars(root).sort_values(["feed_id", "minute"])
    parts = []
    for _, g in b.groupby("feed_id"):
        k = int(math.floor(0.1 * len(g)))
        g = g.copy()
        g["split"] = ["validation" if i >= len(g) - k else "train" for i in range(len(g))]
        parts.append(g)
    return pd.concat(parts)


@pytest.mark.parametrize("scale", SCALES)
def test_class_weights_and_one_hot(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    lab = labelled(root).merge(split_bars(root)[["feed_id", "minute", "split"]], on=["feed_id", "minute"])
    lab = lab[lab["label"].notna()]
    rows = []
    for split, g in lab.groupby("split"):
        n, classes = len(g), g["label"].nunique()
        for label, c in g["label"].value_counts().items():
            rows.append({"split": split, "label": int(label), "count": int(c), "weight": n / (classes * c)})
    compare(_got(queries.class_weights(spark, root)), pd.DataFrame(rows), ["count", "weight"], keys=("split", "label"))
    present = sorted(int(x) for x in lab["label"].unique())
    g = _got(queries.one_hot_labels(spark, root))
    got = {int(r.label): (None if r.code is None else [int(x) for x in r.code]) for r in g.itertuples(index=False)}
    want = {lb: (None if len(present) == 2 else [int(lb == q) for q in present]) for lb in present}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_apply_scaler(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    b = split_bars(root)
    feats = {"meaningful_ratio": b["meaningful_ratio"], **{g: b[g] for g in GRADIENTS},
             "total_ticks": np.log1p(b["total_ticks"].astype(float)),
             "meaningful_ticks": np.log1p(b["meaningful_ticks"].astype(float))}
    train = b["split"] == "train"
    want = b[["feed_id", "minute"]].copy()
    for name, x in feats.items():
        x = x.astype(float)
        q = x[train].dropna().quantile([0.25, 0.5, 0.75])
        scale_ = q[0.75] - q[0.25]
        want[name] = (x - q[0.5]) / (scale_ if scale_ != 0 else 1.0)
    compare(_got(queries.apply_scaler(spark, root)), want, list(feats), tol=1e-9)
    approx = _got(queries.fit_scaler_approx(spark, root)).set_index("feature")
    for name, x in feats.items():
        v = np.sort(x.dropna().to_numpy())
        n = len(v)
        row = approx.loc[name]

        def rank_ok(value, p):
            lo, hi = np.searchsorted(v, value, "left"), np.searchsorted(v, value, "right")
            exact = p * (n - 1)
            return lo - 0.001 * n - 1 <= exact <= hi + 0.001 * n

        assert rank_ok(row["center"], 0.5), name


@pytest.mark.parametrize("scale", SCALES)
def test_bar_quality_checks(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    b = latest_bars(root)
    n = len(b)
    nulls, flat, outliers = [], [], []
    vals = {}
    for c in NUMERIC:
        x = b[c].astype(float)
        missing = int(x.isna().sum())
        inf = int(np.isinf(x).sum())
        allowed = int(math.floor((0.05 if c in GRADIENTS else 0.0) * n))
        if missing > allowed or inf > 0:
            nulls.append({"column": c, "missing": missing, "allowed": allowed, "infinities": inf})
        x = x.dropna()
        vals[c] = x
        if len(x) == 0:
            continue
        var = float(x.var()) if len(x) > 1 else None
        iqr = float(x.quantile(0.75) - x.quantile(0.25))
        if (var is not None and var < 1e-4) or iqr == 0:
            flat.append({"column": c, "variance": var, "iqr": iqr})
        max_abs = float(x.abs().max())
        q95, q999 = x.quantile(0.95), x.quantile(0.999)
        ratio = None if q95 == 0 else abs(q999 / q95)
        if max_abs > 7 or (ratio is not None and ratio > 10):
            outliers.append({"column": c, "max_abs": max_abs, "tail_ratio": ratio})
    compare(_got(queries.null_budget_check(spark, root)), pd.DataFrame(nulls, columns=["column", "missing", "allowed",
            "infinities"]), ["missing", "allowed", "infinities"], keys=("column",))
    compare(_got(queries.flat_feature_check(spark, root)), pd.DataFrame(flat, columns=["column", "variance", "iqr"]),
            ["variance", "iqr"], keys=("column",), tol=1e-8)
    compare(_got(queries.outlier_check(spark, root)), pd.DataFrame(outliers, columns=["column", "max_abs",
            "tail_ratio"]), ["max_abs", "tail_ratio"], keys=("column",), tol=1e-8)
    pairs = []
    for i, a in enumerate(NUMERIC):
        for c in NUMERIC[i + 1:]:
            both = b[[a, c]].astype(float).dropna()
            if len(both) < 2 or both[a].std() == 0 or both[c].std() == 0:
                continue
            r = float(np.corrcoef(both[a], both[c])[0, 1])
            if abs(r) > 0.99999:
                pairs.append({"col_a": a, "col_b": c, "corr": r})
    compare(_got(queries.duplicate_feature_check(spark, root)), pd.DataFrame(pairs, columns=["col_a", "col_b", "corr"]),
            ["corr"], keys=("col_a", "col_b"), tol=1e-7)


@pytest.mark.parametrize("weight", [None, "w"])
def test_exact_quantiles_narrow_large_groups(spark, monkeypatch, weight):
    # Made-up values: groups that need several passes, with ties, nulls, far outliers and infinities, and small ones.
    from bookwise.operators import quantiles as QT

    monkeypatch.setattr(QT, "SORTED", 40)
    monkeypatch.setattr(QT, "BINS", 16)
    rng = np.random.default_rng(3)
    groups = {
        "waves": np.round(np.sin(np.arange(4000) * 0.37) * 1000, 1), "narrow": 1.08 + rng.normal(size=4000) * 1e-6,
        "outliers": np.concatenate([rng.normal(size=3000), [1e300, -1e300, 0.0]]), "equal": np.full(500, -2.5),
        "infinite": np.concatenate([[np.inf] * 60, rng.normal(size=400)]), "pair": np.array([1.0, 5.0]),
    }
    pdf = pd.DataFrame([(k, v) for k, vs in groups.items() for v in vs], columns=["k", "v"])
    pdf["w"] = rng.integers(0, 4, len(pdf)) + (pdf["k"] == "pair")
    df = spark.createDataFrame(pdf).unionByName(spark.createDataFrame([("pair", None, 1), ("none", None, 1)], "k string, v double, w long"))
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 0.8, 1.0]
    got = QT.exact_quantiles(df, "k", "v", probs, weight).toPandas()
    assert len(got) == len(groups) * len(probs)
    for r in got.itertuples():
        mine = pdf[pdf["k"] == r.k]
        values = np.sort(np.repeat(mine["v"], mine["w"]) if weight else mine["v"])
        at = r.q * (len(values) - 1)
        low, high = values[int(np.floor(at))], values[int(np.ceil(at))]
        want = low if low == high else low + (at - np.floor(at)) * (high - low)
        assert r.quantile == want or abs(r.quantile - want) <= 1e-12 * abs(want), (r.k, r.q)
