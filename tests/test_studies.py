"""Comparing jobs against plain walks over the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from bookwise.plans import queries, studies
from bookwise.sources import tables as T
from tests.test_whole_jobs import MINUTE, latest, split_of

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_feature_scores_match_pandas(spark, data_dir, scale, tmp_path):
    root = os.path.join(data_dir, scale)
    b = latest(root, "minute_bars", "feed_id")
    b["split"] = b.groupby("feed_id")["minute"].transform(lambda s: split_of(len(s)))
    kept = b[b["split"] == "train"].drop(columns="split")
    T.read_bars(spark, root).join(spark.createDataFrame(kept[["feed_id", "minute"]]), ["feed_id", "minute"], "left_semi") \
        .write.parquet(str(tmp_path / "minute_bars.parquet"))
    labels = queries.direction_label(spark, str(tmp_path)).toPandas().dropna(subset=["label"])[["feed_id", "minute", "label"]]
    rows = labels.merge(kept, on=["feed_id", "minute"]).merge(queries.price_features(spark, str(tmp_path)).toPandas(), on=["feed_id", "minute"])
    for c in ("total_ticks", "meaningful_ticks"):
        rows[c] = np.log1p(rows[c])
    names = ["meaningful_ratio", *T.GRADIENTS, "total_ticks", "meaningful_ticks", "p", "r", "hl", "oc", "spr"]
    got = studies.rank_model_features(spark, root).toPandas().set_index(["feed_id", "feature"])
    assert len(got) == len(names) * rows["feed_id"].nunique() > 0
    for fid, mine in rows.groupby("feed_id"):
        scores = {}
        for c in names:
            x = mine[[c, "label"]].astype(float).replace([np.inf, -np.inf], np.nan).dropna()
            total = ((x[c] - x[c].mean()) ** 2).sum()
            groups = x.groupby("label")[c]
            scores[c] = (groups.size() * (groups.mean() - x[c].mean()) ** 2).sum() / total if x[c].nunique() > 1 else None
            assert got.at[(fid, c), "bars"] == len(x)
            np.testing.assert_allclose(got.at[(fid, c), "score"], np.nan if scores[c] is None else scores[c], rtol=1e-6, atol=1e-12)
        ranks = got.loc[fid]["rank"].sort_values()
        assert list(ranks) == list(range(1, len(names) + 1))
        ordered = [scores[c] for c in ranks.index if scores[c] is not None]
        assert all(a >= b - 1e-9 for a, b in zip(ordered, ordered[1:], strict=False))


def plain_pips(rows: pd.DataFrame, pip: dict, threshold: float, hold: int) -> list[float]:
    """Trades of one strategy and period, walked feed by feed."""
    out = []
    for fid, g in rows.sort_values("minute").groupby("feed_id"):
        free = None
        for r in g.itertuples():
            p = r.probability
            if p is None or not len(p) or np.isnan(p).any() or max(p) <= threshold or int(np.argmax(p)) == 0:
                continue
            if free is not None and r.minute < free:
                continue
            free = r.minute + hold * MINUTE
            later = g[g["minute"] >= free]
            if len(later):
                last = later.iloc[0]
                up = int(np.argmax(p)) in (3, 4)
                out.append((last["close_bid"] - r.open_ask if up else r.open_bid - last["close_ask"]) / pip[fid])
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_strategy_sweep_matches_a_walk(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rows = pd.read_parquet(os.path.join(root, "predictions.parquet"))
    rows["minute"] = rows["minute"].dt.tz_localize(None)
    rows = rows.drop_duplicates(["strategy", "feed_id", "minute"])
    sizes = pd.read_parquet(os.path.join(root, "instruments.parquet")).set_index("instrument")["pip_size"]
    pip = pd.read_parquet(os.path.join(root, "feeds.parquet")).drop_duplicates("feed_id").set_index("feed_id")["instrument"].map(sizes).to_dict()
    got = studies.sweep_strategies(spark, root).toPandas()
    assert len(got) == 12 * rows["strategy"].nunique() and (got.groupby("strategy")["chosen"].sum() == 1).all()
    for name, mine in rows.groupby("strategy"):
        minutes = np.sort(mine["minute"].unique())
        late = minutes[len(minutes) - len(minutes) // 10:]
        table = got[got["strategy"] == name]
        for r in table.itertuples():
            for period, n, pips in ((mine[~mine["minute"].isin(late)], r.tune_trades, r.tune_pips), (mine[mine["minute"].isin(late)], r.test_trades, r.test_pips)):
                want = plain_pips(period, pip, r.threshold, r.hold_minutes)
                assert n == len(want) and abs(pips - np.nansum(want)) < 2e-3
        best = max(table.itertuples(), key=lambda r: (r.tune_pips, r.threshold, -r.hold_minutes))
        assert best.chosen


def test_walk_forward_trades_stay_in_their_part(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    got = studies.walk_forward(T.read_pair_bars(spark, root), T.read_instruments(spark, root), str(tmp_path), parts=4).toPandas().set_index("part")
    b = latest(root, "pair_bars", "instrument")
    minutes = np.sort(b.groupby("minute").filter(lambda g: len(g) == 2)["minute"].unique())
    n = len(minutes)
    ends = pd.Series(minutes).diff(41) == 41 * MINUTE
    trades = spark.read.parquet(str(tmp_path / "trades")).toPandas()
    for part in (2, 3, 4):
        lo, hi = (part - 1) * n // 4, part * n // 4
        row = got.loc[part]
        assert (row["first_minute"], row["last_minute"]) == (minutes[lo], minutes[hi - 1])
        assert row["scored"] in (0, ends[lo:hi].sum())
        mine = trades[trades["part"] == part].sort_values("entry_time")
        assert (mine["entry_time"] > minutes[lo]).all() and (mine["exit_time"] <= minutes[hi - 1]).all()
        assert (mine["entry_time"].diff().dropna() >= 5 * MINUTE).all()
        assert (row["trades"], row["wins"]) == (len(mine), (mine["pips"] > 0).sum()) and abs(row["total_pips"] - mine["pips"].sum()) < 1e-6
    assert got["scored"].sum() > 0
