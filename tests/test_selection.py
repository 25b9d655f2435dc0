"""Manifest projection, look-ahead removal, complete rows and first rows."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from bookwise.operators import selection as SL
from bookwise.plans import queries
from test_series_oracle import latest_bars
from test_trades_oracle import _got


def test_parse_manifest_keeps_order_and_skips_comments():
    text = "\n# prices\nclose_bid\n  open_ask  # quote\n\nclose_bid\n"
    assert SL.parse_manifest(text) == ["close_bid", "open_ask"]


def test_select_features_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1, 2.0)], "feed_id long, x double")
    with pytest.raises(ValueError):
        SL.select_features(df, "x\ny", keys=("feed_id",))


def test_drop_lookahead_and_incomplete(spark):
    # Made-up rows: one complete, one with NaN, one with null.
    df = spark.createDataFrame([(1, 1.0, 0.5, 2), (2, math.nan, 0.1, 3), (3, None, 0.2, 4)],
                               "feed_id long, x double, d double, label int")
    assert SL.drop_lookahead(df).columns == ["feed_id", "x"]
    assert SL.drop_lookahead(df, keep_debug=True).columns == df.columns
    assert [r.feed_id for r in SL.drop_incomplete(df).collect()] == [1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_selection_queries(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    b = latest_bars(root)
    names = SL.parse_manifest(queries.BAR_MANIFEST)
    want = b[["feed_id", "minute", *names]].dropna()
    got = _got(queries.select_features(spark, root))
    assert list(got.columns) == ["feed_id", "minute", *names]
    assert len(got) == len(want)
    head = _got(queries.head_by_time(spark, root))
    first = b.sort_values(["minute", "feed_id"]).head(1000)
    assert list(zip(head["minute"], head["feed_id"])) == list(zip(first["minute"], first["feed_id"]))
    assert not pd.Series(list(zip(head["minute"], head["feed_id"]))).duplicated().any()
