"""Smoothers against their plain recursions on made-up prices that move and then stand still."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bookwise.operators import series


@pytest.fixture(scope="module")
def prices():
    moving = [1.1 + 0.001 * math.sin(i) * (i % 7) for i in range(60)]
    return moving + [moving[-1] + 0.01] * 2000


@pytest.fixture(scope="module")
def bars(spark, prices):
    rows = spark.createDataFrame(list(enumerate(prices)), "i long, close_bid double")
    return rows.select(F.lit(1).alias("feed_id"), F.lit(0).alias("segment"), F.timestamp_seconds(F.col("i") * 60).alias("minute"), "close_bid")


def test_rsi_remembers_old_moves(bars, prices):
    up = down = 0.0
    expected = []
    for before, now in zip([prices[0], *prices], prices):
        up += (max(now - before, 0) - up) / 14
        down += (max(before - now, 0) - down) / 14
        expected.append(100 - 100 / (1 + up / down) if down else 100.0)
    got = [r["rsi"] for r in series.rsi(bars).orderBy("minute").collect()]
    assert got == pytest.approx(expected, rel=1e-9)
    assert got[-1] < 99


def test_ewm_std_of_a_still_price(bars, prices):
    a = 2 / 21
    weights, expected = [], []
    for n in range(200):
        weights = [w * (1 - a) for w in weights] + [a if n else 1.0]
        mean = math.fsum(w * x for w, x in zip(weights, prices))
        var = math.fsum(w * (x - mean) ** 2 for w, x in zip(weights, prices))
        expected.append(max(math.sqrt(var / (1 - math.fsum(w * w for w in weights))), 1e-8) if n >= 19 else None)
    got = [r["ewm_std"] for r in series.ewm_stats(bars).orderBy("minute").limit(200).collect()]
    assert got[:19] == [None] * 19
    assert got[19:] == pytest.approx(expected[19:], rel=1e-6)
