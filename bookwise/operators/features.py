"""Calendar, cyclical and price features of bars."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwise.functions import calendar as cal
from bookwise.operators.bars import segment_window
from bookwise.operators.dims import with_instrument_attrs

KEYS = ("feed_id",)
# Periods of the cyclical encodings: hour of day, weekday, day of month, session minute.
PERIODS = {"hour": 24, "weekday": 7, "day": 31, "session": cal.SESSION_LENGTH}


def calendar_features(bars: DataFrame, instruments: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """UTC hour, weekday (Monday 0), day of month, and minutes since the NY session opened."""
    df = with_instrument_attrs(bars, instruments, ["session"])
    ts = F.col("minute")
    return df.select(
        *keys, "minute",
        F.hour(ts).alias("hour"),
        F.weekday(ts).alias("weekday"),
        F.dayofmonth(ts).alias("day_of_month"),
        cal.session_minute(ts, F.col("session")).alias("session_minute"),
    )


def _cyc(x: Column, period: float, name: str) -> list[Column]:
    angle = x.cast("double") * F.lit(2 * math.pi / period)
    return [F.sin(angle).alias(f"{name}_sin"), F.cos(angle).alias(f"{name}_cos")]


def cyclical_encode(cal_df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sine and cosine of the calendar features; the raw values are dropped."""
    return cal_df.select(
        *keys, "minute",
        *_cyc(F.col("hour"), PERIODS["hour"], "hour"),
        *_cyc(F.col("weekday"), PERIODS["weekday"], "weekday"),
        *_cyc(F.col("day_of_month"), PERIODS["day"], "day"),
        *_cyc(F.col("session_minute"), PERIODS["session"], "session"),
    )


def _ln(x: Column) -> Column:
    return F.when(x > 0, F.log(x))


def price_features(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Log level, log return, log range, log body and relative spread of the mid bar."""
    w = segment_window(keys)
    mid = {k: (F.col(f"{k}_bid") + F.col(f"{k}_ask")) / 2 for k in ("open", "high", "low", "close")}
    p = _ln(mid["close"])
    base = df.select(
        *keys, "minute", "segment",
        p.alias("p"),
        _ln(F.try_divide(mid["high"], mid["low"])).alias("hl"),
        _ln(F.try_divide(mid["close"], mid["open"])).alias("oc"),
        F.try_divide(F.col("close_ask") - F.col("close_bid"), mid["close"]).alias("spr"),
    )
    return base.select(*keys, "minute", "p", (F.col("p") - F.lag("p", 1).over(w)).alias("r"), "hl", "oc", "spr")


def instrument_bars(latest: DataFrame, instruments: DataFrame | None = None) -> DataFrame:
    """One bar per instrument and minute: the one of the instrument's smallest feed_id that minute."""
    cols = [c for c in latest.columns if c not in ("instrument", "minute", "feed_id", "_day")]
    per = latest.groupBy("instrument", "minute").agg(F.min_by(F.struct(*cols), "feed_id").alias("_b")) \
        .select("instrument", "minute", "_b.*")
    if instruments is not None:
        per = with_instrument_attrs(per, instruments, ["ordinal"])
    return per


def align_instruments(latest: DataFrame, pair: Sequence[str] = ("EURUSD", "GBPUSD"),
                      cols: Sequence[str] = ("close_bid", "close_ask")) -> DataFrame:
    """One row per minute with both instruments' values side by side; minutes lacking either are gaps."""
    per = instrument_bars(latest.filter(F.col("instrument").isin(*pair)))
    aggs = []
    for inst in pair:
        aggs.append(F.max_by(F.struct(*cols), F.when(F.col("instrument") == inst, F.lit(1))).alias(f"_{inst}"))
        aggs.append(F.count_if(F.col("instrument") == inst).alias(f"_n_{inst}"))
    wide = per.groupBy("minute").agg(*aggs)
    for inst in pair:
        wide = wide.filter(F.col(f"_n_{inst}") > 0)
    return wide.select("minute", *[F.col(f"_{inst}")[c].alias(f"{inst.lower()}_{c}") for inst in pair for c in cols])


def instrument_pairs(latest: DataFrame, instruments: DataFrame, value: Column) -> DataFrame:
    """Per minute, every instrument pair (a, b) with a before b in list order, both with a bar.

    The per-minute group is bounded by the instrument list, so the self-join on
    the minute emits at most one row per listed pair.
    """
    per = instrument_bars(latest, instruments).select("instrument", "minute", "ordinal", value.alias("v"),
                                                      "close_bid", "open_ask")
    a = per.select(F.col("minute"), F.col("instrument").alias("instrument_a"), F.col("ordinal").alias("_oa"),
                   F.col("v").alias("va"), F.col("close_bid").alias("ba"))
    b = per.select(F.col("minute"), F.col("instrument").alias("instrument_b"), F.col("ordinal").alias("_ob"),
                   F.col("v").alias("vb"), F.col("close_bid").alias("bb"))
    return a.join(b, "minute").filter(F.col("_oa") < F.col("_ob"))


def cross_price_ratio(latest: DataFrame, instruments: DataFrame) -> DataFrame:
    """Close-bid ratio of each pair; an infinite ratio (zero divisor, nonzero dividend) is 0, 0/0 null."""
    pairs = instrument_pairs(latest, instruments, F.col("close_bid"))
    ratio = (F.when(F.col("va").isNull() | F.col("vb").isNull(), F.lit(None).cast("double"))
             .when(F.col("vb") == 0, F.when(F.col("va") != 0, F.lit(0.0)))
             .otherwise(F.col("va") / F.col("vb")))
    return pairs.select("minute", "instrument_a", "instrument_b", ratio.alias("ratio"))


def cross_spread_diff(latest: DataFrame, instruments: DataFrame) -> DataFrame:
    """Difference of the pair's ``open_ask - close_bid`` spreads."""
    pairs = instrument_pairs(latest, instruments, F.col("open_ask") - F.col("close_bid"))
    return pairs.select("minute", "instrument_a", "instrument_b", (F.col("va") - F.col("vb")).alias("diff"))
