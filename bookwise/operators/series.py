"""Per-segment time-series features of bars.

Inputs are segmented bars (see ``bookwise.operators.bars``); every window is
partitioned by ``(keys, segment)`` and ordered by ``minute``, so nothing crosses
a gap and a segment's rows are processed by one task in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bookwise.functions.recursive import with_ewm_adjusted, with_ewm_mean, with_ewm_mean_std, with_linear_scan, with_wilder
from bookwise.operators.bars import segment_window

KEYS = ("feed_id",)


def _row(keys: Sequence[str]) -> Column:
    return F.row_number().over(segment_window(keys))


def _nan_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def lag_features(df: DataFrame, cols: Sequence[str] = ("close_bid", "close_ask"),
                 lags: Sequence[int] = (1, 2, 5, 10, 15, 30), keys: Sequence[str] = KEYS) -> DataFrame:
    """``{c}_lag_{k}``: the value ``k`` rows earlier in the segment."""
    w = segment_window(keys)
    return df.select(*keys, "minute", *[F.lag(c, k).over(w).alias(f"{c}_lag_{k}") for c in cols for k in lags])


def level_diff(df: DataFrame, cols: Sequence[str] = ("close_bid", "close_ask", "total_ticks"),
               keys: Sequence[str] = KEYS) -> DataFrame:
    """Keep ``cols`` and add ``{c}_diff`` = value minus the previous row's."""
    w = segment_window(keys)
    return df.select(*keys, "minute", *cols, *[(F.col(c) - F.lag(c).over(w)).alias(f"{c}_diff") for c in cols])


def pct_change(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """``{c}_pct = x / previous - 1`` without filling; the segment's first row is dropped.

    Null or NaN on either side gives null; a nonzero value over a zero previous
    (an infinity) gives 0; 0 over 0 gives null.
    """
    w = segment_window(keys)
    out = []
    for c in cols:
        x = _nan_null(F.col(c).cast("double"))
        p = _nan_null(F.lag(F.col(c), 1).over(w).cast("double"))
        pct = (
            F.when(x.isNull() | p.isNull(), F.lit(None).cast("double"))
            .when(p == 0, F.when(x != 0, F.lit(0.0)))
            .otherwise(x / p - 1)
        )
        out.append(pct.alias(f"{c}_pct"))
    return (
        df.select(*keys, "minute", _row(keys).alias("_rn"), *out)
        .filter(F.col("_rn") > 1)
        .drop("_rn")
    )


def log_returns(df: DataFrame, col: str = "close_bid", max_lag: int = 5, keys: Sequence[str] = KEYS) -> DataFrame:
    """``r = ln(x / previous x)``, null unless both are positive, and its lags."""
    w = segment_window(keys)
    p = F.lag(col, 1).over(w)
    r = F.when((F.col(col) > 0) & (p > 0), F.log(F.col(col) / p))
    base = df.select(*keys, "minute", "segment", r.alias("r"))
    return base.select(*keys, "minute", "r", *[F.lag("r", k).over(w).alias(f"r_lag_{k}") for k in range(1, max_lag + 1)])


def activity_shocks(df: DataFrame, cols: Sequence[str] = ("total_ticks", "meaningful_ticks"),
                    threshold: float = 1.0, keys: Sequence[str] = KEYS,
                    total_col: str = "total_ticks") -> DataFrame:
    """``_log = ln(1 + c)``, ``_dlog`` its change, ``_shock`` when the change exceeds the threshold."""
    w = segment_window(keys)
    out = []
    for c in cols:
        lg = F.log1p(F.col(c).cast("double"))
        dlog = lg - F.lag(lg, 1).over(w)
        shock = F.when(F.abs(dlog) > threshold, 1).otherwise(0)
        out += [lg.alias(f"{c}_log"), dlog.alias(f"{c}_dlog"), shock.alias(f"{c}_shock")]
    res = df.select(*keys, "minute", *out)
    return res.withColumn("any_total_shock", F.col(f"{total_col}_shock"))


def rolling_stats(df: DataFrame, col: str = "close_bid", windows: Sequence[int] = (5, 10, 20),
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """Rolling mean and sample std over the last n rows; null until n rows or with a null in the frame."""
    w = segment_window(keys)
    rn = F.row_number().over(w)
    out = []
    for n in windows:
        f = w.rowsBetween(-(n - 1), 0)
        full = (rn >= n) & (F.count(col).over(f) == n)
        out += [F.when(full, F.avg(col).over(f)).alias(f"mean_{n}"),
                F.when(full, F.stddev_samp(col).over(f)).alias(f"std_{n}")]
    return df.select(*keys, "minute", *out)


def ewm_stats(df: DataFrame, col: str = "close_bid", span: int = 20, keys: Sequence[str] = KEYS) -> DataFrame:
    """Recursive exponential mean and bias-corrected std, null until ``span`` rows."""
    out = with_ewm_mean_std(df, col, [*keys, "segment"], ["minute"], span, min_periods=span)
    return out.select(*keys, "minute", "ewm_mean", "ewm_std")


def ema_crossover(df: DataFrame, col: str = "close_bid", fast: int = 5, slow: int = 20,
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """Weight-normalised fast and slow exponential means and their difference."""
    part = [*keys, "segment"]
    res = with_ewm_adjusted(df, col, part, ["minute"], fast, "ema_fast")
    res = with_ewm_adjusted(res, col, part, ["minute"], slow, "ema_slow")
    return res.select(*keys, "minute", "ema_fast", "ema_slow", (F.col("ema_fast") - F.col("ema_slow")).alias("crossover"))


def rsi(df: DataFrame, col: str = "close_bid", n: int = 14, keys: Sequence[str] = KEYS) -> DataFrame:
    """Wilder RSI: gains and losses smoothed from zero with alpha 1/n; 100 when no losses."""
    w = segment_window(keys)
    part = [*keys, "segment"]
    change = F.coalesce(F.col(col) - F.lag(col, 1).over(w), F.lit(0.0))
    step = df.select(*keys, "minute", "segment",
                     F.greatest(change, F.lit(0.0)).alias("_gain"),
                     F.greatest(-change, F.lit(0.0)).alias("_loss"))
    sm = with_wilder(with_wilder(step, "_gain", part, ["minute"], n, "_up"), "_loss", part, ["minute"], n, "_down")
    value = F.when(F.col("_down") == 0, F.lit(100.0)).otherwise(100 - 100 / (1 + F.col("_up") / F.col("_down")))
    return sm.select(*keys, "minute", value.alias("rsi"))


def bollinger(df: DataFrame, col: str = "close_bid", window: int = 20, k: float = 2.0,
              keys: Sequence[str] = KEYS) -> DataFrame:
    """Rolling mean plus and minus k population stds; null until full or with a null in the frame."""
    w = segment_window(keys)
    f = w.rowsBetween(-(window - 1), 0)
    full = (F.row_number().over(w) >= window) & (F.count(col).over(f) == window)
    mid = F.when(full, F.avg(col).over(f))
    sd = F.when(full, F.stddev_pop(col).over(f))
    return df.select(*keys, "minute", mid.alias("mid_band"), (mid + k * sd).alias("upper_band"),
                     (mid - k * sd).alias("lower_band"))


def macd(df: DataFrame, col: str = "close_bid", fast: int = 12, slow: int = 26, signal: int = 9,
         keys: Sequence[str] = KEYS) -> DataFrame:
    """MACD = EMA fast - EMA slow from the slow span's row; signal is its EMA from its first value."""
    w = segment_window(keys)
    part = [*keys, "segment"]
    d = with_ewm_mean(df, col, part, ["minute"], fast, "_fast")
    d = with_ewm_mean(d, col, part, ["minute"], slow, "_slow")
    d = d.withColumn("macd", F.when(F.row_number().over(w) >= slow, F.col("_fast") - F.col("_slow")))
    d = d.withColumn("_seen", F.count("macd").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    d = with_ewm_mean(d, "macd", part, ["minute"], signal, "_signal")
    res = d.select(*keys, "minute", "macd", F.when(F.col("_seen") >= signal, F.col("_signal")).alias("signal"))
    return res.withColumn("hist", F.col("macd") - F.col("signal"))


def atr(df: DataFrame, n: int = 14, keys: Sequence[str] = KEYS) -> DataFrame:
    """Wilder average true range: mean of the first n true ranges, then alpha 1/n.

    As a linear recurrence: the n-th row feeds in the mean of the first n true
    ranges, later rows ``tr / n``, earlier rows nothing.
    """
    w = segment_window(keys)
    pc = F.lag("close_bid", 1).over(w)
    hl = F.col("high_bid") - F.col("low_bid")
    tr = F.when(pc.isNull(), hl).otherwise(
        F.greatest(hl, F.abs(F.col("high_bid") - pc), F.abs(F.col("low_bid") - pc)))
    base = df.select(*keys, "minute", "segment", tr.alias("tr")).withColumn("_i", F.row_number().over(w) - 1)
    base = base.withColumn("_first", F.avg("tr").over(w.rowsBetween(-(n - 1), 0)))
    u = F.when(F.col("_i") == n - 1, F.col("_first")).when(F.col("_i") > n - 1, F.col("tr") / F.lit(float(n)))
    out = with_linear_scan(base, u, (n - 1) / n, [*keys, "segment"], ["minute"], F.col("_i"), "_atr")
    return out.select(*keys, "minute", "tr", F.when(F.col("_i") >= n - 1, F.col("_atr")).alias("atr"))


def spread_zscore(df: DataFrame, window: int = 30, keys: Sequence[str] = KEYS) -> DataFrame:
    """``spread = open_ask - close_bid`` against its rolling mean and sample std."""
    w = segment_window(keys)
    base = df.select(*keys, "minute", "segment", (F.col("open_ask") - F.col("close_bid")).alias("spread"))
    f = w.rowsBetween(-(window - 1), 0)
    full = (F.row_number().over(w) >= window) & (F.count("spread").over(f) == window)
    mean = F.avg("spread").over(f)
    sd = F.stddev_samp("spread").over(f)
    z = F.when(full & (sd != 0), (F.col("spread") - mean) / sd)
    return base.select(*keys, "minute", "spread", z.alias("zscore"))


def rolling_fft(df: DataFrame, cols: Sequence[str] = ("close_bid", "meaningful_ratio"), window: int = 10,
                n_freqs: int = 3, keys: Sequence[str] = KEYS) -> DataFrame:
    """Unnormalised DFT magnitudes of bins 0..n_freqs-1 over the last ``window`` rows.

    Rows whose frames hold a null or NaN, and the first ``window - 1`` rows of a
    segment, are dropped.
    """
    w = segment_window(keys)
    out = []
    ok = F.row_number().over(w) >= window
    for c in cols:
        xs = [F.lag(c, window - 1 - j).over(w) for j in range(window)]
        for x in xs:
            ok = ok & x.isNotNull() & ~F.isnan(x)
        for k in range(n_freqs):
            re = sum((x * math.cos(2 * math.pi * k * j / window) for j, x in enumerate(xs)), F.lit(0.0))
            im = sum((x * -math.sin(2 * math.pi * k * j / window) for j, x in enumerate(xs)), F.lit(0.0))
            out.append(F.hypot(re, im).alias(f"{c}_fft_{k + 1}"))
    return df.select(*keys, "minute", ok.alias("_ok"), *out).filter("_ok").drop("_ok")
