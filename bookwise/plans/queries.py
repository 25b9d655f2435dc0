"""Named queries: each reads the capture tables under a folder and returns a DataFrame.

Every function takes ``(spark, root)`` where ``root`` holds the tables as
``{name}.parquet``. They compose operators from ``bookwise.operators``; jobs that
write tables live in ``bookwise.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.operators import bars as B
from bookwise.operators import features as FT
from bookwise.operators import labels as L
from bookwise.operators import quality as Q
from bookwise.operators import series as S
from bookwise.operators import ticks as TK
from bookwise.operators.dims import with_instrument_attrs
from bookwise.sources import tables as T


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return B.segmented_bars(T.read_bars(spark, root))


def _bars_with(spark: SparkSession, root: str, *required: str) -> DataFrame:
    """Latest bars with nulls in ``required`` left out before segmenting."""
    latest = B.latest_bars(T.read_bars(spark, root))
    for c in required:
        latest = latest.filter(F.col(c).isNotNull())
    return B.with_segments(latest)


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return L.direction_label(_bars(spark, root))


# ----------------------------------------------------------------- series

def lag_features(spark, root):
    return S.lag_features(_bars(spark, root))


def level_diff(spark, root):
    return S.level_diff(_bars(spark, root))


def pct_change(spark, root):
    return S.pct_change(_bars(spark, root), T.BAR_NUMERIC)


def log_returns(spark, root):
    return S.log_returns(_bars(spark, root))


def activity_shocks(spark, root):
    return S.activity_shocks(_bars(spark, root))


def rolling_stats(spark, root):
    return S.rolling_stats(_bars(spark, root))


def ewm_stats(spark, root):
    return S.ewm_stats(_bars_with(spark, root, "close_bid"))


def ema_crossover(spark, root):
    return S.ema_crossover(_bars_with(spark, root, "close_bid"))


def rsi(spark, root):
    return S.rsi(_bars_with(spark, root, "close_bid"))


def bollinger(spark, root):
    return S.bollinger(_bars(spark, root))


def macd(spark, root):
    return S.macd(_bars_with(spark, root, "close_bid"))


def atr(spark, root):
    return S.atr(_bars_with(spark, root, "high_bid", "low_bid", "close_bid"))


def spread_zscore(spark, root):
    return S.spread_zscore(_bars(spark, root))


def rolling_fft(spark, root):
    return S.rolling_fft(_bars(spark, root))


def contiguous_segments(spark, root):
    return B.contiguous_segments(T.read_bars(spark, root))


# ----------------------------------------------------------------- labels

def forward_delta(spark, root):
    return L.forward_delta(_bars(spark, root)).select("feed_id", "minute", "d")


def forward_mid_delta(spark, root):
    return L.forward_mid_delta(_bars(spark, root)).select("feed_id", "minute", "d_mid")


def direction_label(spark, root):
    return _labelled(spark, root).select("feed_id", "minute", "d", "m", "s", "label")


def binary_label(spark, root):
    return L.binary_label(_bars(spark, root)).select("feed_id", "minute", "label")


def delta_history(spark, root):
    out = L.delta_history(_labelled(spark, root))
    return out.select("feed_id", "minute", "d_lag_5", "m_lag_5", "s_lag_5", "d_lag_5_diff")


def drop_lookahead(spark, root):
    """Every bar with its past label history and target, without the columns that know its future."""
    from bookwise.operators.selection import drop_lookahead as drop
    history = ["d_lag_5", "m_lag_5", "s_lag_5", "d_lag_5_diff"]
    rows = L.delta_history(_labelled(spark, root)).withColumnRenamed("label", "target")
    return drop(rows).select("feed_id", "minute", *T.BAR_NUMERIC, *history, "target")


def lagged_labels(spark, root):
    return L.lagged_labels(_labelled(spark, root))


def threshold_scan(spark, root):
    return L.threshold_scan(L.delta_stats(L.forward_delta(_bars(spark, root))))


# --------------------------------------------------------------- features

def calendar_features(spark, root):
    return FT.calendar_features(_bars(spark, root), T.read_instruments(spark, root))


def cyclical_encode(spark, root):
    return FT.cyclical_encode(calendar_features(spark, root))


def price_features(spark, root):
    return FT.price_features(_bars(spark, root))


def trading_minutes(spark, root):
    from bookwise.functions.calendar import is_open
    bars = with_instrument_attrs(T.read_bars(spark, root), T.read_instruments(spark, root), ["session"])
    return bars.filter(is_open(F.col("minute"), F.col("session"))) \
        .select("instrument", "feed_id", "minute", "total_ticks")


def clean_quotes(spark, root):
    latest = B.latest_bars(T.read_bars(spark, root))
    mid = (F.col("close_ask") + F.col("close_bid")) / 2
    rel = F.when(mid != 0, (F.col("close_ask") - F.col("close_bid")) / mid)
    return latest.select("feed_id", "minute", rel.alias("rel")).filter(F.col("rel").isNull() | (F.col("rel") >= 0)) \
        .select("feed_id", "minute", F.when(F.col("rel") > 1e-3, 1e-3).otherwise(F.col("rel")).alias("rel_capped"))


def trim_warmup(spark, root):
    latest = B.latest_bars(T.read_bars(spark, root))
    complete = F.lit(True)
    for c in T.BAR_PRICES + T.GRADIENTS:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    flagged = latest.select("feed_id", "minute", complete.alias("complete"))
    first = flagged.filter("complete").groupBy("feed_id").agg(F.min("minute").alias("_first"))
    return flagged.join(first, "feed_id").filter(F.col("minute") >= F.col("_first")) \
        .select("feed_id", "minute", "complete")


# ---------------------------------------------------------------- quality

def describe_features(spark, root):
    return Q.describe_features(B.latest_bars(T.read_bars(spark, root)), T.BAR_NUMERIC)


def finite_check(spark, root):
    return Q.finite_check(T.read_bars(spark, root), T.BAR_NUMERIC)


def null_budget_check(spark, root):
    allowance = {c: 0.05 for c in T.GRADIENTS}
    return Q.null_budget_check(B.latest_bars(T.read_bars(spark, root)), T.BAR_NUMERIC, allowance)


def flat_feature_check(spark, root):
    return Q.flat_feature_check(B.latest_bars(T.read_bars(spark, root)), T.BAR_NUMERIC)


def outlier_check(spark, root):
    return Q.outlier_check(B.latest_bars(T.read_bars(spark, root)), T.BAR_NUMERIC)


def duplicate_feature_check(spark, root):
    return Q.duplicate_feature_check(B.latest_bars(T.read_bars(spark, root)), T.BAR_NUMERIC)


# ------------------------------------------------------------------ ticks

def flatten_book(spark, root):
    return TK.flatten_book(T.read_snapshots(spark, root))


def order_flow(spark, root):
    return TK.order_flow(T.read_snapshots(spark, root))


def weighted_imbalance(spark, root):
    return TK.weighted_imbalance(T.read_snapshots(spark, root))


def book_control(spark, root):
    return TK.book_control(T.read_snapshots(spark, root))


def volume_buckets(spark, root):
    return TK.volume_buckets(T.read_snapshots(spark, root))


def vpin(spark, root):
    return TK.vpin(T.read_snapshots(spark, root))


def ohlc_bars(spark, root):
    return TK.ohlc_bars(T.read_snapshots(spark, root))


def tick_activity(spark, root):
    return TK.tick_activity(T.read_snapshots(spark, root))


def tick_volume(spark, root):
    return TK.tick_volume(T.read_snapshots(spark, root))


def feed_latency(spark, root):
    return TK.feed_latency(T.read_snapshots(spark, root))


def spread_imbalance_bars(spark, root):
    return TK.spread_imbalance_bars(T.read_snapshots(spark, root))


def book_vwap(spark, root):
    return TK.book_vwap(T.read_snapshots(spark, root))


def pip_movement(spark, root):
    return TK.pip_movement(T.read_snapshots(spark, root), T.read_instruments(spark, root))


def slot_liquidity(spark, root):
    return TK.slot_liquidity(T.read_snapshots(spark, root))


def min_tick_gate(spark, root):
    return TK.min_tick_gate(T.read_snapshots(spark, root))


# ----------------------------------------------------------------- health


# ----------------------------------------------------------------- trades

def trade_signals(spark, root):
    from bookwise.operators import trades as K
    return K.trade_signals(K.latest_predictions(T.read_predictions(spark, root)))


def non_overlapping_entries(spark, root):
    from bookwise.operators import trades as K
    return K.non_overlapping_entries(trade_signals(spark, root))


def trade_pnl(spark, root):
    from bookwise.operators import trades as K
    return K.closed_trades(T.read_predictions(spark, root))


def _trades_with_pips(spark, root):
    from bookwise.operators import trades as K
    return K.with_pips(trade_pnl(spark, root), T.read_instruments(spark, root))


def equity_curve(spark, root):
    from bookwise.operators import trades as K
    return K.equity_curve(_trades_with_pips(spark, root))


def trade_summary(spark, root):
    from bookwise.operators import trades as K
    return K.trade_summary(_trades_with_pips(spark, root)) \
        .select("strategy", "feed_id", "trades", "wins", "win_rate", "total_pips")


# ---------------------------------------------------------------- dataset

def chrono_split(spark, root):
    from bookwise.operators import dataset as D
    return D.chrono_split(B.latest_bars(T.read_bars(spark, root))).select("feed_id", "minute", "split")


def sliding_windows(spark, root):
    from bookwise.operators import dataset as D
    return D.sliding_windows(_bars(spark, root))


def _window_lengths(spark, root):
    from bookwise.operators import dataset as D
    return D.window_lengths(_bars(spark, root))


def window_shapes(spark, root):
    from bookwise.operators import dataset as D
    return D.window_shapes(_window_lengths(spark, root))


def uniform_windows(spark, root):
    from bookwise.operators import dataset as D
    return D.uniform_windows(_window_lengths(spark, root)).select("feed_id", "window_start", "length")


def _train_bars(spark, root):
    from bookwise.operators import dataset as D
    return D.chrono_split(B.latest_bars(T.read_bars(spark, root))).filter(F.col("split") == "train")


def fit_scaler(spark, root):
    """Robust scaling parameters of all bars, saved for later scoring runs and read back."""
    from bookwise.operators import dataset as D
    from bookwise.plans import jobs
    return jobs.saved_scaler(spark, root, D.fit_scaler(B.latest_bars(T.read_bars(spark, root))))


def fit_scaler_approx(spark, root):
    from bookwise.operators import dataset as D
    return D.fit_scaler_approx(B.latest_bars(T.read_bars(spark, root)))


def apply_scaler(spark, root):
    from bookwise.operators import dataset as D
    params = D.fit_scaler(_train_bars(spark, root))
    out = D.apply_scaler(B.latest_bars(T.read_bars(spark, root)), params)
    return out.select("feed_id", "minute", *D.SCALED_PLAIN, *D.SCALED_LOG)


def scaled_feature_audit(spark, root):
    """Health rules broken by training and validation features, both scaled by what training bars show."""
    from bookwise.operators import dataset as D
    from bookwise.sources.store import cut
    latest = B.latest_bars(T.read_bars(spark, root))
    prices = FT.price_features(B.with_segments(latest))
    derived = [c for c in prices.columns if c not in ("feed_id", "minute")]
    rows = cut(D.chrono_split(latest).join(prices, ["feed_id", "minute"])
               .select("split", *D.SCALED_PLAIN, *D.SCALED_LOG, *derived))
    params = D.fit_scaler(rows.filter(F.col("split") == "train"), plain=[*D.SCALED_PLAIN, *derived])
    scaled = cut(D.apply_scaler(rows, params, keep=["split"]))
    return Q.broken_rules(scaled, "split", [*D.SCALED_PLAIN, *D.SCALED_LOG, *derived])


def class_weights(spark, root):
    from bookwise.operators import dataset as D
    labelled = D.chrono_split(_labelled(spark, root))
    return D.class_weights(labelled)


def one_hot_labels(spark, root):
    from bookwise.operators import dataset as D
    return D.one_hot_labels(_labelled(spark, root))


def window_features(spark, root):
    from bookwise.plans import training as TR
    return TR.window_rows(TR.featured_windows(spark, root))


def build_samples(spark, root):
    from bookwise.operators import dataset as D
    from bookwise.plans import training as TR
    windows = TR.featured_windows(spark, root)
    return D.build_samples(windows, D.FEATURES, wkeys=("feed_id", "window_start"), extra=("split",))


def training_set(spark, root):
    from bookwise.plans import jobs
    return jobs.training_set_job(spark, root)


# ------------------------------------------------------------- evaluation


# ------------------------------------------------------------ book shape


# -------------------------------------------------------------- selection

# The bar inputs of the direction model, in order.
BAR_MANIFEST = """
# level-1 prices
open_bid
high_bid
low_bid
close_bid
open_ask
high_ask
low_ask
close_ask
# activity
total_ticks
meaningful_ticks
meaningful_ratio
# book density per 10-second slot
density_gradient_0_10
density_gradient_10_20
density_gradient_20_30
density_gradient_30_40
density_gradient_40_50
density_gradient_50_60
"""


def select_features(spark, root):
    """Latest bars projected to the model's manifest, complete rows only."""
    from bookwise.operators import selection as SL
    chosen = SL.select_features(B.latest_bars(T.read_bars(spark, root)), BAR_MANIFEST)
    return SL.drop_incomplete(chosen)


def head_by_time(spark, root):
    """The first 1,000 latest bars by minute, the window a backtest starts from."""
    from bookwise.operators import selection as SL
    return SL.head_by_time(B.latest_bars(T.read_bars(spark, root)).drop("_day"), 1000)


# ------------------------------------------------------ cross-instrument

def align_instruments(spark, root):
    return FT.align_instruments(B.latest_bars(T.read_bars(spark, root)))


def cross_price_ratio(spark, root):
    return FT.cross_price_ratio(B.latest_bars(T.read_bars(spark, root)), T.read_instruments(spark, root))


def cross_spread_diff(spark, root):
    return FT.cross_spread_diff(B.latest_bars(T.read_bars(spark, root)), T.read_instruments(spark, root))


# ---------------------------------------------------------------- summary

def direction_summary(spark, root):
    """Minutes per instrument and direction class, with their mean forward move."""
    lab = _labelled(spark, root)
    return lab.groupBy("instrument", "label").agg(
        F.count(F.lit(1)).alias("minutes"), F.avg("d").alias("mean_d"))
