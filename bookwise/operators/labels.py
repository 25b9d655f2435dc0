"""Forward deltas and direction labels on segmented bars.

The delta ``d`` is the result of a long trade opened at this bar's ask and
closed ``horizon`` bars later at the bid. The five-class label compares ``d``
with its own recursive exponential mean ``m`` and std ``s`` (which include ``d``
itself, so "up" is relative to recent deltas, not necessarily a gain).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwise.functions.recursive import with_ewm_mean_std
from bookwise.operators.bars import segment_window

KEYS = ("feed_id",)
HORIZON = 5
SPAN = 20
Z_MILD = 0.5
Z_STRONG = 1.7
# Direction classes: 0 none, 1 mild down, 2 strong down, 3 mild up, 4 strong up.
CLASSES = (0, 1, 2, 3, 4)


def forward_delta(df: DataFrame, horizon: int = HORIZON, keys: Sequence[str] = KEYS,
                  entry_lag: int = 0) -> DataFrame:
    """Add ``d = close_bid[t + horizon] - open_ask[t + entry_lag]`` within the segment."""
    w = segment_window(keys)
    entry = F.col("open_ask") if entry_lag == 0 else F.lead("open_ask", entry_lag).over(w)
    return df.withColumn("d", F.lead("close_bid", horizon + entry_lag).over(w) - entry)


def forward_mid_delta(df: DataFrame, horizon: int = HORIZON, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``d_mid``: close mid ``horizon`` rows later minus this row's open mid."""
    w = segment_window(keys)
    close_mid = (F.col("close_bid") + F.col("close_ask")) / 2
    open_mid = (F.col("open_bid") + F.col("open_ask")) / 2
    return df.withColumn("d_mid", F.lead(close_mid, horizon).over(w) - open_mid)


def classify(d: Column, m: Column, s: Column, z_mild: float = Z_MILD, z_strong: float = Z_STRONG) -> Column:
    """First match wins: 4, 3, 0, 1, else 2; null on null input or ``s <= 0``."""
    return (
        F.when(d.isNull() | m.isNull() | s.isNull() | (s <= 0), F.lit(None).cast("int"))
        .when(d >= m + z_strong * s, 4)
        .when(d >= m + z_mild * s, 3)
        .when(d > m - z_mild * s, 0)
        .when(d > m - z_strong * s, 1)
        .otherwise(2)
    )


def delta_stats(df: DataFrame, span: int = SPAN, keys: Sequence[str] = KEYS, col: str = "d") -> DataFrame:
    """Add ``m`` and ``s``: EWM mean and floored bias-corrected std of ``col``'s non-null values."""
    return with_ewm_mean_std(df, col, [*keys, "segment"], ["minute"], span, min_periods=span, std_floor=1e-8,
                             mean="m", std="s")


def direction_label(df: DataFrame, span: int = SPAN, z_mild: float = Z_MILD, z_strong: float = Z_STRONG,
                    horizon: int = HORIZON, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``d``, ``m``, ``s`` and the five-class ``label``."""
    out = delta_stats(forward_delta(df, horizon, keys), span, keys)
    return out.withColumn("label", classify(F.col("d"), F.col("m"), F.col("s"), z_mild, z_strong))


def binary_label(df: DataFrame, horizon: int = HORIZON, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``label``: 1 if the long trade gains, 0 if not, null when the future is unknown."""
    out = forward_delta(df, horizon, keys)
    return out.withColumn("label", F.when(F.col("d").isNotNull(), (F.col("d") > 0).cast("int")))


def delta_history(df: DataFrame, horizon: int = HORIZON, keys: Sequence[str] = KEYS) -> DataFrame:
    """Past delta, EWM mean and std lagged by the horizon, and the change of the lagged delta.

    Input has ``d``, ``m`` and ``s``; a lag of at least the horizon uses only
    deltas whose future is already known.
    """
    w = segment_window(keys)
    return (
        df.withColumn("d_lag_5", F.lag("d", horizon).over(w))
        .withColumn("m_lag_5", F.lag("m", horizon).over(w))
        .withColumn("s_lag_5", F.lag("s", horizon).over(w))
        .withColumn("d_lag_5_diff", F.lag("d", horizon).over(w) - F.lag("d", horizon + 1).over(w))
    )


def lagged_labels(df: DataFrame, lags: Sequence[int] = tuple(range(5, 11)), horizon: int = HORIZON,
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """Past labels as features; a lag under the horizon would leak the future and is refused."""
    bad = [k for k in lags if k < horizon]
    if bad:
        raise ValueError(f"label lags {bad} are shorter than the horizon {horizon} and would leak")
    w = segment_window(keys)
    return df.select(*keys, "minute", *[F.lag("label", k).over(w).alias(f"label_lag_{k}") for k in lags])


def threshold_scan(df: DataFrame, mild: Sequence[float] = (0.3, 0.5, 0.7),
                   strong: Sequence[float] = (1.2, 1.7, 2.2)) -> DataFrame:
    """Label counts for every (z_mild, z_strong) pair of the grid, null label included.

    All grid cells are counted in one aggregation pass (conditional counts), so
    rows are neither multiplied nor joined; the result is unpivoted afterwards.
    """
    d, m, s = F.col("d"), F.col("m"), F.col("s")
    aggs = []
    cells = []
    for zm in mild:
        for zs in strong:
            lab = classify(d, m, s, zm, zs)
            for cls in (*CLASSES, None):
                name = f"c_{len(aggs)}"
                cond = lab.isNull() if cls is None else (lab == cls)
                aggs.append(F.count_if(cond).alias(name))
                cells.append((zm, zs, cls, name))
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(zm).alias("z_mild"), F.lit(zs).alias("z_strong"),
                 F.lit(cls).cast("int").alias("label"), F.col(name).alias("count"))
        for zm, zs, cls, name in cells
    ])
    return counts.select(F.explode(rows).alias("r")).select("r.*").filter(F.col("count") > 0)
