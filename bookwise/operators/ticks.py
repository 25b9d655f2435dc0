"""Tick-level operators: flattening, de-duplication, microstructure measures and
tick-to-minute aggregations.

Ticks are depth snapshots with repeated ``(feed_id, seq)`` counted once, as the
earliest-landed copy. ``tick_frame`` projects only the per-tick values a query
needs (so the shuffle carries a few doubles, not the level lists), then
hash-partitions by ``(feed_id, block)`` where a block is five minutes of
``received_at``. That one shuffle serves the de-duplication, every ordered scan
(previous tick, running sums) and every per-minute aggregate, because a minute
never straddles a block. A hot feed is spread over its blocks instead of landing
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bookwise.functions.book import LevelList, bad_level_reason, flat_level_columns, level_lists, level_value
from bookwise.operators.dims import with_instrument_attrs
from bookwise.operators.scans import with_position, with_previous, with_running_sum, with_trailing_rows
from bookwise.sources.store import cut

# Ticks are scanned in blocks of this many seconds per feed: short enough that
# a hot feed spreads over many tasks, a whole number of minutes so no minute or
# slot straddles a block.
BLOCK_SECONDS = 300
# Consecutive bucket numbers scanned together when rolling VPIN over buckets.
BUCKET_BLOCK = 4096
ORDER = ["received_at", "seq"]
KEYS = ["feed_id"]


def flatten_book(snapshots: DataFrame, levels: int = 10) -> DataFrame:
    """One row per snapshot (repeats kept) with fixed level columns; short sides pad with 0."""
    return snapshots.select("feed_id", "seq", "received_at", *flat_level_columns(levels))


def tick_frame(snapshots: DataFrame, columns: Sequence[Column | LevelList] = (), extra: Sequence[str] = (),
               block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """De-duplicated ticks with the requested per-tick columns.

    Output: ``feed_id, block, seq, received_at, minute, *extra, *columns``,
    hash-partitioned by ``(feed_id, block)``. A level list gives one column per level.
    """
    lists = {c.name: c for c in columns if isinstance(c, LevelList)}
    packed = [c.packed() if isinstance(c, LevelList) else c for c in columns]
    projected = snapshots.select("feed_id", "seq", "received_at", "landed_at", _block(block_seconds), *extra, *packed)
    keep = [c for c in projected.columns if c not in ("feed_id", "block", "seq", "landed_at")]
    # Copies may land together; then the smallest row counts, by its extra columns first.
    row = F.struct(*keep)
    order = F.struct("landed_at", *extra, row)
    values = [v for c in keep for v in (lists[c].columns(F.col(f"_t.{c}")) if c in lists else [F.col(f"_t.{c}")])]
    return (
        projected.repartition("feed_id", "block")
        .groupBy("feed_id", "block", "seq")
        .agg(F.min_by(row, order).alias("_t"))
        .select("feed_id", "block", "seq", *values)
        .withColumn("minute", F.date_trunc("minute", "received_at"))
    )


def _block(seconds: int) -> Column:
    return F.floor(F.unix_micros("received_at") / F.lit(seconds * 1_000_000)).cast("long").alias("block")


def with_blocks(ticks: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Add ``block`` and ``minute`` to ticks that are unique already."""
    return ticks.select("*", _block(block_seconds), F.date_trunc("minute", "received_at").alias("minute"))


def l1_columns(fields: Sequence[str] = ("price", "size")) -> list[Column]:
    return [level_value(side, 1, f).alias(f"{side}_{f}_1") for side in ("bid", "ask") for f in fields]


# ---------------------------------------------------------------- per tick

def order_flow_columns(prefix: str = "prev_") -> tuple[Column, Column]:
    """``buy`` and ``sell`` from level-1 sizes and their previous-tick values ``{prefix}...``.

    Increases of the level-1 bid (ask) size, floored at 0; 0 on a feed's first tick.
    """
    pb, pa = F.col(f"{prefix}bid_size_1"), F.col(f"{prefix}ask_size_1")
    first = pb.isNull() & pa.isNull()
    buy = F.when(first, F.lit(0.0)).otherwise(F.greatest(F.col("bid_size_1") - pb, F.lit(0.0)))
    sell = F.when(first, F.lit(0.0)).otherwise(F.greatest(F.col("ask_size_1") - pa, F.lit(0.0)))
    return buy.alias("buy"), sell.alias("sell")


def with_order_flow(ticks: DataFrame) -> DataFrame:
    """Add ``buy``/``sell``: increases of level-1 bid/ask size over the previous tick, 0 on the first."""
    t = with_previous(ticks, KEYS, "block", ORDER, ["bid_size_1", "ask_size_1"])
    buy, sell = order_flow_columns()
    return t.withColumn("buy", buy).withColumn("sell", sell).drop("prev_bid_size_1", "prev_ask_size_1")


def _changed(cur: str, prev: str) -> Column:
    c, p = F.col(cur), F.col(prev)
    return F.isnan(c) | F.isnan(p) | (c != p)


def with_meaningful(ticks: DataFrame) -> DataFrame:
    """Add ``meaningful``: the level-1 bid or ask price differs from the previous tick (NaN never equal)."""
    t = with_previous(ticks, KEYS, "block", ORDER, ["bid_price_1", "ask_price_1"])
    first = F.col("prev_bid_price_1").isNull() & F.col("prev_ask_price_1").isNull()
    flag = first | _changed("bid_price_1", "prev_bid_price_1") | _changed("ask_price_1", "prev_ask_price_1")
    return t.withColumn("meaningful", F.coalesce(flag, F.lit(True))).drop("prev_bid_price_1", "prev_ask_price_1")


def order_flow(snapshots: DataFrame) -> DataFrame:
    t = tick_frame(snapshots, [level_value("bid", 1, "size").alias("bid_size_1"),
                               level_value("ask", 1, "size").alias("ask_size_1")])
    return with_order_flow(t).select("feed_id", "seq", "buy", "sell")


def weighted_imbalance(snapshots: DataFrame, depth: int = 5, eps: float = 1e-10) -> DataFrame:
    """Depth-weighted imbalance ``(B - A) / (B + A + e)`` over the top levels, clipped to [-1, 1]."""
    t = tick_frame(snapshots, level_lists(levels=depth))
    mid = (F.col("bid_price_1") + F.col("ask_price_1")) / 2
    liq = {}
    any_nan = F.lit(False)
    for side in ("bid", "ask"):
        total = F.lit(0.0)
        for i in range(1, depth + 1):
            p, s = F.col(f"{side}_price_{i}"), F.col(f"{side}_size_{i}")
            any_nan = any_nan | F.isnan(p) | F.isnan(s)
            total = total + s / (F.abs(p - mid) + F.lit(eps))
        liq[side] = total
    raw = (liq["bid"] - liq["ask"]) / (liq["bid"] + liq["ask"] + F.lit(eps))
    value = F.when(~any_nan, F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)))
    return t.select("feed_id", "seq", value.alias("imbalance"))


def book_control(snapshots: DataFrame, levels: int = 10) -> DataFrame:
    """Which side holds more resting size, by how much, and the smaller-to-larger ratio."""
    t = tick_frame(snapshots, level_lists(["size"], levels))
    b = sum((F.col(f"bid_size_{i}") for i in range(2, levels + 1)), F.col("bid_size_1"))
    a = sum((F.col(f"ask_size_{i}") for i in range(2, levels + 1)), F.col("ask_size_1"))
    nan = F.isnan(b) | F.isnan(a)
    control = F.when(nan, F.lit(None)).when(b > a, "bids").when(a > b, "sellers").otherwise("balanced")
    excess = F.when(~nan, F.abs(b - a))
    ratio = F.when(~nan & ~((a == 0) & (b == 0)), F.least(a, b) / F.greatest(a, b))
    return t.select("feed_id", "seq", control.alias("control"), excess.alias("excess"), ratio.alias("ratio"))


def with_buckets(flow: DataFrame, size: float = 100000.0) -> DataFrame:
    """Add ``bucket = floor(running buy + sell volume of the feed / size)`` to ticks with order flow."""
    t = flow.withColumn("_vol", F.col("buy") + F.col("sell"))
    t = with_running_sum(t, KEYS, "block", ORDER, "_vol", "_cum")
    return t.withColumn("bucket", F.floor(F.col("_cum") / F.lit(size)).cast("long")).drop("_vol", "_cum")


def volume_buckets_per_tick(snapshots: DataFrame, size: float = 100000.0) -> DataFrame:
    """Per tick ``buy``, ``sell`` and ``bucket = floor(running volume / size)``.

    The order flow is stored once: the running sum and whatever groups or joins
    buckets read it again.
    """
    t = tick_frame(snapshots, [level_value("bid", 1, "size").alias("bid_size_1"),
                               level_value("ask", 1, "size").alias("ask_size_1")])
    return with_buckets(cut(with_order_flow(t).select(*KEYS, "block", *ORDER, "buy", "sell")), size)


def bucket_vpin(bucketed: DataFrame, size: float = 100000.0, window: int = 50, min_periods: int = 10) -> DataFrame:
    """Per feed and observed bucket: VPIN over the last ``window`` observed buckets.

    A busy feed can observe about as many buckets as ticks, so the buckets
    are scanned in blocks of consecutive bucket numbers: each block gets the
    ``window - 1`` buckets observed before it, and the count of observed
    buckets comes from per-block totals. The bucket table is stored once for
    these passes.
    """
    buckets = bucketed.groupBy("feed_id", "bucket").agg(
        F.sum(F.abs(F.col("buy") - F.col("sell"))).alias("imbalance")) \
        .withColumn("_bb", F.floor(F.col("bucket") / F.lit(BUCKET_BLOCK)))
    buckets = cut(with_position(cut(buckets), KEYS, "_bb", ["bucket"], "_pos"))
    framed = with_trailing_rows(buckets, KEYS, "_bb", ["bucket"], window)
    w = Window.partitionBy("feed_id", "_bb").orderBy("bucket").rowsBetween(-(window - 1), 0)
    value = F.when(F.col("_pos") >= min_periods, F.sum("imbalance").over(w) / F.lit(window * size)) \
        .otherwise(F.lit(0.0))
    return framed.select("feed_id", "bucket", value.alias("vpin"), "_copy").filter(~F.col("_copy")).drop("_copy")


def volume_buckets(snapshots: DataFrame, size: float = 100000.0) -> DataFrame:
    """Per feed and observed bucket: imbalance ``sum |buy - sell|``, volume and tick count."""
    t = volume_buckets_per_tick(snapshots, size)
    return t.groupBy("feed_id", "bucket").agg(
        F.sum(F.abs(F.col("buy") - F.col("sell"))).alias("imbalance"),
        F.sum(F.col("buy") + F.col("sell")).alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )


def vpin(snapshots: DataFrame, size: float = 100000.0, window: int = 50, min_periods: int = 10) -> DataFrame:
    """Per tick VPIN: imbalance over the last ``window`` observed buckets / (window * size).

    Whole bucket totals are used, so a tick sees later ticks of its own bucket;
    0 while fewer than ``min_periods`` buckets have been observed.
    """
    t = volume_buckets_per_tick(snapshots, size)
    rolled = bucket_vpin(t, size, window, min_periods)
    return t.select("feed_id", "seq", "bucket").join(rolled, ["feed_id", "bucket"], "left") \
        .select("feed_id", "seq", "bucket", "vpin")


# ------------------------------------------------------- ticks to minutes

def _ohlc(side: str) -> list[Column]:
    x = F.col(f"{side}_price_1")
    order = F.struct("received_at", "seq")
    has_nan = F.count_if(F.isnan(x)) > 0
    return [
        F.min_by(x, order).alias(f"open_{side}"),
        F.when(has_nan, F.lit(float("nan"))).otherwise(F.max(x)).alias(f"high_{side}"),
        F.when(has_nan, F.lit(float("nan"))).otherwise(F.min(x)).alias(f"low_{side}"),
        F.max_by(x, order).alias(f"close_{side}"),
    ]


def ohlc_bars(snapshots: DataFrame) -> DataFrame:
    """Open, high, low, close of level-1 bid and ask per feed and minute with ticks."""
    t = tick_frame(snapshots, l1_columns(("price",)))
    return t.groupBy("feed_id", "block", "minute").agg(*_ohlc("bid"), *_ohlc("ask")).drop("block")


def tick_activity(snapshots: DataFrame) -> DataFrame:
    """Total ticks, ticks that changed a level-1 price, and their ratio, per feed and minute."""
    t = with_meaningful(tick_frame(snapshots, l1_columns(("price",))))
    return t.groupBy("feed_id", "block", "minute").agg(
        F.count(F.lit(1)).alias("total_ticks"),
        F.count_if("meaningful").alias("meaningful_ticks"),
    ).select("feed_id", "minute", "total_ticks", "meaningful_ticks",
             (F.col("meaningful_ticks") / F.col("total_ticks")).alias("meaningful_ratio"))


BAR_COLUMNS = ["instrument", "feed_id", "minute", "total_ticks", "meaningful_ticks", "meaningful_ratio",
               "open_bid", "high_bid", "low_bid", "close_bid", "open_ask", "high_ask", "low_ask", "close_ask"]


def minute_bars_from_ticks(ticks: DataFrame, min_ticks: int = 2) -> DataFrame:
    """Bars per feed and minute with at least ``min_ticks`` ticks.

    ``ticks`` come from ``tick_frame`` with ``instrument`` and level-1 prices.
    """
    return minute_aggregate(with_meaningful(ticks), min_ticks)


def minute_aggregate(flagged: DataFrame, min_ticks: int = 2) -> DataFrame:
    """Bars of ticks that ``with_meaningful`` has flagged."""
    bars = flagged.groupBy("feed_id", "block", "minute").agg(
        F.first("instrument").alias("instrument"),
        F.count(F.lit(1)).alias("total_ticks"),
        F.count_if("meaningful").alias("meaningful_ticks"),
        *_ohlc("bid"), *_ohlc("ask"),
    ).filter(F.col("total_ticks") >= min_ticks)
    bars = bars.withColumn("meaningful_ratio", F.col("meaningful_ticks") / F.col("total_ticks"))
    return bars.select(*BAR_COLUMNS)


def feed_instruments(snapshots: DataFrame) -> DataFrame:
    """Each feed's instrument: the one most of its snapshots carry (ties: the smallest code).

    Stray rows may carry another code; the result has one row per feed.
    """
    counts = snapshots.groupBy("feed_id", "instrument").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("feed_id").agg(
        F.min_by("instrument", F.struct(-F.col("_n"), F.col("instrument"))).alias("instrument"))


def with_feed_instrument(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Attach each feed's instrument.

    The per-feed table is an aggregate of the snapshots, so sizing it ahead of
    time would cost a scan of its own. Adaptive execution measures it when its
    stage finishes and broadcasts it only if it is small (one row per feed).
    """
    return df.drop("instrument").join(feed_instruments(snapshots), "feed_id", "left")


def build_minute_bars(snapshots: DataFrame) -> DataFrame:
    bars = minute_bars_from_ticks(tick_frame(snapshots, l1_columns(("price",)), extra=["instrument"]))
    return with_feed_instrument(bars, snapshots).select(*BAR_COLUMNS)


def tick_volume(snapshots: DataFrame) -> DataFrame:
    """Ticks per feed and minute; re-deliveries count once."""
    t = tick_frame(snapshots)
    counts = t.groupBy("feed_id", "block", "minute").agg(F.count(F.lit(1)).alias("ticks"))
    return with_feed_instrument(counts, snapshots).select("feed_id", "instrument", "minute", "ticks")


def feed_latency(snapshots: DataFrame) -> DataFrame:
    """Arrival minus venue stamp in seconds, summarised per feed and minute."""
    t = tick_frame(snapshots, extra=["source_time"])
    lat = (F.unix_micros("received_at") - F.unix_micros("source_time")) / F.lit(1e6)
    return t.withColumn("_lat", lat).groupBy("feed_id", "block", "minute").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count("source_time").alias("stamped"),
        F.avg("_lat").alias("mean_latency"),
        F.max("_lat").alias("max_latency"),
        F.min("_lat").alias("min_latency"),
    ).drop("block")


def spread_imbalance_bars(snapshots: DataFrame, levels: int = 10) -> DataFrame:
    """Mean level-1 spread and mean top-of-book and whole-book size imbalance per minute."""
    t = tick_frame(snapshots, l1_columns(("price",)) + level_lists(["size"], levels))
    b = sum((F.col(f"bid_size_{i}") for i in range(2, levels + 1)), F.col("bid_size_1"))
    a = sum((F.col(f"ask_size_{i}") for i in range(2, levels + 1)), F.col("ask_size_1"))
    top = F.try_divide(F.col("bid_size_1") - F.col("ask_size_1"), F.col("bid_size_1") + F.col("ask_size_1"))
    book = F.try_divide(b - a, b + a)
    return t.groupBy("feed_id", "block", "minute").agg(
        F.avg(F.col("ask_price_1") - F.col("bid_price_1")).alias("mean_spread"),
        F.avg(top).alias("mean_top_imbalance"),
        F.avg(book).alias("mean_book_imbalance"),
    ).drop("block")


def book_vwap(snapshots: DataFrame, levels: int = 10) -> DataFrame:
    """Size-weighted mean price of all resting levels over the minute's ticks."""
    t = tick_frame(snapshots, level_lists(levels=levels))
    pv = sum((F.col(f"{s}_price_{i}") * F.col(f"{s}_size_{i}") for s in ("bid", "ask") for i in range(1, levels + 1)),
             F.lit(0.0))
    sz = sum((F.col(f"{s}_size_{i}") for s in ("bid", "ask") for i in range(1, levels + 1)), F.lit(0.0))
    return t.groupBy("feed_id", "block", "minute").agg(F.sum(pv).alias("_pv"), F.sum(sz).alias("_sz")) \
        .select("feed_id", "minute", F.try_divide(F.col("_pv"), F.col("_sz")).alias("vwap"))


def pip_movement(snapshots: DataFrame, instruments: DataFrame) -> DataFrame:
    """How far level-1 prices travelled per minute, in price and pips, and how steady the mid was."""
    t = tick_frame(snapshots, l1_columns(("price",)))
    t = with_previous(t, KEYS, "block", ORDER, ["bid_price_1", "ask_price_1"])
    first = F.col("prev_bid_price_1").isNull() & F.col("prev_ask_price_1").isNull()
    mid = (F.col("bid_price_1") + F.col("ask_price_1")) / 2
    pmid = (F.col("prev_bid_price_1") + F.col("prev_ask_price_1")) / 2
    t = t.select(
        "feed_id", "block", "minute", mid.alias("_mid"),
        F.when(first, 0.0).otherwise(mid - pmid).alias("_dm"),
        F.when(first, 0.0).otherwise(F.abs(F.col("bid_price_1") - F.col("prev_bid_price_1"))).alias("_db"),
        F.when(first, 0.0).otherwise(F.abs(F.col("ask_price_1") - F.col("prev_ask_price_1"))).alias("_da"),
    )
    agg = t.groupBy("feed_id", "block", "minute").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_dm").alias("net_move"), F.sum("_db").alias("bid_move"), F.sum("_da").alias("ask_move"),
        F.stddev_samp("_mid").alias("mid_std"),
    )
    # The feed's instrument decides the pip; a stray row's code does not.
    agg = with_instrument_attrs(with_feed_instrument(agg, snapshots), instruments, ["pip_size"])
    total = F.col("bid_move") + F.col("ask_move")
    return agg.select(
        "feed_id", "minute", "net_move", "bid_move", "ask_move", total.alias("total_move"),
        (F.col("net_move") / F.col("pip_size")).alias("net_move_pips"),
        (total / F.col("pip_size")).alias("total_move_pips"),
        F.when(total != 0, (F.col("bid_move") - F.col("ask_move")) / total).alias("move_imbalance"),
        "mid_std",
        F.when(F.col("mid_std") != 0, F.col("net_move") / F.col("mid_std")).alias("net_over_std"),
        (total / F.col("_n")).alias("mean_move"),
    )


def slot_liquidity(snapshots: DataFrame, slots: int = 6, slot_seconds: int = 10, levels: int = 3) -> DataFrame:
    """Per feed, minute and 10-second slot: ticks, volume of the top levels, running volume, mean sizes.

    Every minute with ticks gets all its slots; an empty slot has 0 ticks and
    volume and takes its mean sizes from the feed's last earlier tick.
    """
    size_cols = [f"{side}_size_{i}" for side in ("bid", "ask") for i in range(1, levels + 1)]
    t = tick_frame(snapshots, level_lists(["size"], levels))
    t = t.withColumn("slot", F.floor(F.second("received_at") / slot_seconds).cast("int")) \
         .withColumn("_vol", sum((F.col(c) for c in size_cols[1:]), F.col(size_cols[0])))
    order = F.struct("received_at", "seq")
    per_slot = t.groupBy("feed_id", "block", "minute", "slot").agg(
        F.count(F.lit(1)).alias("ticks"), F.sum("_vol").alias("volume"),
        *[F.avg(c).alias(f"mean_{c}") for c in size_cols],
        F.max_by(F.struct(*size_cols), order).alias("_last"),
    )
    grid = t.select("feed_id", "block", "minute").distinct() \
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    full = grid.join(per_slot, ["feed_id", "block", "minute", "slot"], "left")
    w = Window.partitionBy("feed_id", "block").orderBy("minute", "slot")
    full = full.withColumn("_carry_in_block", F.last("_last", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    # The last tick of the previous block covers empty slots before the block's first tick.
    block_last = t.groupBy("feed_id", "block").agg(F.max_by(F.struct(*size_cols), order).alias("_bl"))
    carry = block_last.select("feed_id", "block", F.lag("_bl").over(Window.partitionBy("feed_id").orderBy("block")).alias("_prev_block"))
    full = full.join(carry, ["feed_id", "block"], "left")
    fill = F.coalesce(F.col("_carry_in_block"), F.col("_prev_block"))
    wm = Window.partitionBy("feed_id", "block", "minute").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    empty = F.col("ticks").isNull()
    return full.select(
        "feed_id", "minute", "slot",
        F.coalesce("ticks", F.lit(0)).cast("long").alias("ticks"),
        F.coalesce("volume", F.lit(0.0)).alias("volume"),
        F.sum(F.coalesce("volume", F.lit(0.0))).over(wm).alias("running_volume"),
        *[F.when(empty, fill[c]).otherwise(F.col(f"mean_{c}")).alias(f"mean_{c}") for c in size_cols],
    )


def min_tick_gate(snapshots: DataFrame) -> DataFrame:
    """The minute file each tick is written to.

    Minutes flush only with more than one buffered tick; a lone tick waits in
    the buffer and is written with the next minute that has ticks. So a minute
    with two or more ticks always flushes, and in a run of consecutive
    single-tick minutes every second one flushes, taking the one before it.
    Ticks still buffered after the feed's last minute are not written.
    """
    t = tick_frame(snapshots)
    counts = t.groupBy("feed_id", "block", "minute").agg(F.count(F.lit(1)).alias("_n")).drop("block")
    # One row per feed and minute with ticks: bounded by the minutes of the span.
    w = Window.partitionBy("feed_id").orderBy("minute")
    lone = F.col("_n") == 1
    m = counts.withColumn("_lone", lone).withColumn("_idx", F.row_number().over(w))
    m = m.withColumn("_run", F.col("_idx") - F.row_number().over(Window.partitionBy("feed_id", "_lone").orderBy("minute")))
    m = m.withColumn("_pos", F.row_number().over(Window.partitionBy("feed_id", "_lone", "_run").orderBy("minute")))
    carried = F.col("_lone") & (F.col("_pos") % 2 == 1)
    m = m.withColumn("flush_minute", F.when(carried, F.lead("minute").over(w)).otherwise(F.col("minute")))
    gate = m.filter(F.col("flush_minute").isNotNull()).select("feed_id", "minute", "flush_minute")
    return t.select("feed_id", "seq", "minute").join(gate, ["feed_id", "minute"], "inner") \
        .select("feed_id", "seq", "minute", "flush_minute")


def ingest_rows(snapshots: DataFrame, levels: int = 10) -> DataFrame:
    """Snapshots de-duplicated to the earliest-landed copy, flattened, with a quality verdict.

    Output has the stored tick columns plus ``reason`` (null for good rows).
    """
    cols = [*level_lists(levels=levels), bad_level_reason(levels).alias("reason")]
    t = tick_frame(snapshots, cols, extra=["instrument", "source_time"])
    return t.withColumn("date", F.to_date("received_at"))
