"""Signals, one-at-a-time trades, exits and profit reports from class probabilities.

Each ``(strategy, feed_id)`` is an independent book, so many strategies and
feeds run in one job. Predictions repeating a ``(strategy, feed_id, minute)``
count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bookwise.operators.bars import latest_bars
from bookwise.operators.dims import with_instrument_attrs
from bookwise.operators.scans import with_last_seen

BOOK = ["strategy", "feed_id"]
HOLD_SECONDS = 300
THRESHOLD = 0.50
LONG_CLASSES = (3, 4)
SHORT_CLASSES = (1, 2)


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """One row per ``(strategy, feed_id, minute)``; repeats are exact copies."""
    return latest_bars(predictions, keys=BOOK, pick=None).drop("_day")


def with_top_class(scored: DataFrame) -> DataFrame:
    """Add ``confidence`` (largest probability) and ``cls`` (first class holding it).

    Both are null when the probability vector is null, empty or holds a NaN.
    """
    p = F.col("probability")
    usable = p.isNotNull() & (F.size(p) > 0) & ~F.exists(p, lambda x: F.isnan(x) | x.isNull())
    conf = F.when(usable, F.array_max(p))
    cls = F.when(usable, (F.array_position(p, F.array_max(p)) - 1).cast("int"))
    return scored.withColumn("confidence", conf).withColumn("cls", cls)


def trade_signals(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Long (at the open ask) for up classes, short (at the open bid) for down classes, when confident."""
    s = with_top_class(scored)
    direction = (F.when(F.col("cls").isin(*LONG_CLASSES), "long")
                 .when(F.col("cls").isin(*SHORT_CLASSES), "short"))
    entry = F.when(direction == "long", F.col("open_ask")).when(direction == "short", F.col("open_bid"))
    return s.filter(F.col("confidence") > threshold).select(
        "strategy", "instrument", "feed_id", "minute", "cls", "confidence",
        direction.alias("direction"), entry.alias("entry_price"),
    ).filter(F.col("direction").isNotNull())


def non_overlapping_entries(signals: DataFrame, hold_seconds: int = HOLD_SECONDS) -> DataFrame:
    """Keep a signal only if it is the first or at least ``hold_seconds`` after the last kept one.

    Whether a signal is kept depends on the last kept one, so a plain lag is
    wrong, and a book that signals every minute never starts afresh. Signals lie
    on whole minutes, so a day can begin in few ways: free at once, or after one
    or more minutes of an open position. Each day is walked for each of them; a
    book's days are then chained through these results (one small row a day), and
    each day is walked once more from its true beginning. ``hold_seconds`` is at most a day.
    """
    begins = range(max(1, -(-hold_seconds // 60)))
    sig = F.struct(F.unix_seconds("minute").alias("t"), "minute", "instrument", "direction", "entry_price")
    days = signals.groupBy(*BOOK, F.unix_seconds(F.date_trunc("day", "minute")).alias("_day")) \
        .agg(F.sort_array(F.collect_list(sig)).alias("_sig"))

    def free_after(start: Column) -> Column:
        return F.aggregate("_sig", start, lambda free, s: F.when(s["t"] >= free, s["t"] + hold_seconds).otherwise(free))

    ends = F.array(*[free_after(F.col("_day") + 60 * k) for k in begins])
    chain = days.select(*BOOK, "_day", ends.alias("_ends")).groupBy(*BOOK) \
        .agg(F.sort_array(F.collect_list(F.struct("_day", "_ends"))).alias("_days"))

    def next_day(acc: Column, day: Column) -> Column:
        waited = F.ceil((acc["free"] - day["_day"]) / 60).cast("int")
        begin = F.greatest(F.lit(0), F.least(waited, F.lit(len(begins) - 1)))
        return F.struct(F.get(day["_ends"], begin).alias("free"),
                        F.array_append(acc["starts"], F.struct(day["_day"].alias("_day"), acc["free"].alias("_free"))).alias("starts"))

    first = F.struct(F.lit(0).cast("long").alias("free"), F.array().cast("array<struct<_day:bigint,_free:bigint>>").alias("starts"))
    starts = chain.select(*BOOK, F.explode(F.aggregate("_days", first, next_day)["starts"]).alias("_s")).select(*BOOK, "_s.*")

    def take(acc: Column, s: Column) -> Column:
        kept = s["t"] >= acc["free"]
        return F.struct(F.when(kept, s["t"] + hold_seconds).otherwise(acc["free"]).alias("free"),
                        F.when(kept, F.array_append(acc["kept"], s)).otherwise(acc["kept"]).alias("kept"))

    begin = F.struct(F.col("_free").alias("free"), F.array().cast(days.schema["_sig"].dataType).alias("kept"))
    kept = days.join(starts, [*BOOK, "_day"]).select(*BOOK, F.explode(F.aggregate("_sig", begin, take)["kept"]).alias("k"))
    return kept.select("strategy", "k.instrument", "feed_id", "k.minute", "k.direction", "k.entry_price")


def trade_pnl(entries: DataFrame, scored: DataFrame, hold_seconds: int = HOLD_SECONDS) -> DataFrame:
    """Close each entry on the first scored row at least ``hold_seconds`` later; unclosed entries drop.

    A forward as-of join: entries are shifted to their earliest exit time and
    merged with the scored rows; scanning each book backwards in time, every
    probe picks up the nearest row at or after it.
    """
    rows = scored.select(*BOOK, F.col("minute").alias("_t"), F.lit(0).alias("_kind"),
                         F.col("minute").alias("_exit_time"), "close_bid", "close_ask",
                         *[F.lit(None).cast(t).alias(c) for c, t in
                           (("instrument", "string"), ("entry_time", "timestamp"),
                            ("direction", "string"), ("entry_price", "double"))])
    probes = entries.select(
        *BOOK, (F.col("minute") + F.make_interval(secs=F.lit(hold_seconds))).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_exit_time"), F.lit(None).cast("double").alias("close_bid"),
        F.lit(None).cast("double").alias("close_ask"), "instrument", F.col("minute").alias("entry_time"),
        "direction", "entry_price")
    merged = rows.unionByName(probes)
    # Backwards scan: order by descending time, rows before probes at the same time.
    merged = merged.withColumn("_neg_t", -F.unix_micros("_t")).withColumn(
        "_neg_day", -F.unix_seconds(F.date_trunc("day", "_t")))
    scanned = with_last_seen(merged, BOOK, "_neg_day", ["_neg_t", "_kind"],
                             ["_exit_time", "close_bid", "close_ask"], prefix="_x_")
    closed = scanned.filter((F.col("_kind") == 1) & F.col("_x__exit_time").isNotNull())
    exit_price = F.when(F.col("direction") == "long", F.col("_x_close_bid")).otherwise(F.col("_x_close_ask"))
    pnl = F.when(F.col("direction") == "long", exit_price - F.col("entry_price")) \
        .otherwise(F.col("entry_price") - exit_price)
    return closed.select("strategy", "instrument", "feed_id", "entry_time",
                         F.col("_x__exit_time").alias("exit_time"), "direction", "entry_price",
                         exit_price.alias("exit_price"), pnl.alias("pnl"))


def closed_trades(predictions: DataFrame, threshold: float = THRESHOLD, hold_seconds: int = HOLD_SECONDS) -> DataFrame:
    """Predictions to signals, kept entries and closed trades."""
    scored = latest_predictions(predictions)
    entries = non_overlapping_entries(trade_signals(scored, threshold), hold_seconds)
    return trade_pnl(entries, scored, hold_seconds)


def with_pips(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``pips``: profit in pips of the instrument (0.01 for yen pairs)."""
    t = with_instrument_attrs(trades, instruments, ["pip_size"])
    return t.withColumn("pips", F.col("pnl") / F.col("pip_size")).drop("pip_size")


def equity_curve(trades_with_pips: DataFrame) -> DataFrame:
    """Running pips per book by exit time (ties by entry time). Trades per book are sparse."""
    w = Window.partitionBy(*BOOK).orderBy("exit_time", "entry_time").rowsBetween(Window.unboundedPreceding, 0)
    return trades_with_pips.select("strategy", "feed_id", "entry_time", "exit_time", "pips",
                                   F.sum("pips").over(w).alias("cum_pips"))


def trade_summary(trades_with_pips: DataFrame, keys=("strategy", "feed_id")) -> DataFrame:
    """Trades, wins (pnl > 0), win rate in percent and total pips per group."""
    return trades_with_pips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("pnl") > 0).alias("wins"),
        F.sum("pips").alias("total_pips"),
        F.min("entry_time").alias("first_entry"),
        F.max("exit_time").alias("last_exit"),
    ).withColumn("win_rate", 100.0 * F.col("wins") / F.col("trades"))
