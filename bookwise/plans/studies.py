"""Whole jobs that compare: targets, features, strategies over time, and capture hosts by their outages."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.operators import dataset as D
from bookwise.operators import features as FT
from bookwise.operators import health as H
from bookwise.operators import labels as L
from bookwise.operators import trades as K
from bookwise.operators.bars import latest_bars, segment_window, segmented_bars, with_segments
from bookwise.operators.scans import with_position, with_running_sum
from bookwise.operators.shape import feed_pip_sizes
from bookwise.plans import jobs, trailing
from bookwise.plans import samples as SM
from bookwise.plans import training as TR
from bookwise.sources import store
from bookwise.sources import tables as T

COUNTS = ("total_ticks", "meaningful_ticks")
INPUTS = ("meaningful_ratio", "total_ticks", *T.GRADIENTS)
THRESHOLDS = (0.4, 0.5, 0.6, 0.7)
HOLD_MINUTES = (5, 10, 15)
PARTS = 10


# ----------------------------------------------------------------- targets

def _targets(bars: DataFrame) -> DataFrame:
    """Per minute the forward delta ``d`` and each target: five classes of the trade and of the mid-price, and gain or loss."""
    rows = L.forward_mid_delta(L.direction_label(segmented_bars(bars)))
    mid = L.delta_stats(rows.select("feed_id", "segment", "minute", "d_mid"), col="d_mid")
    mid = mid.select("feed_id", "minute", L.classify(F.col("d_mid"), F.col("m"), F.col("s")).alias("mid"))
    gain = F.when(F.col("d").isNotNull(), (F.col("d") > 0).cast("int"))
    return rows.select("feed_id", "minute", "d", F.col("label").alias("trade"), gain.alias("binary")).join(mid, ["feed_id", "minute"])


def compare_targets(bars: DataFrame, out: str, columns: Sequence[str] = INPUTS,
                    targets: Sequence[str] = ("trade", "mid", "binary")) -> DataFrame:
    """Train one model per target on the chosen columns and measure each on held-out minutes.

    Every model is saved under its target's name with its input columns and scaling. ``baseline``
    is the accuracy of always answering the commonest training class.
    """
    keys, spark = TR.SPLIT_KEYS, bars.sparkSession
    minutes = with_segments(D.chrono_split(latest_bars(bars).drop("_day")), keys=keys)
    minutes = store.cut(minutes.select("feed_id", "split", "segment", "minute", *columns).join(_targets(bars), ["feed_id", "minute"]))
    counts = [c for c in columns if c in COUNTS]
    report = []
    for target in targets:
        own = store.cut(SM.with_sample_flag(minutes.withColumn("y", F.col(target)), keys))
        inputs = SM.fit_inputs(own, columns, keys, counts)
        train, held_out = (own.filter(F.col("split") == s) for s in ("train", "validation"))
        # One fixed penalty: held-out minutes take no part in choosing the model.
        model, _ = TR.fit_trailing_model(SM.minute_vectors(train, inputs, keys), [*keys, "segment"], grid=(0.01,))
        held_out = SM.trailing_windows(held_out, inputs, keys, ["y", "d", "sample"]).filter("sample")
        train = train.filter("sample")
        load = SM.no_model
        if model is not None:
            SM.save_model(spark, model, inputs, os.path.join(out, target))
            load = SM.regression(model)
        commonest = train.groupBy("y").count().orderBy(F.desc("count"), "y").first()
        scored = SM.score_windows(held_out if model is not None else held_out.limit(0), load, len(inputs))
        up = F.col("cls").isin(*K.LONG_CLASSES) if target != "binary" else F.col("cls") == 1
        usual = F.lit(commonest["y"] if commonest else None).cast("int")
        samples, *found = scored.agg(F.count("*"), F.avg((F.col("cls") == F.col("y")).cast("double")), F.avg((F.col("y") == usual).cast("double")),
                           F.count_if(up), F.count_if(up & (F.col("d") > 0))).first()
        report.append((target, train.count(), samples if model is not None else held_out.count(), *found))
    return spark.createDataFrame(report, "target string, train_samples long, validation_samples long, accuracy double,"
                                         " baseline double, up_calls long, up_wins long")


def compare_model_targets(spark: SparkSession, root: str) -> DataFrame:
    return compare_targets(T.read_bars(spark, root), jobs._out(spark, "targets", root))


# ---------------------------------------------------------------- features

def rank_features(bars: DataFrame) -> DataFrame:
    """Rank candidate inputs per feed by how well they separate the direction classes of training minutes.

    ``score`` is the share of a feature's variation that lies between the classes. It needs one pass of
    counts, means and variances per class.
    """
    train = D.chrono_split(latest_bars(bars).drop("_day")).filter(F.col("split") == "train").drop("split")
    rows = with_segments(train)
    classed = L.direction_label(rows).filter(F.col("label").isNotNull())
    classed = classed.join(FT.price_features(rows), ["feed_id", "minute"])
    values = {c: F.col(c) for c in ("meaningful_ratio", *T.GRADIENTS, "p", "r", "hl", "oc", "spr")}
    values |= {c: F.log1p(F.col(c).cast("double")) for c in COUNTS}
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.when(F.abs(v) < float("inf"), v).alias("x")) for c, v in values.items()])
    per_class = classed.select("feed_id", "label", F.explode(items).alias("_i")).groupBy("feed_id", "_i.feature", "label").agg(
        F.count("_i.x").alias("n"), F.avg("_i.x").alias("mean"), F.var_pop("_i.x").alias("var"), F.min("_i.x").alias("lo"), F.max("_i.x").alias("hi"))
    every = per_class.groupBy("feed_id", "feature").agg(
        F.sum("n").alias("bars"), F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("center"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.collect_list(F.struct("n", "mean", "var")).alias("classes"))

    def total(term) -> F.Column:
        return F.aggregate("classes", F.lit(0.0), lambda acc, c: acc + F.when(c["n"] > 0, c["n"] * term(c)).otherwise(0.0))

    between = total(lambda c: (c["mean"] - F.col("center")) * (c["mean"] - F.col("center")))
    score = F.when(F.col("lo") < F.col("hi"), F.try_divide(between, between + total(lambda c: c["var"])))
    scored = every.select("feed_id", "feature", "bars", score.alias("score"))
    # One row per feature: a feed's ranking is always short.
    order = F.sort_array(F.collect_list(F.struct(F.coalesce(-F.col("score"), F.lit(2.0)).alias("_o"), "feature", "bars", "score")))
    return scored.groupBy("feed_id").agg(order.alias("_all")).select("feed_id", F.posexplode("_all").alias("_at", "_f")) \
        .select("feed_id", "_f.feature", "_f.bars", "_f.score", (F.col("_at") + 1).alias("rank"))


def rank_model_features(spark: SparkSession, root: str) -> DataFrame:
    return rank_features(T.read_bars(spark, root))


# -------------------------------------------------------------- strategies

def strategy_sweep(predictions: DataFrame, feeds: DataFrame, instruments: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                   hold_minutes: Sequence[int] = HOLD_MINUTES, holdout: float = D.HOLDOUT) -> DataFrame:
    """Backtest every strategy with each setting, choose one on its earlier minutes and show how it does on the latest.

    Both periods are traded on their own. A period and threshold are part of the book's name, so one pass
    trades them all.
    """
    rows = store.cut(K.latest_predictions(predictions))
    period = D.chrono_split(rows.select("strategy", "minute").distinct(), holdout, ["strategy"])
    grid = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    books = rows.join(period, ["strategy", "minute"]).select("*", grid)
    books = store.cut(books.withColumn("strategy", F.struct("strategy", "split", "threshold")).drop("split", "threshold"))
    signals = store.cut(K.trade_signals(books, F.col("strategy.threshold")))
    trades = None
    for minutes in hold_minutes:
        own = K.trade_pnl(K.non_overlapping_entries(signals, 60 * minutes), books, 60 * minutes) \
            .select("strategy.*", "feed_id", "pnl", F.lit(minutes).alias("hold_minutes"))
        trades = own if trades is None else trades.unionByName(own)
    trades = trades.join(feed_pip_sizes(feeds, instruments), "feed_id", "left").withColumn("pips", F.col("pnl") / F.col("pip_size"))
    settings = ["strategy", "threshold", "hold_minutes"]
    sums = []
    for name, split in (("tune", "train"), ("test", "validation")):
        mine = F.col("split") == split
        sums += [F.count_if(mine).alias(f"{name}_trades"), F.round(F.coalesce(F.sum(F.when(mine, F.col("pips"))), F.lit(0.0)), 3).alias(f"{name}_pips")]
    every = rows.select("strategy").distinct().select("strategy", grid) \
        .select("*", F.explode(F.array(*map(F.lit, hold_minutes))).alias("hold_minutes"))
    table = store.cut(every.join(trades.groupBy(*settings).agg(*sums), settings, "left").fillna(0))
    best = table.groupBy("strategy").agg(F.max(F.struct("tune_pips", "threshold", -F.col("hold_minutes"))).alias("_best"))
    return table.join(best, "strategy").select(
        *settings, "tune_trades", "tune_pips", "test_trades", "test_pips",
        ((F.col("threshold") == F.col("_best.threshold")) & (F.col("hold_minutes") == -F.col("_best")["col3"])).alias("chosen"))


def sweep_strategies(spark: SparkSession, root: str) -> DataFrame:
    return strategy_sweep(T.read_predictions(spark, root), T.read_feeds(spark, root), T.read_instruments(spark, root))


# ----------------------------------------------------------------- outages

def outage_report(cell_status: DataFrame) -> DataFrame:
    """Each host's runs of failed minutes without a success in between, with what was missing and the recovery.

    Counting the successes up to a minute numbers the runs: failures after the k-th success, and the success
    that ends them, share a number.
    """
    minutes = cell_status.groupBy("host", "minute").agg(
        F.bool_and("met").alias("ok"), (~F.bool_or("met")).alias("silent"),
        F.array_distinct(F.collect_list(F.when(~F.col("met"), F.col("instrument")))).alias("missing"))
    minutes = minutes.withColumn("day", F.date_trunc("day", "minute")).withColumn("success", F.col("ok").cast("int"))
    runs = with_running_sum(store.cut(minutes), ["host"], "day", ["minute"], "success", "successes")
    runs = runs.withColumn("run", F.col("successes") - F.col("success"))
    failed = ~F.col("ok")
    names = runs.filter(failed).select("host", "run", F.explode("missing").alias("name")).groupBy("host", "run") \
        .agg(F.sort_array(F.collect_set("name")).alias("missing"))
    return runs.groupBy("host", "run").agg(
        F.min(F.when(failed, F.col("minute"))).alias("started_at"), F.max(F.when(failed, F.col("minute"))).alias("ended_at"),
        F.count_if(failed).alias("failed_minutes"), F.count_if(failed & F.col("silent")).alias("silent_minutes"),
        F.max(F.when(F.col("ok"), F.col("minute"))).alias("recovered_at"),
    ).join(names, ["host", "run"]).select("host", "started_at", "ended_at", "failed_minutes", "silent_minutes", "missing", "recovered_at")


def report_outages(spark: SparkSession, root: str) -> DataFrame:
    feeds, instruments = T.read_feeds(spark, root), T.read_instruments(spark, root)
    files = H.valid_files(H.delivery_catalog(T.read_deliveries(spark, root)))
    return outage_report(H.cell_files(H.expected_cells(files, feeds, instruments), files))


# ------------------------------------------------------------ walk forward

def walk_forward(pair_bars: DataFrame, instruments: DataFrame, out: str, parts: int = PARTS, pair: Sequence[str] = trailing.PAIR) -> DataFrame:
    """Cut the history into parts; trade each with a model fitted on all earlier ones, and report profit per part.

    The model sees both instruments and trades the second. Features are computed and stored once;
    each step only fits, scales and scores. Trades are stored too.
    """
    spark, keys = pair_bars.sparkSession, ["series"]
    minutes, features = trailing.pair_minutes(pair_bars, pair)
    minutes = with_position(minutes.withColumn("day", F.date_trunc("day", "minute")), keys, "day", ["minute"], "_i")
    n = minutes.count()
    minutes = minutes.withColumn("part", F.floor((F.col("_i") * parts + (n - 1)) / F.lit(max(n, 1))).cast("int")).drop("day", "_i")
    w = segment_window(keys)
    minutes = SM.with_sample_flag(SM.with_direction(minutes, keys), keys).withColumns({
        "known_in": F.lead("part", L.HORIZON).over(w), "entry_part": F.lead("part").over(w), "entry_time": F.lead("minute").over(w),
        "entry_bid": F.lead("open_bid").over(w), "entry_ask": F.lead("open_ask").over(w),
        # The last part with a minute that looks back on this one.
        "seen_by": F.max("part").over(w.rowsBetween(0, SM.LENGTH - 1))}).withColumn("split", F.lit("train"))
    minutes = store.cut(minutes)
    keep = ["part", "known_in", "sample", "y", "split", "entry_part", "entry_time", "entry_bid", "entry_ask"]
    scores = None
    for part in range(2, parts + 1):
        earlier = minutes.withColumn("sample", F.col("sample") & (F.col("known_in") < part))
        if earlier.filter("sample").isEmpty():
            continue
        inputs = SM.fit_inputs(earlier, features, keys)
        earlier = earlier.filter(F.col("part") <= part)
        model, _ = TR.fit_trailing_model(SM.minute_vectors(earlier, inputs, keys), [*keys, "segment"], grid=(0.01,))
        windows = SM.trailing_windows(earlier.filter(F.col("seen_by") >= part), inputs, keys, keep)
        own = store.cut(SM.score_windows(windows.filter(F.col("part") == part), SM.regression(model), len(inputs)))
        scores = own if scores is None else scores.unionByName(own)
    spans = minutes.filter("part > 1").groupBy("part").agg(F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"))
    if scores is None:
        zero = F.lit(0).cast("long")
        return spans.select("*", zero.alias("scored"), zero.alias("trades"), zero.alias("wins"), F.lit(0.0).alias("total_pips"))
    book = [F.col("part").cast("string").alias("strategy"), F.lit(pair[1]).alias("instrument"), F.lit(0).cast("long").alias("feed_id")]
    entries = scores.filter(F.col("entry_part") == F.col("part")).select(
        *book, F.col("entry_time").alias("minute"), "probability", F.col("entry_bid").alias("open_bid"), F.col("entry_ask").alias("open_ask"))
    trades = K.trade_pnl(K.non_overlapping_entries(K.trade_signals(entries)), minutes.select(*book, "minute", "close_bid", "close_ask"))
    trades = store.materialize(K.with_pips(trades, instruments).select(
        F.col("strategy").cast("int").alias("part"), "entry_time", "exit_time", "direction", "entry_price", "exit_price", "pips"),
        os.path.join(out, "trades"))
    profit = trades.groupBy("part").agg(F.count("*").alias("trades"), F.count_if(F.col("pips") > 0).alias("wins"), F.sum("pips").alias("total_pips"))
    return spans.join(scores.groupBy("part").agg(F.count("*").alias("scored")), "part", "left").join(profit, "part", "left") \
        .select("part", "first_minute", "last_minute", "scored", "trades", "wins", "total_pips").fillna(0)


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    return walk_forward(T.read_pair_bars(spark, root), T.read_instruments(spark, root), jobs._out(spark, "walk_forward", root))
