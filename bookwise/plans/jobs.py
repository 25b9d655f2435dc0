"""Batch jobs that write tables: tick ingest, bar build and backfill, feed-health
check, backtest report, model training and scoring.

Each job takes its input location and an output folder. The ``(spark, root)``
entry points at the bottom place their outputs under the session's shared work
folder (``spark.checkpoint.dir``), keyed by a fingerprint of the input so runs
on different inputs never mix.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.operators import dataset as D
from bookwise.operators import health as H
from bookwise.operators import shape as SH
from bookwise.operators import ticks as TK
from bookwise.operators import trades as K
from bookwise.operators.bars import latest_bars, with_segments
from bookwise.plans import samples as SM
from bookwise.plans import training as TR
from bookwise.session import job_dir
from bookwise.sources import store
from bookwise.sources import tables as T
from bookwise.sources.ticks import TICK_COLUMNS, TickStore


def _out(spark: SparkSession, job: str, root: str) -> str:
    return job_dir(spark, f"{job}/{TR.fingerprint(input=os.path.abspath(root), state=store.state_of(spark, root))}")


def saved_scaler(spark: SparkSession, root: str, params: DataFrame) -> DataFrame:
    """Save scaler parameters beside the other results of ``root`` and return the saved table."""
    path = os.path.join(_out(spark, "scaler", root), "params")
    store.save_scaler(params, path)
    return store.load_scaler(spark, path)


# ------------------------------------------------------------ tick ingest

def ingest_snapshots(snapshots: DataFrame, tick_path: str, quarantine_path: str) -> TickStore:
    """Validate, de-duplicate and flatten snapshots; append new ticks by day and instrument.

    Rows repeating a ``(feed_id, seq)`` are stored once as the earliest-landed
    copy. Bad rows (NaN or non-positive prices, NaN or negative sizes in the
    first ten levels) go to the quarantine table with their reason. Keys
    already in either table are skipped, so a rerun appends nothing and earlier days
    are never rewritten.
    """
    ticks = TickStore(snapshots.sparkSession, tick_path, quarantine_path)
    ticks.append(TK.ingest_rows(snapshots))
    return ticks


# ------------------------------------------------------------ minute bars

def write_minute_bars(bars: DataFrame, bar_path: str) -> DataFrame:
    """Write bars partitioned by date, replacing only the days present (reruns never duplicate)."""
    return store.overwrite_partitions(bars.withColumn("date", F.to_date("minute")), bar_path, ["date"])


def backfill_bars(ticks: TickStore, bar_path: str, start: datetime.date, end: datetime.date) -> DataFrame:
    """Rebuild bars of the days in ``[start, end)`` from stored ticks, repeatably, and return them.

    The first tick in range of each feed compares with the feed's last tick before ``start``, wherever
    that lies, so meaningful-tick counts match a full rebuild. Only the days in range are
    replaced; one that no longer has bars is left empty.
    """
    spark, cols = ticks.spark, ["feed_id", "seq", "received_at", "instrument", "bid_price_1", "ask_price_1"]
    inside = ticks.captured(start, end).select(*cols)
    merged = inside.withColumn("_prior", F.lit(False)).unionByName(
        ticks.last_before(start).select(*cols, F.lit(True).alias("_prior")))
    flagged = TK.with_meaningful(TK.with_blocks(merged).repartition("feed_id", "block")).filter(~F.col("_prior"))
    bars = TK.with_feed_instrument(TK.minute_aggregate(flagged), inside).select(*TK.BAR_COLUMNS)
    stored = write_minute_bars(bars, bar_path)
    rebuilt = stored.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    kept = {r["date"] for r in store.cut(bars.select(F.to_date("minute").alias("date")).distinct()).collect()}
    for day in {r["date"] for r in rebuilt.select("date").distinct().collect()} - kept:
        empty = spark.createDataFrame([], bars.schema)
        empty.write.mode("overwrite").parquet(f"{bar_path.rstrip('/')}/date={day}")
    return spark.read.schema(stored.schema).parquet(bar_path) \
        .filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))).select(*TK.BAR_COLUMNS)


def minute_feature_table(snapshots: DataFrame, feeds: DataFrame, instruments: DataFrame) -> DataFrame:
    """Minute bars with everything else that ticks tell about their minute; no bar is lost."""
    keys = ["feed_id", "minute"]
    table = TK.build_minute_bars(snapshots)
    for part in (
        SH.gradient_bar_inputs(SH.slot_stats(snapshots, feeds, instruments)),
        TK.spread_imbalance_bars(snapshots),
        TK.book_vwap(snapshots),
        TK.pip_movement(snapshots, instruments).select(*keys, "net_move_pips", "total_move_pips", "mid_std"),
        SH.flow_bars(snapshots).select(*keys, "vpin_mean", "depth_change_mean", "impact_mean"),
    ):
        table = table.join(part, keys, "left")
    return table.select(*TK.BAR_COLUMNS, *[c for c in table.columns if c not in TK.BAR_COLUMNS])


# ------------------------------------------------------------ feed health

def feed_health_check(deliveries: DataFrame, feeds: DataFrame, instruments: DataFrame, out: str) -> DataFrame:
    """Catalog the listing, grade every host minute, write verdicts per day and their events."""
    catalog = H.delivery_catalog(deliveries)
    catalog = store.materialize(catalog, os.path.join(out, "catalog"))
    files = H.valid_files(catalog)
    cells = H.expected_cells(files, feeds, instruments)
    verdicts = H.host_verdicts(H.cell_files(cells, files))
    verdicts = write_verdicts(verdicts, os.path.join(out, "verdicts"))
    H.health_events(verdicts).write.mode("overwrite").parquet(os.path.join(out, "events"))
    return verdicts


def reconcile_capture(spark: SparkSession, root: str) -> DataFrame:
    """Flushed ticks against delivered files per feed and minute, naming the minutes where one lacks the other.

    Ticks are stored by day and instrument and read back, as the capture keeps them.
    """
    path = os.path.join(_out(spark, "reconcile", root), "captured")
    captured = T.read_snapshots(spark, root).withColumn("date", F.to_date("received_at"))
    flushed = TK.min_tick_gate(store.overwrite_partitions(captured, path, ["date", "instrument"]))
    ticks = flushed.groupBy("feed_id", F.col("flush_minute").alias("minute")).agg(F.count("*").alias("ticks"))
    files = H.valid_files(H.delivery_catalog(T.read_deliveries(spark, root)))
    files = files.join(T.read_feeds(spark, root).select("feed_id", "host", "instrument"), ["host", "instrument"])
    files = files.groupBy("feed_id", "minute").agg(F.count("*").alias("files"))
    both = ticks.join(files, ["feed_id", "minute"], "full").fillna(0, ["ticks", "files"])
    status = F.when(F.col("files") == 0, "file_missing").when(F.col("ticks") == 0, "ticks_missing").otherwise("matched")
    return both.select("feed_id", "minute", "ticks", "files", status.alias("status"))


def write_verdicts(verdicts: DataFrame, path: str) -> DataFrame:
    stored = store.overwrite_partitions(verdicts.withColumn("date", F.to_date("minute")), path, ["date"])
    return stored.select("host", "minute", "status", "files", "missing")


# --------------------------------------------------------------- backtest

def backtest_report(predictions: DataFrame, instruments: DataFrame, out: str,
                    threshold: float = K.THRESHOLD, hold_seconds: int = K.HOLD_SECONDS) -> DataFrame:
    """Scored minutes to trades (stored), an equity curve per book (stored) and a report per strategy and instrument."""
    trades = K.with_pips(K.closed_trades(predictions, threshold, hold_seconds), instruments)
    trades = store.materialize(trades, os.path.join(out, "trades"))
    K.equity_curve(trades).write.mode("overwrite").parquet(os.path.join(out, "equity_curve"))
    return K.trade_summary(trades, keys=("strategy", "instrument")).select(
        "strategy", "instrument", "trades", "wins", "win_rate", "total_pips", "first_entry", "last_exit")


# ------------------------------------------------------------------ model

def train_model(spark: SparkSession, root: str, out: str, features: Sequence[str] = tuple(D.FEATURES)) -> DataFrame:
    """Fit the direction classifier on chosen columns and save it with its inputs; returns the loss per candidate."""
    minutes = TR.training_minutes(T.read_bars(spark, root), T.read_instruments(spark, root))
    inputs = SM.fit_inputs(minutes, features, TR.SPLIT_KEYS)
    vectors = store.materialize(SM.minute_vectors(minutes, inputs, TR.SPLIT_KEYS), os.path.join(out, "minutes"))
    model, report = TR.fit_trailing_model(vectors, [*TR.SPLIT_KEYS, "segment"])
    if model is not None:
        SM.save_model(spark, model, inputs, out)
    return report


def score_minutes(spark: SparkSession, root: str, model_dir: str) -> DataFrame:
    """Per minute that ends 42 gap-free ones: class probabilities of a saved model, top class and confidence."""
    bars = latest_bars(T.read_bars(spark, root)).drop("_day")
    return score_bars(bars, T.read_instruments(spark, root), SM.load_model(spark, model_dir))


def score_bars(bars: DataFrame, instruments: DataFrame, model, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """``score_minutes`` for latest bars and a loaded model; without a model there are no scores."""
    load, inputs = model or (SM.no_model, [])
    minutes = TR.minute_features(with_segments(bars, keys=keys), instruments, keys, reach=SM.LENGTH - SM.ROWS)
    windows = SM.trailing_windows(SM.with_known_deltas(minutes, keys), inputs, keys)
    if model is None:
        windows = windows.limit(0)
    return SM.score_windows(windows, load, len(inputs)).select(*keys, "minute", "probability", "cls", "confidence")


def score_with(bars: DataFrame, load_model: Callable[[], SM.Predict], inputs: Sequence[SM.Input], length: int = SM.LENGTH) -> DataFrame:
    """Score every bar that ends ``length`` gap-free ones of its feed with the caller's own model.

    The model sees all ``length`` bars, oldest first, through ``inputs``: the columns and scaling that it was trained with.
    """
    minutes = with_segments(latest_bars(bars))
    windows = SM.trailing_windows(minutes, inputs, ["feed_id"], length=length, rows=length)
    scored = SM.score_windows(windows, load_model, len(inputs), length)
    return scored.select("feed_id", "minute", "probability", "cls", "confidence")


# ----------------------------------------------------- (spark, root) entry points

def stored_ticks(spark: SparkSession, root: str) -> TickStore:
    """The tick store of ``root``; what it lacks is ingested first."""
    out = _out(spark, "ingest", root)
    return ingest_snapshots(T.read_snapshots(spark, root), os.path.join(out, "ticks"), os.path.join(out, "quarantine"))


def ingest_depth_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return stored_ticks(spark, root).read().select(*TICK_COLUMNS)


def read_ticks(spark: SparkSession, root: str, days: Sequence[str] = ("2026-03-05", "2026-03-06"),
               instruments: Sequence[str] = ("EURUSD",)) -> DataFrame:
    """Stored ticks of chosen days and instruments with the file that holds each."""
    return stored_ticks(spark, root).read([datetime.date.fromisoformat(d) for d in days], instruments)


def build_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    out = _out(spark, "bars", root)
    bars = TK.build_minute_bars(T.read_snapshots(spark, root))
    return write_minute_bars(bars, os.path.join(out, "minute_bars")).select(*TK.BAR_COLUMNS)


def tick_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The complete minute feature table, written by day."""
    table = minute_feature_table(T.read_snapshots(spark, root), T.read_feeds(spark, root), T.read_instruments(spark, root))
    stored = write_minute_bars(table, os.path.join(_out(spark, "features", root), "minute_features"))
    return stored.select(*table.columns)


def backfill_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the bars of every day that the tick store of ``root`` holds."""
    ticks = stored_ticks(spark, root)
    first, last = ticks.ranges().agg(F.min("date"), F.max("date")).first()
    first, last = first or datetime.date.today(), last or datetime.date.today()
    return backfill_bars(ticks, os.path.join(_out(spark, "backfill", root), "minute_bars"), first, last + datetime.timedelta(days=1))


def feed_health_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_health_check(T.read_deliveries(spark, root), T.read_feeds(spark, root),
                             T.read_instruments(spark, root), _out(spark, "health", root))


def backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return backtest_report(T.read_predictions(spark, root), T.read_instruments(spark, root),
                           _out(spark, "backtest", root))


def train_direction_model(spark: SparkSession, root: str) -> DataFrame:
    return train_model(spark, root, _out(spark, "model", root))


def score_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    out = _out(spark, "model", root)
    if not store._exists(spark, os.path.join(out, "minutes")):
        train_model(spark, root, out)
    return score_minutes(spark, root, out)


def training_set_job(spark: SparkSession, root: str, features: Sequence[str] = tuple(D.FEATURES), seed: int = 7) -> DataFrame:
    """Store the samples of ``root``, training ones shuffled and validation ones in time order, and return them."""
    out = _out(spark, "training_set", root)
    version = TR.fingerprint(features=features, length=SM.LENGTH, rows=SM.ROWS, seed=seed)

    def build() -> DataFrame:
        samples, inputs = TR.training_set(TR.training_minutes(T.read_bars(spark, root), T.read_instruments(spark, root)), features)
        SM.save_inputs(spark, inputs, store.dataset_path(out, "inputs", None, version))
        return samples

    samples = store.reuse_or_store(build, spark, store.dataset_path(out, "samples", None, version))
    return SM.stored_in_order(samples, out, version, ["feed_id", "window_start"], seed)
