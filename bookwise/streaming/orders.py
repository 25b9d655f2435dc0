"""Streaming order events: trade signals where a minute's capture is sound, warnings where it is not.

One query reads two streams, the landing-folder listing and the depth snapshots. Each micro-batch
first advances the health verdicts and the minute bars (see ``health`` and ``bars``), then settles
host minutes:

- a failed host minute gives one ``failure`` event with the missing instruments;
- after a successful one, each feed of the host that has bars for the minute and the ones before it
  is scored by the caller's model, and a confident call gives one ``signal`` event. It enters at the
  minute's closing quote. A quote of 0 or NaN at either end of the model's minutes gives none, nor
  does a feed whose instrument is unknown.

Verdicts and bars come in any order. A successful verdict waits until the bars of its minute are
final, and bars stay until every minute that looks back on them is settled. Bars from before the
first delivered file stay too, in case earlier files follow. Events are written per ``batch_id``
(see ``state``), so a restart neither loses nor repeats one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookwise.operators import trades as K
from bookwise.operators.bars import segment_window, with_segments
from bookwise.operators.dims import bounded_broadcast, with_instrument_attrs
from bookwise.operators.health import TOPIC_ORDERS
from bookwise.plans import samples as SM
from bookwise.streaming import bars as SB
from bookwise.streaming import health as SH
from bookwise.streaming.state import BatchState, read_batch, read_sink, run, write_batch

LENGTH = 5  # gap-free minutes that the model sees
WAITING = T.StructType([T.StructField("host", T.StringType()), T.StructField("minute", T.TimestampType())])
EVENTS = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("minute", T.TimestampType()), T.StructField("kind", T.StringType()),
    T.StructField("feed_id", T.LongType()), T.StructField("direction", T.StringType()), T.StructField("confidence", T.DoubleType()),
    T.StructField("entry_price", T.DoubleType()), T.StructField("missing", T.ArrayType(T.StringType()))])


def _events(rows: DataFrame, kind: str) -> DataFrame:
    """Rows as events of one kind; what that kind doesn't name is null."""
    rows = rows.withColumn("kind", F.lit(kind))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                         for f in EVENTS.fields])


def failure_events(verdicts: DataFrame) -> DataFrame:
    """One event per failed host minute."""
    return _events(verdicts.filter("status = 'failure'"), "failure")


def signal_events(ready: DataFrame, bars: DataFrame, feeds: DataFrame, instruments: DataFrame,
                  load_model: Callable[[], SM.Predict], inputs: Sequence[SM.Input],
                  length: int = LENGTH, threshold: float = K.THRESHOLD) -> DataFrame:
    """Confident calls for the host minutes in ``ready``, on ``length`` gap-free bars up to each.

    The model's inputs may be any bar column and the instrument's ``pip_size``.
    """
    hosts = bounded_broadcast(feeds.select("feed_id", "host", "instrument"))
    known = with_instrument_attrs(bars.join(hosts, "feed_id"), instruments, ["pip_size"]).filter("pip_size IS NOT NULL")
    minutes = with_segments(known)
    minutes = minutes.withColumn("_first", F.lag("open_bid", length - 1).over(segment_window()))
    windows = SM.trailing_windows(minutes, inputs, ["feed_id"], ["host", "instrument", "_first", "close_bid", "close_ask"],
                                  length, length)
    for quote in ("_first", "close_bid", "close_ask"):
        windows = windows.filter((F.col(quote) != 0) & ~F.isnan(quote))
    scored = SM.score_windows(windows.join(ready, ["host", "minute"], "left_semi"), load_model, len(inputs), length)
    # The event is sent when the minute has closed, so it enters at the closing quotes.
    quoted = scored.withColumnsRenamed({"close_bid": "open_bid", "close_ask": "open_ask"}).withColumn("strategy", F.lit("live"))
    signals = K.trade_signals(quoted, threshold).join(hosts.select("feed_id", "host"), "feed_id")
    return _events(signals, "signal")


class OrderStream:
    """The ``foreachBatch`` body over rows of both streams, with its state and sink under ``out``."""

    def __init__(self, spark: SparkSession, feeds: DataFrame, instruments: DataFrame, load_model: Callable[[], SM.Predict],
                 inputs: Sequence[SM.Input], out: str, length: int = LENGTH, threshold: float = K.THRESHOLD):
        self.spark, self.feeds, self.instruments = spark, feeds, instruments
        self.load_model, self.inputs, self.length, self.threshold = load_model, inputs, length, threshold
        out = out.rstrip("/")
        self.health = SH.HealthStream(spark, feeds, instruments, f"{out}/health", send=False)
        self.bars = SB.MinuteBarStream(spark, f"{out}/minutes")
        self.waiting = BatchState(spark, f"{out}/state/waiting", WAITING)
        self.recent = BatchState(spark, f"{out}/state/recent", SB.BARS)
        self.sink = f"{out}/orders"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.health(batch.filter("listing"), batch_id)
            self.bars(batch.filter("NOT listing"), batch_id)
        finally:
            batch.unpersist()
        self._settle(batch_id, read_batch(self.spark, self.health.verdicts, SH.VERDICTS, batch_id))

    def _settle(self, batch_id: int, verdicts: DataFrame, ended: bool = False) -> None:
        """Send the events that became certain with this batch, and carry on what others still need."""
        clock = self.bars.clock_before(batch_id + 1)
        final = F.lit(True) if ended else SB.closed(F.col("minute"), clock)
        final = F.coalesce(final, F.lit(False))
        passed = verdicts.filter("status = 'success'").select("host", "minute")
        waiting = self.waiting.before(batch_id).unionByName(passed)
        bars = self.recent.before(batch_id).unionByName(read_batch(self.spark, self.bars.sink, SB.BARS, batch_id)).persist()
        try:
            signals = signal_events(waiting.filter(final), bars, self.feeds, self.instruments, self.load_model, self.inputs,
                                    self.length, self.threshold)
            events = failure_events(verdicts).unionByName(signals)
            payload = F.to_json(F.struct(*EVENTS.fieldNames()))
            write_batch(events.withColumns({"topic": F.lit(TOPIC_ORDERS), "payload": payload}), self.sink, batch_id)
            self.waiting.write(batch_id, waiting.filter(~final))
            # A bar is done with once the last minute that looks back on it is graded and its bars are final.
            last = F.col("minute") + F.make_interval(mins=F.lit(self.length - 1))
            first_graded, last_graded = self.health.graded_before(batch_id + 1)
            done = (F.col("minute") >= F.lit(first_graded).cast("timestamp")) & (last <= F.lit(last_graded).cast("timestamp")) \
                & SB.closed(last, clock)
            self.recent.write(batch_id, bars.filter(~F.coalesce(done, F.lit(False))))
        finally:
            bars.unpersist()

    def close_all(self) -> None:
        """End of input: close the open minutes and settle every verdict. Run only when no more rows will come."""
        batch_id = self.bars.close_all()
        self._settle(batch_id, self.spark.createDataFrame([], SH.VERDICTS), ended=True)

    def result(self) -> DataFrame:
        """Every event sent so far."""
        return read_sink(self.spark, self.sink, EVENTS)

    def messages(self) -> DataFrame:
        """The same events as messages: ``topic`` and JSON ``payload``."""
        return read_sink(self.spark, self.sink, T.StructType([T.StructField("topic", T.StringType()), T.StructField("payload", T.StringType())]))


def start_orders(listing: DataFrame, snapshots: DataFrame, feeds: DataFrame, instruments: DataFrame,
                 load_model: Callable[[], SM.Predict], inputs: Sequence[SM.Input], out: str, checkpoint: str,
                 trigger: dict | None = None):
    """Start sending order events; both inputs are streams, the listing with heartbeats as in ``health``."""
    job = OrderStream(listing.sparkSession, feeds, instruments, load_model, inputs, out)
    rows = listing.select(F.lit(True).alias("listing"), "path", "arrived_at").unionByName(
        SB.quotes(snapshots).withColumn("listing", F.lit(False)), allowMissingColumns=True)
    writer = rows.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start(), job


def run_orders(listing: DataFrame, snapshots: DataFrame, feeds: DataFrame, instruments: DataFrame,
               load_model: Callable[[], SM.Predict], inputs: Sequence[SM.Input], out: str, checkpoint: str) -> OrderStream:
    query, job = start_orders(listing, snapshots, feeds, instruments, load_model, inputs, out, checkpoint, {"availableNow": True})
    run(query)
    return job
