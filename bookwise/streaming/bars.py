"""Streaming one-minute bars per feed with a one-second lateness rule.

Depth snapshots arrive in landing order. A row is late, and left out, when its
minute ended at or before the greatest ``received_at`` of the rows that landed
before it, less one second: the minute had already been closed. Rows repeating
a ``(feed_id, seq)`` count once (the first landed). A minute is closed, and its
bar emitted once and never revised, as soon as the greatest ``received_at``
seen passes its end by one second; bars need more than one counted tick.

The lateness test is per row, not per micro-batch, so the result does not
depend on how the input is cut into batches. Between batches only the
clock and the ticks of still-open minutes are carried (see ``state``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bookwise.operators import ticks as TK
from bookwise.operators.dims import bounded_broadcast
from bookwise.streaming.state import BatchState, read_sink, run, versions, write_batch

LATENESS_SECONDS = 1
MIN_TICKS = 2
PENDING = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("minute", T.TimestampType()),
    T.StructField("bid_price_1", T.DoubleType()), T.StructField("ask_price_1", T.DoubleType()),
])
CLOCK = T.StructType([T.StructField("max_received_at", T.TimestampType())])
BAR_COLUMNS = ["feed_id", "minute", "ticks", "open_bid", "high_bid", "low_bid", "close_bid",
               "open_ask", "high_ask", "low_ask", "close_ask"]

BARS = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("minute", T.TimestampType()), T.StructField("ticks", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in BAR_COLUMNS[3:]]])


def quotes(snapshots: DataFrame) -> DataFrame:
    """What bars need of a snapshot; selected ahead of the stream, so its files are read for the best prices only."""
    return snapshots.select(
        "feed_id", "seq", "received_at", "landed_at", F.date_trunc("minute", "received_at").alias("minute"),
        *TK.l1_columns(("price",)))


def closed(minute: Column, clock) -> Column:
    """Whether the minute is over and its bar final when ``clock`` is the greatest ``received_at`` seen."""
    end = minute + F.expr("INTERVAL 1 MINUTE")
    return end <= F.lit(clock).cast("timestamp") - F.make_interval(secs=F.lit(LATENESS_SECONDS))


def on_time(rows: DataFrame, clock) -> DataFrame:
    """The rows whose minute was open when they landed; ``clock`` is the greatest ``received_at`` of earlier batches.

    A minute closes with the first row received a second after its end or later. The table of
    closing times has one row per minute of the batch, whatever the number of rows and feeds.
    """
    end = F.col("minute") + F.expr("INTERVAL 1 MINUTE")
    closes = F.date_trunc("minute", F.col("received_at") - F.make_interval(secs=F.lit(LATENESS_SECONDS)))
    ends = rows.select(F.explode(F.array(
        F.struct(closes.alias("end"), F.col("landed_at").alias("at")), F.struct(end.alias("end"), F.lit(None).cast("timestamp").alias("at"))
    )).alias("_e")).groupBy("_e.end").agg(F.min("_e.at").alias("at"))
    # From the newest minute back: what closes a later minute closes this one too.
    back = Window.orderBy(F.col("end").desc()).rowsBetween(Window.unboundedPreceding, 0)
    closing = ends.select(F.col("end").alias("_end"), F.min("at").over(back).alias("_closed_at"))
    joined = rows.join(bounded_broadcast(closing), end == F.col("_end"))
    late = (F.col("landed_at") > F.col("_closed_at")) | closed(F.col("minute"), clock)
    return joined.filter(~F.coalesce(late, F.lit(False))).drop("_end", "_closed_at")


def bars_of(ticks: DataFrame) -> DataFrame:
    agg = ticks.groupBy("feed_id", "minute").agg(F.count(F.lit(1)).alias("ticks"), *TK._ohlc("bid"), *TK._ohlc("ask"))
    return agg.filter(F.col("ticks") >= MIN_TICKS).select(*BAR_COLUMNS)


class MinuteBarStream:
    """The ``foreachBatch`` body over ``quotes``, and its state folders under ``out``."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")
        self.pending = BatchState(spark, f"{self.out}/state/pending", PENDING)
        self.clock = BatchState(spark, f"{self.out}/state/clock", CLOCK)
        self.sink = f"{self.out}/bars"

    def clock_before(self, batch_id: int):
        row = self.clock.before(batch_id).first()
        return row[0] if row else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            prev = self.clock_before(batch_id)
            fresh = on_time(rows, prev)
            batch_max = rows.agg(F.max("received_at")).first()[0]
            now = max([t for t in (prev, batch_max) if t is not None], default=None)
            candidates = self.pending.before(batch_id).unionByName(fresh.select(*PENDING.fieldNames()))
            ticks = candidates.groupBy("feed_id", "seq").agg(
                F.min_by(F.struct(*[c for c in PENDING.fieldNames() if c not in ("feed_id", "seq")]), "landed_at")
                .alias("_t")).select("feed_id", "seq", "_t.*").persist()
            over = F.coalesce(closed(F.col("minute"), now), F.lit(False))
            write_batch(bars_of(ticks.filter(over)), self.sink, batch_id)
            self.pending.write(batch_id, ticks.filter(~over))
            self.clock.write(batch_id, self.spark.createDataFrame([(now,)], CLOCK))
            ticks.unpersist()
        finally:
            rows.unpersist()

    def close_all(self) -> int:
        """End of input: emit every still-open minute as one more batch, whose id is returned.

        Run only when no more rows will come.
        """
        done = versions(self.spark, self.clock.path)
        batch_id = (max(done) + 1) if done else 0
        ticks = self.pending.latest()
        write_batch(bars_of(ticks), self.sink, batch_id)
        self.pending.write(batch_id, ticks.filter(F.lit(False)))
        self.clock.write(batch_id, self.clock.latest())
        return batch_id

    def result(self) -> DataFrame:
        return read_sink(self.spark, self.sink, BARS)


def start_minute_bars(snapshots: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start the minute-bar stream over a streaming snapshot DataFrame; returns the query and the job."""
    job = MinuteBarStream(snapshots.sparkSession, out)
    writer = quotes(snapshots).writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    query = writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
    return query, job


def run_minute_bars(snapshots: DataFrame, out: str, checkpoint: str) -> MinuteBarStream:
    """Process everything available now, then return (the query has stopped)."""
    query, job = start_minute_bars(snapshots, out, checkpoint, {"availableNow": True})
    run(query)
    return job
