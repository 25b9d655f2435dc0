"""Streaming feed-health check: one final verdict per host and open minute.

The landing-folder listing arrives in arrival order. A minute's verdict is
issued once, as soon as the stream's clock passes the minute's deadline
(61 s after the minute starts): success when every feed of the host that
should have delivered that minute has a valid file that arrived in time,
failure naming the instruments that did not. Minutes with no file at all
are graded too, because the expected minutes come from the feed registry and
the trading calendar, not from the files.

The clock is the latest arrival seen, so a silent landing folder would stop
it. Rows with a null ``path`` are heartbeats: they only move the clock. A
live deployment unions ``heartbeat()`` (a ``rate`` source) into the listing
stream; a replay of history must not, or minutes would be graded before their
files are replayed.

Between batches only the clock, the span seen, the range already graded and
the files of not-yet-graded minutes are carried (see ``state``). Files that
arrive after their minute was graded never change the verdict.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookwise.operators import health as H
from bookwise.streaming.state import BatchState, read_sink, run, write_batch

CLOCK = T.StructType([
    T.StructField("now", T.TimestampType()), T.StructField("first_minute", T.TimestampType()),
    T.StructField("last_minute", T.TimestampType()), T.StructField("graded_from", T.TimestampType()),
    T.StructField("graded_to", T.TimestampType()),
])
FILES = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("host", T.StringType()),
    T.StructField("instrument", T.StringType()), T.StructField("minute", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])
VERDICTS = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("minute", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("missing", T.ArrayType(T.StringType()))])
MINUTE = datetime.timedelta(minutes=1)


def heartbeat(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Clock rows for a live stream, shaped like the listing with a null path."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load().select(
        F.lit(None).cast("string").alias("path"), F.col("timestamp").alias("arrived_at"),
        F.lit(None).cast("long").alias("size_bytes"))


def _floor_minute(ts: datetime.datetime) -> datetime.datetime:
    return ts.replace(second=0, microsecond=0)


def _pick(fn, *values):
    present = [v for v in values if v is not None]
    return fn(present) if present else None


class HealthStream:
    """The ``foreachBatch`` body with its state and sinks under ``out``; ``send`` decides whether verdicts become events."""

    def __init__(self, spark: SparkSession, feeds: DataFrame, instruments: DataFrame, out: str,
                 deadline_seconds: int = H.DEADLINE_SECONDS, send: bool = True):
        self.send = send
        self.spark = spark
        self.feeds = feeds
        self.instruments = instruments
        self.deadline = datetime.timedelta(seconds=deadline_seconds)
        self.out = out.rstrip("/")
        self.clock = BatchState(spark, f"{self.out}/state/clock", CLOCK)
        self.pending = BatchState(spark, f"{self.out}/state/files", FILES)
        self.verdicts = f"{self.out}/verdicts"
        self.events = f"{self.out}/events"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("path", "arrived_at").persist()
        try:
            self._step(rows, batch_id)
        finally:
            rows.unpersist()

    def _step(self, rows: DataFrame, batch_id: int) -> None:
        prev = self.clock.before(batch_id).first()
        now0, first0, last0, lo0, hi0 = prev if prev else (None,) * 5
        listed = rows.filter(F.col("path").isNotNull())
        new_files = H.valid_files(H.delivery_catalog(listed)).select(*FILES.fieldNames())
        b_now, b_first, b_last = rows.agg(F.max("arrived_at")).first()[0], *new_files.agg(
            F.min("minute"), F.max("minute")).first()
        now = _pick(max, now0, b_now)
        first, last = _pick(min, first0, b_first), _pick(max, last0, b_last)

        files = self.pending.before(batch_id).unionByName(new_files)
        files = files.groupBy("path").agg(F.min_by(F.struct(*[c for c in FILES.fieldNames() if c != "path"]),
                                                   "arrived_at").alias("_f")).select("path", "_f.*")
        if lo0 is not None:
            files = files.filter((F.col("minute") < F.lit(lo0)) | (F.col("minute") > F.lit(hi0)))

        # Minutes whose deadline the clock has passed, within the span seen, not yet graded.
        ranges = []
        lo, hi = lo0, hi0
        if now is not None and first is not None:
            upto = min(last, _floor_minute(now - self.deadline - datetime.timedelta(microseconds=1)))
            if hi0 is None:
                if first <= upto:
                    ranges.append((first, upto))
                    lo, hi = first, upto
            else:
                if hi0 + MINUTE <= upto:
                    ranges.append((hi0 + MINUTE, upto))
                    hi = upto
                if first < lo0:
                    ranges.append((first, lo0 - MINUTE))
                    lo = first
        cells = None
        for a, b in ranges:
            c = H.expected_cells(None, self.feeds, self.instruments, a, b)
            cells = c if cells is None else cells.unionByName(c)
        if cells is not None:
            verdicts = H.host_verdicts(H.cell_files(cells, files, int(self.deadline.total_seconds())))
            verdicts = verdicts.persist()
            write_batch(verdicts, self.verdicts, batch_id)
            if self.send:
                write_batch(H.health_events(verdicts), self.events, batch_id)
            verdicts.unpersist()
        if lo is not None:
            files = files.filter((F.col("minute") < F.lit(lo)) | (F.col("minute") > F.lit(hi)))
        self.pending.write(batch_id, files)
        self.clock.write(batch_id, self.spark.createDataFrame([(now, first, last, lo, hi)], CLOCK))

    def graded_before(self, batch_id: int) -> tuple:
        """First and last minute graded by earlier batches; both None before any was."""
        row = self.clock.before(batch_id).first()
        return (row["graded_from"], row["graded_to"]) if row else (None, None)

    def result(self) -> DataFrame:
        """Every verdict issued so far: host, minute, status, missing."""
        return read_sink(self.spark, self.verdicts, VERDICTS)

    def sent_events(self) -> DataFrame:
        graded = T.StructType([*VERDICTS.fields, T.StructField("files", T.ArrayType(T.StringType()))])
        return read_sink(self.spark, self.events, H.health_events(self.spark.createDataFrame([], graded)).schema)


def start_health(listing: DataFrame, feeds: DataFrame, instruments: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None):
    """Start the health stream over a streaming listing (``path``, ``arrived_at``, heartbeats allowed)."""
    job = HealthStream(listing.sparkSession, feeds, instruments, out)
    writer = listing.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start(), job


def run_health(listing: DataFrame, feeds: DataFrame, instruments: DataFrame, out: str,
               checkpoint: str) -> HealthStream:
    query, job = start_health(listing, feeds, instruments, out, checkpoint, {"availableNow": True})
    run(query)
    return job
