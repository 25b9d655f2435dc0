"""The minute-bar stream drops late rows, counts a repeated key once and emits each minute once."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as PT

from bookwise.sources import tables as T
from bookwise.streaming import bars as SB


def test_bar_stream_on_made_up_snapshots(spark):
    # Made-up ticks of one feed. Minute 10:00 gets three ticks, one of them re-sent; a fourth
    # 10:00 tick lands after a 10:01:02 tick was seen, so it is late. Minute 10:02 has one tick.
    m = dt.datetime(2026, 3, 5, 10, 0)

    def row(seq, sec, bid, landed):
        return ("EURUSD", 7, seq, m + dt.timedelta(seconds=sec), None, [(bid, 1.0)], [(bid + 0.1, 1.0)],
                m + dt.timedelta(seconds=landed))

    batches = [
        [row(1, 5, 1.00, 61), row(2, 20, 1.03, 61), row(3, 40, 0.99, 61)],
        [row(2, 20, 1.03, 62), row(4, 62, 1.01, 63), row(5, 70, 1.02, 71)],
        [row(6, 50, 1.10, 72), row(7, 130, 1.05, 131)],
    ]
    work = tempfile.mkdtemp(prefix="bar-stream-")
    landing = f"{work}/landing"
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, T.SCHEMAS["depth_snapshots"])
        df.withColumn("chunk", F.lit(i)).coalesce(1).write.mode("append").partitionBy("chunk").parquet(landing)
    schema = PT.StructType([*T.SCHEMAS["depth_snapshots"].fields, PT.StructField("chunk", PT.IntegerType())])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    job = SB.run_minute_bars(stream, f"{work}/out", f"{work}/checkpoint")
    # The 10:02:10 tick closes 10:01 as well; 10:02 stays open until the end of input.
    before_end = {r.minute: r for r in job.result().collect()}
    assert sorted(before_end) == [m, m + dt.timedelta(minutes=1)]
    job.close_all()
    bars = {r.minute: r for r in job.result().collect()}
    # Closing 10:02 emits nothing: a bar needs more than one tick.
    assert sorted(bars) == [m, m + dt.timedelta(minutes=1)]
    first = bars[m]
    assert (first.ticks, first.open_bid, first.high_bid, first.low_bid, first.close_bid) == (3, 1.00, 1.03, 0.99, 0.99)
    second = bars[m + dt.timedelta(minutes=1)]
    assert (second.ticks, second.open_bid, second.close_bid) == (2, 1.01, 1.02)
