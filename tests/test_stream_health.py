"""The health stream grades silent minutes, names missing instruments and never revises a verdict."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as PT

from bookwise.sources import tables as T
from bookwise.streaming import health as SH


def _path(inst: str, data_minute: dt.datetime) -> str:
    stamp = data_minute + dt.timedelta(minutes=1, milliseconds=10)
    return f"/h1/orderbook_data/{stamp:%Y-%m-%d}/{inst}_orderbook_ticks_{stamp:%Y-%m-%dT%H:%M:%S.%f}.joblib"


def test_health_stream_on_a_made_up_listing(spark):
    # Made-up capture: one host with two always-open feeds; minute 10:02 delivers nothing,
    # the ETHUSD file of 10:01 comes after its verdict was issued.
    m = dt.datetime(2026, 3, 5, 10, 0)
    minute = dt.timedelta(minutes=1)
    at = dt.timedelta
    batches = [
        [(_path("BTCUSD", m), m + at(seconds=60.5)), (_path("ETHUSD", m), m + at(seconds=60.6))],
        [(_path("BTCUSD", m + minute), m + minute + at(seconds=60.2))],
        [(_path("BTCUSD", m + 3 * minute), m + 3 * minute + at(seconds=60.5)),
         (_path("ETHUSD", m + 3 * minute), m + 3 * minute + at(seconds=60.7)),
         (_path("ETHUSD", m + minute), m + 3 * minute + at(seconds=61.0))],
        [(None, m + 10 * minute)],
    ]
    work = tempfile.mkdtemp(prefix="health-stream-")
    landing = f"{work}/landing"
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(p, a, None if p is None else 100) for p, a in rows], T.SCHEMAS["deliveries"])
        df.withColumn("chunk", F.lit(i)).coalesce(1).write.mode("append").partitionBy("chunk").parquet(landing)
    feeds = spark.createDataFrame(
        [(1, "BTCUSD", "v", "h1", "CRYPTO", 10, m - 60 * minute, None),
         (2, "ETHUSD", "v", "h1", "CRYPTO", 10, m - 60 * minute, None)], T.SCHEMAS["feeds"])
    instruments = spark.createDataFrame(
        [("BTCUSD", 14, 1.0, 0.01, "crypto", "always", "BTC", "USD"),
         ("ETHUSD", 15, 0.1, 0.01, "crypto", "always", "ETH", "USD")], T.SCHEMAS["instruments"])
    schema = PT.StructType([*T.SCHEMAS["deliveries"].fields, PT.StructField("chunk", PT.IntegerType())])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    job = SH.run_health(stream, feeds, instruments, f"{work}/out", f"{work}/checkpoint")
    got = {r.minute: (r.status, list(r.missing)) for r in job.result().collect()}
    assert got == {
        m: ("success", []),
        m + minute: ("failure", ["ETHUSD"]),
        m + 2 * minute: ("failure", ["BTCUSD", "ETHUSD"]),
        m + 3 * minute: ("success", []),
    }
    events = job.sent_events().collect()
    assert sorted((e.topic, e.minute) for e in events if e.topic == "order-management") == [
        ("order-management", "2026-03-05T10:01:00"), ("order-management", "2026-03-05T10:02:00")]
    assert len(events) == 6
