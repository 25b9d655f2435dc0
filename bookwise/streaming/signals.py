"""Streaming signals: score each new minute bar with a saved model and emit trade signals.

Spark's keyed state holds, per feed, the trailing bars that a window needs, and is touched only when
that feed has new bars. Each micro-batch puts the new bars behind the kept ones
(a repeated or recomputed bar replaces the earlier copy of its minute if it has more ticks), scores
the minutes that are new and turns confident up or down calls into long or short signals.

A signal is emitted when its bar closes, so it enters at that bar's closing
quote (ask for long, bid for short): nothing after the bar is known yet. A
minute is scored only when it ends 42 gap-free ones; a missing feature counts as the
training median. Signals are written per ``batch_id`` (see ``state``) and never revised.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bookwise.operators import trades as K
from bookwise.plans import jobs
from bookwise.plans import samples as SM
from bookwise.sources import tables as T
from bookwise.streaming.state import read_sink, run, write_batch

STRATEGY = "direction_model"
SIGNALS = ST.StructType([
    ST.StructField("strategy", ST.StringType()), ST.StructField("instrument", ST.StringType()), ST.StructField("feed_id", ST.LongType()),
    ST.StructField("minute", ST.TimestampType()), ST.StructField("cls", ST.IntegerType()), ST.StructField("confidence", ST.DoubleType()),
    ST.StructField("direction", ST.StringType()), ST.StructField("entry_price", ST.DoubleType())])
_BARS = T.SCHEMAS["minute_bars"]


def with_history(key: tuple[int], new: Iterator[pd.DataFrame], state: GroupState, length: int = SM.LENGTH) -> Iterator[pd.DataFrame]:
    """A feed's kept bars followed by its new ones, ``fresh`` where no earlier batch had the minute; keeps the latest ``length``."""
    bars = pd.concat([part.assign(fresh=True) for part in new])
    if state.exists:
        kept = pa.ipc.open_stream(state.get[0]).read_pandas()
        bars = pd.concat([kept.assign(fresh=False), bars])
    known = set(bars.loc[~bars["fresh"], "minute"])
    # Of several copies the one with most ticks counts; further ties go to the greater row, as in the batch jobs.
    other = [c for c in _BARS.fieldNames() if c not in ("feed_id", "minute", "total_ticks")]
    bars = bars.sort_values(["minute", "total_ticks", *other], na_position="first").drop_duplicates("minute", keep="last")
    bars["fresh"] = ~bars["minute"].isin(known)
    table = pa.Table.from_pandas(bars.tail(length).drop(columns="fresh"), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    yield bars


class SignalStream:
    """The ``foreachBatch`` body: scores the fresh minutes and writes their signals under ``out``."""

    def __init__(self, spark: SparkSession, model_dir: str, instruments: DataFrame, out: str,
                 strategy: str = STRATEGY, threshold: float = K.THRESHOLD):
        self.spark, self.instruments = spark, instruments
        self.model = SM.load_model(spark, model_dir)
        self.strategy, self.threshold = strategy, threshold
        self.sink = f"{out.rstrip('/')}/signals"

    def __call__(self, bars: DataFrame, batch_id: int) -> None:
        bars = bars.persist()
        try:
            quotes = bars.filter("fresh").select("feed_id", "minute", "instrument", F.col("close_bid").alias("open_bid"),
                                                 F.col("close_ask").alias("open_ask"))
            scored = jobs.score_bars(bars.drop("fresh"), self.instruments, self.model)
            scored = scored.join(quotes, ["feed_id", "minute"]).withColumn("strategy", F.lit(self.strategy))
            write_batch(K.trade_signals(scored, self.threshold).select(*SIGNALS.fieldNames()), self.sink, batch_id)
        finally:
            bars.unpersist()

    def result(self) -> DataFrame:
        return read_sink(self.spark, self.sink, SIGNALS)


def start_signals(bars: DataFrame, model_dir: str, instruments: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None):
    """Start scoring a streaming bar DataFrame with the model saved under ``model_dir``."""
    job = SignalStream(bars.sparkSession, model_dir, instruments, out)
    schema = ST.StructType([*_BARS.fields, ST.StructField("fresh", ST.BooleanType())])
    trailing = bars.select(*_BARS.fieldNames()).groupBy("feed_id").applyInPandasWithState(
        with_history, schema, "bars binary", "append", GroupStateTimeout.NoTimeout)
    writer = trailing.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start(), job


def run_signals(bars: DataFrame, model_dir: str, instruments: DataFrame, out: str, checkpoint: str) -> SignalStream:
    query, job = start_signals(bars, model_dir, instruments, out, checkpoint, {"availableNow": True})
    run(query)
    return job
