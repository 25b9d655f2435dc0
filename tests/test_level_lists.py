"""Reading the level lists of snapshots: values of short, long and missing lists, and code that the JVM compiles."""

from __future__ import annotations

import datetime

import pytest

from bookwise.functions.book import level_lists
from bookwise.operators import ticks as TK
from bookwise.sources import tables as T

HUGE = 8000  # bytes of a method that the JVM no longer compiles
AT = datetime.datetime(2026, 3, 2, 10, 0, 1)


def snapshots(spark, *books):
    rows = [("EURUSD", 1, seq, AT, None, bids, asks, AT) for seq, (bids, asks) in enumerate(books)]
    return spark.createDataFrame(rows, T.SCHEMAS["depth_snapshots"])


def test_levels_of_short_long_and_missing_lists(spark):
    long = [(float(i), float(10 * i)) for i in range(1, 13)]
    ticks = TK.tick_frame(snapshots(spark, (long, [(2.0, None)]), (None, [])), level_lists(levels=3)).orderBy("seq").collect()
    full, empty = ([t[f"{side}_{field}_{i}"] for side in ("bid", "ask") for field in ("price", "size") for i in (1, 2, 3)]
                   for t in ticks)
    assert full == [1.0, 2.0, 3.0, 10.0, 20.0, 30.0, 2.0, 0.0, 0.0, None, 0.0, 0.0]
    assert empty == [0.0] * 12


@pytest.mark.parametrize("build", [TK.ingest_rows, TK.book_vwap, TK.book_control])
def test_generated_code_is_short_enough_to_be_compiled(spark, build):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans have no generated code before they run
    try:
        stages = build(snapshots(spark, ([], [])))._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) < HUGE
