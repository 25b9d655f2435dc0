"""Stored tables: back-filled days, quarantined keys, reconciled captures and changed input, on made-up rows."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from bookwise.plans import jobs, queries
from bookwise.sources import tables as T


def _ticks(spark, rows):
    """Snapshots from (seq, time, price), one level each; landed a minute later."""
    book = lambda p: [(p, 1.0)]
    data = [("EURUSD", 1, seq, at, book(price), book(price + 0.1)) for seq, at, price in rows]
    df = spark.createDataFrame(data, "instrument string, feed_id long, seq long, at string, bids array<struct<price:double,size:double>>,"
                                     "asks array<struct<price:double,size:double>>")
    at = F.col("at").cast("timestamp")
    df = df.select("*", at.alias("received_at"), at.alias("source_time"), (at + F.expr("INTERVAL 1 MINUTE")).alias("landed_at"))
    return df.select(*T.SCHEMAS["depth_snapshots"].fieldNames())


def _days(bars):
    return {(str(r["minute"])[:10], r["total_ticks"]) for r in bars.where("feed_id IS NOT NULL").collect()}


def _store(spark, rows, path):
    return jobs.ingest_snapshots(_ticks(spark, rows), f"{path}/ticks", f"{path}/quarantine")


def test_backfill_replaces_only_its_days(spark, tmp_path):
    path = str(tmp_path / "bars")
    day = datetime.date(2026, 3, 1).replace
    rows = [(d * 10 + i, f"2026-03-0{d} 10:00:0{i}", 1.0 + i) for d in (3, 4, 5) for i in range(3)]
    jobs.backfill_bars(_store(spark, rows, tmp_path / "all"), path, day(day=3), day(day=6))
    assert _days(spark.read.parquet(path)) == {("2026-03-03", 3), ("2026-03-04", 3), ("2026-03-05", 3)}
    fewer = _store(spark, [r for r in rows if "03-04" not in r[1]][:-1], tmp_path / "fewer")  # the 4th lost its ticks, the 5th one of them
    assert jobs.backfill_bars(fewer, path, day(day=4), day(day=5)).count() == 0
    bars = spark.read.parquet(path)
    assert _days(bars) == {("2026-03-03", 3), ("2026-03-05", 3)} and bars.where("feed_id IS NULL").isEmpty()


def test_backfill_looks_back_to_the_last_tick(spark, tmp_path):
    """The first tick of the range repeats the price of the feed's last one, days before; that one's day alone is read."""
    rows = [(1, "2026-02-20 10:00:00", 5.0), (2, "2026-02-25 10:00:00", 1.0), (3, "2026-03-03 10:00:00", 1.0), (4, "2026-03-03 10:00:01", 2.0)]
    ticks = _store(spark, rows, tmp_path)
    start = datetime.date(2026, 3, 3)
    bar, = jobs.backfill_bars(ticks, str(tmp_path / "bars"), start, datetime.date(2026, 3, 4)).collect()
    assert (bar["total_ticks"], bar["meaningful_ticks"]) == (2, 1)
    plan = ticks.last_before(start)._jdf.queryExecution().executedPlan().toString()
    assert "2026-02-25" in plan and "2026-02-20" not in plan


def test_a_key_is_stored_or_quarantined_once(spark, tmp_path):
    at = "2026-03-03 10:00:00"
    _store(spark, [(1, at, float("nan")), (2, at, 1.0)], tmp_path)
    again = [(1, "2026-03-09 10:00:00", 1.0), (2, at, float("nan")), (3, at, 1.0)]  # one copy claims another day
    ticks = _store(spark, again, tmp_path)
    assert sorted(r["seq"] for r in ticks.read().collect()) == [2, 3]
    assert [r["seq"] for r in spark.read.parquet(ticks.quarantine).collect()] == [1]


def test_only_chosen_ticks_are_read(spark, tmp_path):
    rows = [(d, f"2026-03-0{d} 10:00:00", 1.0) for d in range(1, 8)]
    ticks = _store(spark, rows, tmp_path)
    days = [datetime.date(2026, 3, 2), datetime.date(2026, 3, 5), datetime.date(2030, 1, 1)]
    chosen = ticks.read(days, ["EURUSD", "eurusd"])
    found = chosen.collect()
    assert sorted(r["seq"] for r in found) == [2, 5]
    assert all(f"date={r['date']}/instrument=EURUSD/" in r["file"] for r in found)
    assert ticks.read(days, ["GBPUSD"]).isEmpty()
    # Files of other days may even be gone.
    scan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in scan and {r["file"] for r in found} < {r["file"] for r in ticks.read().collect()}


def test_changed_input_gets_its_own_results(spark, tmp_path):
    root = str(tmp_path)
    spark.range(1).write.parquet(os.path.join(root, "minute_bars.parquet"))
    first = jobs._out(spark, "test", root)
    assert jobs._out(spark, "test", root) == first
    spark.range(5).write.mode("append").parquet(os.path.join(root, "minute_bars.parquet"))
    assert jobs._out(spark, "test", root) != first


def test_reconciled_minutes(spark, data_dir):
    rows = jobs.reconcile_capture(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    assert not rows.duplicated(["feed_id", "minute"]).any()
    expected = ["matched" if t and f else "file_missing" if t else "ticks_missing" for t, f in zip(rows["ticks"], rows["files"])]
    assert list(rows["status"]) == expected and (rows["ticks"] + rows["files"] > 0).all() and len(set(expected)) > 1


def test_history_without_later_bars_is_the_same(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    bars = T.read_bars(spark, root)
    limit = bars.selectExpr("percentile_approx(minute, 0.6)").first()[0]
    bars.where(F.col("minute") <= limit).write.parquet(str(tmp_path / "minute_bars.parquet"))
    whole = queries.drop_lookahead(spark, root).where(F.col("minute") <= limit).drop("target")
    part = queries.drop_lookahead(spark, str(tmp_path)).drop("target")
    as_text = lambda df: sorted(str(r) for r in df.collect())
    assert as_text(whole) == as_text(part)


def test_always_open_feeds_have_windows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    long_runs = queries.contiguous_segments(spark, root).groupBy("feed_id", "segment").count().where("count >= 200")
    feeds = {r["feed_id"] for r in long_runs.select("feed_id").distinct().collect()}
    samples = queries.window_features(spark, root)
    assert feeds <= {r["feed_id"] for r in samples.select("feed_id").distinct().collect()}


def test_minutes_are_not_sent_once_per_window(spark, tmp_path):
    """Made-up bars of two feeds, one with a gap: all windows are there, and no shuffle deals rows by window."""
    start = datetime.datetime(2026, 3, 3, 10)
    minutes = [(1, i) for i in range(60)] + [(2, i) for i in range(120) if i != 50]
    values = {c: 1.0 for c in (*T.BAR_PRICES, *T.GRADIENTS, "meaningful_ratio")} | {"total_ticks": 5, "meaningful_ticks": 3}
    rows = [{"instrument": "EURUSD", "feed_id": f, "minute": start + datetime.timedelta(minutes=i), **values} for f, i in minutes]
    spark.createDataFrame(rows, T.SCHEMAS["minute_bars"]).write.parquet(str(tmp_path / "minute_bars.parquet"))
    spark.createDataFrame([("EURUSD", "ny1700")], "instrument string, session string").write.parquet(str(tmp_path / "instruments.parquet"))
    # The latest tenth is validation: 54 training minutes of one feed, and runs of 50 and 58 of the other.
    for query, per_window in ((queries.window_features, 23), (queries.build_samples, 1)):
        got = query(spark, str(tmp_path))
        assert got.count() == (8 + 4 + 12) * per_window
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "window_start" in line]
