"""Bar tables: de-duplication, gap-free segments and the ordered-window base.

Every series operator on bars runs on "latest bars" (one row per key and
minute, keeping the row with the greatest ``total_ticks``) split into
segments: runs of rows exactly one step apart. No lag, lead or frame crosses a
segment, so windows partition by ``(keys, segment)``. For FX a segment is at
most one trading session; the segment id is computed with block-wise scans so
no task ever holds a whole feed's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bookwise.operators.scans import with_position, with_previous, with_running_sum

DAY = "_day"


def latest_bars(
    bars: DataFrame,
    keys: Sequence[str] = ("feed_id",),
    time: str = "minute",
    pick: str | None = "total_ticks",
) -> DataFrame:
    """One row per ``(keys, time)``: the one with the greatest ``pick``.

    With ``pick=None`` the rows sharing a key are taken to be exact repeats and
    any one is kept. The result is hash-partitioned by ``(keys, day)``, which
    the segment scan reuses.
    """
    other = [c for c in bars.columns if c not in (*keys, time)]
    # Ties on ``pick`` with different content are broken by the whole row (greatest wins).
    row = F.struct(*other)
    chooser = F.max_by(row, F.struct(F.col(pick), row)) if pick else F.max(row)
    return (
        bars.withColumn(DAY, F.date_trunc("day", time))
        .repartition(*keys, DAY)
        .groupBy(*keys, DAY, time)
        .agg(chooser.alias("_b"))
        .select(*keys, time, DAY, "_b.*")
    )


def with_segments(
    bars: DataFrame,
    keys: Sequence[str] = ("feed_id",),
    time: str = "minute",
    step_seconds: int = 60,
) -> DataFrame:
    """Add ``segment``: an id shared by each run of rows ``step_seconds`` apart.

    Needs unique ``(keys, time)`` on the step grid (as ``latest_bars`` gives).
    With ``pos`` the row's position in its series, ``time / step - pos`` is
    constant exactly along a run of consecutive steps.
    """
    if DAY not in bars.columns:
        bars = bars.withColumn(DAY, F.date_trunc("day", time))
    out = with_position(bars, keys, DAY, [time], out="_pos")
    return out.withColumn(
        "segment", F.floor(F.unix_seconds(F.col(time)) / F.lit(step_seconds)) - F.col("_pos")
    ).drop("_pos", DAY)


def segmented_bars(bars: DataFrame, keys: Sequence[str] = ("feed_id",), pick: str | None = "total_ticks") -> DataFrame:
    """Latest bars with their gap-free segment id."""
    return with_segments(latest_bars(bars, keys=keys, pick=pick), keys=keys)


def segment_window(keys: Sequence[str] = ("feed_id",), time: str = "minute") -> WindowSpec:
    return Window.partitionBy(*keys, "segment").orderBy(time)


def contiguous_segments(bars: DataFrame, keys: Sequence[str] = ("feed_id",), time: str = "minute",
                        step_seconds: int = 60) -> DataFrame:
    """Number each feed's gap-free runs on the bars as given, repeats included.

    A row starts a run when it is the feed's first or its step from the
    previous row is not exactly ``step_seconds`` (a repeat, step 0, starts one).
    ``segment`` counts run starts up to the row, from 0.
    """
    df = bars.select(*keys, time).withColumn(DAY, F.date_trunc("day", time)).repartition(*keys, DAY)
    df = with_previous(df, keys, DAY, [time], [time], prefix="_prev_")
    step = F.unix_micros(F.col(time)) - F.unix_micros(F.col("_prev_" + time))
    df = df.withColumn(
        "_start", F.when(F.col("_prev_" + time).isNull() | (step != step_seconds * 1_000_000), 1).otherwise(0)
    )
    df = with_running_sum(df, keys, DAY, [time, "_start"], "_start", "_starts")
    return df.select(*keys, time, (F.col("_starts") - 1).cast("long").alias("segment"))
