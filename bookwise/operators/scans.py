"""Ordered scans over long series without one task per series.

A feed's ticks or bars form one long ordered series, and a hot feed can hold a
large share of all rows. Windows partitioned by the feed alone would put the
whole series in one task. These helpers partition by ``(keys, block)``, where a
block is a time bucket, run the window inside each block, and carry what
crosses a block edge through a small per-block table:

* ``with_previous`` gives each row the previous row's values in the series;
* ``with_running_sum`` gives a running sum from the start of the series;
* ``with_position`` gives the row's 1-based position in the series.

The per-block tables hold one row per (key, block), so they stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    cols: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``{prefix}{c}``: the value of ``c`` on the previous row of the series.

    The series is ``keys`` in ``order``; rows of a block come after all rows of
    earlier blocks. The first row of a series gets nulls.
    """
    w = Window.partitionBy(*keys, block).orderBy(*_cols(order))
    out = df
    for c in cols:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    out = out.withColumn("_first_in_block", F.row_number().over(w) == 1)
    last = df.groupBy(*keys, block).agg(
        F.max_by(F.struct(*_cols(cols)), F.struct(*_cols(order))).alias("_last")
    )
    carry = last.select(
        *keys, block, F.lag("_last").over(Window.partitionBy(*keys).orderBy(block)).alias("_carry")
    )
    out = out.join(carry, [*keys, block], "left")
    for c in cols:
        out = out.withColumn(
            prefix + c, F.when(F.col("_first_in_block"), F.col("_carry")[c]).otherwise(F.col(prefix + c))
        )
    return out.drop("_first_in_block", "_carry")


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: sum of ``value`` over the series up to and including the row."""
    w = Window.partitionBy(*keys, block).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    res = df.withColumn("_in_block", F.sum(value).over(w))
    totals = df.groupBy(*keys, block).agg(F.sum(value).alias("_total"))
    wb = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, block, F.coalesce(F.sum("_total").over(wb), F.lit(0)).alias("_before"))
    res = res.join(prefix, [*keys, block], "left")
    return res.withColumn(out, F.col("_in_block") + F.col("_before")).drop("_in_block", "_before")


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    out: str = "pos",
) -> DataFrame:
    """Add ``out``: the row's 1-based position in its series."""
    w = Window.partitionBy(*keys, block).orderBy(*_cols(order))
    res = df.withColumn("_rn", F.row_number().over(w))
    counts = df.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    prefix = counts.select(*keys, block, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    res = res.join(prefix, [*keys, block], "left")
    return res.withColumn(out, F.col("_rn") + F.col("_before")).drop("_rn", "_before")


def with_last_seen(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    cols: Sequence[str],
    prefix: str = "seen_",
) -> DataFrame:
    """Add ``{prefix}{c}``: the last non-null ``c`` at or before the row in the series.

    A forward fill that crosses block edges through the per-block last values;
    negate the order and block columns to fill backwards (next value seen).
    """
    w = Window.partitionBy(*keys, block).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    present = F.col(cols[0]).isNotNull()
    out = df.withColumn("_seen", F.last(F.when(present, F.struct(*_cols(cols))), ignorenulls=True).over(w))
    last = df.filter(present).groupBy(*keys, block).agg(
        F.max_by(F.struct(*_cols(cols)), F.struct(*_cols(order))).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*keys, block, F.last("_last", ignorenulls=True).over(wb).alias("_carry"))
    out = out.join(carry, [*keys, block], "left")
    seen = F.coalesce(F.col("_seen"), F.col("_carry"))
    for c in cols:
        out = out.withColumn(prefix + c, seen[c])
    return out.drop("_seen", "_carry")


def with_trailing_rows(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    rows: int,
    flag: str = "_copy",
) -> DataFrame:
    """Copy into each block the ``rows - 1`` series rows that precede it.

    After this, a frame ``rowsBetween(-(rows - 1), 0)`` over
    ``partitionBy(*keys, block)`` sees the same rows as over the whole series.
    Copies carry ``flag`` true and the block they were copied into; drop them
    after the window. The look-back may span several short blocks: each block
    lists the next ``rows - 1`` blocks with their first positions, and a tail
    row goes to every one of them that starts within reach.
    """
    out = df.withColumn(flag, F.lit(False))
    if rows <= 1:
        return out
    reach = rows - 1
    w = Window.partitionBy(*keys, block).orderBy(*_cols(order))
    numbered = df.withColumn("_rn", F.row_number().over(w))
    blocks = df.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy(block)
    blocks = blocks.withColumn(
        "_before", F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    blocks = blocks.withColumn(
        "_next", F.collect_list(F.struct(F.col(block).alias("b"), (F.col("_before") + 1).alias("p0")))
        .over(wb.rowsBetween(1, reach)))
    tail = numbered.join(blocks, [*keys, block], "inner").filter(F.col("_rn") > F.col("_n") - reach)
    pos = F.col("_before") + F.col("_rn")
    targets = F.filter("_next", lambda t: t["p0"] <= pos + reach)
    plain = [c for c in df.columns if c != block]
    copies = tail.select(*plain, F.explode(targets).alias("_t")) \
        .select(*plain, F.col("_t.b").alias(block), F.lit(True).alias(flag))
    return out.unionByName(copies)
