"""Joins to small dimension tables (instruments, feeds) behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it holds at most this many rows; beyond
# it the join falls back to a shuffle join chosen by the optimizer.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_instrument_attrs(df: DataFrame, instruments: DataFrame, attrs: Sequence[str],
                          on: str = "instrument") -> DataFrame:
    """Attach instrument attributes such as ``session`` or ``pip_size``."""
    dim = instruments.select(on, *attrs).dropDuplicates([on])
    return df.join(bounded_broadcast(dim), on, "left")


def with_feed_attrs(df: DataFrame, feeds: DataFrame, attrs: Sequence[str]) -> DataFrame:
    dim = feeds.select("feed_id", *attrs).dropDuplicates(["feed_id"])
    return df.join(bounded_broadcast(dim), "feed_id", "left")
