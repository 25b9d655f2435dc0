"""Column expressions over the bid and ask level lists."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SIDES = ("bid", "ask")
LIST_OF = {"bid": "bids", "ask": "asks"}


def level_value(side: str, i: int, field: str) -> Column:
    """Field of the i-th level (1-based) of a side; 0.0 where the list is shorter.

    The field is taken as an array first (``bids.price``), so the Parquet scan
    reads only the nested fields a query uses.
    """
    values = F.col(f"{LIST_OF[side]}.{field}")
    return F.when(F.size(values) >= i, F.get(values, i - 1)).otherwise(F.lit(0.0))


class LevelList(NamedTuple):
    """A field of a side's first ``levels`` levels, kept in one array until single levels are needed.

    Forty separate level expressions over the lists make generated code that the JVM doesn't
    compile, which costs more than everything else done with a snapshot.
    """

    side: str
    field: str
    levels: int = 10

    @property
    def name(self) -> str:
        return f"{self.side}_{self.field}s"

    def packed(self) -> Column:
        """The values as one array; 0.0 where the list is shorter."""
        values = F.coalesce(F.col(f"{LIST_OF[self.side]}.{self.field}"), F.array().cast("array<double>"))
        return F.slice(F.concat(values, F.array_repeat(F.lit(0.0), self.levels)), 1, self.levels).alias(self.name)

    def columns(self, values: Column) -> list[Column]:
        """``{side}_{field}_{1..levels}`` from the packed array."""
        return [F.get(values, i - 1).alias(f"{self.side}_{self.field}_{i}") for i in range(1, self.levels + 1)]


def level_lists(fields: Sequence[str] = ("price", "size"), levels: int = 10) -> list[LevelList]:
    """The lists whose columns are ``{bid,ask}_{fields}_{1..levels}``, in that order."""
    return [LevelList(side, field, levels) for side in SIDES for field in fields]


def flat_level_columns(levels: int = 10) -> list[Column]:
    """``{bid,ask}_{price,size}_{1..levels}`` in that order; deeper levels are cut."""
    return [
        level_value(side, i, field).alias(f"{side}_{field}_{i}")
        for side in SIDES
        for field in ("price", "size")
        for i in range(1, levels + 1)
    ]


def flat_names(levels: int = 10) -> list[str]:
    return [f"{side}_{field}_{i}" for side in SIDES for field in ("price", "size") for i in range(1, levels + 1)]


def bad_level_reason(levels: int = 10) -> Column:
    """Why a snapshot is unusable, or null when it is good.

    A row is bad when any of its first ``levels`` levels on either side has a
    NaN or non-positive price, or a NaN or negative size. Thin, crossed and
    empty books are good rows.
    """
    checks = []
    for side in SIDES:
        lst = F.col(LIST_OF[side])
        head = F.slice(lst, 1, levels)
        bad_price = F.exists(head, lambda e: F.isnan(e["price"]) | (e["price"] <= 0) | e["price"].isNull())
        bad_size = F.exists(head, lambda e: F.isnan(e["size"]) | (e["size"] < 0) | e["size"].isNull())
        checks.append((bad_price, f"bad {side} price"))
        checks.append((bad_size, f"bad {side} size"))
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def side_total(side: str, field: str, levels: int = 10) -> Column:
    """Sum of a field over levels 1..levels of a flattened side."""
    total = F.col(f"{side}_{field}_1")
    for i in range(2, levels + 1):
        total = total + F.col(f"{side}_{field}_{i}")
    return total
