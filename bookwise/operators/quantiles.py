"""Exact interpolated quantiles without holding a whole column in one task.

Spark's exact ``percentile`` keeps every value of a group in memory. Here each quantile
is a search for one or two ranks. A rank starts with the whole range of its group; every pass
counts the values of its range in bins and goes on with the bin that holds the rank, until so few
values are left that they can be put in order. That number is fixed, whatever the size of the table,
and each pass shuffles only counts. Rows may carry a weight, the number of times they count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bookwise.operators.dims import bounded_broadcast
from bookwise.sources.store import cut

# Rows of a range that are put in order; a range with more of them is narrowed first.
SORTED = 100_000
BINS = 1 << 14


def _log_bin(x: Column) -> Column:
    """A bin that grows with ``x`` and holds values of about the same size, so far outliers cost no further pass."""
    size = F.least(F.log(F.abs(x)), F.lit(710.0))
    return F.coalesce(F.signum(x) * (F.floor(size * 64) + 50_000), F.lit(0.0)).cast("long")


def _linear_bin(x: Column, lo: Column, hi: Column) -> Column:
    """One of ``BINS`` equal parts of the range, or a log bin where its width is not finite."""
    share = F.try_divide(x / 2 - lo / 2, hi / 2 - lo / 2)
    return F.when((F.abs(lo) < float("inf")) & (F.abs(hi) < float("inf")), F.floor(share * BINS).cast("long")).otherwise(_log_bin(x))


def _counted(rows: DataFrame, ranges: DataFrame, key: str, part: Column) -> DataFrame:
    """The ranges divided by ``part`` of a value: weight ``_n``, rows, and the least and greatest value of each part.

    Ranges of a group don't overlap, so a value falls into one at most. Parts that hold no rank are left out.
    """
    per_key = ranges.groupBy(key).agg(F.collect_list(F.struct("from", "to", "below", "ranks")).alias("_r"))
    hit = F.get(F.filter("_r", lambda r: (F.col("_v") >= r["from"]) & (F.col("_v") <= r["to"])), 0)
    inside = rows.join(bounded_broadcast(per_key), key).select(key, "_v", "_w", hit.alias("_r")).filter("_r IS NOT NULL") \
        .select(key, "_v", "_w", "_r.*")
    parts = inside.groupBy(key, "from", part.alias("_part")).agg(
        F.sum("_w").alias("_n"), F.count("*").alias("rows"), F.min("_v").alias("lo"), F.max("_v").alias("hi"),
        F.first("below").alias("below"), F.first("ranks").alias("ranks"))
    w = Window.partitionBy(key, "from").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("_end", F.col("below") + F.sum("_n").over(w))
    held = F.filter("ranks", lambda r: (r >= F.col("_end") - F.col("_n")) & (r < F.col("_end")))
    return parts.select(key, F.col("lo").alias("from"), F.col("hi").alias("to"), (F.col("_end") - F.col("_n")).alias("below"),
                        held.alias("ranks"), "rows").filter(F.size("ranks") > 0)


def exact_quantiles(long: DataFrame, key: str, value: str, probs: Sequence[float], weight: str | None = None) -> DataFrame:
    """Quantiles of ``value`` per ``key`` at ``probs``, interpolating linearly at q (n - 1).

    A row counts ``weight`` times (whole numbers), once by default. Nulls are ignored.
    Returns ``(key, q, quantile)``; groups without values are absent.
    """
    times = F.lit(1) if weight is None else F.col(weight)
    rows = long.select(key, F.col(value).cast("double").alias("_v"), times.cast("long").alias("_w")) \
        .filter(F.col("_v").isNotNull() & (F.col("_w") > 0))
    groups = cut(rows.groupBy(key).agg(F.sum("_w").alias("_n"), F.count("*").alias("rows"), F.min("_v").alias("from"), F.max("_v").alias("to")))
    places = F.transform(F.array(*[F.lit(float(q)) for q in probs]), lambda q: F.struct(q.alias("q"), (q * (F.col("_n") - 1)).alias("at")))
    ranks = F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(F.floor(p["at"]), F.ceil(p["at"])))))
    ranges = groups.select(key, "from", "to", F.lit(0).cast("long").alias("below"), ranks.alias("ranks"), "rows")
    part = _log_bin(F.col("_v"))
    while (ranges.agg(F.max(F.when(F.col("from") < F.col("to"), F.col("rows")))).first()[0] or 0) > SORTED:
        ranges = cut(_counted(rows, ranges, key, part))
        part = _linear_bin(F.col("_v"), F.col("from"), F.col("to"))
    found = _counted(rows, ranges, key, F.col("_v")).select(key, F.explode("ranks").alias("rank"), F.col("from").alias("v"))
    found = found.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("_at"))
    low, high = F.try_element_at("_at", F.floor("_p.at")), F.try_element_at("_at", F.ceil("_p.at"))
    between = F.when(high > low, (F.col("_p.at") - F.floor("_p.at")) * (high - low)).otherwise(0.0)
    return groups.join(found, key).select(key, F.explode(places).alias("_p"), "_at").select(key, "_p.q", (low + between).alias("quantile"))


def wide_quantiles(long: DataFrame, key: str, value: str, probs: dict[str, float], weight: str | None = None) -> DataFrame:
    """``exact_quantiles`` pivoted to one column per named probability."""
    q = exact_quantiles(long, key, value, list(probs.values()), weight)
    return q.groupBy(key).agg(*[
        F.max(F.when(F.col("q") == F.lit(float(p)), F.col("quantile"))).alias(name) for name, p in probs.items()
    ])


def approx_quantiles(long: DataFrame, key: str, value: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Sketch quantiles: ranks within ``n / accuracy`` of the exact ones."""
    names = list(probs)
    st = long.filter(F.col(value).isNotNull()).groupBy(key).agg(
        F.percentile_approx(value, [probs[n] for n in names], accuracy).alias("_ap"))
    return st.select(key, *[F.get("_ap", i).alias(n) for i, n in enumerate(names)])
