"""Recursive smoothers (EWM, Wilder) over window partitions.

Spark has no exponential window. Every smoother here is a linear recurrence,
evaluated with native window sums (see ``with_linear_scan``): O(1) work per
row, no collected arrays, and equal to the recursion to far below double
rounding. The seeding is exact: each partition starts from its first value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Linear recurrences as window sums.
#
# Every smoother here is a linear recurrence y_t = b * y_(t-1) + u_t, so
# y_t = sum over i <= t of b^(t-i) u_i. Writing b^(t-i) = b^r_t * b^(-r_i)
# turns the within-block part into a running SUM, which Spark evaluates
# natively; blocks of K steps keep b^(-r) under 1e12. Blocks are summed in the
# same way within runs of RUN blocks, whose b^(-K r) stays in a double's range,
# and whole runs are carried from the two before: everything older is below the
# smallest double, so nothing that the recursion still knows is forgotten. The
# work is O(1) per row, with no collected arrays and no lambdas.

SCALE_LIMIT = 1e12
RUN = 20


def scan_block(decay: float) -> int:
    """Block length K with ``decay ** -K <= 1e12``."""
    return max(1, int(math.floor(math.log(1.0 / SCALE_LIMIT) / math.log(decay))))


def with_linear_scan(df: DataFrame, u: Column, decay: float, part: Sequence[str], order: Sequence[str],
                     step: Column, out: str, max_steps: int | None = None) -> DataFrame:
    """Add ``out = sum over rows i up to this one of decay ** (step_t - step_i) * u_i``.

    ``step`` is the row's step number in its partition (non-decreasing in
    ``order``, from 0); rows that repeat a step should carry ``u = 0``, so a
    skipped value neither adds nor decays. Rows with a negative step get null.
    When the caller knows no partition exceeds ``max_steps`` steps and that
    fits one block, the whole partition is one block and nothing is carried.
    """
    k_len = scan_block(decay)
    if max_steps is not None and max_steps <= k_len:
        x = df.withColumn("_scan_s", step.cast("long"))
        cum = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order]) \
            .rowsBetween(Window.unboundedPreceding, 0)
        scaled = F.coalesce(u.cast("double"), F.lit(0.0)) * F.pow(F.lit(decay), -F.col("_scan_s"))
        value = F.pow(F.lit(decay), F.col("_scan_s")) * F.sum(scaled).over(cum)
        return x.withColumn(out, F.when(F.col("_scan_s") >= 0, value)).drop("_scan_s")
    blk, r = "_scan_k", "_scan_r"
    x = df.withColumn("_scan_s", step.cast("long")).withColumn("_scan_u", F.coalesce(u.cast("double"), F.lit(0.0)))
    x = x.withColumn(blk, F.floor(F.col("_scan_s") / F.lit(k_len))) \
        .withColumn(r, F.col("_scan_s") - F.col(blk) * F.lit(k_len))
    within = Window.partitionBy(*part, blk).orderBy(*[F.col(c) for c in order]) \
        .rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_scan_in", F.sum(F.col("_scan_u") * F.pow(F.lit(decay), -F.col(r))).over(within))
    x = x.withColumn("_scan_end", F.col("_scan_u") * F.pow(F.lit(decay), F.lit(k_len - 1) - F.col(r)))
    x = x.withColumn("_scan_run", F.floor(F.col(blk) / F.lit(RUN))).withColumn("_scan_b", F.col(blk) % RUN)

    def faded(blocks: Column) -> Column:
        return F.pow(F.lit(decay**k_len), blocks)

    earlier = Window.partitionBy(*part, "_scan_run").orderBy("_scan_b").rangeBetween(Window.unboundedPreceding, -1)
    in_run = F.sum(F.col("_scan_end") * faded(-F.col("_scan_b"))).over(earlier)
    carry = F.coalesce(in_run * faded(F.col("_scan_b") - 1), F.lit(0.0))
    runs = Window.partitionBy(*part).orderBy("_scan_run")
    for j in (1, 2):
        whole = F.sum(F.col("_scan_end") * faded(RUN - 1 - F.col("_scan_b"))).over(runs.rangeBetween(-j, -j))
        carry = carry + F.coalesce(whole * faded(F.col("_scan_b") + RUN * (j - 1)), F.lit(0.0))
    value = F.pow(F.lit(decay), F.col(r) + 1) * carry + F.pow(F.lit(decay), F.col(r)) * F.col("_scan_in")
    x = x.withColumn(out, F.when(F.col("_scan_s") >= 0, value))
    return x.drop("_scan_s", "_scan_u", blk, r, "_scan_in", "_scan_end", "_scan_run", "_scan_b")


def _steps(x: str, part: Sequence[str], order: Sequence[str]) -> Column:
    """Number of non-null ``x`` up to the row, less one: the step of the value in force."""
    cum = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    return F.count(F.col(x)).over(cum) - 1


def with_ewm_mean_std(df: DataFrame, x: str, part: Sequence[str], order: Sequence[str], span: float,
                      min_periods: int, std_floor: float | None = 1e-8, mean: str = "ewm_mean",
                      std: str = "ewm_std", max_steps: int | None = None) -> DataFrame:
    """Exponential mean and bias-corrected std as two linear scans.

    With weights ``w`` (the first value ``b^t``, value i ``a b^(t-i)``, summing
    to one), the weighted variance follows ``v = b (v + a (x - m)^2)``, where ``m``
    is the mean before ``x``. All its terms are positive, so a small variance
    is never the difference of large numbers.
    """
    a = 2.0 / (span + 1.0)
    b = 1.0 - a
    whole = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order]) \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = df.withColumn("_ew_n", _steps(x, part, order)) \
        .withColumn("_ew_c", F.first(F.col(x), ignorenulls=True).over(whole))
    present = F.col(x).isNotNull()
    weight = F.when(F.col("_ew_n") == 0, F.lit(1.0)).otherwise(F.lit(a))
    shifted = F.col(x) - F.col("_ew_c")
    d = with_linear_scan(d, F.when(present, weight * shifted), b, part, order, F.col("_ew_n"), "_ew_m", max_steps)
    before = F.lag("_ew_m").over(Window.partitionBy(*part).orderBy(*[F.col(c) for c in order]))
    apart = F.when(present & (F.col("_ew_n") > 0), shifted - before)
    d = d.withColumn("_ew_d", apart)
    d = with_linear_scan(d, a * b * F.col("_ew_d") * F.col("_ew_d"), b, part, order, F.col("_ew_n"), "_ew_q", max_steps)
    t = F.col("_ew_n").cast("double")
    sq = F.pow(F.lit(b), 2 * t) + F.lit(a * a / (1 - b * b)) * (1 - F.pow(F.lit(b), 2 * t))
    count = F.col("_ew_n") + 1
    ready = count >= F.lit(min_periods)
    s = F.when(ready & (count >= 2), F.sqrt(F.col("_ew_q") / (1 - sq)))
    if std_floor is not None:
        s = F.when(s.isNotNull(), F.greatest(s, F.lit(std_floor)))
    d = d.withColumn(mean, F.when(ready, F.col("_ew_m") + F.col("_ew_c"))).withColumn(std, s)
    return d.drop("_ew_n", "_ew_c", "_ew_m", "_ew_d", "_ew_q")


def with_ewm_mean(df: DataFrame, x: str, part: Sequence[str], order: Sequence[str], span: float,
                  out: str) -> DataFrame:
    """Unadjusted exponential mean seeded with the first non-null value (nulls carry it)."""
    a = 2.0 / (span + 1.0)
    d = df.withColumn("_em_n", _steps(x, part, order))
    weight = F.when(F.col("_em_n") == 0, F.lit(1.0)).otherwise(F.lit(a))
    d = with_linear_scan(d, F.when(F.col(x).isNotNull(), weight * F.col(x)), 1.0 - a, part, order,
                         F.col("_em_n"), out)
    return d.drop("_em_n")


def with_ewm_adjusted(df: DataFrame, x: str, part: Sequence[str], order: Sequence[str], span: float,
                      out: str) -> DataFrame:
    """Weight-normalised exponential mean over the non-null values."""
    b = 1.0 - 2.0 / (span + 1.0)
    d = df.withColumn("_ea_n", _steps(x, part, order))
    d = with_linear_scan(d, F.col(x), b, part, order, F.col("_ea_n"), "_ea_num")
    d = with_linear_scan(d, F.when(F.col(x).isNotNull(), F.lit(1.0)), b, part, order, F.col("_ea_n"), "_ea_den")
    d = d.withColumn(out, F.when(F.col("_ea_den") > 0, F.col("_ea_num") / F.col("_ea_den")))
    return d.drop("_ea_n", "_ea_num", "_ea_den")


def with_wilder(df: DataFrame, x: str, part: Sequence[str], order: Sequence[str], n: int, out: str) -> DataFrame:
    """Wilder smoothing from zero, ``v += (x - v) / n`` on every row."""
    cum = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order])
    d = df.withColumn("_wi_n", F.row_number().over(cum) - 1)
    d = with_linear_scan(d, F.col(x) / F.lit(float(n)), 1.0 - 1.0 / n, part, order, F.col("_wi_n"), out)
    return d.drop("_wi_n")
