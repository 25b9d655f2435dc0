"""Data-quality checks over wide feature tables.

Each check unpivots the chosen columns into ``(column, value)`` rows or runs
one conditional-aggregate pass, so a check over k columns is a single scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwise.operators.quantiles import wide_quantiles

SKIP_SUFFIXES = ("_sin", "_cos", "_shock")


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def _clean(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~_missing(x), x)


def long_values(df: DataFrame, cols: Sequence[str], clean: bool = True) -> DataFrame:
    """``(column, value)`` rows; with ``clean`` NaN becomes null."""
    items = [F.struct(F.lit(c).alias("column"), (_clean(c) if clean else F.col(c).cast("double")).alias("value"))
             for c in cols]
    return df.select(F.explode(F.array(*items)).alias("_kv")).select("_kv.column", "_kv.value")


def _unpivot_row(row_df: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    items = [F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{f}").alias(f) for f in fields]) for c in cols]
    return row_df.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def describe_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column; NaN counts as missing."""
    long = long_values(df, cols)
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = wide_quantiles(long, "column", "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    every = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column"))
    stats = every.join(stats, "column", "left").fillna(0, ["count"])
    return stats.join(q, "column", "left").select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def finite_check(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NaN, infinity and null counts per column; ``ok`` when there is no NaN or infinity."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count_if(F.isnan(x)).alias(f"{c}__nans"),
                 F.count_if(x.isin(float("inf"), float("-inf"))).alias(f"{c}__infinities"),
                 F.count_if(x.isNull()).alias(f"{c}__nulls")]
    row = df.agg(*aggs)
    out = _unpivot_row(row, cols, ["nans", "infinities", "nulls"])
    return out.withColumn("ok", (F.col("nans") + F.col("infinities")) == 0)


def null_budget_check(df: DataFrame, cols: Sequence[str], allowance: dict[str, float],
                      default: float = 0.0) -> DataFrame:
    """Columns with more missing values (null or NaN) than allowed, or any infinity."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count_if(_missing(x)).alias(f"{c}__missing"),
                 F.count_if(x.isin(float("inf"), float("-inf"))).alias(f"{c}__infinities"),
                 F.lit(float(allowance.get(c, default))).alias(f"{c}__share")]
    row = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__missing").alias("missing"),
                      F.floor(F.col(f"{c}__share") * F.col("_rows")).cast("long").alias("allowed"),
                      F.col(f"{c}__infinities").alias("infinities")) for c in cols]
    out = row.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")
    return out.filter((F.col("missing") > F.col("allowed")) | (F.col("infinities") > 0))


def _checked(cols: Sequence[str]) -> list[str]:
    return [c for c in cols if not c.endswith(SKIP_SUFFIXES)]


def flat_feature_check(df: DataFrame, cols: Sequence[str], min_var: float = 1e-4) -> DataFrame:
    """Columns whose sample variance is under ``min_var`` or whose IQR is zero."""
    long = long_values(df, _checked(cols))
    var = long.groupBy("column").agg(F.var_samp("value").alias("variance"))
    q = wide_quantiles(long, "column", "value", {"q25": 0.25, "q75": 0.75})
    out = var.join(q, "column", "left").select("column", "variance", (F.col("q75") - F.col("q25")).alias("iqr"))
    return out.filter((F.col("variance") < min_var) | (F.col("iqr") == 0))


def outlier_check(df: DataFrame, cols: Sequence[str], abs_max: float = 7.0, tail_ratio: float = 10.0) -> DataFrame:
    """Columns with ``max |x|`` above ``abs_max`` or ``|q0.999 / q0.95|`` above ``tail_ratio``."""
    long = long_values(df, cols)
    mx = long.groupBy("column").agg(F.max(F.abs("value")).alias("max_abs"))
    q = wide_quantiles(long, "column", "value", {"q95": 0.95, "q999": 0.999})
    out = mx.join(q, "column", "left").select(
        "column", "max_abs", F.when(F.col("q95") != 0, F.abs(F.col("q999") / F.col("q95"))).alias("tail_ratio"))
    return out.filter((F.col("max_abs") > abs_max) | (F.col("tail_ratio") > tail_ratio))


def pair_correlations(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every column pair over rows where both are present, within each group ``by``.

    Each row is read once into running matrices of counts, sums and products, one per partition and
    group, which are then added up. Values are first shifted by their column's mean, so large
    ones lose no digits. Null when fewer than two such rows or either side has zero variance there;
    pairs that never share a row are absent.
    """
    names, k = list(cols), len(cols)
    clean = df.select(*by, *[_clean(c).alias(c) for c in names])
    means = clean.agg(*[F.avg(c).alias(c) for c in names]).first()
    center = np.array([m if m is not None and np.isfinite(m) else 0.0 for m in means])
    fields = ["n", "sx", "sy", "sxx", "syy", "sxy"]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[tuple, np.ndarray] = {}
        for batch in batches:
            groups = batch.groupby(list(by), dropna=False, sort=False) if by else [((), batch)]
            for group, rows in groups:
                x = rows[names].to_numpy(dtype=float) - center
                there = ~np.isnan(x)
                x, m = np.where(there, x, 0.0), there.astype(float)
                sums = np.stack([m.T @ m, x.T @ m, m.T @ x, (x * x).T @ m, m.T @ (x * x), x.T @ x])
                total[group] = total[group] + sums if group in total else sums
        upper = np.triu_indices(k, 1)
        for group, sums in total.items():
            out = pd.DataFrame(dict(zip(fields, sums[:, *upper], strict=True)))
            yield out.assign(i=upper[0], j=upper[1], **dict(zip(by, group, strict=True)))

    kinds = "".join(f", {c} {df.schema[c].dataType.simpleString()}" for c in by)
    parts = clean.mapInPandas(add_up, ", ".join(f"{f} double" for f in fields) + ", i int, j int" + kinds)
    s = parts.groupBy(*by, "i", "j").agg(*[F.sum(f).alias(f) for f in fields]).filter("n > 0")
    label = F.array(*[F.lit(c) for c in names])
    vx, vy = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n"), F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    # What rounding alone leaves of the squares counts as no variance; with an infinite value there is none either.
    ok = (F.col("n") >= 2)
    for v, squares in ((vx, "sxx"), (vy, "syy")):
        ok = ok & (v > F.col(squares) * 1e-14) & (v < float("inf"))
    corr = (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")) / F.sqrt(vx * vy)
    return s.select(*by, F.get(label, F.col("i")).alias("col_a"), F.get(label, F.col("j")).alias("col_b"),
                    F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"))


def duplicate_feature_check(df: DataFrame, cols: Sequence[str], limit: float = 0.99999) -> DataFrame:
    """Column pairs with absolute correlation above ``limit``."""
    return pair_correlations(df, _checked(cols)).filter(F.abs(F.col("corr")) > limit)


def broken_rules(df: DataFrame, by: str, cols: Sequence[str], min_var: float = 1e-4, abs_max: float = 7.0,
                 tail_ratio: float = 10.0, max_corr: float = 0.99999) -> DataFrame:
    """Every health rule that a column breaks within a group: ``(by, feature, rule, value)``.

    The rules: ``missing`` values, ``variance`` under ``min_var``, ``iqr`` of zero,
    ``max_abs`` above its limit, ``tail_ratio`` of the 99.9th to the 95th percentile above
    its limit, and ``duplicate``, the largest absolute correlation with another column.
    """
    items = F.array(*[F.struct(F.col(by), F.lit(c).alias("feature"), _clean(c).alias("value")) for c in cols])
    long = df.select(F.explode(items).alias("_e")) \
        .select(F.struct(f"_e.{by}", "_e.feature").alias("_key"), "_e.value")
    stats = long.groupBy("_key").agg(
        F.count_if(F.col("value").isNull()).cast("double").alias("missing"),
        F.var_samp("value").alias("variance"), F.max(F.abs("value")).alias("max_abs"))
    q = wide_quantiles(long, "_key", "value", {"q25": 0.25, "q75": 0.75, "q95": 0.95, "q999": 0.999})
    measured = stats.join(q, "_key", "left").withColumn("iqr", F.col("q75") - F.col("q25")) \
        .withColumn("tail_ratio", F.abs(F.try_divide("q999", "q95")))
    broken = {"missing": F.col("missing") > 0, "variance": F.col("variance") < min_var, "iqr": F.col("iqr") == 0,
              "max_abs": F.col("max_abs") > abs_max, "tail_ratio": F.col("tail_ratio") > tail_ratio}
    found = F.array_compact(F.array(*[
        F.when(hit, F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("value"))) for rule, hit in broken.items()]))
    single = measured.select("_key", F.explode(found).alias("_f")).select("_key.*", "_f.*")
    pairs = pair_correlations(df, cols, by=[by])
    twins = pairs.select(by, F.explode(F.array("col_a", "col_b")).alias("feature"), F.abs("corr").alias("corr")) \
        .groupBy(by, "feature").agg(F.max("corr").alias("value")).filter(F.col("value") > max_corr)
    return single.unionByName(twins.select(by, "feature", F.lit("duplicate").alias("rule"), "value"))
