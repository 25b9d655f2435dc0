"""Training data: chronological split, sliding windows, scaling and samples.

Windows are every run of ``length`` consecutive bars of a gap-free segment,
addressed by ``(feed_id, window_start)``, their rows by ``pos``. Features are
computed once per minute; bounded frames gather the rows that survive trimming
and the deltas that the window-local recursions (EWM and label) need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bookwise.operators import labels as L
from bookwise.operators.bars import segment_window
from bookwise.operators.quantiles import approx_quantiles, wide_quantiles
from bookwise.operators.scans import with_position
from bookwise.sources.tables import BAR_PRICES, GRADIENTS

KEYS = ("feed_id",)
LENGTH = 47
HORIZON = 5
HOLDOUT = 0.10
# Scaled bar inputs: ratios and gradients as they are, tick counts after log1p.
SCALED_PLAIN = ["meaningful_ratio"] + GRADIENTS
SCALED_LOG = ["total_ticks", "meaningful_ticks"]


def chrono_split(bars: DataFrame, holdout: float = HOLDOUT, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``split``: per feed, the latest ``floor(holdout * n)`` minutes are validation.

    Positions from the end are computed block-wise (by day, newest first), so no
    task holds a feed's whole history.
    """
    df = bars.withColumn("_nday", -F.unix_seconds(F.date_trunc("day", "minute"))) \
        .withColumn("_nt", -F.unix_micros("minute"))
    df = with_position(df, keys, "_nday", ["_nt"], out="_from_end")
    counts = bars.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    df = df.join(counts, list(keys))
    k = F.floor(F.col("_n") * F.lit(holdout))
    split = F.when((k > 0) & (F.col("_from_end") <= k), "validation").otherwise("train")
    return df.withColumn("split", split).drop("_nday", "_nt", "_from_end", "_n")


def complete_flag(cols: Sequence[str] = tuple(BAR_PRICES + GRADIENTS)) -> Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return ok


def with_window_positions(bars: DataFrame, length: int = LENGTH, keys: Sequence[str] = KEYS,
                          seg_keys: Sequence[str] | None = None) -> DataFrame:
    """Add ``_rn`` (1-based row in the segment) and ``_n`` (segment length)."""
    seg_keys = list(seg_keys or keys)
    w = segment_window(seg_keys)
    return bars.withColumn("_rn", F.row_number().over(w)) \
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*seg_keys, "segment")))


def sliding_windows(bars: DataFrame, length: int = LENGTH, keys: Sequence[str] = KEYS,
                    seg_keys: Sequence[str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """One row per (window, position): every run of ``length`` consecutive bars, overlaps kept.

    A bar at row r of a segment of n rows belongs to the windows starting at
    rows ``max(1, r - length + 1) .. min(r, n - length + 1)``; its position in
    each is r minus the start. Window starts are minutes, so
    ``window_start = minute - pos minutes``.
    """
    df = with_window_positions(bars, length, keys, seg_keys)
    lo = F.greatest(F.lit(0), F.col("_rn") + F.lit(length - 1) - F.col("_n"))
    hi = F.least(F.lit(length - 1), F.col("_rn") - 1)
    df = df.filter(F.col("_n") >= length).withColumn("pos", F.explode(F.sequence(lo, hi)))
    return df.select(*(seg_keys or keys), (F.col("minute") - F.make_interval(mins=F.col("pos"))).alias("window_start"),
                     F.col("pos").cast("int").alias("pos"), "minute", *carry)


def window_lengths(bars: DataFrame, length: int = LENGTH, keys: Sequence[str] = KEYS,
                   seg_keys: Sequence[str] | None = None) -> DataFrame:
    """Per window: trimmed length = ``length`` minus its leading incomplete rows.

    The next complete row at or after each row comes from a running minimum
    scanned newest-first, so each window needs only its start row.
    """
    seg_keys = list(seg_keys or keys)
    df = with_window_positions(bars.withColumn("_complete", complete_flag()), length, keys, seg_keys)
    back = Window.partitionBy(*seg_keys, "segment").orderBy(F.col("minute").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_next_ok", F.min(F.when(F.col("_complete"), F.col("_rn"))).over(back))
    starts = df.filter(F.col("_rn") <= F.col("_n") - (length - 1))
    lead = F.least(F.coalesce(F.col("_next_ok") - F.col("_rn"), F.lit(length)), F.lit(length))
    return starts.select(*seg_keys, F.col("minute").alias("window_start"), (F.lit(length) - lead).cast("int").alias("length"))


def window_shapes(lengths: DataFrame) -> DataFrame:
    """Windows per trimmed length, and which length is modal (the longer on a tie)."""
    counts = lengths.groupBy("length").agg(F.count(F.lit(1)).alias("windows"))
    modal = counts.agg(F.max(F.struct("windows", "length"))["length"].alias("_modal"))
    return counts.join(F.broadcast(modal), F.col("length") == F.col("_modal"), "left") \
        .select("length", "windows", F.col("_modal").isNotNull().alias("modal"))


def uniform_windows(lengths: DataFrame) -> DataFrame:
    """Keep windows whose trimmed length is the modal one."""
    modal = lengths.groupBy("length").agg(F.count(F.lit(1)).alias("windows")) \
        .agg(F.max(F.struct("windows", "length"))["length"].alias("length"))
    return lengths.join(F.broadcast(modal), "length").select(*[c for c in lengths.columns])


# ------------------------------------------------------------------ scaling

def scaler_inputs(df: DataFrame, plain: Sequence[str] = SCALED_PLAIN, logged: Sequence[str] = SCALED_LOG,
                  weight: str | None = None) -> DataFrame:
    """``(feature, value)`` rows, with ``weight`` if named: plain features as they are, counts after log1p; NaN is null."""
    items = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in plain] + [
        F.struct(F.lit(c).alias("feature"), F.log1p(F.col(c).cast("double")).alias("value")) for c in logged]
    keep = [weight] if weight else []
    long = df.select(*keep, F.explode(F.array(*items)).alias("_kv")).select(*keep, "_kv.feature", "_kv.value")
    return long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def _params(q: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature, also for those without any value."""
    iqr = F.col("q75") - F.col("q25")
    names = F.array(*[F.lit(c) for c in features]) if features else F.array().cast("array<string>")
    every = q.sparkSession.range(1).select(F.explode(names).alias("feature"))
    return every.join(q, "feature", "left").select(
        "feature", F.col("q50").alias("center"),
        F.when(iqr.isNull() | (iqr == 0), F.lit(1.0)).otherwise(iqr).alias("scale"))


def fit_scaler(df: DataFrame, plain: Sequence[str] = SCALED_PLAIN, logged: Sequence[str] = SCALED_LOG,
               weight: str | None = None) -> DataFrame:
    """Robust scaling per feature: median and interquartile range (exact, interpolated).

    With ``weight``, a row counts that many times.
    """
    long = scaler_inputs(df, plain, logged, weight)
    q = wide_quantiles(long, "feature", "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, weight)
    return _params(q, [*plain, *logged])


def fit_scaler_approx(df: DataFrame, plain: Sequence[str] = SCALED_PLAIN, logged: Sequence[str] = SCALED_LOG,
                      accuracy: int = 10_000) -> DataFrame:
    """Robust scaling from sketch quantiles, ranks within ``n / accuracy`` of exact."""
    q = approx_quantiles(scaler_inputs(df, plain, logged), "feature", "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, accuracy)
    return _params(q, [*plain, *logged])


def apply_scaler(df: DataFrame, params: DataFrame, keep: Sequence[str] = ("feed_id", "minute"),
                 logged: Sequence[str] = SCALED_LOG) -> DataFrame:
    """``(x - center) / scale`` per fitted feature under its input name; null or NaN gives null.

    The parameters are a small model (one row per feature), read once like any
    fitted model and applied as literals.
    """
    fitted = {r["feature"]: (r["center"], r["scale"]) for r in params.collect()}
    out = []
    for name, (center, scale) in fitted.items():
        x = F.col(name).cast("double")
        if name in logged:
            x = F.log1p(x)
        x = F.when(~F.isnan(x), x)
        value = (x - F.lit(center).cast("double")) / F.lit(scale).cast("double") if center is not None else F.lit(None)
        out.append(value.cast("double").alias(name))
    return df.select(*keep, *out)


# ------------------------------------------------------------------- labels

def class_weights(labelled: DataFrame) -> DataFrame:
    """Count per split and label, with balanced weights ``n / (classes * count)`` keyed by label."""
    counts = labelled.filter(F.col("label").isNotNull()).groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("count"))
    per_split = counts.groupBy("split").agg(F.sum("count").alias("_n"), F.count(F.lit(1)).alias("_classes"))
    return counts.join(F.broadcast(per_split), "split").select(
        "split", "label", "count", (F.col("_n") / (F.col("_classes") * F.col("count"))).alias("weight"))


def one_hot_labels(labelled: DataFrame) -> DataFrame:
    """Distinct labels present and their one-hot codes over the sorted labels; null codes if only two."""
    present = labelled.filter(F.col("label").isNotNull()).agg(F.sort_array(F.collect_set("label")).alias("_all"))
    rows = present.select("_all", F.explode("_all").alias("label"))
    code = F.transform("_all", lambda x: (x == F.col("label")).cast("int"))
    return rows.select("label", F.when(F.size("_all") == 2, F.lit(None)).otherwise(code).alias("code"))


# ------------------------------------------------------ windows to samples

MINUTE_FEATURES = [
    "meaningful_ratio", *GRADIENTS,
    "hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "day_sin", "day_cos", "session_sin", "session_cos",
    "total_ticks_log", "total_ticks_dlog", "meaningful_ticks_log", "meaningful_ticks_dlog",
    "total_ticks_shock", "meaningful_ticks_shock", "any_total_shock",
    "p", "r", "hl", "oc", "spr",
]
WINDOW_FEATURES = ["d_lag_5", "m_lag_5", "s_lag_5", "d_lag_5_diff"]
FEATURES = MINUTE_FEATURES[:7] + WINDOW_FEATURES + MINUTE_FEATURES[7:]
UNSCALED_SUFFIXES = ("_sin", "_cos", "_shock")


def gathered_windows(minutes: DataFrame, columns: Sequence[str], first: int, length: int = LENGTH, horizon: int = HORIZON,
                     seg_keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per run of ``length`` consecutive minutes: ``rows`` from position ``first`` on, and the deltas whose exit it holds.

    A bounded frame over the segment gathers them, so a minute isn't sent once for each of its windows.
    """
    w = segment_window(seg_keys)
    out = minutes.select(
        *seg_keys, F.col("minute").alias("window_start"),
        F.collect_list(F.struct(*columns)).over(w.rowsBetween(first, length - 1)).alias("rows"),
        F.collect_list(F.struct("d")).over(w.rowsBetween(0, length - 1 - horizon)).alias("_deltas"))
    return out.filter(F.size("rows") == length - first)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used and wherever the optimizer moves it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _delta_states(span: int) -> Column:
    """Count, recursive mean and weighted variance of a window's deltas, three numbers before any and after each of its minutes."""
    a = 2.0 / (span + 1.0)

    def following(states: Column, minute: Column) -> Column:
        (n, m, q), x = (F.element_at(states, i) for i in (-3, -2, -1)), minute["d"]
        apart = F.when(n > 0, x - m).otherwise(0.0)
        return F.concat(states, F.when(x.isNull(), F.array(n, m, q)).otherwise(F.array(
            n + 1, F.when(n > 0, m + a * apart).otherwise(x), (1 - a) * (q + a * apart * apart))))

    return F.aggregate("_deltas", F.array(*[F.lit(0.0)] * 3), following)


def window_labels(windows: DataFrame, first: int, span: int = L.SPAN, horizon: int = HORIZON, length: int = LENGTH) -> DataFrame:
    """Add position, delta statistics and label to the ``rows`` of ``gathered_windows``; every recursion restarts at the window's first minute."""
    a = 2.0 / (span + 1.0)
    b = 1.0 - a
    names = windows.schema["rows"].dataType.elementType.fieldNames()

    def stats(states: Column, i: Column) -> Column:
        n, m, q = (F.get(states, 3 * i + k) for k in range(3))
        # The squares of all weights add up to this plus what is left of the first one's.
        rest = a * a / (1 - b * b)
        spread = F.sqrt(q / ((1 - rest) * (1 - F.pow(F.lit(b), 2 * (n - 1)))))
        return F.when(n >= span, F.struct(m.alias("m"), F.greatest(spread, F.lit(1e-8)).alias("s")))

    def labelled(known: Column, row: Column, i: Column) -> Column:
        pos = i + first
        # Deltas end ``horizon`` minutes before the window does; their statistics then stay.
        now, past = F.get(known, F.least(pos + 1, F.lit(length - horizon))), F.get(known, pos + 1 - horizon)
        delta, earlier = F.get("_deltas", pos - horizon)["d"], F.get("_deltas", pos - horizon - 1)["d"]
        return F.struct(
            pos.alias("pos"), now["m"].alias("m"), now["s"].alias("s"), L.classify(F.get("_deltas", pos)["d"], now["m"], now["s"]).alias("label"),
            delta.alias("d_lag_5"), past["m"].alias("m_lag_5"), past["s"].alias("s_lag_5"), (delta - earlier).alias("d_lag_5_diff"),
            *[row[c].alias(c) for c in names])

    minutes = F.array(*[F.lit(i) for i in range(length - horizon + 1)])
    known = _once(_delta_states(span), lambda states: F.transform(minutes, lambda i: stats(states, i)))
    rows = _once(known, lambda k: F.transform("rows", lambda row, i: labelled(k, row, i)))
    return windows.withColumn("rows", rows).drop("_deltas")


def build_samples(windows: DataFrame, features: Sequence[str] = tuple(FEATURES), horizon: int = HORIZON,
                  wkeys: Sequence[str] = ("feed_id", "window_start"), extra: Sequence[str] = ()) -> DataFrame:
    """One sample per window: X = its ``rows`` before the last ``horizon``, y = the label on X's last row."""
    seen = F.slice("rows", 1, F.size("rows") - horizon)
    x = F.transform(seen, lambda row: F.array(*[row[c].cast("double") for c in features]))
    return windows.select(*wkeys, *extra, x.alias("x"), F.element_at(seen, -1)["label"].cast("int").alias("y"))
