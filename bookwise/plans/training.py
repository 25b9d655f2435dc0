"""Bars to training samples, and samples to a fitted direction classifier.

The pipeline: latest bars -> chronological split per feed -> gap-free segments
inside each split -> features and target, once per minute -> robust scaling fitted on
what training samples hold -> samples ``(x, y)`` gathered from trailing minutes (see ``samples``).
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bookwise.functions import calendar as cal
from bookwise.operators import dataset as D
from bookwise.operators.bars import latest_bars, segment_window, with_segments
from bookwise.operators.dims import with_instrument_attrs
from bookwise.operators.labels import HORIZON, SPAN
from bookwise.plans import regression as R
from bookwise.plans import samples as SM
from bookwise.sources import tables as T
from bookwise.sources.store import cut

SPLIT_KEYS = ("feed_id", "split")
WKEYS = ("feed_id", "split", "window_start")
# First rows of a window, which its lagged delta statistics need to warm up.
WARM_UP = SPAN + HORIZON - 1


def is_finite(x: Column) -> Column:
    """Whether a number is neither NaN nor infinite; null or false for a null."""
    return F.abs(x) < F.lit(float("inf"))


def minute_features(bars: DataFrame, instruments: DataFrame | None, keys: Sequence[str] = SPLIT_KEYS,
                    horizon: int = HORIZON, carry: Sequence[str] = (), reach: int | None = None) -> DataFrame:
    """Per-minute inputs of the model, all computed on one segment partitioning.

    ``bars`` are segmented latest bars; without ``instruments`` they bring their own
    ``session``. Adds the forward delta ``d`` and the calendar, activity and
    mid-price features (one pass of window functions). Columns in ``carry`` are kept.
    A missing gradient is filled from at most ``reach`` earlier minutes (default: the whole segment).
    """
    w = segment_window(keys)
    df = bars if instruments is None else with_instrument_attrs(bars, instruments, ["session"])
    ts = F.col("minute")
    angle = {
        "hour": (F.hour(ts), 24), "weekday": (F.weekday(ts), 7), "day": (F.dayofmonth(ts), 31),
        "session": (cal.session_minute(ts, F.col("session")), cal.SESSION_LENGTH),
    }
    delta = F.lead("close_bid", horizon).over(w) - F.col("open_ask")
    cols = {"d": F.when(is_finite(delta), delta)}
    for name, (x, period) in angle.items():
        a = x.cast("double") * F.lit(2 * math.pi / period)
        # Instruments that never close have no session minute; the model sees them at the circle's centre.
        cols[f"{name}_sin"] = F.coalesce(F.sin(a), F.lit(0.0)) if name == "session" else F.sin(a)
        cols[f"{name}_cos"] = F.coalesce(F.cos(a), F.lit(0.0)) if name == "session" else F.cos(a)
    for c in ("total_ticks", "meaningful_ticks"):
        lg = F.log1p(F.col(c).cast("double"))
        cols[f"{c}_log"] = lg
        cols[f"{c}_dlog"] = lg - F.lag(lg, 1).over(w)
    for c in ("total_ticks", "meaningful_ticks"):
        cols[f"{c}_shock"] = F.when(F.abs(cols[f"{c}_dlog"]) > 1.0, 1).otherwise(0)
    cols["any_total_shock"] = cols["total_ticks_shock"]
    mid = {k: (F.col(f"{k}_bid") + F.col(f"{k}_ask")) / 2 for k in ("open", "high", "low", "close")}
    p = F.when(mid["close"] > 0, F.log(mid["close"]))
    cols["p"] = p
    cols["r"] = p - F.lag(p, 1).over(w)
    cols["hl"] = F.when(F.try_divide(mid["high"], mid["low"]) > 0, F.log(F.try_divide(mid["high"], mid["low"])))
    cols["oc"] = F.when(F.try_divide(mid["close"], mid["open"]) > 0, F.log(F.try_divide(mid["close"], mid["open"])))
    cols["spr"] = F.try_divide(F.col("close_ask") - F.col("close_bid"), mid["close"])
    # A missing gradient takes the last known one of its segment, so it costs no window.
    known = w.rowsBetween(Window.unboundedPreceding if reach is None else -reach, Window.currentRow)
    plain = [F.when(~F.isnan("meaningful_ratio"), F.col("meaningful_ratio")).alias("meaningful_ratio")]
    plain += [F.last(F.when(~F.isnan(c), F.col(c)), ignorenulls=True).over(known).alias(c) for c in T.GRADIENTS]
    return df.select(*keys, *carry, "segment", "minute", *T.BAR_PRICES, "total_ticks", "meaningful_ticks", *plain,
                     *[v.alias(k) for k, v in cols.items()])


def featured_windows(spark: SparkSession, root: str, holdout: float = D.HOLDOUT) -> DataFrame:
    """Every window with its trimmed ``rows``: all 47 features and the window-local label (unscaled)."""
    bars = D.chrono_split(latest_bars(T.read_bars(spark, root)).drop("_day"), holdout)
    return featured_rows(bars, T.read_instruments(spark, root), D.LENGTH)


def featured_rows(bars: DataFrame, instruments: DataFrame, length: int) -> DataFrame:
    """Every window of ``length`` gap-free bars with its ``rows`` after the warm-up, missing features included."""
    feats = minute_features(with_segments(bars, keys=SPLIT_KEYS), instruments, reach=WARM_UP)
    columns = [c for c in feats.columns if c not in (*SPLIT_KEYS, "segment", "d")]
    return D.window_labels(D.gathered_windows(feats, columns, WARM_UP, length, seg_keys=SPLIT_KEYS), WARM_UP, length=length)


def window_rows(windows: DataFrame, length: int = D.LENGTH) -> DataFrame:
    """One row per window and position after the warm-up."""
    at = F.explode(F.array(*[F.lit(i) for i in range(length - WARM_UP)])).alias("_at")
    rows = windows.select("*", at).select(*WKEYS, F.get("rows", F.col("_at")).alias("_row")).select(*WKEYS, "_row.*")
    return rows.select("feed_id", "split", "minute", "window_start", *[c for c in rows.columns if c not in (*WKEYS, "minute")])


def training_minutes(bars: DataFrame, instruments: DataFrame, holdout: float = D.HOLDOUT) -> DataFrame:
    """Every minute once, with its split, all features, the target ``y`` and whether it gives a ``sample``."""
    split = D.chrono_split(latest_bars(bars).drop("_day"), holdout)
    minutes = minute_features(with_segments(split, keys=SPLIT_KEYS), instruments, reach=SM.LENGTH - SM.ROWS)
    minutes = SM.with_direction(SM.with_known_deltas(minutes, SPLIT_KEYS), SPLIT_KEYS)
    return cut(SM.with_sample_flag(minutes, SPLIT_KEYS))


def training_set(minutes: DataFrame, features: Sequence[str] = tuple(D.FEATURES)) -> tuple[DataFrame, list[SM.Input]]:
    """Samples ``(feed_id, split, window_start, x, y)`` of ``training_minutes`` on chosen columns, and the fitted scaling."""
    inputs = SM.fit_inputs(minutes, features, SPLIT_KEYS)
    start = F.col("minute") - F.make_interval(mins=F.lit(SM.LENGTH - 1))
    samples = SM.trailing_windows(minutes, inputs, SPLIT_KEYS, ["y", "sample"]).filter("sample")
    return SM.checked_finite(samples.select("feed_id", "split", start.alias("window_start"), "x", "y")), inputs


def fingerprint(**parts) -> str:
    """Stable id of a dataset's inputs and parameters, for reuse of stored stages."""
    return hashlib.sha1(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:16]


# ------------------------------------------------------------------- model

def to_vectors(samples: DataFrame) -> DataFrame:
    """``features`` vector from the flattened ``x`` and a double ``label``."""
    from pyspark.ml.functions import array_to_vector
    return samples.withColumn("features", array_to_vector(F.flatten("x"))).withColumn("label", F.col("y").cast("double"))


def fit_direction_model(samples: DataFrame, grid: Sequence[float] = (0.0, 0.01, 0.1), max_iter: int = 50):
    """``fit_trailing_model`` on ready samples ``(split, x, y)``."""
    vectors = samples.select("split", F.flatten("x").alias("v"), "y")
    return fit_trailing_model(vectors, (), 1, grid, max_iter)


def fit_trailing_model(vectors: DataFrame, keys: Sequence[str], rows: int = SM.ROWS, grid: Sequence[float] = (0.0, 0.01, 0.1),
                       max_iter: int = 50):
    """Class-weighted multinomial logistic regression on the latest ``rows`` minutes, chosen by validation loss.

    ``vectors`` are those of ``minute_vectors``: each minute once, in series named by ``keys`` that lie in one split.
    Returns ``(model, report)`` where the report has one row per grid value.
    Without validation samples the training loss decides; without training samples there is no model.
    """
    counts = {"train": {}, "validation": {}}
    for r in vectors.filter(F.col("y").isNotNull()).groupBy("split", "y").count().collect():
        counts[r["split"]][r["y"]] = r["count"]
    results = []
    if counts["train"]:
        columns = len(vectors.select("v").first()["v"])
        train, valid = (R.blocks_of(vectors.filter(F.col("split") == s), keys, rows, columns).persist() for s in counts)
        penalties = [float(penalty) for penalty in grid]
        models = R.fit(train, counts["train"], rows, columns, penalties, max_iter)
        losses = [R.mean_log_losses(blocks, models, rows) if counts[s] else [None] * len(models) for s, blocks in zip(counts, (train, valid), strict=True)]
        results = list(zip(penalties, *losses, models, strict=True))
        train.unpersist()
        valid.unpersist()
    best = min(results, key=lambda r: r[1] if r[2] is None else r[2], default=(None,) * 4)
    report = vectors.sparkSession.createDataFrame(
        [(*r[:3], r[0] == best[0]) for r in results],
        "reg_param double, train_loss double, validation_loss double, selected boolean")
    return best[3], report
