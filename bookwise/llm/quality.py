"""Quality classifier by importance resampling.

Two bag-of-n-grams models over hashed words and word pairs are counted: one from
texts labelled good (the target), one from all texts (the raw corpus). A text's
log weight is the log of its probability ratio under the two. Texts are then
drawn in proportion to their weight and without replacement by Gumbel top-k:
each log weight gets Gumbel noise seeded by the document id, and the k largest
stay.

The raw model covers the whole corpus. It is counted with one BUCKETS-long
vector per task, so the only shuffle moves counts, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.sources.store import cut
from bookwise.sources.tables import table_path

BUCKETS = 10_000
# Labelled documents that the target model and the size of the draw are fitted on, at most.
LABELS = 20_000
# Share of the good labelled documents that may weigh less than the lightest document drawn.
LOST = 0.001
# Gumbel noise rarely lowers or raises a log weight by more; the draw is that much wider.
NOISE = 5.0

_PIECE = 1 << 20  # bytes hashed at a time; a word cut there counts as two
_P, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so powers of _P have inverses modulo 2**64


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kind of every byte (0 space, 1 word, 2 other), and powers and inverse powers of _P."""
    kind = np.full(256, 2, np.uint8)
    kind[[9, 10, 11, 12, 13, 32]] = 0
    kind[[c for c in range(256) if c >= 128 or chr(c).isalnum()]] = 1
    one = np.ones(1, np.uint64)
    power, inverse = (
        np.cumprod(np.concatenate((one, np.full(_PIECE, p, np.uint64)))) for p in (_P, pow(_P, -1, 1 << 64))
    )
    return kind, power, inverse


def _piece_buckets(data: np.ndarray) -> np.ndarray:
    """Buckets of all tokens of a piece (runs of word characters or of other signs) and of all token pairs."""
    kind, power, inverse = _tables()
    kinds = kind[data]
    edges = np.concatenate(([0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1, [len(data)]))
    start, end = edges[:-1], edges[1:]
    word = kinds[start] > 0
    start, end = start[word], end[word]
    # A token's hash is the polynomial of its bytes, read off as a difference of running sums.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * power[: len(data)])))
    token = (sums[end] - sums[start]) * inverse[start]
    token = (token ^ token >> np.uint64(32)) * np.uint64(_MIX)
    pair = (token[:-1] ^ token[1:] >> np.uint64(7)) * np.uint64(_P)
    return (np.concatenate((token, pair)) >> np.uint64(24)) % np.uint64(BUCKETS)


def ngram_buckets(text: bytes | None) -> np.ndarray:
    """The buckets of all words and word pairs of a whole text; empty for null and blank texts."""
    data = np.frombuffer(text or b"", np.uint8)
    pieces = [_piece_buckets(data[i : i + _PIECE]) for i in range(0, len(data), _PIECE)]
    return np.concatenate(pieces).astype(np.int64) if pieces else np.empty(0, np.int64)


def fit_ratio(texts: DataFrame) -> np.ndarray:
    """Log probability ratio, target over raw, of every bucket.

    ``texts`` has the columns ``text`` (binary) and ``target`` (true for the texts
    of the target; every row counts as raw).
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, good in zip(batch["text"], batch["target"], strict=True):
                n = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                raw += n
                if good:
                    target += n
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "raw": raw, "target": target})

    sums = texts.mapInPandas(count, "bucket int, raw long, target long").groupBy("bucket")
    rows = sums.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    counts = np.ones((2, BUCKETS))
    counts[:, rows["bucket"]] += rows[["target", "raw"]].to_numpy().T
    target, raw = np.log(counts / counts.sum(axis=1, keepdims=True))
    return target - raw


def log_weight(text: Column, ratio: np.ndarray) -> Column:
    """A text's log importance weight; 0 for null and blank texts."""

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([ratio[ngram_buckets(t)].sum() for t in texts], dtype=float)

    return weigh(text.cast("binary"))


def gumbel(*keys: Column) -> Column:
    """Standard Gumbel noise that depends on the keys alone."""
    uniform = (F.pmod(F.xxhash64(*keys, F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(table: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column without nulls or NaN; -inf if the table has no more than k rows.

    Each pass counts the rows in 1,000 equal steps of the range that still holds
    the value, so the values are never sorted nor brought together.
    """
    values = table.select(F.col(column).cast("double").alias("v"))
    low, high, n = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if k >= n:
        return float("-inf")
    while True:
        width = (high - low) / 1000
        if low + width <= low:
            return low
        inside = values.where(F.col("v").between(low, high))
        step = F.least(F.floor((F.col("v") - low) / width), F.lit(999))
        steps = inside.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for row in sorted(steps.collect(), key=lambda r: -r["step"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]


class Draw:
    """A fitted draw: the ratio model and the perturbed log weight from which documents are kept."""

    def __init__(self, ratio: np.ndarray, cut_at: float):
        self.ratio, self.cut_at = ratio, cut_at

    def keeps(self, doc_id: Column, text: Column) -> Column:
        return log_weight(text, self.ratio) + gumbel(doc_id) >= self.cut_at


def weigh_documents(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Draw]:
    """Weigh every document and draw the better part of them.

    ``labels`` (doc_id, quality 0 or 1) fits the target model; at most LABELS of its
    rows are used, the first by a hash of their id. As many documents are drawn as
    weigh at least what nearly all good labelled ones do, so the draw follows the
    corpus instead of a fixed share. Without any good label every document stays.

    Returns the table ``doc_id, log_weight, key`` (``key``: the perturbed weight) and
    the draw. Repeated documents are weighed row by row; equal keys share their fate.
    """
    known = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(LABELS)
    good = F.broadcast(cut(known.groupBy("doc_id").agg((F.min("quality") == 1).alias("target"))))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    flagged = rows.join(good, "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    ratio = fit_ratio(flagged)
    weighed = rows.select("doc_id", log_weight(F.col("text"), ratio).alias("log_weight"))
    weighed = cut(weighed.withColumn("key", F.col("log_weight") + gumbel(F.col("doc_id"))))
    lightest = weighed.join(good.where("target"), "doc_id").agg(F.percentile("log_weight", F.lit(LOST))).first()[0]
    if lightest is None:
        return weighed, Draw(ratio, float("-inf"))
    size = weighed.where(F.col("log_weight") >= lightest - NOISE).count()
    return weighed, Draw(ratio, kth_largest(weighed, "key", size))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its log importance weight, its perturbed weight and whether the draw keeps it."""
    docs, labels = (spark.read.parquet(table_path(root, t)) for t in ("documents", "labels"))
    weighed, draw = weigh_documents(docs, labels)
    return weighed.withColumn("kept", F.col("key") >= draw.cut_at)


def keep_drawn(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the draw keeps, with all their columns."""
    _, draw = weigh_documents(docs, labels)
    return docs.where(draw.keeps(docs["doc_id"], docs["text"]))
