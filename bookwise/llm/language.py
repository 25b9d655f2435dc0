"""Language identification with rank-order n-gram profiles.

A language's profile is the ranking of its most frequent letter n-grams (one to
three letters, words padded with a space). A text gets its own ranking, and the
language whose profile has the smallest out-of-place distance wins: the summed
difference of ranks, with the profile length as the price of an n-gram that the
profile lacks.

The profiles are a small table (languages x PROFILE_SIZE rows) that travels with
the tasks; texts never leave their partition, so predicting needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwise.llm.texts import pieces
from bookwise.sources.tables import table_path

PROFILE_SIZE = 300
# Expected number of labelled texts per language that a profile is learnt from.
TEXTS_PER_LANGUAGE = 2000
UNDETERMINED = "und"

FOREIGN = 0.2  # score under which a text is in none of the languages, such as letter junk or another script

_PIECE = 1 << 20  # characters ranked at a time
_GAP = re.compile(r"[\W\d_]")
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _piece_ngrams(text: str) -> np.ndarray:
    """Every n-gram of the words of ``text``, each packed into one integer (21 bits a character)."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # of each gap between words, one space stays
    words = np.where(letter, codes, _SPACE)[kept].astype(np.int64)
    padded = np.concatenate(([_SPACE], words, [_SPACE]))
    one = words[words != _SPACE]
    two = padded[:-1] | padded[1:] << 21
    three = (two[:-1] | padded[2:] << 42)[padded[1:-1] != _SPACE]
    return np.concatenate((one, two[two != (_SPACE | _SPACE << 21)], three)) if len(one) else one


def _merged(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of several n-gram counts."""
    grams, where = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in counted]), len(grams)).astype(np.int64)


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text and their counts; both empty if it has no letters."""
    counted = [np.unique(_piece_ngrams(p), return_counts=True) for p in pieces(text or "", _GAP, _PIECE)]
    if not counted:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return counted[0] if len(counted) == 1 else _merged(counted)


class Profiles:
    """Ranks of the profile n-grams: one row per language, one column per n-gram of any profile."""

    def __init__(self, rows: pd.DataFrame):
        self.languages = sorted(rows["lang"].unique())
        self.grams = np.sort(rows["gram"].unique()).astype(np.int64)
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), PROFILE_SIZE)
        language = np.searchsorted(self.languages, rows["lang"])
        self.ranks[language, np.searchsorted(self.grams, rows["gram"])] = rows["rank"] - 1

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest distance (ties: first by name) and 1 - distance / largest distance."""
        grams, counts = count_ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[:, at]
        apart = np.where(ranks < PROFILE_SIZE, np.abs(ranks - np.arange(len(top))), PROFILE_SIZE).sum(axis=1)
        best = int(apart.argmin())
        return self.languages[best], 1.0 - float(apart[best]) / (PROFILE_SIZE * len(top))


def fit_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """Learn one profile per value of ``lang`` from about TEXTS_PER_LANGUAGE texts each.

    The texts are chosen by a hash of their content, so reruns agree. Rows with a
    null text or language teach nothing; other columns are ignored.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    # One row per language, like the profiles themselves, so it travels to the texts.
    share = rows.groupBy("lang").agg((F.lit(float(TEXTS_PER_LANGUAGE)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                grams, counts = _merged([count_ngrams(t) for t in texts])
                yield pd.DataFrame({"lang": language, "gram": grams, "n": counts})

    counts = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_SIZE)
    return Profiles(ranked.select("lang", "gram", "rank").toPandas())


def identify(text: Column, profiles: Profiles) -> Column:
    """A struct ``lang``, ``score`` (0 to 1) for each text; ``und`` and 0 for a null text or one without letters."""

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(t) for t in texts], columns=["lang", "score"])

    # Declared nondeterministic so that a filter on the result doesn't rank every text a second time.
    return nearest.asNondeterministic()(text)


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of the labelled ones.

    Returns ``doc_id``, ``held_out`` (the document taught nothing), ``lang_pred``
    and ``score``.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = fit_profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def keep_identified(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Drop the documents without letters or far from every profile; a missing ``lang`` is filled in.

    The other columns, whatever their names, pass unchanged.
    """
    found = docs.select(F.struct("*").alias("doc"), identify(F.col("text"), profiles).alias("found"))
    kept = found.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= FOREIGN))
    return kept.select(*[
        (F.coalesce("doc.lang", "found.lang") if c == "lang" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns
    ])
