"""URL filter: rules by host and path, and gradient-boosted trees for everything else.

Rules decide the URLs that they fit, and at the same time label them: boosted trees
learn from those URLs what blocked ones look like (length, depth, digits, entropy,
parameters, and how often their host's suffix is blocked) and judge the rest. A URL without a
rule is blocked only where the trees are nearly always right on labelled URLs kept back from them; if
labels depend on things that the features don't show, everything without a rule is allowed. All of
it runs on column expressions and Spark's own trees; only the URL column is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.sources.store import cut
from bookwise.sources.tables import table_path

# Host and path beginnings with their verdicts; the longest rule that fits wins.
RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
)

# URLs that the trees are fitted on, at most: the first of those with a rule by a hash.
LABELLED = 20_000
# Host suffixes with statistics of their own, at most; the rarer ones count as neutral.
SUFFIXES = 256
TREES, DEPTH = 20, 4
KEPT_BACK = 4  # one in so many labelled URLs tests the trees instead of growing them
RIGHT = 0.95  # share of kept-back URLs that must be rightly blocked, both verdicts weighing the same

FEATURES = ["length", "depth", "digits", "entropy", "parameters", "labels", "suffix_rate"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct ``rule``, ``verdict`` of the longest rule that fits the host or a parent domain and the path; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _lexical(urls: DataFrame) -> DataFrame:
    """The features that depend on the URL alone, and the suffix of its host.

    They leave the suffix out, or its letters would give it away.
    """
    suffix = F.substring_index("host", ".", -1)
    url = F.replace(F.lower(F.coalesce("url", F.lit(""))), F.concat(F.lit("."), suffix), F.lit(""))
    size = F.length(url)
    signs = F.array_distinct(F.filter(F.split(url, ""), lambda c: c != ""))
    shares = F.transform(signs, lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, share: total - share * F.log2(share))

    def count(pattern: str, text: Column) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    return urls.withColumns({
        "length": size.cast("double"), "depth": count("/+[^/]", F.col("path")), "digits": count("[0-9]", url) / F.greatest(size, F.lit(1)),
        "entropy": entropy, "parameters": count("[?&][^?&=#]+=", url), "labels": count("[^.]+", F.col("host")),
        "suffix": suffix,
    })


class UrlFilter:
    """Boosted trees with the suffix statistics they were fitted on, and the score from which they may block."""

    def __init__(self, labelled: DataFrame):
        """``labelled`` has ``url``, ``host``, ``path``, ``verdict`` and ``whole``: whether its rule covers the whole host."""
        chosen = labelled.orderBy(F.xxhash64("url"), "url").limit(LABELLED)
        draw = F.pmod(F.xxhash64(F.lit(1), "url"), F.lit(KEPT_BACK))
        rows = _lexical(chosen).withColumns({"blocked": (F.col("verdict") == "block").cast("double"), "draw": draw})
        rows = cut(rows)
        total, blocked = rows.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
        # Both verdicts weigh the same, however many URLs the rules give to each.
        share = F.when(F.col("blocked") == 1, blocked).otherwise(total - blocked)
        rows = rows.withColumn("weight", total / 2 / F.greatest(share, F.lit(1.0)))
        # A rule for some paths of a host says nothing about the rest of its suffix.
        suffixes = rows.where("whole").groupBy("suffix").agg(
            F.count("*").alias("n"), F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("blocked")).alias("bad"))
        self.suffixes = cut(suffixes.orderBy(F.desc("n"), "suffix").limit(SUFFIXES))
        self.model: GBTClassificationModel | None = None
        if not 0 < blocked < total:
            return
        # Every other URL hides its suffix's rate, so that the trees also learn to judge without it.
        grown = self._features(rows.where("draw > 0"), F.pmod("draw", F.lit(2)) == 1)
        if grown.select("blocked").distinct().count() == 2:
            trees = GBTClassifier(featuresCol="features", labelCol="blocked", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=1)
            self.model = trees.fit(grown)
            self.limit = self._least_score(self._features(rows.where("draw = 0"), F.lit(False)))

    def _features(self, lexical: DataFrame, with_suffix: Column) -> DataFrame:
        rates = self.suffixes.select("suffix", ((F.col("bad") + 0.5) / (F.col("weight") + 1)).alias("suffix_rate"))
        known = lexical.join(F.broadcast(rates), "suffix", "left")
        known = known.withColumn("suffix_rate", F.coalesce(F.when(with_suffix, F.col("suffix_rate")), F.lit(0.5)))
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    def _scored(self, features: DataFrame) -> DataFrame:
        """Add ``score``, the probability of a block in hundredths."""
        return self.model.transform(features).withColumn("score", F.floor(vector_to_array("probability")[1] * 100))

    def _least_score(self, kept_back: DataFrame) -> int:
        """The lowest score above which blocks are right often enough; beyond every score if there is none."""
        bins = self._scored(kept_back).groupBy("score").agg(F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("blocked")).alias("bad"))
        limit, every, right = 101, 0.0, 0.0
        for score, weight, bad in bins.orderBy(F.desc("score")).collect():  # at most 101 rows
            every, right = every + weight, right + bad
            if right >= RIGHT * every:
                limit = score
        return limit

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (with ``url``, ``host`` and ``path``) plus ``guess``: allow or block."""
        if self.model is None:
            return urls.withColumn("guess", F.lit("allow"))
        judged = self._scored(self._features(_lexical(urls), F.lit(True)))
        return judged.select(*urls.columns, F.when(F.col("score") >= self.limit, "block").otherwise("allow").alias("guess"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """The verdict on every page's URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    A rule decides where one fits; the trees, learnt from all rules' URLs, where none
    does. Null URLs and those without ``://`` have an empty host and path and are judged
    like any other. Other columns are ignored, repeated rows stay.
    """
    urls = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("found", match_rule(F.col("host"), F.col("path"), rules))
    whole = F.substring_index("found.rule", "/", -1) == ""
    labelled = urls.where(F.col("found").isNotNull()).select(
        "url", "host", "path", "found.verdict", (whole & (F.regexp_count("found.rule", F.lit("/")) == 1)).alias("whole"))
    judged = UrlFilter(labelled).judge(urls)
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "guess").alias("verdict"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return filter_urls(spark.read.parquet(table_path(root, "pages")))
