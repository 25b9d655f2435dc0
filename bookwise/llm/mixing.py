"""Mixing sources to target weights with a hypergeometric splitting tree.

Every source gets a share of the mix by weight, at most MAX_PASSES times its own
words. Its documents are dealt into blocks of about BLOCK documents by a hash,
which also permutes them. A source's quota is a number of blocks: all of them for
every full pass, then the first few, of which the last one gives only the
documents that bring the source nearest to its quota.

The blocks are then divided among output shards by a binary tree. At each node, the
left half's share of every source's remaining quota is drawn from the multivariate
hypergeometric distribution, as if all drawn blocks had been shuffled as one deck.
The draws are seeded by the node, so each shard finds its own disjoint range of
blocks by walking from the root, and shards can be computed, lost and recomputed
independently. Only one row per source ever reaches Spark's driver process.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwise.sources.store import cut
from bookwise.sources.tables import table_path

WEIGHTS = (1.0, 2.0, 3.0)
MAX_PASSES = 3
BLOCK = 100  # documents
SHARD = 64  # blocks
SEED = 17

_RUN = 1000  # blocks summed at a time


def count_words(text: Column) -> Column:
    """Words between spaces and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_words(words: Sequence[int], weights: Sequence[float], max_passes: int = MAX_PASSES) -> list[float]:
    """Targets that add up to all words in proportion to the weights, none above ``max_passes`` times its source.

    What a full source can't take is shared out again among the others.
    """
    targets, left, open_ = [0.0] * len(words), float(sum(words)), set(range(len(words)))
    while open_:
        rate = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * rate >= max_passes * words[i]}
        for i in full or open_:
            targets[i] = float(max_passes * words[i]) if full else weights[i] * rate
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def split_quotas(quotas: np.ndarray, shard: int, shards: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """The first block and the number of blocks that one of ``shards`` gets from every source."""
    low, high, first, quotas = 0, shards, np.zeros_like(quotas), quotas.copy()
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng((seed, low, high))
        size = int(quotas.sum()) * (middle - low) // (high - low)
        left = rng.multivariate_hypergeometric(quotas, size, method="marginals")
        if shard < middle:
            high, quotas = middle, left
        else:
            low, first, quotas = middle, first + left, quotas - left
    return first, quotas


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """The documents as a struct, with their source as a non-null key, their words and a random draw."""
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return docs.select(
        F.struct("*").alias("doc"), key.alias("key"), count_words(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"),
    )


def _draw_blocks(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per drawn block: its position in its source's deck and, if only some documents are drawn, their draws."""
    blocks = rows.join(sources, "key").withColumn("block", F.pmod("draw", "blocks"))
    sums = cut(blocks.groupBy("key", "block").agg(F.sum("size").alias("words"), F.first("rest").alias("rest")))
    # Running sums over runs of blocks, then inside each run: no task needs all blocks of a source.
    run = F.floor(F.col("block") / _RUN).alias("run")
    of_source = Window.partitionBy("key")
    before = of_source.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = sums.groupBy("key", run).agg(F.sum("words").alias("words"), F.count("*").alias("n"))
    runs = runs.select(
        "key", "run", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"), F.sum("n").over(of_source).alias("deck"),
    )
    inside = Window.partitionBy("key", "run").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.withColumn("run", run).join(runs, ["key", "run"])
    sums = sums.withColumn("end", F.col("earlier") + F.sum("words").over(inside))
    sums = sums.withColumn("nth", F.col("skipped") + F.count("*").over(inside) - 1)
    last = sums.where((F.col("end") > F.col("rest")) & (F.col("end") - F.col("words") < F.col("rest")))
    last = last.select("key", "block", (F.col("rest") - F.col("end") + F.col("words")).alias("room"))

    # The last block gives its largest documents that still fit, one after the other, then the smallest one left if
    # going beyond the quota with it ends nearer than stopping short.
    docs = blocks.where("size > 0").join(last, ["key", "block"]).groupBy("key", "block", "room", "draw")
    docs = docs.agg(F.sum("size").alias("size")).groupBy("key", "block", "room").agg(
        F.sort_array(F.collect_list(F.struct("size", "draw")), asc=False).alias("docs"))
    start = F.struct(F.col("room").alias("room"), F.array().cast("array<long>").alias("draws"))
    chosen = F.aggregate("docs", start, lambda got, doc: F.when(
        doc["size"] <= got["room"],
        F.struct((got["room"] - doc["size"]).alias("room"), F.array_append(got["draws"], doc["draw"]).alias("draws")),
    ).otherwise(got))
    docs = docs.select("key", "block", "docs", chosen.alias("fit"))
    over = F.array_min(F.filter("docs", lambda doc: ~F.array_contains("fit.draws", doc["draw"]) & (doc["size"] < 2 * F.col("fit.room"))))
    only = F.when(over.isNull(), F.col("fit.draws")).otherwise(F.array_append("fit.draws", over["draw"]))
    partial = docs.select("key", "block", only.alias("only"))

    passes = sums.join(sources.select("key", "passes"), "key").join(partial, ["key", "block"], "left")
    extra = F.when((F.col("end") <= F.col("rest")) | F.col("only").isNotNull(), 1).otherwise(0)
    drawn = passes.withColumn("times", F.col("passes") + extra).where("times > 0")
    drawn = drawn.select("*", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("pass"))
    return drawn.select(
        "key", "block", (F.col("pass") * F.col("deck") + F.col("nth")).alias("position"),
        F.when(F.col("pass") == F.col("passes"), F.col("only")).alias("only"),
    )


def _deal(drawn: DataFrame, seed: int) -> DataFrame:
    """The shard of every drawn block."""
    spark = drawn.sparkSession
    quotas = drawn.groupBy("key").count().orderBy("key").toPandas()
    keys, counts = quotas["key"].to_numpy(), quotas["count"].to_numpy(np.int64)
    shards = max(1, ceil(counts.sum() / SHARD))

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, n = split_quotas(counts, shard, shards, seed)
                some = n > 0
                yield pd.DataFrame({"key": keys[some], "shard": shard, "first": first[some], "n": n[some]})

    dealt = spark.range(shards).mapInPandas(ranges, "key string, shard long, first long, n long")
    places = dealt.select("key", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("nth"))
    return drawn.join(places.withColumnRenamed("nth", "position"), ["key", "position"])


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES,
                seed: int = SEED) -> DataFrame:
    """Choose how often each document enters the mix, and where.

    Sources are ordered by name, null last, and take the weights in turn. Returns one
    row per row of ``docs``: ``doc`` (a struct of all its columns), ``size`` in words,
    ``source_size``, ``target`` (words its source should give) and ``shards``, the
    output shard of every copy taken (empty: none). Documents without words are in
    the mix as often as their block is. Equal rows are drawn together.
    """
    spark = docs.sparkSession
    keyed = _keyed(docs, seed)
    rows = cut(keyed.select("key", "size", "draw"))
    found = rows.groupBy("key").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    found = sorted(found, key=lambda r: (r["key"] == "", r["key"]))
    targets = share_words([r["words"] for r in found], [w for w, _ in zip(cycle(weights), found)], max_passes)
    table = []
    for row, target in zip(found, targets, strict=True):
        passes = min(max_passes, int(target // row["words"])) if row["words"] else 0
        rest = round(target) - passes * row["words"]
        table.append((row["key"], row["words"], target, ceil(row["docs"] / BLOCK), passes, max(0, rest)))
    # It came through the driver process as one row per source, so every task can hold it.
    sources = F.broadcast(spark.createDataFrame(
        table, "key string, source_size long, target double, blocks long, passes int, rest long"))

    drawn = cut(_draw_blocks(rows, sources))
    dealt = cut(_deal(drawn, seed).groupBy("key", "block").agg(F.collect_list(F.struct("shard", "only")).alias("copies")))
    placed = keyed.join(sources, "key")
    placed = placed.withColumn("block", F.pmod("draw", "blocks")).join(dealt, ["key", "block"], "left")
    mine = F.filter("copies", lambda c: c["only"].isNull() | F.array_contains(c["only"], F.col("draw")))
    shards = F.coalesce(F.transform(mine, lambda c: c["shard"]), F.array().cast("array<long>"))
    return placed.select("doc", "size", "source_size", "target", F.array_sort(shards).alias("shards"))


def plan_document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "source", "text")
    taken = F.col("size") * F.size("shards")
    return mix_sources(docs).select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"))


def write_order(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed documents themselves, repeated as often as taken, by shard and shuffled inside each."""
    copies = mix_sources(docs, seed=seed).select("doc", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64("doc.doc_id", "copy", F.lit(seed))
    return copies.repartition("shard").sortWithinPartitions("shard", order).select("doc.*")
