"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint has a bit set where more than half of its shingle hashes
have it. Documents link when their fingerprints differ in few bits, and a group of
near-duplicates is whatever links connect.

Copies share a fingerprint, so the search runs over distinct fingerprints only. It
cuts the 64 bits into more blocks than may differ: two fingerprints within the
limit agree on a whole block, and meet in the bucket of its bits. Inside a
bucket, fingerprints are sorted by Gray rank (neighbours differ in few bits) and
every run of them is summed up in a node that holds the bits all members share.
Nodes are compared from the top: where the shared bits of two nodes differ too
often already, all pairs below are dropped at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.llm.components import label_components
from bookwise.sources.store import cut
from bookwise.sources.tables import table_path

SHINGLE = 3  # words
MAX_BITS = 2
SEED = 42
# Fingerprints in a bucket from which it is divided further.
CROWDED = 200_000

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_CHUNK = 1 << 16  # shingle hashes, or node pairs, handled at a time
_FAN = 8  # members of a node


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a whole text as an unsigned 64-bit number; 0 without words."""
    words = _WORD.findall((text or b"").lower())  # bytes.lower() changes A to Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(first), _CHUNK):
        spans = zip(first[i : i + _CHUNK], last[i : i + _CHUNK], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """The SimHash of each text as a signed 64-bit number (the same bits)."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return compute(text.cast("binary"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each number in the sequence of Gray codes."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Distinct fingerprints in Gray order under a tree of nodes with the bits that all members share."""

    def __init__(self, values: np.ndarray):
        values = values[np.argsort(gray_rank(values))]
        #: For each level, leaves first: the shared bits' positions and their values.
        self.levels = [(np.full(len(values), ~np.uint64(0)), values)]
        while len(self.levels[-1][1]) > 1:
            mask, value = self.levels[-1]
            at = np.arange(0, len(value), _FAN)
            alike = np.bitwise_and.reduceat(value, at) | ~np.bitwise_or.reduceat(value, at)
            mask = np.bitwise_and.reduceat(mask, at) & alike
            self.levels.append((mask, value[at] & mask))

    @property
    def values(self) -> np.ndarray:
        return self.levels[0][1]

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all pairs of fingerprints with at most ``max_bits`` differing bits, in portions."""
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, a, b = stack.pop()
            mask, value = self.levels[level]
            apart = np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b])
            a, b = a[apart <= max_bits], b[apart <= max_bits]
            if not level:
                yield a[a < b], b[a < b]
                continue
            below = len(self.levels[level - 1][1])
            child = np.arange(_FAN)
            for i in range(0, len(a), _CHUNK // _FAN**2):
                left = (a[i : i + _CHUNK // _FAN**2, None] * _FAN + child)[:, :, None]
                right = (b[i : i + _CHUNK // _FAN**2, None] * _FAN + child)[:, None, :]
                real = (left < below) & (right < below) & (left <= right)
                left, right = np.broadcast_arrays(left, right)
                stack.append((level - 1, left[real], right[real]))


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep together what the fingerprints' links connect: from each to its group's first."""
    index = GrayIndex(values)
    parent = list(range(len(values)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    group = np.arange(len(values))
    for a, b in index.links(max_bits):
        apart = group[a] != group[b]
        if apart.any():
            for i, j in set(zip(group[a[apart]].tolist(), group[b[apart]].tolist(), strict=True)):
                i, j = top(i), top(j)
                parent[max(i, j)] = min(i, j)
            group = np.array([top(i) for i in group.tolist()])
    member = np.flatnonzero(group != np.arange(len(group)))
    return index.values[member], index.values[group[member]]


def _shared_bits(positions: list[int], max_bits: int, spare: int) -> list[int]:
    """Masks of which any two numbers that differ in at most ``max_bits`` of ``positions`` agree on one at least.

    The positions are cut into ``max_bits + spare`` blocks; each mask is a choice of
    ``spare`` whole blocks.
    """
    blocks = [sum(1 << int(p) for p in part) for part in np.array_split(positions, max_bits + spare)]
    return [sum(chosen) for chosen in combinations(blocks, spare)]


def _buckets(masks: list[int]) -> Column:
    """An array with the fingerprint's bucket under each mask: the mask and the bits that it shows."""
    signed = [F.lit(m - (1 << 64) if m >> 63 else m) for m in masks]
    return F.array(*[F.struct(m.alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("bits")) for m in signed])


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct values of ``fingerprint`` within ``max_bits``.

    Every fingerprint enters one bucket for each block of bits. A bucket with more
    than ``crowded`` members is divided by further shared blocks, after which so few
    bits are free that its distinct members fit in one task.
    """
    everywhere = list(range(64))
    coarse = _shared_bits(everywhere, max_bits, 1)
    entries = distinct.select("fingerprint", F.explode(_buckets(coarse)).alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    entries = entries.join(sizes, "bucket")
    finer = F.lit(None)
    for mask in coarse:
        free = [p for p in everywhere if not mask >> p & 1]
        narrow = _buckets([mask | more for more in _shared_bits(free, max_bits, 2)])
        signed = mask - (1 << 64) if mask >> 63 else mask
        finer = F.when(F.col("bucket.mask") == signed, narrow).otherwise(finer)
    buckets = F.when(F.col("n") > crowded, finer).otherwise(F.array("bucket"))
    entries = entries.select("fingerprint", F.explode(buckets).alias("bucket"))

    def search(bucket: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(bucket["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    # Few bytes but much work: as many tasks as any shuffle has, whatever adaptive execution would merge them to.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return entries.repartition(tasks, "bucket").groupBy("bucket").applyInPandas(search, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of every document: ``doc_id``, ``fingerprint`` (signed) and ``component_id``.

    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. Null, empty and blank texts have the fingerprint 0 and link like any
    other. Repeated rows stay repeated; a null doc_id is grouped but names no group.
    Other columns of ``docs`` are ignored.
    """
    marked = cut(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")))
    distinct = cut(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    labels = label_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    group = F.coalesce("label", "fingerprint")
    grouped = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.select("fingerprint", "first", group.alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    components = grouped.join(smallest, "label").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and the smallest doc_id of its group."""
    groups = group_near_duplicates(spark.read.parquet(table_path(root, "documents")))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id, with all its columns.

    Exactly repeated rows count as copies. Rows without a doc_id can't be told
    apart, so only the exact repeats among them go.
    """
    later = group_near_duplicates(docs).where("component_id < doc_id").select(F.col("doc_id").alias("later")).distinct()
    kept = docs.select("doc_id", F.struct("*").alias("doc")).join(later, F.col("doc_id") == F.col("later"), "left_anti")
    return kept.groupBy("doc_id", F.xxhash64("doc.text")).agg(F.first("doc").alias("doc")).select("doc.*")
