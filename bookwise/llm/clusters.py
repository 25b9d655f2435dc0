"""Centroid clustering that rescans only the vectors whose cluster may have changed.

When a vector is assigned, its distance to the second nearest centroid exceeds that to its
own by some gap. Centroids then move, and the gap can shrink by no more than they
drift. Each cluster keeps a heap of its vectors by gap, offset by the drift it had summed up when they
joined; a round pops those that the drift has used up by now and compares them with all
centroids again. The others need no look. Components are whole numbers, so distances are exact
and the result is that of comparing every vector in every round.

Vectors are dealt into blocks once. Between rounds only heaps and sums travel, and the
centroids, of which there are few, go through Spark's driver.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.sources.store import cut
from bookwise.sources.tables import table_path

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
BLOCK = 4096  # vectors that one task holds at a time
LARGEST = 1 << 26  # size of a scaled component up to which squared distances fit a long
_FLOAT = 1 << 20  # size up to which they are exact in double precision, where products are fast
_SLACK = 1e-12  # covers the rounding of square roots

_HEAPS = "block long, cluster int, gaps array<double>, members array<int>, total array<long>"


def whole_vectors(table: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down.

    Rows without an id, and vectors that are null, of another length or hold a null or
    non-finite component, are left out. Components beyond ``LARGEST`` raise an error. Repeated
    rows count as often as they stand there.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & (F.size("embedding") == components) & usable)
    large = F.exists("embedding", lambda x: F.abs(x.cast("double") * scale) >= LARGEST)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    refused = F.raise_error(F.lit("a component is too large for exact distances")).cast("array<int>")
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(large, refused).otherwise(whole).alias("v"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose id and seed have the smallest SHA-256."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = vectors.select(draw.alias("draw"), "v").orderBy("draw", "v").limit(clusters).collect()
    return np.array([row["v"] for row in drawn], np.int64)


def _deal(vectors: DataFrame) -> DataFrame:
    """Vectors with their ``place`` and ``block``, stored by block so that rounds need not shuffle them.

    Adaptive execution forgets how stored rows are dealt, so it rests meanwhile.
    """
    spark = vectors.sparkSession
    tasks, blocks = int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, ceil(vectors.count() / BLOCK))
    placed = vectors.withColumn("place", F.monotonically_increasing_id()) \
        .withColumn("block", F.pmod(F.xxhash64("place"), F.lit(blocks)))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return cut(placed.repartition(tasks, "block"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def _points(vectors: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """A block's vectors as a matrix, in the order of their places, and the ordered table."""
    vectors = vectors.sort_by("place")
    lists = vectors["v"].combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1).astype(np.int64), vectors


def nearest_two(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every point the nearest centroid (ties: the first) and the distances to it and to the next."""
    peak = max(np.abs(points).max(initial=0), np.abs(centroids).max())
    kind = float if peak < _FLOAT else np.int64
    p, c = points.astype(kind), centroids.astype(kind)
    square = (p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)
    own = square.argmin(axis=1)
    rows = np.arange(len(points))
    near = np.sqrt(square[rows, own].astype(float))
    if len(centroids) == 1:
        return own, near, np.full(len(points), np.inf)
    return own, near, np.sqrt(np.partition(square, 1, axis=1)[:, 1].astype(float))


def rescan_block(vectors: pa.Table, heaps: pa.Table, centroids: np.ndarray, drift: np.ndarray) -> pa.Table:
    """One round over one block: pop the expired gaps of every heap, and push their vectors where they belong now.

    ``drift`` is what each cluster's gaps may have lost since the first round. Without heaps, every vector is new.
    """
    points, vectors = _points(vectors)
    heap: list[list[tuple[float, int]]] = [[] for _ in centroids]
    total = np.zeros(centroids.shape, np.int64)
    due = [] if len(heaps) else list(range(len(points)))
    for row in heaps.to_pylist():
        cluster = row["cluster"]
        mine = heap[cluster] = list(zip(row["gaps"], row["members"], strict=True))
        expired = []
        while mine and mine[0][0] <= drift[cluster]:
            expired.append(heappop(mine)[1])
        total[cluster] = row["total"] - points[expired].sum(axis=0)
        due += expired
    if due:
        own, near, far = nearest_two(points[due], centroids)
        gaps = drift[own] + far - near
        gaps -= _SLACK * (drift[own] + np.where(np.isinf(far), 0, far) + near)
        np.add.at(total, own, points[due])
        if len(heaps):
            for cluster, entry in zip(own.tolist(), zip(gaps.tolist(), due, strict=True), strict=True):
                heappush(heap[cluster], entry)
        else:
            for cluster, entry in zip(own.tolist(), zip(gaps.tolist(), due, strict=True), strict=True):
                heap[cluster].append(entry)
            for mine in heap:
                heapify(mine)
    used = [c for c, mine in enumerate(heap) if mine]
    return pa.table({
        "block": pa.array([vectors["block"][0].as_py()] * len(used), pa.int64()), "cluster": pa.array(used, pa.int32()),
        "gaps": pa.array([[g for g, _ in heap[c]] for c in used], pa.list_(pa.float64())),
        "members": pa.array([[m for _, m in heap[c]] for c in used], pa.list_(pa.int32())),
        "total": pa.array(total[used].tolist(), pa.list_(pa.int64()))})


def measure_block(vectors: pa.Table, heaps: pa.Table, centroids: np.ndarray) -> pa.Table:
    """Every vector of a block with its cluster and squared distance."""
    points, vectors = _points(vectors)
    own = np.zeros(len(points), np.int32)
    for row in heaps.to_pylist():
        own[row["members"]] = row["cluster"]
    return pa.table({"vec_id": vectors["vec_id"], "cluster": own, "distance": ((points - centroids[own]) ** 2).sum(axis=1)})


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Assign vectors to ``clusters`` centroids that move to the mean of their vectors ``rounds`` times.

    ``vectors`` come from ``whole_vectors``. Returns ``(assigned, centroids)``: each vector's ``cluster``
    and squared ``distance``, and each cluster's ``centroid`` with the ``cluster_inertia``, the distances summed.
    Means are rounded down; a cluster without vectors keeps its centroid. Ties go to the smaller
    number. With fewer vectors than clusters, each is a centroid.
    """
    spark = vectors.sparkSession
    centroids = first_centroids(vectors, clusters, seed)
    dealt = _deal(vectors)
    heaps = spark.createDataFrame([], _HEAPS)
    drift = np.zeros(len(centroids))
    by_block = dealt.groupBy("block")
    for step in range(rounds + 1 if len(centroids) else 0):
        both = by_block.cogroup(heaps.groupBy("block"))
        heaps = cut(both.applyInArrow(lambda v, h: rescan_block(v, h, centroids, drift), _HEAPS))
        if step == rounds:
            break
        sums = [F.sum(F.col("total")[i]) for i in range(centroids.shape[1])]
        moved = centroids.copy()
        for cluster, n, *total in heaps.groupBy("cluster").agg(F.sum(F.size("members")), *sums).collect():
            moved[cluster] = np.array(total) // n
        far = np.sqrt(((moved - centroids) ** 2).sum(axis=1).astype(float)) * (1 + _SLACK)
        # A gap shrinks by its own centroid's way and by the longest way of any other.
        others = [np.delete(far, i).max(initial=0) for i in range(len(far))]
        centroids, drift = moved, drift + far + others
    assigned = cut(by_block.cogroup(heaps.groupBy("block")).applyInArrow(
        lambda v, h: measure_block(v, h, centroids), "vec_id long, cluster int, distance long"))
    table = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    return assigned, table.join(inertia, "cluster", "left").fillna(0, ["cluster_inertia"])


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with the summed distances and a digest of its centroid."""
    assigned, centroids = cluster_vectors(whole_vectors(spark.read.parquet(table_path(root, "embeddings"))))
    inertia = centroids.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    # One row a cluster, so this side is always small.
    table = centroids.crossJoin(inertia).select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
    return assigned.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
