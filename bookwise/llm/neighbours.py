"""Nearest neighbours by a block matrix join with int8 products.

Queries meet all other vectors block by block. Inside a pair of blocks, vectors are
rounded to int8 with a scale of their own, and one matrix product gives all rounded
distances of a tile. By the triangle inequality the true distance differs from the
rounded one by no more than both vectors' rounding errors, which are known exactly. Only
pairs that may still be among the k nearest are computed again from the original
components, so the result is exact. Every query keeps its k best so far as a heap
across the tiles.
"""

from __future__ import annotations

from heapq import merge
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bookwise.llm.vectors import found_rows, matrix, search_in_blocks, usable_vectors
from bookwise.sources.tables import table_path

NEIGHBOURS = 10
QUERY_STEP = 100
BLOCKS = 1024, 8192  # queries and vectors that meet in one task
TILE = 2048  # vectors in one product
_EXACT = 1024  # components whose int8 products add up exactly in single precision


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes (kept as float32 for the product), their scale, and the lengths of the rounded vector and the error."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / np.where(scale > 0, scale, 1))
    near = codes * scale
    return codes.astype(np.float32), scale[:, 0], np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def nearest_in_blocks(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k nearest of ``rows`` for each query, the query's own row left out."""
    ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    if not len(ids) or not len(own):
        return found_rows([], [], [], pa.float64())
    vectors, targets = matrix(rows), matrix(queries).astype(float)
    codes, scale, length, error = _rounded(targets)
    best: list[list[tuple[float, int]]] = [[] for _ in own]
    for start in range(0, len(ids), TILE):
        tile, names = vectors[start : start + TILE].astype(float), ids[start : start + TILE]
        tile_codes, tile_scale, tile_length, tile_error = _rounded(tile)
        product = sum(
            (codes[:, i : i + _EXACT] @ tile_codes[:, i : i + _EXACT].T).astype(float) for i in range(0, codes.shape[1], _EXACT)
        )
        square = length[:, None] ** 2 + tile_length**2 - 2 * scale[:, None] * tile_scale * product
        apart = np.sqrt(np.maximum(square, 0))
        # The last term covers the rounding of the square itself.
        doubt = error[:, None] + tile_error + 1e-7 * (length[:, None] + tile_length)
        apart[own[:, None] == names] = np.inf
        highest = apart + doubt
        bar = np.partition(highest, k - 1, axis=1)[:, k - 1] if len(names) > k else np.full(len(own), np.inf)
        for i, mine in enumerate(best):
            limit = min(bar[i], mine[-1][0]) if len(mine) == k else bar[i]
            left = np.flatnonzero((apart[i] - doubt[i] <= limit) & (names != own[i]))
            exact = np.sqrt(((tile[left] - targets[i]) ** 2).sum(axis=1))
            first = np.lexsort((names[left], exact))[:k]
            new = zip(exact[first].tolist(), names[left][first].tolist(), strict=True)
            best[i] = list(islice(merge(mine, new), k))
    return found_rows(
        [q for q, mine in zip(own.tolist(), best, strict=True) for _ in mine],
        [v for mine in best for _, v in mine], [d for mine in best for d, _ in mine], pa.float64(),
    )


def nearest_neighbours(queries: DataFrame, rows: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest rows of every query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables come from ``usable_vectors``. A query is no neighbour of itself; with
    fewer than k other rows, all are returned. Ties go to the smaller id.
    """
    return search_in_blocks(queries, rows, BLOCKS, lambda q, r: nearest_in_blocks(q, r, k), "double", k)


def find_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every QUERY_STEP-th one."""
    rows = usable_vectors(spark.read.parquet(table_path(root, "embeddings")), zero=False)
    return nearest_neighbours(rows.where(f"vec_id % {QUERY_STEP} = 0"), rows)
