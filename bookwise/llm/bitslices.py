"""Exact top-k inner products on a bit-sliced index.

Every component is scaled to an integer, and bit b of component j of all vectors in a
block is one bitmap, a slice. An inner product with a query is then a sum of slices,
each standing for a power of two: adders of three bitmaps at a time (and, or, xor)
reduce them to the slices of all scores at once. The k largest scores are found from
the most significant slice downward: rows with the bit beat rows without it. What is
left at the end are rows that tie for the last places, and the smallest ids take
them. No score is ever computed for a single row until it has won.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.llm.vectors import found_rows, matrix, search_in_blocks, usable_vectors
from bookwise.sources.tables import table_path

TOP = 5
QUERY_STEP = 50
SCALE = 256
BLOCKS = 128, 32768  # queries and vectors that meet in one task
LARGEST = 1 << 61  # scaled components are held to this size, so that their differences fit 64 bits


class BitSlices:
    """The slices of a block of integer vectors, whose rows are in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, vectors = ids[order], vectors[order]
        self.lowest = vectors.min(axis=0)
        above = vectors - self.lowest
        self.bits = [int(x).bit_length() for x in above.max(axis=0)]
        self.slices = [[self._bitmap(above[:, j] >> b & 1) for b in range(n)] for j, n in enumerate(self.bits)]
        self.rows = self._bitmap(np.ones(len(ids), np.int64))

    @staticmethod
    def _bitmap(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(np.uint8), bitorder="little")
        return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The slices of all inner products, lowest bit first, and what must be added to each."""
        columns: list[list[np.ndarray]] = []
        shift = int(sum(int(q) * int(low) for q, low in zip(query, self.lowest, strict=True)))
        for q, bits, slices in zip(query.tolist(), self.bits, self.slices, strict=True):
            if q < 0:  # -q * (top - x) instead of q * x, so that nothing is ever subtracted
                shift += q * ((1 << bits) - 1)
                slices = [s ^ self.rows for s in slices]
            for power in range(abs(q).bit_length()):
                if abs(q) >> power & 1:
                    columns += [[] for _ in range(power + bits - len(columns))]
                    for b, s in enumerate(slices):
                        columns[power + b].append(s)
        total = []
        for n, column in enumerate(columns):
            if n + 1 == len(columns) and len(column) > 1:
                columns.append([])
            while len(column) > 1:
                a, b, c = column.pop(), column.pop(), column.pop() if column else None
                odd, both = a ^ b, a & b
                columns[n + 1].append(both if c is None else both | odd & c)
                column.append(odd if c is None else odd ^ c)
            total.append(column[0] if column else np.zeros_like(self.rows))
        return total, shift

    def top(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """Ids and scores of the k largest inner products, the row ``own`` left out."""
        slices, shift = self.scores(query)
        sure, maybe = np.zeros_like(self.rows), self.rows.copy()
        at = int(np.searchsorted(self.ids, own))
        if at < len(self.ids) and self.ids[at] == own:
            maybe[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
        won = 0
        for s in reversed(slices):
            higher = maybe & s
            n = int(np.bitwise_count(higher).sum())
            if won + n > k:
                maybe = higher
            else:
                sure, maybe, won = sure | higher, maybe & ~s, won + n
                if won == k:
                    break
        places = [*self._places(sure), *self._places(maybe)[: k - won]]
        return [(int(self.ids[p]), shift + sum((int(s[p // 64]) >> p % 64 & 1) << b for b, s in enumerate(slices))) for p in places]

    @staticmethod
    def _places(bitmap: np.ndarray) -> list[int]:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little")).tolist()


def top_in_blocks(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k largest inner products of each query with the rows of one block; one beyond 64 bits becomes the nearest that fits."""
    if not len(queries) or not len(rows):
        return found_rows([], [], [], pa.int64())
    index = BitSlices(rows["vec_id"].to_numpy(), matrix(rows))
    own = queries["vec_id"].to_pylist()
    found = [(q, *hit) for q, vector in zip(own, matrix(queries), strict=True) for hit in index.top(vector, q, k)]
    return found_rows([f[0] for f in found], [f[1] for f in found], [min(max(f[2], -(1 << 63)), (1 << 63) - 1) for f in found], pa.int64())


def scaled_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """The embeddings with every component x as the integer floor(scale * x), held to LARGEST."""
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(
        F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return rows.select("vec_id", whole.alias("embedding"))


def largest_products(queries: DataFrame, rows: DataFrame, k: int = TOP) -> DataFrame:
    """The k largest inner products of every query with other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold integer vectors, one row per id. With fewer than k other rows, all
    are returned. Ties go to the smaller id.
    """
    return search_in_blocks(queries, rows, BLOCKS, lambda q, r: top_in_blocks(q, r, k), "long", k, largest=True)


def find_largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every QUERY_STEP-th vector."""
    rows = scaled_vectors(usable_vectors(spark.read.parquet(table_path(root, "embeddings"))))
    return largest_products(rows.where(f"vec_id % {QUERY_STEP} = 0"), rows)
