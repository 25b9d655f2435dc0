"""Vector tables for searches: usable rows, and queries against all rows in a grid of blocks."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookwise.sources.store import cut


def usable_vectors(table: DataFrame, zero: bool = True) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can take part in a search.

    Left out are null ids and vectors, empty vectors, those with a null or non-finite
    component, those of another length than most, and without ``zero`` those of zeros
    only. Of several rows with one id, the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").dropna().where(finite & (F.size("embedding") > 0))
    if not zero:
        rows = rows.where(F.exists("embedding", lambda x: x != 0))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("embedding") == (length["length"] if length else 0))
    return cut(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def matrix(table: pa.Table) -> np.ndarray:
    """The embeddings of an Arrow table as rows of a matrix."""
    lists = table["embedding"].combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def search_in_blocks(queries: DataFrame, rows: DataFrame, block: tuple[int, int], search: Callable[[pa.Table, pa.Table], pa.Table],
                     score: str, k: int, largest: bool = False) -> DataFrame:
    """The ``k`` best rows of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables are dealt into blocks of about the given sizes by a hash of their id,
    and every pair of blocks meets in one task, which ``search`` reduces to k rows a
    query. A task's memory depends on the block sizes alone; ids are unique, so no
    block can grow hot. Ties go to the smaller ``vec_id``.
    """
    across, down = (max(1, ceil(t.count() / size)) for t, size in zip((queries, rows), block, strict=True))
    dealt = [
        (queries, "pmod(xxhash64(vec_id), {0})", "explode(sequence(0L, {1} - 1L))"),
        (rows, "explode(sequence(0L, {0} - 1L))", "pmod(xxhash64(vec_id), {1})"),
    ]
    # Few bytes but much work, so the number of tasks is fixed rather than left to adaptive execution.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        t.selectExpr("vec_id", "embedding", *(f"{x.format(across, down)} AS {name}" for x, name in ((a, "across"), (d, "down"))))
        .repartition(tasks, "across", "down").groupBy("across", "down")
        for t, a, d in dealt
    )
    found = left.cogroup(right).applyInArrow(search, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if largest else F.asc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def found_rows(query: list[int], vec: list[int], score: list, kind: pa.DataType) -> pa.Table:
    """The result of one pair of blocks."""
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, kind)})
