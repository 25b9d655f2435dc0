"""Writing and re-reading stored tables: ticks, bars, verdicts, scalers, datasets.

Writes go through Spark's commit protocol, so a lost executor only retries its
tasks. Partitioned tables are replaced per partition (dynamic overwrite), so a
rerun replaces the days it covers and leaves the others untouched.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of one partition together, so it gets few files; adaptive execution divides partitions that are large."""
    return df.hint("rebalance", *partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Write ``df`` replacing only the partitions it contains; returns the stored table."""
    _gathered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)
    # Its schema is known, so a table without a single row can be read too.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append ``df``; files already there stay as they are."""
    _gathered(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def state_of(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of everything in a folder, so results can be tied to their input's content."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        (f.getPath().getName(), fs.getContentSummary(f.getPath()).getLength(), f.getModificationTime()) for f in fs.listStatus(folder)
    )


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage.

    Used for stages read several times (fit, then apply) so they are computed
    once and survive executor loss without recomputing the whole lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's shared checkpoint folder and continue from the saved copy.

    For intermediate results read more than once within one plan: they are
    computed once, and a lost executor recomputes nothing before the cut.
    """
    from bookwise.session import work_dir

    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_scaler(params: DataFrame, path: str) -> None:
    params.coalesce(1).write.mode("overwrite").parquet(path)


def load_scaler(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def dataset_path(root: str, stage: str, split: str | None, fingerprint: str) -> str:
    """Stored stage location keyed by its input and parameter fingerprint, so stale data is never reused."""
    parts = [root, stage, fingerprint] + ([split] if split else [])
    return os.path.join(*parts) if "://" not in root else "/".join(p.strip("/") for p in parts)


def reuse_or_store(build: Callable[[], DataFrame], spark: SparkSession, path: str) -> DataFrame:
    """The stage stored at ``path``; it is built and written only if no complete one is there."""
    if _exists(spark, os.path.join(path, "_SUCCESS")):
        return spark.read.parquet(path)
    return materialize(build(), path)
