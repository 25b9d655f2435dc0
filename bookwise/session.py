"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall clock (all times in the tables are UTC)
# and adaptive execution so shuffle sizes follow the data.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and small runs; clusters pass their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("bookwise")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset (a
    local run) does the library pick a fresh folder of its own and register it
    as the checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="bookwise-")
        sc.setCheckpointDir(path)
        return path
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A per-job folder under the shared work folder."""
    root = work_dir(spark)
    if "://" in root:
        return f"{root.rstrip('/')}/{name}"
    full = os.path.join(root, name)
    os.makedirs(full, exist_ok=True)
    return full
