"""Declared schemas and readers for the capture tables.

Schemas are declared rather than inferred so that a drifted file fails at read
time and Catalyst can prune nested fields of the level lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEVEL = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
])
LEVELS = T.ArrayType(LEVEL)

BAR_PRICES = [
    "open_bid", "high_bid", "low_bid", "close_bid",
    "open_ask", "high_ask", "low_ask", "close_ask",
]
GRADIENTS = [f"density_gradient_{s}_{s + 10}" for s in range(0, 60, 10)]
# The numeric bar columns that quality checks and pct_change cover, in order.
BAR_NUMERIC = ["total_ticks", "meaningful_ticks", "meaningful_ratio"] + BAR_PRICES + GRADIENTS

SCHEMAS: dict[str, T.StructType] = {
    "instruments": T.StructType([
        T.StructField("instrument", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("pip_size", T.DoubleType()),
        T.StructField("point_size", T.DoubleType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("base_ccy", T.StringType()),
        T.StructField("quote_ccy", T.StringType()),
    ]),
    "feeds": T.StructType([
        T.StructField("feed_id", T.LongType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("levels", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("stopped_at", T.TimestampType()),
    ]),
    "depth_snapshots": T.StructType([
        T.StructField("instrument", T.StringType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_time", T.TimestampType()),
        T.StructField("bids", LEVELS),
        T.StructField("asks", LEVELS),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "deliveries": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]),
    "minute_bars": T.StructType(
        [
            T.StructField("instrument", T.StringType()),
            T.StructField("feed_id", T.LongType()),
            T.StructField("minute", T.TimestampType()),
            T.StructField("total_ticks", T.LongType()),
            T.StructField("meaningful_ticks", T.LongType()),
            T.StructField("meaningful_ratio", T.DoubleType()),
        ]
        + [T.StructField(c, T.DoubleType()) for c in BAR_PRICES + GRADIENTS]
    ),
    "predictions": T.StructType([
        T.StructField("strategy", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("open_bid", T.DoubleType()),
        T.StructField("open_ask", T.DoubleType()),
        T.StructField("close_bid", T.DoubleType()),
        T.StructField("close_ask", T.DoubleType()),
    ]),
}


SCHEMAS["pair_bars"] = T.StructType([f for f in SCHEMAS["minute_bars"].fields if f.name != "feed_id"])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one capture table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "depth_snapshots")


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "minute_bars")


def read_pair_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pair_bars")


def read_instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments")


def read_feeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feeds")


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deliveries")


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "predictions")
