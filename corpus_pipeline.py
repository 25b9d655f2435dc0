"""From raw documents to sampled token sequences: the stages of a training corpus, in order.

Each stage works on what the one before it kept. Stages are written as Parquet under
the session's shared checkpoint folder and read back, so a lost executor repeats its
own tasks only, and a run can be inspected between stages.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bookwise.llm import language, mixing, quality, segmentation, simhash
from bookwise.session import job_dir
from bookwise.sources.tables import table_path

# Rows that a Python worker gets at once. Documents are long, and the workers live through all stages.
BATCH_ROWS = 1000


def _bounded(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; a missing ``lang`` is filled in."""
    _bounded(spark)
    return language.keep_identified(docs, language.fit_profiles(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resampling towards the good labelled ones keeps."""
    _bounded(spark)
    return quality.keep_drawn(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    _bounded(spark)
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in shuffled shards."""
    return mixing.write_order(docs)


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of every document of the mix."""
    _bounded(spark)
    return segmentation.sample_segmentations(docs, segmentation.default_vocabulary())


STAGES = [
    ("language ID", identify_languages),
    ("quality classifier", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("segmentation", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir`` and return the last one's rows."""
    folder = job_dir(spark, f"corpus-{uuid4().hex}")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
