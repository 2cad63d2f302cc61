"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmart.llm import exact_copies, mixing, near_copies, packing, quality
from logmart.sources.tables import table_path
from logmart.sources.workspace import Workspace


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs, Workspace(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs, Workspace(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned until sources have their target sizes."""
    return mixing.mix(docs, Workspace(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return packing.pack(docs, Workspace(spark))


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    work = Workspace(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
