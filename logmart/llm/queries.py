"""One function (spark, data_dir) per job, over ``<data_dir>/<table>.parquet``.

Intermediate tables lie in the session's shared folder until the application
ends, since the returned DataFrames are read from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from ..sources.workspace import Workspace
from . import exact_copies, licences, mixing, near_copies, nearest, packing, personal_data, phrases, quality, resampling, sharding, token_files


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a classifier fitted on the labelled ones."""
    return quality.quality_scores(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 80% of their four-word shingles."""
    return near_copies.near_copies(_read(spark, data_dir, "documents"), Workspace(spark), words=4)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens."""
    return packing.pack(_read(spark, data_dir, "documents"), Workspace(spark))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector."""
    return nearest.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, Workspace(spark))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.licence_notices(_read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = mixing.mixed_copies(_read(spark, data_dir, "documents"), Workspace(spark))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents, counted, digested and listed."""
    return personal_data.personal_data_digest(_read(spark, data_dir, "documents"), Workspace(spark))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the corpus's token files, read back from them."""
    return token_files.token_file_index(_read(spark, data_dir, "documents"), Workspace(spark))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts, white space aside, and the row of each that stays."""
    return exact_copies.exact_copies(_read(spark, data_dir, "documents"), Workspace(spark))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 contiguous shards of nearly equal size in bytes."""
    placed = sharding.sharded(_read(spark, data_dir, "documents"), Workspace(spark))
    return placed.select(
        "doc.doc_id",
        "size",
        F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest two- and three-word collocations of each language."""
    return phrases.collocations(_read(spark, data_dir, "documents"), Workspace(spark))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the 5% drawn by it."""
    return resampling.resampled(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), Workspace(spark))
