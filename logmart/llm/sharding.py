"""Contiguous shards of nearly equal size in bytes.

Documents stand in the order of their ids. Each one's distance in bytes from
the start of the corpus follows from the totals of the ranges before its own,
and the corpus is cut where that distance passes an equal share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Workspace
from .ordering import running_totals

SHARDS = 40
# Bytes counted for each document besides its text: its id and length in a shard file.
OVERHEAD = 16


def sharded(
    docs: DataFrame, work: Workspace, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text", overhead: int = OVERHEAD
) -> DataFrame:
    """``docs`` with its columns in a struct ``doc``, and the ``shard`` and ``slot`` of each row.

    ``size`` is the UTF-8 length of the text plus ``overhead``; a null text has
    no bytes. A document goes to the shard that holds its middle byte, so a
    shard misses its equal share by at most half a document at each end; a
    document larger than a share leaves a neighbouring shard short or empty.
    Slots count a shard's rows from 0 in order of id. Null ids come first, and
    rows that share an id are ordered by their texts. An empty table gives no rows.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("bigint").alias("size")
    # The row number parts rows that repeat both id and text, however many there are.
    rows = docs.select(
        F.struct(*docs.columns).alias("doc"), size, F.xxhash64(text).alias("text_hash"), F.monotonically_increasing_id().alias("number")
    )
    placed = running_totals(rows, [F.col("doc")[doc_id].asc(), F.col("text_hash").asc(), F.col("number").asc()], "size", work)
    middle = F.col("before").cast("decimal(28,0)") * 2 + F.col("size")
    shard = F.floor(middle * shards / (F.col("all_sizes").cast("decimal(28,0)") * 2)).cast("int")
    placed = placed.withColumn("shard", F.least(shard, F.lit(shards - 1)))
    firsts = work.keep(placed.groupBy("shard").agg(F.min("row").alias("first")), "firsts")
    return placed.join(firsts, "shard").select("doc", "size", "shard", (F.col("row") - F.col("first")).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the result of :func:`sharded` with one folder per shard; rows carry their ``slot``."""
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
