"""Running totals over all rows of a table in one global order, without a single-task sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.workspace import Workspace

TOTALS = ["row", "before", "all_rows", "all_sizes"]


def running_totals(rows: DataFrame, order: list[Column], size: str, work: Workspace) -> DataFrame:
    """``rows`` with each row's place in ``order``.

    Adds ``row`` and ``before``, the number and the summed ``size`` of all
    earlier rows, and ``all_rows`` and ``all_sizes``, those of the whole
    table. Rows are split into ranges of ``order`` and summed within each
    range; the ranges' totals, one row for each, then give every range its
    start. Rows that tie in ``order`` are placed one after the other. ``size``
    is a column of whole numbers without nulls.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = before = 0
        for batch in batches:
            sizes = pc.cast(batch.column(size), pa.int64()).to_numpy(zero_copy_only=False)
            ends = before + np.cumsum(sizes)
            added = [pa.array(np.arange(row, row + len(sizes))), pa.array(ends - sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "row", "before"])
            row, before = row + len(sizes), int(ends[-1]) if len(sizes) else before

    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id())
    schema = T.StructType([*ranged.schema.fields, T.StructField("row", T.LongType()), T.StructField("before", T.LongType())])
    placed = work.keep(ranged.mapInArrow(number, schema), "ranges")
    totals = placed.groupBy("range").agg(F.count("*").alias("rows"), F.sum(size).alias("sizes"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = totals.select(
        "range",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_row"),
        F.coalesce(F.sum("sizes").over(earlier), F.lit(0)).alias("first_size"),
        F.sum("rows").over(everything).alias("all_rows"),
        F.sum("sizes").over(everything).alias("all_sizes"),
    )
    # Written first, so that Spark sees how small it is and picks the join by that.
    return placed.join(work.keep(starts, "starts"), "range").select(
        *rows.columns, (F.col("row") + F.col("first_row")).alias("row"), (F.col("before") + F.col("first_size")).alias("before"),
        "all_rows", "all_sizes",
    )
