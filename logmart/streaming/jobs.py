"""Structured Streaming jobs over a folder where log files land.

Every job reads the folder with the log's declared schema, keeps its
progress in a checkpoint folder, and writes through a sink that is safe to
replay: a replayed micro-batch rewrites exactly what it wrote the first time.
A run processes what has landed (``availableNow``) and stops; running it
again resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..functions import columns as C
from ..operators import approx, events, hygiene, quality
from ..plans import refresh
from ..sources import footers, schemas, tables
from ..sources.workspace import Workspace

USER = "user_pseudo_id"
# Layout of the deduplicated output: the log columns plus its two partition columns.
DEDUP_TABLE = T.StructType(
    schemas.EVENT_LOG.fields + [T.StructField("event_date", T.DateType()), T.StructField("batch_id", T.LongType())]
)


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log files of ``source`` in landing order.

    A landed file that lacks a declared column, or has it with another type, fails the run before it starts.
    """
    footers.check_files(spark.read.schema(schemas.EVENT_LOG).parquet(source), schemas.EVENT_LOG)
    reader = spark.readStream.schema(schemas.EVENT_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(*writers: tuple[DataStreamWriter, str]) -> None:
    """Run streams, each with its checkpoint folder, side by side until all have processed what has landed."""
    queries = []
    try:
        for writer, checkpoint in writers:
            queries.append(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def add_by_date(batch: DataFrame, batch_id: int, output: str) -> None:
    """Put the rows of a micro-batch into their local dates' folders, in files of their own.

    A batch that runs again replaces the files it wrote before and no others.
    """
    rows = tables.with_log_date(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    writer = rows.hint("rebalance", F.col(tables.LOG_DATE)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(tables.LOG_DATE, "batch_id").parquet(output)


def event_log_by_date(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep the log, as it lands, in a table with one folder per local event date.

    Late rows are added to their date, and dates without new rows keep their
    files. ``read_event_log(spark, output, start, end)`` then opens the files
    of those dates alone. The table belongs to ``checkpoint``: a stream that
    starts afresh needs a new folder.
    """
    stream = read_log_stream(spark, source, max_files_per_trigger)
    _run((stream.writeStream.foreachBatch(lambda batch, batch_id: add_by_date(batch, batch_id, output)), checkpoint))


def incremental_refresh(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    layout: str = "A",
    log: str | None = None,
) -> None:
    """Keep a mart current as log files land.

    Each micro-batch is added to a log split by local date (``log``, by
    default a folder within ``checkpoint``). Then the dates its rows fall on,
    late and far-off ones included, are rebuilt from that log and replaced in
    ``target``, so a batch reads only the dates it touches. Distinct counts
    cannot be added across batches, so nothing is kept in streaming state,
    and a batch that runs again leaves the same log and mart.
    """
    log = log or f"{checkpoint}/log"

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        add_by_date(batch, batch_id, log)
        days = [r.d for r in batch.select(C.local_date("event_timestamp").alias("d")).distinct().collect()]
        touched = tables.log_table(spark, log).read(set(days)).select(*schemas.EVENT_LOG_COLUMNS)
        refresh.refresh_dates(touched, catalog, target, days, layout=layout)

    _run((read_log_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(rebuild), checkpoint))


def event_counts_stream(stream: DataFrame) -> DataFrame:
    """Running event counts per local date, platform and event name."""
    return stream.groupBy(
        C.local_date("event_timestamp").alias("event_date"), "platform", "event_name"
    ).agg(F.count("*").cast("bigint").alias("events"))


def streaming_event_counts(spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger=None):
    """Maintain ``output`` with the current event counts of all landed rows."""
    counts = event_counts_stream(read_log_stream(spark, source, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.overwrite_table(batch, output)

    _run((counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint))


def quality_groups_stream(stream: DataFrame) -> DataFrame:
    """Running event counts per (date, platform, version, event_id, params_count).

    This is all the streaming state the quality measure needs: its size is
    bounded by the distinct groups, not by the events or users.
    """
    return (
        events.enrich(stream)
        .groupBy("event_date", "platform", "version", "event_id", "params_count")
        .agg(F.count("*").alias("n"))
    )


def streaming_log_quality(
    spark: SparkSession, source: str, catalog: DataFrame, output: str, checkpoint: str, max_files_per_trigger=None
):
    """Maintain ``output`` with log quality per segment (each event counted once) as rows land.

    Each batch receives the complete group counts and applies the same
    catalogue test as the batch measure; an empty catalogue gives no rows.
    """
    groups = quality_groups_stream(read_log_stream(spark, source, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.overwrite_table(quality.log_quality(batch, catalog, count_mode="events", weight="n"), output)

    _run((groups.writeStream.outputMode("complete").foreachBatch(publish), checkpoint))


def streaming_approx_daily_users(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger=None
):
    """Maintain ``output`` with estimated distinct users per local date.

    The streaming state is one HLL sketch per date, a few kilobytes each,
    whatever the number of users.
    """
    stream = read_log_stream(spark, source, max_files_per_trigger)
    sketches = stream.groupBy(C.local_date("event_timestamp").alias("event_date")).agg(
        F.hll_sketch_agg(USER, approx.LG_CONFIG_K).alias("users_sketch")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        users = F.hll_sketch_estimate("users_sketch").cast("bigint").alias("approx_daily_active_user")
        tables.overwrite_table(batch.select("event_date", users), output)

    _run((sketches.writeStream.outputMode("complete").foreachBatch(publish), checkpoint))


# Rows landing more than this long after their event time go to the late table.
LATE_AFTER = dt.timedelta(hours=48)


def lateness_hours() -> F.Column:
    return (F.unix_micros("ingested_at") - F.unix_micros("event_timestamp")) / F.lit(3_600_000_000.0)


def streaming_late_split(
    spark: SparkSession,
    source: str,
    late_output: str,
    on_time_output: str,
    checkpoint: str,
    max_files_per_trigger=None,
):
    """Route rows landing over 48 hours after their event time to a late table.

    Two file-sink queries over the same stream, run at the same time: the file sink records each
    batch's files in its own log, so a replayed batch is written once.
    """
    stream = read_log_stream(spark, source, max_files_per_trigger).withColumn("lateness_hours", lateness_hours())
    is_late = F.col("lateness_hours") > F.lit(LATE_AFTER.total_seconds() / 3600.0)
    late = stream.where(is_late)
    on_time = stream.where(~is_late | F.col("lateness_hours").isNull()).drop("lateness_hours")
    _run(
        (late.writeStream.format("parquet").option("path", late_output), f"{checkpoint}/late"),
        (on_time.writeStream.format("parquet").option("path", on_time_output), f"{checkpoint}/on_time"),
    )


def streaming_event_dedup(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger=None
):
    """Append each distinct event once to ``output`` as log files land.

    The output table itself is the memory of events already passed: a batch
    keeps, per event, its earliest landing time, then drops events already in
    ``output`` (looking only at the dates the batch touches, since copies of
    an event share its date). Only events whose fingerprint occurs again, in
    the batch or in ``output``, are compared in full. Batches land in their
    own partition, so a replayed batch overwrites its own rows and compares
    only with earlier batches.
    """
    identity = schemas.EVENT_IDENTITY

    def append_new(batch: DataFrame, batch_id: int) -> None:
        days = [r.d for r in batch.select(C.local_date("event_timestamp").alias("d")).distinct().collect()]
        if not days:
            return
        seen = _existing_events(spark, output, days, batch_id)
        with Workspace(batch.sparkSession) as work:
            repeated = hygiene.repeated_fingerprints(work, *[rows for rows in (batch, seen) if rows is not None])
            repeats, single = hygiene.split_repeats(batch, repeated)
            fresh = repeats.groupBy(*identity).agg(F.min("ingested_at").alias("ingested_at"))
            if seen is not None:
                passed, _ = hygiene.split_repeats(seen, repeated)
                cond = F.lit(True)
                for c in identity:
                    cond = cond & fresh[c].eqNullSafe(passed[c])
                fresh = fresh.join(passed, cond, "left_anti")
            if single is not None:
                fresh = fresh.unionByName(single)
            dated = fresh.select(
                *schemas.EVENT_LOG_COLUMNS,
                C.local_date("event_timestamp").alias("event_date"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            writer = dated.hint("rebalance", F.col("event_date")).write.mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_id").parquet(output)

    _run((read_log_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(append_new), checkpoint))


def _existing_events(spark: SparkSession, output: str, days: list, batch_id: int) -> DataFrame | None:
    """Events passed by earlier batches on the given local dates (other dates' folders are not read)."""
    existing = tables.read_if_written(spark, DEDUP_TABLE, output)
    if existing is None:
        return None
    return existing.where(F.col("event_date").isin(days) & (F.col("batch_id") < batch_id)).select(*schemas.EVENT_IDENTITY)


def read_dedup_output(spark: SparkSession, output: str) -> DataFrame:
    """The deduplicated events written by :func:`streaming_event_dedup`."""
    return spark.read.schema(DEDUP_TABLE).parquet(output).select(*schemas.EVENT_LOG_COLUMNS)
