"""Reading the inputs and writing logs and marts.

Every table is given as a path or as the name of a catalog table. Written
logs and marts are partitioned by local date, so a date filter opens that
date's files alone, and jobs that replace different dates never touch each
other's files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Container

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from . import footers, schemas
from .dated import DatedTable, DateRange, is_path
from .workspace import Workspace

# Partition column of written logs: the local date of the event.
LOG_DATE = "local_date"
LOG_TABLE = T.StructType([*schemas.EVENT_LOG.fields, T.StructField(LOG_DATE, T.DateType())])
MART_DATE = "event_date"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from the table at a path or known by name."""
    rows = spark.read.schema(schema).parquet(source) if is_path(source) else spark.table(source)
    return rows.select(*schema.fieldNames())


def log_table(spark: SparkSession, target: str) -> DatedTable:
    """The log partitioned by local date at ``target``, as :func:`write_log` writes it."""
    return DatedTable(spark, target, LOG_TABLE, LOG_DATE, large=True)


def mart_table(spark: SparkSession, target: str, layout: str = "A") -> DatedTable:
    return DatedTable(spark, target, schemas.MART_SCHEMAS[layout], MART_DATE)


def read_event_log(
    spark: SparkSession, source: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Read the event log with its declared schema.

    A file that lacks a declared column, or has it with another type, fails
    the read; the footers of all files that would be read are checked. In a
    log written by :func:`write_log`, ``start`` and ``end`` select local dates
    by their partitions, and no others are listed; elsewhere they filter on
    event time.
    """
    days = DateRange(C.to_date(start or dt.date.min), C.to_date(end or dt.date.max))
    dated = log_table(spark, source)
    if not is_path(source):
        log = spark.table(source)
        footers.check_columns(log.schema, schemas.EVENT_LOG, source)
        by_date = LOG_DATE in log.columns
    else:
        by_date = bool(dated.dates())
        log = dated.read(days) if by_date else spark.read.schema(schemas.EVENT_LOG).parquet(source)
        footers.check_files(log, schemas.EVENT_LOG)
    if by_date and start is not None:
        log = log.where(F.col(LOG_DATE) >= F.lit(days.start))
    if by_date and end is not None:
        log = log.where(F.col(LOG_DATE) <= F.lit(days.end))
    within = C.local_days_predicate("event_timestamp", start, end)
    return (log if within is None else log.where(within)).select(*schemas.EVENT_LOG_COLUMNS)


def with_log_date(rows: DataFrame) -> DataFrame:
    """Log rows with the date that partitions written logs."""
    return rows.select(*schemas.EVENT_LOG_COLUMNS).withColumn(LOG_DATE, C.local_date("event_timestamp"))


def write_log(rows: DataFrame, path: str) -> None:
    """Write log rows as one folder per local event date, sorted by event time.

    Rows are brought together by date first, in partitions that Spark merges
    or splits by size, so a date has few files whatever the number of tasks.
    """
    by_date = with_log_date(rows).hint("rebalance", F.col(LOG_DATE)).sortWithinPartitions(LOG_DATE, "event_timestamp")
    by_date.write.mode("overwrite").partitionBy(LOG_DATE).parquet(path)


def read_catalog(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, schemas.EVENT_CATALOG)


def read_mart(spark: SparkSession, source: str, layout: str = "A") -> DataFrame:
    """Read a mart (or a single file of mart rows) in load column order."""
    return read_table(spark, source, schemas.MART_SCHEMAS[layout])


def read_if_written(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def work_dir(spark: SparkSession) -> str:
    """A fresh folder in the shared storage of this session, removed when the application ends."""
    return Workspace(spark).path


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared storage and cut its lineage; removed when the application ends."""
    return Workspace(df.sparkSession).keep(df)


def replace_dates(rows: DataFrame, target: str, days: Container[dt.date], layout: str = "A") -> DataFrame:
    """Make ``rows``, which must lie on ``days``, all that a mart holds of them; return the rows as written.

    A failed job keeps the old rows, a rerun leaves one copy, and other dates
    are neither read nor written. Dates without new rows end with no rows.
    """
    spark = rows.sparkSession
    return mart_table(spark, target, layout).replace(rows, days, Workspace(spark))


def write_mart(rows: DataFrame, target: str, layout: str = "A", mode: str = "append") -> None:
    """Write mart rows into their dates' partitions, columns bound by name."""
    mart_table(rows.sparkSession, target, layout).write(rows.select(*schemas.MART_SCHEMAS[layout].fieldNames()), mode)


def rewrite_dates(rows: DataFrame, target: str, layout: str = "A") -> None:
    """Replace the dates that ``rows`` covers with exactly ``rows``, which may be read from them."""
    write_mart(checkpointed(rows), target, layout, mode="overwrite")


def append_rows(rows: DataFrame, target: str, layout: str = "A") -> None:
    """Append mart rows by name."""
    write_mart(rows, target, layout)


def overwrite_table(rows: DataFrame, target: str) -> None:
    """Replace a whole unpartitioned table, at a path or known by name.

    The rows are computed and kept aside before the old table is touched, so a
    run that fails leaves it as it was; no old copy stays. The new columns
    take the place of the old ones, whatever those were.
    """
    with Workspace(rows.sparkSession) as work:
        writer = work.keep(rows, "rows").write.mode("overwrite")
        if is_path(target):
            writer.parquet(target)
        else:
            writer.format("parquet").saveAsTable(target)
