"""The nightly run: both indicator marts and the catalogue snapshot, on tables known by name."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources import schemas, tables
from . import refresh


@dataclass(frozen=True)
class NightlyTables:
    """Names of the tables that a nightly run reads and writes; a database name may qualify them."""

    log: str = "event_log"
    catalog: str = "event_catalog"
    indicator_mart: str = "indicator_mart"
    user_indicator_mart: str = "user_indicator_mart"
    snapshot: str = "event_schema"


def nightly_run(
    spark: SparkSession, run_date: dt.date | str, names: NightlyTables = NightlyTables(), loaded_at: dt.datetime | None = None
) -> None:
    """Replace ``run_date`` in the indicator mart, the day before in the user mart, and the whole snapshot.

    Marts are partitioned by ``event_date``; a missing one is created. The
    steps follow one another, so a failure leaves the later tables as they
    were, and running the night again changes nothing but load times.
    """
    day = C.to_date(run_date)
    catalog = tables.read_catalog(spark, names.catalog)
    for target, lag_days, layout in ((names.indicator_mart, 0, "A"), (names.user_indicator_mart, 1, "B")):
        processed = day - dt.timedelta(days=lag_days)
        log = tables.read_event_log(spark, names.log, processed, processed)
        refresh.refresh_day(log, catalog, target, day, lag_days, layout, loaded_at=loaded_at)
    refresh.snapshot_table(spark.table(names.catalog), names.snapshot)


def both_marts(spark: SparkSession, names: NightlyTables = NightlyTables()) -> DataFrame:
    """All stored rows of both marts, told apart by ``mart``; the user mart has no ``year``."""
    first = tables.read_mart(spark, names.indicator_mart, "A").select(F.lit("indicator_mart").alias("mart"), "*")
    second = tables.read_mart(spark, names.user_indicator_mart, "B").withColumn("year", F.lit(None).cast("bigint"))
    return first.unionByName(second.select(F.lit("user_indicator_mart").alias("mart"), *schemas.INDICATOR_MART_COLUMNS))
