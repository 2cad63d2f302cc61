"""Readers enforce the declared schema; mart folders round-trip by name."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logmart.sources import schemas, tables
from logmart.sources.dated import DateRange


@pytest.mark.parametrize("change", ["missing", "retyped"])
def test_incompatible_log_file_fails_the_read(spark, scratch, change):
    # A made-up file that lacks a column, or has it as text.
    log = spark.createDataFrame([], schemas.EVENT_LOG)
    log = log.drop("ingested_at") if change == "missing" else log.withColumn("ingested_at", F.lit(""))
    log.write.parquet(scratch + "/bad")
    with pytest.raises(ValueError, match="ingested_at"):
        tables.read_event_log(spark, scratch + "/bad")


@pytest.mark.parametrize("by_date", [False, True])
def test_every_file_of_a_log_is_checked(spark, scratch, by_date):
    # Made-up logs whose second file lacks a column.
    start = dt.datetime(2024, 1, 1, 3, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(start, "e", "u", "iOS", None, None, start)], schemas.EVENT_LOG).coalesce(1)
    folders = [f"{scratch}/log/{tables.LOG_DATE}=2024-01-0{i}" if by_date else f"{scratch}/log" for i in (1, 2)]
    log.write.parquet(folders[0])
    log.write.mode("append").parquet(folders[0])
    assert tables.read_event_log(spark, scratch + "/log").count() == 2
    log.drop("ingested_at").write.mode("append").parquet(folders[1])
    with pytest.raises(ValueError, match="ingested_at is missing"):
        tables.read_event_log(spark, scratch + "/log")


def test_one_day_of_a_written_log_opens_that_day_alone(spark, scratch):
    start = dt.datetime(2024, 1, 1, 3, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(days=i % 5), "e", f"u{i}", "iOS", None, None, start) for i in range(50)]
    tables.write_log(spark.createDataFrame(rows, schemas.EVENT_LOG), scratch + "/log")
    day = tables.read_event_log(spark, scratch + "/log", "2024-01-02", "2024-01-02")
    opened = {r.f for r in day.select(F.input_file_name().alias("f")).collect()}
    assert day.count() == 10 and len(opened) == 1 and "local_date=2024-01-02" in opened.pop()
    assert "PartitionFilters: [isnotnull(local_date" in day._jdf.queryExecution().toString()


def test_failed_overwrite_keeps_the_old_table(spark, scratch):
    tables.overwrite_table(spark.range(3), scratch + "/t")
    with pytest.raises(Exception, match="made up"):
        tables.overwrite_table(spark.range(2).select(F.raise_error(F.lit("made up")).cast("bigint").alias("id")), scratch + "/t")
    assert spark.read.parquet(scratch + "/t").count() == 3
    tables.overwrite_table(spark.range(1), scratch + "/t")
    assert spark.read.parquet(scratch + "/t").count() == 1
    assert os.listdir(scratch) == ["t"]


def test_mart_round_trip_keeps_column_order(spark, scratch):
    row = (2024, 2, 1, dt.date(2024, 1, 15), "iOS", "1.0", 3, 2, 8, 3, 0.38, 38.0, 4, 4, dt.datetime(2024, 1, 16))
    df = spark.createDataFrame([row], schemas.INDICATOR_MART)
    tables.write_mart(df.select(*reversed(df.columns)), scratch + "/mart")
    back = tables.read_mart(spark, scratch + "/mart")
    assert back.columns == schemas.INDICATOR_MART_COLUMNS
    assert tuple(back.first()) == row


def test_replace_dates_only_touches_selected_dates(spark, scratch):
    base = (2024, 2, 1, dt.date(2024, 1, 15), "iOS", "1.0", 3, 2, 8, 3, 0.38, 38.0, 4, 4, dt.datetime(2024, 1, 16))
    rows = [base[:3] + (dt.date(2024, 1, d),) + base[4:] for d in (14, 15, 16)] + [
        base[:3] + (dt.date(2024, 2, 1),) + base[4:]
    ]
    target = scratch + "/mart"
    tables.write_mart(spark.createDataFrame(rows, schemas.INDICATOR_MART), target)
    new = spark.createDataFrame([base[:4] + ("Web",) + base[5:]], schemas.INDICATOR_MART)
    tables.replace_dates(new, target, DateRange(dt.date(2024, 1, 15), dt.date(2024, 2, 1)))
    got = sorted((r.event_date, r.platform) for r in tables.read_mart(spark, target).collect())
    assert got == [(dt.date(2024, 1, 14), "iOS"), (dt.date(2024, 1, 15), "Web")]
