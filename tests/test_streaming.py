"""Streaming jobs: final results equal the batch jobs, whatever the batch cuts.

The log is landed as files in ``ingested_at`` order; a run processes what has
landed and stops, and a later run with the same checkpoint resumes.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logmart import jobs
from logmart.operators import events
from logmart.plans import marts
from logmart.sources import tables
from logmart.streaming import jobs as streams

from .compare import assert_same_rows
from .conftest import data_root

PARTS = 3


@pytest.fixture(scope="module")
def path():
    return os.path.join(data_root(), "sf0.001")


def land(spark, path, landing, parts):
    """Write the log as files landing in ``ingested_at`` order, one file per slice."""
    log = tables.read_event_log(spark, tables.table_path(path, "event_log"))
    ranked = log.withColumn("slice", F.ntile(PARTS).over(Window.orderBy("ingested_at")))
    for i in parts:
        ranked.where(F.col("slice") == i + 1).drop("slice").coalesce(1).write.mode("append").parquet(landing)


def test_incremental_refresh_equals_full_rebuild_after_restart(spark, path, scratch):
    landing, target, ck = scratch + "/landing", scratch + "/mart", scratch + "/ck"
    catalog = tables.read_catalog(spark, tables.table_path(path, "event_catalog"))
    tables.write_mart(tables.read_mart(spark, tables.table_path(path, "indicator_mart")), target)
    land(spark, path, landing, [0, 1])
    streams.incremental_refresh(spark, landing, catalog, target, ck, max_files_per_trigger=1)
    land(spark, path, landing, [2])
    streams.incremental_refresh(spark, landing, catalog, target, ck, max_files_per_trigger=1)
    log = tables.read_event_log(spark, tables.table_path(path, "event_log"))
    want = marts.indicator_rows(events.enrich(log), catalog, marts.dt.datetime(2024, 1, 1))
    dates = events.with_event_date(log).select("event_date").distinct()
    got = tables.read_mart(spark, target).join(dates, "event_date", "left_semi").select(*want.columns)
    assert_same_rows(got.collect(), want.collect(), drop_last=True)
    # Dates without events keep what the mart held before.
    stored = tables.read_mart(spark, tables.table_path(path, "indicator_mart")).join(dates, "event_date", "left_anti")
    kept = tables.read_mart(spark, target).join(dates, "event_date", "left_anti")
    assert_same_rows(kept.collect(), stored.collect())
    # Replaying every batch from scratch leaves the same mart.
    before = tables.read_mart(spark, target).collect()
    streams.incremental_refresh(spark, landing, catalog, target, scratch + "/ck2")
    assert_same_rows(tables.read_mart(spark, target).collect(), before, drop_last=True)


def test_log_by_date_keeps_every_row_and_leaves_other_dates_alone(spark, path, scratch):
    landing, out, ck = scratch + "/landing", scratch + "/by_date", scratch + "/ck"
    land(spark, path, landing, [0, 1])
    streams.event_log_by_date(spark, landing, out, ck, max_files_per_trigger=1)
    before = {str(f): f.stat().st_mtime_ns for f in Path(out).rglob("*.parquet")}
    land(spark, path, landing, [2])
    streams.event_log_by_date(spark, landing, out, ck)
    after = {str(f): f.stat().st_mtime_ns for f in Path(out).rglob("*.parquet")}
    assert before.items() < after.items()
    log = tables.read_event_log(spark, tables.table_path(path, "event_log"))
    assert_same_rows(tables.log_table(spark, out).read().collect(), tables.with_log_date(log).collect())
    # A batch that runs again after a stop replaces its own rows.
    again = log.orderBy("ingested_at").limit(40)
    streams.add_by_date(again, 7, out)
    streams.add_by_date(again, 7, out)
    assert tables.log_table(spark, out).read().count() == log.count() + 40
    day = tables.read_event_log(spark, out, "2024-01-15", "2024-01-15")
    assert day.inputFiles() and all("local_date=2024-01-15" in f for f in day.inputFiles())


def test_streaming_counts_quality_and_users(spark, path, scratch):
    landing = scratch + "/landing"
    land(spark, path, landing, range(PARTS))
    catalog = tables.read_catalog(spark, tables.table_path(path, "event_catalog"))
    streams.streaming_event_counts(spark, landing, scratch + "/counts", scratch + "/ck1", max_files_per_trigger=1)
    want = jobs.event_name_daily_counts(spark, path).drop("users")
    assert_same_rows(spark.read.parquet(scratch + "/counts").collect(), want.collect())

    streams.streaming_log_quality(spark, landing, catalog, scratch + "/q", scratch + "/ck2", max_files_per_trigger=1)
    assert_same_rows(spark.read.parquet(scratch + "/q").collect(), jobs.log_quality_by_event(spark, path).collect())

    streams.streaming_approx_daily_users(spark, landing, scratch + "/u", scratch + "/ck3", max_files_per_trigger=1)
    exact = {r.event_date: r.daily_active_user for r in jobs.daily_active_users(spark, path).collect()}
    approx = {r.event_date: r.approx_daily_active_user for r in spark.read.parquet(scratch + "/u").collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.1 * max(exact[d], 1) for d in exact)


def test_streaming_dedup_and_late_split(spark, path, scratch):
    landing = scratch + "/landing"
    land(spark, path, landing, [0])
    streams.streaming_event_dedup(spark, landing, scratch + "/clean", scratch + "/ck1", max_files_per_trigger=1)
    land(spark, path, landing, [1, 2])
    streams.streaming_event_dedup(spark, landing, scratch + "/clean", scratch + "/ck1", max_files_per_trigger=1)
    got = streams.read_dedup_output(spark, scratch + "/clean")
    want = jobs.event_log_dedup(spark, path, output=scratch + "/batch_dedup")
    assert_same_rows(got.collect(), want.collect())

    streams.streaming_late_split(spark, landing, scratch + "/late", scratch + "/on_time", scratch + "/ck2")
    late = spark.read.parquet(scratch + "/late")
    on_time = spark.read.parquet(scratch + "/on_time")
    log = tables.read_event_log(spark, tables.table_path(path, "event_log"))
    assert late.where("lateness_hours <= 48").count() == 0
    assert_same_rows(late.drop("lateness_hours").unionByName(on_time).collect(), log.collect())


def test_running_counts_resume_after_a_stop(spark, path, scratch):
    landing, out, ck = scratch + "/landing", scratch + "/counts", scratch + "/ck"
    land(spark, path, landing, [0])
    streams.streaming_event_counts(spark, landing, out, ck)
    land(spark, path, landing, [1, 2])
    streams.streaming_event_counts(spark, landing, out, ck, max_files_per_trigger=1)
    want = jobs.event_name_daily_counts(spark, path).drop("users")
    assert_same_rows(spark.read.parquet(out).collect(), want.collect())


def test_a_landed_file_without_a_column_fails_the_run(spark, path, scratch):
    # The second file is made up to lack a column.
    landing = scratch + "/landing"
    land(spark, path, landing, [0])
    spark.read.parquet(landing).drop("ingested_at").limit(5).coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(ValueError, match="ingested_at is missing"):
        streams.streaming_event_counts(spark, landing, scratch + "/counts", scratch + "/ck")


def test_streams_of_one_job_run_side_by_side():
    done = []

    class Stream:
        """Stands in for a stream writer and its query, and notes what is called."""

        def option(self, *_):
            return self

        def trigger(self, **_):
            return self

        def start(self):
            done.append("start")
            return self

        def awaitTermination(self):
            done.append("await")

        def stop(self):
            done.append("stop")

    streams._run((Stream(), "a"), (Stream(), "b"))
    assert done == ["start", "start", "await", "await", "stop", "stop"]
