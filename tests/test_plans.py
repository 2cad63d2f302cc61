"""Physical plans: the filters and columns reach the scan, and no slow operator appears."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from logmart import jobs
from logmart.operators import events
from logmart.plans import marts
from logmart.sources import tables

from .conftest import data_root

SLOW = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark):
    path = os.path.join(data_root(), "sf0.01")
    log = tables.read_event_log(spark, tables.table_path(path, "event_log"))
    catalog = tables.read_catalog(spark, tables.table_path(path, "event_catalog"))
    return path, log, catalog


def test_day_filter_reaches_the_parquet_scan(spark, inputs):
    _, log, _ = inputs
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    text = plan(events.enrich_events(log, "2024-01-15", "2024-01-15"))
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp," in text
    assert "LessThan(event_timestamp," in text


def test_mart_plan_has_no_slow_operators(inputs):
    _, log, catalog = inputs
    rows = marts.indicator_rows(events.enrich(log, "2024-01-15", "2024-01-15"), catalog, dt.datetime(2024, 1, 16))
    text = plan(rows)
    assert not [op for op in SLOW if op in text]


def test_unused_columns_are_pruned(spark, inputs):
    path, _, _ = inputs
    text = plan(jobs.daily_active_users(spark, path))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("event_params" not in line and "app_info" not in line for line in read)


@pytest.mark.parametrize(
    "build",
    [
        lambda log: marts.mart_grain(events.enrich(log)),
        lambda log: events.session_params(events.enrich(log)),
        lambda log: events.enrich(log).select("event_date", "event_id", "params_count"),
    ],
)
def test_parameter_texts_are_not_read_for_keys_and_integers(spark, inputs, build):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    read = [line for line in plan(build(inputs[1])).splitlines() if "ReadSchema" in line]
    assert read and all("int_value" in line and "string_value" not in line for line in read)


@pytest.mark.parametrize(
    "name",
    ["daily_active_segments", "monthly_active_users", "version_adoption", "heaviest_users_daily", "platform_folded_segments", "weekly_session_totals"],
)
def test_the_log_is_scanned_once(spark, inputs, name):
    # The one scan of the log fills a table of distinct keys, which the final plan reads.
    assert "event_log.parquet" not in plan(getattr(jobs, name)(spark, inputs[0]))


READ_ONLY_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(jobs, name).__module__ == jobs.__name__
    and name not in ("first_and_last_local_dates", "event_log_dedup", "event_log_quarantine")
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_have_no_slow_operators(spark, inputs, name):
    path, _, _ = inputs
    text = plan(getattr(jobs, name)(spark, path))
    assert not [op for op in SLOW if op in text]


def test_mart_grain_combines_before_its_shuffle(inputs):
    _, log, _ = inputs
    text = plan(marts.mart_grain(events.enrich(log, "2024-01-15", "2024-01-15")))
    lines = text.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(tag" in line)
    below = "\n".join(lines[exchange:])
    assert "partial_count" in below


def test_top_users_limit_each_task_before_the_shuffle(spark, inputs):
    path, _, _ = inputs
    text = plan(jobs.heaviest_users_daily(spark, path))
    assert "WindowGroupLimit" in text
