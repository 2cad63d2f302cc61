"""Forecasts are checked on held-out dates; anomaly flags on an injected spike."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logmart.operators import events, forecast
from logmart.sources import schemas, tables

from .conftest import data_root


@pytest.fixture(scope="module")
def dated(spark):
    path = os.path.join(data_root(), "sf0.1")
    return events.with_event_date(tables.read_event_log(spark, tables.table_path(path, "event_log")))


def test_forecast_beats_last_week_on_held_out_fortnight(dated):
    actual = forecast.daily_platform_users(dated).cache()
    last = forecast.last_complete_date(actual).first().last_date
    cut = last - dt.timedelta(days=14)
    found = forecast.dau_forecast(dated, horizon_days=14, train_until=cut).collect()
    users = {(r.platform, r.event_date): r.dau for r in actual.collect()}
    assert {r.platform for r in found} == {p for p, day in users if day <= cut}
    ours = naive = 0
    for r in found:
        real = users.get((r.platform, r.forecast_date), 0)
        week_before = r.forecast_date - dt.timedelta(days=7 if r.forecast_date <= cut + dt.timedelta(days=7) else 14)
        ours += abs(r.dau_forecast - real)
        naive += abs(users.get((r.platform, week_before), 0) - real)
    assert ours < naive


def test_forecast_shape(dated):
    fc = forecast.dau_forecast(dated, horizon_days=7).collect()
    assert fc and all(r.dau_lower <= r.dau_forecast <= r.dau_upper for r in fc)
    per_platform = {}
    for r in fc:
        per_platform.setdefault(r.platform, []).append(r.forecast_date)
    assert all(len(v) == 7 and len(set(v)) == 7 for v in per_platform.values())


def test_anomaly_flags_injected_spike(spark):
    catalog = spark.createDataFrame([(1, "a", "event_id,x", dt.datetime(2024, 1, 1))], schemas.EVENT_CATALOG)
    rows = []
    start = dt.datetime(2024, 1, 1, 3, tzinfo=dt.timezone.utc)
    for day in range(40):
        t = start + dt.timedelta(days=day)
        for i in range(50):
            # Made-up events: one wrong event in ten, and all wrong on day 35.
            wrong = day == 35 or i % 10 == 0
            sid = ("ga_session_id", (None, i, None))
            params = [("x", ("v", None, None)), sid] if wrong else [("event_id", (None, 1, None)), ("x", ("v", None, None)), sid]
            rows.append((t, "e", f"u{i}", "iOS", ("app", "1.0"), params, t))
    log = spark.createDataFrame(rows, schemas.EVENT_LOG)
    flagged = forecast.wrong_log_anomaly(events.enrich(log), catalog).where("is_anomaly").collect()
    assert [r.event_date for r in flagged] == [dt.date(2024, 2, 5)]


def test_small_segment_with_a_real_spike_is_flagged(spark):
    catalog = spark.createDataFrame([(1, "a", "event_id", dt.datetime(2024, 1, 1))], schemas.EVENT_CATALOG)
    rows = []
    for day in range(30):
        t = dt.datetime(2024, 1, 1, 3, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        for i in range(5):
            # Made-up events: five a day, all right until the last day, when all are wrong; one is wrong on day 9.
            first = "x" if day == 29 or (day == 9 and i == 0) else "event_id"
            params = [(first, (None, 1, None)), ("ga_session_id", (None, i, None))]
            rows.append((t, "e", f"u{i}", "iOS", ("app", "1.0"), params, t))
    log = spark.createDataFrame(rows, schemas.EVENT_LOG)
    flagged = forecast.wrong_log_anomaly(events.enrich(log), catalog).where("is_anomaly").collect()
    assert [r.event_date for r in flagged] == [dt.date(2024, 1, 30)]
