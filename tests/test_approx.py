"""Approximate measures stay within their error bounds of the exact ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logmart import jobs

from .conftest import data_root


@pytest.fixture(scope="module")
def path():
    return os.path.join(data_root(), "sf0.01")


def _within(rows, exact_col, approx_col):
    errs = [abs(r[approx_col] - r[exact_col]) / max(r[exact_col], 1) for r in rows]
    return sum(e <= 0.05 for e in errs) / len(errs), max(errs)


def test_approx_daily_users(spark, path):
    exact = jobs.daily_active_users(spark, path)
    rows = exact.join(jobs.approx_daily_active_users(spark, path), "event_date", "full").collect()
    assert all(r.daily_active_user is not None and r.approx_daily_active_user is not None for r in rows)
    share, worst = _within(rows, "daily_active_user", "approx_daily_active_user")
    assert share >= 0.95 and worst <= 0.10


def test_approx_segments_cover_the_same_groups(spark, path):
    exact = jobs.daily_active_segments(spark, path)
    approx = jobs.approx_segment_active_users(spark, path)
    keys = ["event_date", "platform", "version"]
    cond = [exact[k].eqNullSafe(approx[k]) for k in keys]
    joined = exact.join(approx, cond, "full").collect()
    assert len(joined) == exact.count() == approx.count()
    for e, a in (("daily_active_device", "approx_daily_active_device"), ("daily_active_user", "approx_daily_active_user")):
        share, worst = _within(joined, e, a)
        assert share >= 0.95 and worst <= 0.10


def test_approx_weekly_users(spark, path):
    exact = jobs.weekly_active_users(spark, path)
    rows = exact.join(jobs.approx_weekly_active_users(spark, path), ["year", "week"], "full").collect()
    share, worst = _within(rows, "weekly_active_user", "approx_weekly_active_user")
    assert share >= 0.95 and worst <= 0.10


def test_params_count_quantiles_are_ranks_within_one_percent(spark, path):
    approx = {r.event_id: r for r in jobs.approx_params_count_quantiles(spark, path).collect()}
    counts = jobs.enrich_events(spark, path).where(F.col("params_count").isNotNull())
    groups = counts.groupBy("event_id").agg(F.sort_array(F.collect_list("params_count")).alias("v")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        a, v, n = approx[g.event_id], g.v, len(g.v)
        assert a.events == n
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, a.p50), (0.9, a.p90), (0.99, a.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol + 1


def test_session_duration_quantiles(spark, path):
    approx = {r.start_date: r for r in jobs.approx_session_duration_quantiles(spark, path).collect()}
    summary = jobs.session_summary(spark, path)
    groups = summary.groupBy("start_date").agg(F.sort_array(F.collect_list("duration_seconds")).alias("v")).collect()
    for g in groups:
        a, v, n = approx[g.start_date], g.v, len(g.v)
        assert a.sessions == n
        for q, got in ((0.5, a.p50_seconds), (0.9, a.p90_seconds)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1
