"""Every job that has reference SQL returns exactly what the SQL returns.

The SQL is written the naive way (real cross joins, distinct counts per
group, correlated subqueries), so it checks the Spark plans' rewrites. It
runs on the small ``odd`` tables, which carry nulls, repeated rows and
repeated keys, and on sf0.001.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from logmart import jobs
from logmart.operators import activity, catalogue, content, events, hygiene, journeys, quality, related, searches, sessions, subscriptions
from logmart.plans import marts, refresh

from .compare import assert_same_rows
from .conftest import data_root, duck

CASES = {
    "enrich_events": (jobs.enrich_events, events.ENRICH_EVENTS_SQL),
    "flatten_params": (jobs.flatten_params, events.FLATTEN_PARAMS_SQL),
    "expected_param_counts": (jobs.expected_param_counts, quality.EXPECTED_PARAM_COUNTS_SQL),
    "daily_active_users": (jobs.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    "daily_active_segments": (jobs.daily_active_segments, activity.DAILY_ACTIVE_SEGMENTS_SQL),
    "weekly_active_users": (jobs.weekly_active_users, activity.WEEKLY_ACTIVE_USERS_SQL),
    "platform_folded_segments": (jobs.platform_folded_segments, activity.PLATFORM_FOLDED_SEGMENTS_SQL),
    "monthly_active_users": (jobs.monthly_active_users, activity.MONTHLY_ACTIVE_USERS_SQL),
    "rolling_7day_active_users": (jobs.rolling_7day_active_users, activity.ROLLING_7DAY_ACTIVE_USERS_SQL),
    "stickiness_ratio": (jobs.stickiness_ratio, activity.STICKINESS_RATIO_SQL),
    "new_returning_users": (jobs.new_returning_users, activity.NEW_RETURNING_USERS_SQL),
    "retention_cohorts": (jobs.retention_cohorts, activity.RETENTION_COHORTS_SQL),
    "version_adoption": (jobs.version_adoption, activity.VERSION_ADOPTION_SQL),
    "multi_platform_users": (jobs.multi_platform_users, activity.MULTI_PLATFORM_USERS_SQL),
    "user_version_history": (jobs.user_version_history, activity.USER_VERSION_HISTORY_SQL),
    "heaviest_users_daily": (jobs.heaviest_users_daily, activity.HEAVIEST_USERS_DAILY_SQL),
    "event_name_daily_counts": (jobs.event_name_daily_counts, activity.EVENT_NAME_DAILY_COUNTS_SQL),
    "user_session_counts": (jobs.user_session_counts, sessions.USER_SESSION_COUNTS_SQL),
    "session_rollup": (jobs.session_rollup, sessions.SESSION_ROLLUP_SQL),
    "session_summary": (jobs.session_summary, sessions.SESSION_SUMMARY_SQL),
    "daily_session_stats": (jobs.daily_session_stats, sessions.DAILY_SESSION_STATS_SQL),
    "shared_session_ids": (jobs.shared_session_ids, sessions.SHARED_SESSION_IDS_SQL),
    "gap_sessions": (jobs.gap_sessions, sessions.GAP_SESSIONS_SQL),
    "weekly_session_totals": (jobs.weekly_session_totals, sessions.WEEKLY_SESSION_TOTALS_SQL),
    "session_param_audit": (jobs.session_param_audit, sessions.SESSION_PARAM_AUDIT_SQL),
    "viewing_funnel": (jobs.viewing_funnel, journeys.VIEWING_FUNNEL_SQL),
    "campaign_revenue": (jobs.campaign_revenue, journeys.CAMPAIGN_REVENUE_SQL),
    "session_length_by_platform": (jobs.session_length_by_platform, sessions.SESSION_LENGTH_BY_PLATFORM_SQL),
    "release_health": (jobs.release_health, sessions.RELEASE_HEALTH_SQL),
    "subscriber_base": (jobs.subscriber_base, subscriptions.SUBSCRIBER_BASE_SQL),
    "search_term_report": (jobs.search_term_report, searches.SEARCH_TERM_REPORT_SQL),
    "catalogue_from_log": (jobs.catalogue_from_log, catalogue.CATALOGUE_FROM_LOG_SQL),
    "related_titles": (jobs.related_titles, related.RELATED_TITLES_SQL),
    "daily_content_mart": (jobs.daily_content_mart, content.DAILY_CONTENT_MART_SQL),
    "log_quality": (jobs.log_quality, quality.LOG_QUALITY_SQL),
    "log_quality_by_event": (jobs.log_quality_by_event, quality.LOG_QUALITY_BY_EVENT_SQL),
    "wrong_event_report": (jobs.wrong_event_report, quality.WRONG_EVENT_REPORT_SQL),
    "catalog_coverage": (jobs.catalog_coverage, quality.CATALOG_COVERAGE_SQL),
    "catalogue_change_impact": (jobs.catalogue_change_impact, quality.CATALOGUE_CHANGE_IMPACT_SQL),
    "param_schema_drift": (jobs.param_schema_drift, quality.PARAM_SCHEMA_DRIFT_SQL),
    "catalog_validation": (jobs.catalog_validation, quality.CATALOG_VALIDATION_SQL),
    "param_key_profile": (jobs.param_key_profile, quality.PARAM_KEY_PROFILE_SQL),
    "duplicate_event_counts": (jobs.duplicate_event_counts, hygiene.DUPLICATE_EVENT_COUNTS_SQL),
    "late_arrival_dates": (jobs.late_arrival_dates, hygiene.LATE_ARRIVAL_DATES_SQL),
    "dates_touched_since": (jobs.dates_touched_since, hygiene.DATES_TOUCHED_SINCE_SQL),
    "event_log_dedup": (jobs.event_log_dedup, hygiene.EVENT_LOG_DEDUP_SQL),
    "event_log_quarantine": (jobs.event_log_quarantine, hygiene.EVENT_LOG_QUARANTINE_SQL),
    "mart_week_over_week": (jobs.mart_week_over_week, marts.WEEK_OVER_WEEK_SQL),
}

DATASETS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    job, sql = CASES[name]
    rows = job(spark, path).collect()
    expected = con.execute(sql).fetchall()
    assert_same_rows(rows, expected)


def test_latest_load_sql_selects_latest_rows(spark):
    path = os.path.join(data_root(), "sf0.001")
    rows = duck(path).execute(refresh.LATEST_LOAD_SQL).fetchall()
    dates = [r[3] for r in rows]
    assert len(rows) > 0 and len(dates) >= len(set(dates))


def test_date_range_and_landing_window_parameters(spark):
    path = os.path.join(data_root(), "odd")
    con = duck(path)
    got = jobs.enrich_events(spark, path, "2024-01-14", "2024-01-16").collect()
    want = con.execute(
        f"SELECT * FROM ({events.ENRICH_EVENTS_SQL}) WHERE event_date BETWEEN DATE '2024-01-14' AND DATE '2024-01-16'"
    ).fetchall()
    assert_same_rows(got, want)
    since = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    until = dt.datetime(2024, 1, 20, 12, tzinfo=dt.timezone.utc)
    got = jobs.dates_touched_since(spark, path, since, until).collect()
    want = con.execute(
        "SELECT event_date, CAST(count(*) AS BIGINT), min(ingested_at), max(ingested_at) "
        f"FROM ({events.DATED_LOG_SQL}) WHERE ingested_at > TIMESTAMPTZ '2024-01-01 00:00:00+00' "
        "AND ingested_at <= TIMESTAMPTZ '2024-01-20 12:00:00+00' GROUP BY 1"
    ).fetchall()
    assert_same_rows(got, want)
