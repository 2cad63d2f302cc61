"""Ready-to-run jobs: each reads the tables in ``data_dir`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``event_log.parquet``,
``event_catalog.parquet``, ``indicator_mart.parquet``, …). Jobs that take a
date range or other parameters use the whole log, or the documented default,
when called with ``(spark, data_dir)`` alone.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import activity, approx, catalogue, churn, content, events, forecast, hygiene, journeys, quality
from .operators import related, searches, sessions, sharing, subscriptions
from .plans import marts, refresh
from .sources import tables
from .sources.workspace import Workspace


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_event_log(spark, tables.table_path(data_dir, "event_log"))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_catalog(spark, tables.table_path(data_dir, "event_catalog"))


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.with_event_date(_log(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return events.enrich(_log(spark, data_dir), start, end)


# --- events -------------------------------------------------------------------------------


def enrich_events(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Flat enriched events of the local dates ``[start, end]`` (default: all)."""
    return events.enrich_events(_log(spark, data_dir), start, end)


def flatten_params(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One row per event parameter of the enriched events."""
    return events.flatten_params(_enriched(spark, data_dir, start, end))


# --- active users ---------------------------------------------------------------------------


def daily_active_users(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Distinct users per local date, over the whole log or the local dates ``[start, end]``."""
    return activity.daily_active_users(_enriched(spark, data_dir, start, end))


def daily_active_segments(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Distinct users per local date, platform and version, beside the date's total."""
    return activity.daily_active_segments(_enriched(spark, data_dir, start, end))


def platform_folded_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with platform spellings folded and versions trimmed."""
    return activity.platform_folded_segments(_enriched(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per Sunday-start week of the local calendar."""
    return activity.weekly_active_users(_dated(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per local month, per platform and over all platforms."""
    return activity.monthly_active_users(_dated(spark, data_dir))


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active on each date and in the seven days ending on it."""
    return activity.rolling_7day_active_users(_dated(spark, data_dir))


def stickiness_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the date over users of the thirty days ending on it."""
    return activity.stickiness_ratio(_dated(spark, data_dir))


def new_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users per date split into first-time and returning."""
    return activity.new_returning_users(_dated(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-N retention of the users first seen on each local date."""
    return activity.retention_cohorts(_dated(spark, data_dir))


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each date's platform users seen on each app version."""
    return activity.version_adoption(_enriched(spark, data_dir))


def multi_platform_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen on two or more platforms on the same date."""
    return activity.multi_platform_users(_dated(spark, data_dir))


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting of each user on each platform and version."""
    return activity.user_version_history(_log(spark, data_dir))


def heaviest_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with most rows on each date, and their share."""
    return activity.heaviest_users_daily(_dated(spark, data_dir))


def event_name_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per date, platform and event name."""
    return activity.event_name_daily_counts(_dated(spark, data_dir))


# --- approximate measures ------------------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL estimate of distinct users per local date."""
    return approx.approx_daily_active_users(_dated(spark, data_dir))


def approx_segment_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL estimates per segment and per date."""
    return approx.approx_segment_active_users(_enriched(spark, data_dir))


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL estimate per week, merged from daily sketches."""
    return approx.approx_weekly_active_users(_dated(spark, data_dir))


def approx_params_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of the parameter count per event id."""
    return approx.approx_params_count_quantiles(_enriched(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 of session length per start date."""
    return approx.approx_session_duration_quantiles(sessions.session_summary(_log(spark, data_dir)))


# --- sessions ---------------------------------------------------------------------------------


def user_session_counts(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Distinct client session ids per user and local date."""
    return sessions.user_session_counts(_enriched(spark, data_dir, start, end))


def session_rollup(spark: SparkSession, data_dir: str, start=None, end=None, week_keys=("year", "week")) -> DataFrame:
    """Daily session totals and their sums over the week key, for the dates read."""
    return sessions.session_rollup(sessions.user_session_counts(_enriched(spark, data_dir, start, end)), week_keys)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client session: user, first and last event, length, events."""
    return sessions.session_summary(_log(spark, data_dir))


def session_length_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of client session length per platform and app version, to compare releases."""
    return sessions.session_length_by_platform(_log(spark, data_dir))


def release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and users of every app release, and the share of them free of crashes."""
    return sessions.release_health(_log(spark, data_dir))


def daily_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions begun, crossing midnight, mean events and length per start date."""
    return sessions.daily_session_stats(sessions.session_summary(_log(spark, data_dir)))


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client session ids used by two or more users."""
    return sessions.shared_session_ids(sessions.session_summary(_log(spark, data_dir)))


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt from event times with a 30-minute gap."""
    return sessions.gap_sessions(_log(spark, data_dir))


def weekly_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, session counts as the marts sum them and as distinct sessions."""
    return sessions.weekly_session_totals(_enriched(spark, data_dir))


def session_param_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How events carry their session id, per date and status."""
    return sessions.session_param_audit(_dated(spark, data_dir))


# --- journeys -----------------------------------------------------------------------------------


def viewing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and platform, users who got from opening the service to a title, to playing it, to its end."""
    return journeys.viewing_funnel(_dated(spark, data_dir), Workspace(spark))


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and revenue credited to the last push opened in the week before."""
    return journeys.campaign_revenue(_log(spark, data_dir), Workspace(spark))


def subscriber_base(
    spark: SparkSession, data_dir: str, first: dt.date = subscriptions.FIRST_DATE, last: dt.date = subscriptions.LAST_DATE
) -> DataFrame:
    """Per date, users who hold a running pass, and those who started, came back or lapsed."""
    return subscriptions.subscriber_base(_log(spark, data_dir), first, last)


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per term, whatever its case and spaces, and how many found nothing or led to a title."""
    return searches.search_term_report(_log(spark, data_dir), Workspace(spark))


def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every title, the ten titles most often played by the same users."""
    return related.related_titles(_log(spark, data_dir), Workspace(spark))


def daily_content_mart(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the mart of titles for every date of the log and return it as stored."""
    work = Workspace(spark)
    output = output or work.folder("content-mart")
    content.refresh_content(_log(spark, data_dir), output, work)
    return content.content_mart(spark, output).read()


# --- catalogue and quality ---------------------------------------------------------------------


def expected_param_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row with its expected parameter count."""
    return quality.expected_param_counts(_catalog(spark, data_dir))


def catalogue_from_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Derive a catalogue from all logged events, write it as a table the marts can use, and return its evidence."""
    work = Workspace(spark)
    found = work.keep(catalogue.catalogue_from_log(_enriched(spark, data_dir), work), "catalogue")
    catalogue.write_catalogue(found, output or work.folder("event-catalogue"))
    return found


def log_quality(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Logged and wrong event-catalogue pairs per date, platform and version."""
    return quality.log_quality(_enriched(spark, data_dir, start, end), _catalog(spark, data_dir))


def log_quality_by_event(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Logged and wrong events per date, platform and version, each event once."""
    return quality.log_quality_by_event(_enriched(spark, data_dir, start, end), _catalog(spark, data_dir))


def wrong_event_report(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Every event that breaks the catalogue, with the reason."""
    return quality.wrong_event_report(_enriched(spark, data_dir, start, end), _catalog(spark, data_dir))


def catalogue_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong events per id under the current catalogue and under the event_schema snapshot."""
    snapshot = tables.read_catalog(spark, tables.table_path(data_dir, "event_schema"))
    return quality.catalogue_change_impact(_enriched(spark, data_dir), _catalog(spark, data_dir), snapshot)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids logged, catalogued, or both, with their volumes."""
    return quality.catalog_coverage(_enriched(spark, data_dir), _catalog(spark, data_dir))


def param_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered key lists sent per event id beside the catalogue's lists."""
    return quality.param_schema_drift(_enriched(spark, data_dir), _catalog(spark, data_dir))


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows that would make the wrong-log measure misleading."""
    return quality.catalog_validation(_catalog(spark, data_dir))


def param_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences, value fields and longest text of every parameter key."""
    return quality.param_key_profile(_log(spark, data_dir))


# --- log hygiene ---------------------------------------------------------------------------------


def event_log_dedup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the log without client retries and return the written table."""
    output = output or tables.work_dir(spark) + "/event_log_dedup"
    with Workspace(spark) as work:
        tables.write_log(hygiene.event_log_dedup(_log(spark, data_dir), work), output)
    return tables.log_table(spark, output).read().drop(tables.LOG_DATE)


def event_log_quarantine(
    spark: SparkSession, data_dir: str, quarantine: str | None = None, clean: str | None = None
) -> DataFrame:
    """Split the log into quarantined rows (returned) and the clean log."""
    root = tables.work_dir(spark)
    quarantine = quarantine or root + "/event_log_quarantine"
    clean = clean or root + "/event_log_clean"
    hygiene.write_quarantine(_log(spark, data_dir), quarantine, clean)
    return spark.read.parquet(quarantine).select(*hygiene.QUARANTINE_COLUMNS)


def shareable_event_log(
    spark: SparkSession, data_dir: str, output: str | None = None, secret: str | None = None, least_users: int = sharing.LEAST_USERS
) -> DataFrame:
    """Write a copy of the log with tokens for users and without rare texts; a new random secret unless one is given."""
    output = output or tables.work_dir(spark) + "/shareable_event_log"
    with Workspace(spark) as work:
        sharing.shareable_log(_log(spark, data_dir), secret or secrets.token_hex(32), work, least_users).write.parquet(output)
    return spark.read.parquet(output)


def duplicate_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact copies and re-sent copies per local date."""
    return hygiene.duplicate_event_counts(_dated(spark, data_dir), Workspace(spark))


def late_arrival_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late landings and landing lag per local event date."""
    return hygiene.late_arrival_dates(_dated(spark, data_dir))


# Default checkpoint of the landing-time query: the start of February 2024, UTC.
DEFAULT_TOUCHED_SINCE = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def dates_touched_since(
    spark: SparkSession, data_dir: str, since: dt.datetime = DEFAULT_TOUCHED_SINCE, until: dt.datetime | None = None
) -> DataFrame:
    """Local event dates that received rows landing in (since, until]."""
    return hygiene.dates_touched_since(_log(spark, data_dir), since, until)


# --- mart checks ---------------------------------------------------------------------------------


def mart_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users and wrong share against the same weekday a week before, from the log."""
    enriched = _enriched(spark, data_dir)
    grain = tables.checkpointed(marts.mart_grain(enriched))
    return marts.week_over_week(enriched, _catalog(spark, data_dir), grain=grain)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored indicator mart against a fresh build: match, stale, missing or orphan per date."""
    stored = tables.read_mart(spark, tables.table_path(data_dir, "indicator_mart"), "A")
    return refresh.reconcile(stored, _log(spark, data_dir), _catalog(spark, data_dir))


# --- forecasting and anomalies --------------------------------------------------------------------


def dau_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users per platform forecast for the coming four weeks."""
    return forecast.dau_forecast(_dated(spark, data_dir))


# Cut-off of the churn scores when none is given.
CHURN_CUT = dt.date(2024, 1, 31)


def user_churn_scores(spark: SparkSession, data_dir: str, cut: dt.date = CHURN_CUT) -> DataFrame:
    """Probability of every recently active user to stay away for the four weeks after ``cut``."""
    return churn.churn_scores(_log(spark, data_dir), cut, Workspace(spark))


def wrong_log_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments and dates whose wrong-event share leaves its usual level."""
    return forecast.wrong_log_anomaly(_enriched(spark, data_dir), _catalog(spark, data_dir))


def first_and_last_local_dates(spark: SparkSession, data_dir: str) -> tuple[dt.date, dt.date]:
    """Earliest and latest local date having events."""
    row = _dated(spark, data_dir).agg(F.min("event_date").alias("a"), F.max("event_date").alias("b")).first()
    return row.a, row.b
