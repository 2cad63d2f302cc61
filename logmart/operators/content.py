"""The daily mart of the titles in the service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources import schemas
from ..sources.dated import DatedTable, DateRange
from ..sources.workspace import Workspace
from .events import SEOUL_DATE_SQL
from .hygiene import EVENT_LOG_DEDUP_SQL, event_log_dedup


def content_events(log: DataFrame, work: Workspace) -> DataFrame:
    """Events that name a title, client retries removed, with the values the mart measures.

    Each value is read from its own field of the parameter array while the
    event passes, so an event stays one row.
    """
    wanted = log.withColumn("content_id", C.keyed_int("event_params", "content_id")).where(F.col("content_id").isNotNull())
    once = event_log_dedup(wanted.select(*schemas.EVENT_LOG_COLUMNS), work)
    return once.select(
        C.local_date("event_timestamp").alias("event_date"),
        C.keyed_int("event_params", "content_id").alias("content_id"),
        "event_name",
        "user_pseudo_id",
        F.when(F.col("event_name") == "play_end", C.keyed_value("event_params", "watch_ratio", "double_value")).alias("watch_ratio"),
        F.when(F.col("event_name") == "rating", C.keyed_int("event_params", "rating")).alias("rating"),
    )


def content_rows(log: DataFrame, work: Workspace) -> DataFrame:
    """Plays, viewers, share watched, wishes and ratings per date and title.

    Averages are null without values; ratings that a user repeats all count.
    """

    def events(name: str) -> Column:
        return F.col("event_name") == name

    return content_events(log, work).groupBy("event_date", "content_id").agg(
        F.count_if(events("play_start")).alias("plays"),
        F.count_distinct(F.when(events("play_start"), F.col("user_pseudo_id"))).alias("viewers"),
        F.avg(F.nanvl("watch_ratio", F.lit(None).cast("double"))).alias("mean_watch_ratio"),
        F.count_if(events("add_wish")).alias("wishes"),
        F.count("rating").alias("ratings"),
        F.avg("rating").alias("mean_rating"),
    )


def content_mart(spark: SparkSession, target: str) -> DatedTable:
    return DatedTable(spark, target, schemas.CONTENT_MART, "event_date")


def refresh_content(log: DataFrame, target: str, work: Workspace, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Rebuild the local dates ``[start, end]`` (default: all) in the content mart; a rerun leaves one copy of each."""
    within = C.local_days_predicate("event_timestamp", start, end)
    days = DateRange(C.to_date(start or dt.date.min), C.to_date(end or dt.date.max))
    return content_mart(log.sparkSession, target).replace(content_rows(log if within is None else log.where(within), work), days, work)


def _keyed_sql(key: str, field: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}' AND p.value.{field} IS NOT NULL)[1].value.{field}"


DAILY_CONTENT_MART_SQL = f"""
WITH e AS (SELECT {SEOUL_DATE_SQL.format('event_timestamp')} AS event_date, event_name AS name, user_pseudo_id AS u,
                  {_keyed_sql('content_id', 'int_value')} AS content_id, {_keyed_sql('watch_ratio', 'double_value')} AS watched,
                  {_keyed_sql('rating', 'int_value')} AS rating
           FROM ({EVENT_LOG_DEDUP_SQL}))
SELECT event_date, content_id, count(*) FILTER (WHERE name = 'play_start') AS plays,
       count(DISTINCT u) FILTER (WHERE name = 'play_start') AS viewers,
       avg(watched) FILTER (WHERE name = 'play_end' AND NOT isnan(watched)) AS mean_watch_ratio,
       count(*) FILTER (WHERE name = 'add_wish') AS wishes, count(rating) FILTER (WHERE name = 'rating') AS ratings,
       avg(rating) FILTER (WHERE name = 'rating') AS mean_rating
FROM e WHERE content_id IS NOT NULL GROUP BY ALL
"""
