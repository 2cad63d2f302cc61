"""Flat, dated events from the nested log.

``enrich`` is the first step of every daily measure: it keeps the requested
local days (as a timestamp range the Parquet reader can skip on) and adds the
calendar fields and the values read from fixed parameter positions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C

ENRICHED_COLUMNS = [
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "platform",
    "version",
    "event_date",
    "year",
    "month",
    "week",
    "week_num",
    "event_id",
    "ga_session_id",
    "params_count",
]

# Seoul calendar date of a UTC instant and the Sunday-start week, in DuckDB syntax, for reference SQL.
SEOUL_DATE_SQL = "CAST(timezone('Asia/Seoul', {}) AS DATE)"
SUNDAY_WEEK_SQL = "CAST(strftime({}, '%U') AS BIGINT)"
DATED_LOG_SQL = f"SELECT *, {SEOUL_DATE_SQL.format('event_timestamp')} AS event_date FROM event_log"
ENRICHED_SQL = f"""
SELECT *, app_info.version AS version,
       CAST(year(event_date) AS BIGINT) AS year, CAST(month(event_date) AS BIGINT) AS month,
       {SUNDAY_WEEK_SQL.format('event_date')} AS week,
       CAST(dayofweek(event_date) + 1 AS BIGINT) AS week_num,
       CASE WHEN event_params[1].key = 'event_id' THEN event_params[1].value.int_value END AS event_id,
       event_params[-1].value.int_value AS ga_session_id,
       CAST(len(event_params) AS BIGINT) AS params_count
FROM ({DATED_LOG_SQL})
"""
ENRICH_EVENTS_SQL = f"""
SELECT event_timestamp, event_name, user_pseudo_id, platform, version, event_date, year, month, week, week_num,
       event_id, ga_session_id, params_count
FROM ({ENRICHED_SQL})
"""
FLATTEN_PARAMS_SQL = f"""
WITH u AS (
  SELECT *, unnest(event_params) AS p, generate_subscripts(event_params, 1) AS i FROM ({ENRICHED_SQL}))
SELECT event_timestamp, event_date, year, month, week, platform, version, user_pseudo_id, event_name, event_id,
       params_count, CAST(i - 1 AS BIGINT) AS position, p.key AS key, p.value.string_value AS string_value,
       p.value.int_value AS int_value, coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR)) AS value
FROM u
"""

FLAT_PARAM_COLUMNS = [
    "event_timestamp",
    "event_date",
    "year",
    "month",
    "week",
    "platform",
    "version",
    "user_pseudo_id",
    "event_name",
    "event_id",
    "params_count",
    "position",
    "key",
    "string_value",
    "int_value",
    "value",
]


def with_event_date(log: DataFrame, tz: str = C.LOCAL_TZ) -> DataFrame:
    return log.withColumn("event_date", C.local_date("event_timestamp", tz))


def enrich(
    log: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    tz: str = C.LOCAL_TZ,
) -> DataFrame:
    """Log rows of local days ``[start, end]`` with derived columns added.

    ``event_id`` is the first parameter's integer when that parameter is keyed
    exactly ``event_id``; ``ga_session_id`` is the last parameter's integer
    whatever its key; ``params_count`` is NULL for a NULL array. The nested
    ``event_params`` column is kept for later steps; unused columns are pruned
    by the optimizer.
    """
    cond = C.local_days_predicate("event_timestamp", start, end, tz)
    if cond is not None:
        log = log.where(cond)
    dated = with_event_date(log, tz)
    return dated.withColumns(
        {
            **C.calendar_fields("event_date"),
            "version": F.col("app_info").getField("version").cast("string"),
            "event_id": C.catalogue_event_id("event_params"),
            "ga_session_id": C.last_param("event_params").getField("value").getField("int_value"),
            "params_count": F.array_size(F.col("event_params").getField("key")).cast("bigint"),
        }
    )


def enrich_events(
    log: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    tz: str = C.LOCAL_TZ,
) -> DataFrame:
    """The flat enriched events, one row per log row of the range."""
    return enrich(log, start, end, tz).select(*ENRICHED_COLUMNS)


def flatten_params(enriched: DataFrame) -> DataFrame:
    """One row per parameter of each enriched event, with its position.

    NULL and empty arrays give no rows (``posexplode``, not the outer form).
    ``value`` is the string value, else the integer as decimal text.
    """
    exploded = enriched.select(
        *[c for c in FLAT_PARAM_COLUMNS if c in enriched.columns],
        F.posexplode("event_params").alias("position", "param"),
    )
    return exploded.select(
        *[c for c in FLAT_PARAM_COLUMNS[:11]],
        F.col("position").cast("bigint").alias("position"),
        F.col("param").getField("key").alias("key"),
        F.col("param").getField("value").getField("string_value").alias("string_value"),
        F.col("param").getField("value").getField("int_value").alias("int_value"),
        C.text_value(F.col("param").getField("value")).alias("value"),
    )


def session_params(enriched: DataFrame, key: str = C.SESSION_KEY) -> DataFrame:
    """Parameters keyed exactly ``key``, one row each, with the event's columns.

    The array is exploded by a generator and the rows filtered afterwards,
    which keeps the step in generated code. The outer form lets the scan skip
    the texts; the filter drops its empty rows.
    """
    exploded = enriched.select("event_date", "user_pseudo_id", F.explode_outer(C.keys_and_ints("event_params")).alias("param"))
    found = exploded.where(F.col("param").getField("key") == F.lit(key)).withColumns(C.calendar_fields("event_date"))
    return found.select(
        "year", "month", "week", "event_date", "user_pseudo_id", F.col("param").getField("int_value").alias("int_value")
    )
