"""Declared schemas of the inputs and of the mart targets."""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)
PARAM = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
APP_INFO = T.StructType([T.StructField("id", T.StringType()), T.StructField("version", T.StringType())])

EVENT_LOG = T.StructType(
    [
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("app_info", APP_INFO),
        T.StructField("event_params", T.ArrayType(PARAM)),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
EVENT_LOG_COLUMNS = EVENT_LOG.fieldNames()
# Columns that identify an event; copies differ at most in ingested_at.
EVENT_IDENTITY = [c for c in EVENT_LOG_COLUMNS if c != "ingested_at"]

EVENT_CATALOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

_L, _D, _S, _DT = T.LongType(), T.DoubleType(), T.StringType(), T.DateType()

# Daily indicator mart (15 columns), in load order.
INDICATOR_MART = T.StructType(
    [
        T.StructField("year", _L),
        T.StructField("week", _L),
        T.StructField("month", _L),
        T.StructField("event_date", _DT),
        T.StructField("platform", _S),
        T.StructField("version", _S),
        T.StructField("daily_active_user", _L),
        T.StructField("daily_active_device", _L),
        T.StructField("log_count", _L),
        T.StructField("wrong_log_count", _L),
        T.StructField("wrong_log_ratio", _D),
        T.StructField("wrong_log_percent", _D),
        T.StructField("daily_session_count", _L),
        T.StructField("weekly_session_count", _L),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
INDICATOR_MART_COLUMNS = INDICATOR_MART.fieldNames()

# Daily user indicator mart (14 columns): no year, month first.
USER_INDICATOR_MART = T.StructType(
    [INDICATOR_MART["month"], INDICATOR_MART["week"]]
    + [f for f in INDICATOR_MART.fields if f.name not in ("year", "week", "month")]
)
USER_INDICATOR_MART_COLUMNS = USER_INDICATOR_MART.fieldNames()

MART_SCHEMAS = {"A": INDICATOR_MART, "B": USER_INDICATOR_MART}

# Daily mart of the titles in the service.
CONTENT_MART = T.StructType(
    [
        T.StructField("event_date", _DT),
        T.StructField("content_id", _L),
        T.StructField("plays", _L),
        T.StructField("viewers", _L),
        T.StructField("mean_watch_ratio", _D),
        T.StructField("wishes", _L),
        T.StructField("ratings", _L),
        T.StructField("mean_rating", _D),
    ]
)
