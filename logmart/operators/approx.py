"""Approximate distinct counts and quantiles.

Distinct users are estimated with HyperLogLog sketches. The sketches are
kept per date, so weekly (or any longer) figures are unions of daily
sketches and never rescan the log. Quantiles use Spark's streaming
percentile summary with a rank error well under 1% of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C

USER = "user_pseudo_id"
# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
LG_CONFIG_K = 14
# Percentile summary accuracy: rank error at most 1/ACCURACY of the group size.
ACCURACY = 10_000


def daily_user_sketches(dated: DataFrame, keys: tuple[str, ...] = ("event_date",)) -> DataFrame:
    """One HLL sketch of the non-null users per group (NULLs are not counted)."""
    return dated.groupBy(*keys).agg(F.hll_sketch_agg(USER, LG_CONFIG_K).alias("users_sketch"))


def approx_daily_active_users(dated: DataFrame) -> DataFrame:
    sketches = daily_user_sketches(dated)
    return sketches.select(
        "event_date", F.hll_sketch_estimate("users_sketch").cast("bigint").alias("approx_daily_active_user")
    )


def approx_segment_active_users(enriched: DataFrame) -> DataFrame:
    """Estimated users per date, platform and version, and per date."""
    seg = daily_user_sketches(enriched, ("event_date", "platform", "version"))
    per_date = seg.groupBy("event_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("bigint").alias("approx_daily_active_user")
    )
    return seg.join(per_date, "event_date").select(
        "event_date",
        "platform",
        "version",
        "approx_daily_active_user",
        F.hll_sketch_estimate("users_sketch").cast("bigint").alias("approx_daily_active_device"),
    )


def approx_weekly_active_users(dated: DataFrame) -> DataFrame:
    """Estimated users per Sunday-start week, as a union of daily sketches."""
    daily = daily_user_sketches(dated).withColumns(
        {"year": F.year("event_date").cast("bigint"), "week": C.sunday_week("event_date")}
    )
    return daily.groupBy("year", "week").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("bigint").alias("approx_weekly_active_user")
    )


def approx_params_count_quantiles(enriched: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``params_count`` per event id."""
    q = F.percentile_approx("params_count", [0.5, 0.9, 0.99], ACCURACY)
    out = (
        enriched.where(F.col("params_count").isNotNull())
        .groupBy("event_id")
        .agg(F.count("*").cast("bigint").alias("events"), q.alias("q"))
    )
    return out.select(
        "event_id",
        "events",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_session_duration_quantiles(summary: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of session length per start date."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], ACCURACY)
    out = summary.groupBy("start_date").agg(F.count("*").cast("bigint").alias("sessions"), q.alias("q"))
    return out.select(
        "start_date",
        "sessions",
        F.col("q")[0].alias("p50_seconds"),
        F.col("q")[1].alias("p90_seconds"),
    )
