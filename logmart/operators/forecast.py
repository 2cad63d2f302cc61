"""Forecasts and anomaly flags over daily series.

Both work on small per-date aggregates (one row per date and platform or
segment), built from the log by the ordinary grouped measures; the models
themselves are Spark aggregates and windows over those series.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from . import hygiene, quality

USER = "user_pseudo_id"


def daily_platform_users(dated: DataFrame) -> DataFrame:
    """Distinct users per local date and platform (null is one), from rows with a plausible clock."""
    _, clean = hygiene.quarantine(dated.drop("event_date"))
    clean = clean.withColumn("event_date", C.local_date("event_timestamp"))
    return clean.groupBy("event_date", "platform").agg(F.count_distinct(USER).alias("dau"))


def last_complete_date(series: DataFrame, window_days: int = 28, floor: float = 0.5) -> DataFrame:
    """The latest date whose users reach ``floor`` times the median of the dates before it.

    The newest dates of a log are still filling up with late rows; cutting
    the series there keeps half-landed days out of the fit. The per-date
    totals are one row per date, so the window over them is small.
    """
    totals = series.groupBy("event_date").agg(F.sum("dau").alias("total"))
    totals = totals.withColumn("day", F.datediff("event_date", F.lit("1970-01-01")))
    before = Window.orderBy("day").rangeBetween(-window_days, -1)
    flagged = totals.withColumn("usual", F.percentile_approx("total", 0.5).over(before))
    complete = flagged.where(F.col("usual").isNull() | (F.col("total") >= F.lit(floor) * F.col("usual")))
    return complete.agg(F.max("event_date").alias("last_date"))


# Days after which a date counts half as much for a forecast.
HALF_LIFE = 20


def dau_forecast(dated: DataFrame, horizon_days: int = 28, half_life: float = HALF_LIFE, train_until=None) -> DataFrame:
    """Forecast daily active users of every platform for the ``horizon_days`` after the history.

    The history is the whole log up to its last complete date (or
    ``train_until``), where a date without users counts as zero from the
    platform's first date on. Dates weigh less with age. Each platform has a
    line fitted by weighted least squares and an effect per weekday, drawn
    towards zero where there is little history. The band is 1.96 weighted
    standard deviations around the forecast; both are cut at zero.
    """
    series = daily_platform_users(dated)
    if train_until is not None:
        series = series.where(F.col("event_date") <= F.lit(train_until))
    series = series.withColumn("last_date", last_complete_date(series).scalar()).where("event_date <= last_date")
    spans = series.groupBy("platform", "last_date").agg(F.min("event_date").alias("first_date"))
    empty = spans.select("platform", F.explode(F.sequence("first_date", "last_date")).alias("event_date"), F.lit(0).alias("dau"), "last_date")
    daily = series.unionByName(empty).groupBy("platform", "event_date", "last_date").agg(F.sum("dau").alias("dau"))
    t = F.datediff("event_date", "last_date")
    w, y = F.col("w"), F.col("dau")
    of_platform, of_weekday = Window.partitionBy("platform"), Window.partitionBy("platform", "dow")
    hist = daily.withColumns({"t": t, "w": F.pow(F.lit(0.5), -t / half_life), "dow": F.dayofweek("event_date")})
    weight = F.sum("w").over(of_platform)
    hist = hist.withColumns({"level": F.sum(w * y).over(of_platform) / weight, "middle": F.sum(w * F.col("t")).over(of_platform) / weight})
    away = F.col("t") - F.col("middle")
    slope = F.sum(w * away * (y - F.col("level"))).over(of_platform) / F.nullif(F.sum(w * away * away).over(of_platform), F.lit(0.0))
    hist = hist.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
    hist = hist.withColumn("rest", y - F.col("level") - F.col("slope") * away)
    hist = hist.withColumn("effect", F.sum(w * F.col("rest")).over(of_weekday) / (F.sum("w").over(of_weekday) + 1))
    fitted = hist.groupBy("platform", "last_date", "level", "middle", "slope").agg(
        F.map_from_entries(F.collect_set(F.struct("dow", "effect"))).alias("effects"),
        F.sqrt(F.sum(w * F.pow(F.col("rest") - F.col("effect"), 2)) / F.sum("w")).alias("sigma"),
        F.min("event_date").alias("trained_from"),
        F.max("event_date").alias("trained_to"),
        F.count("*").alias("history_points"),
    )
    ahead = fitted.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    ahead = ahead.withColumn("forecast_date", F.date_add("last_date", F.col("step")))
    effect = F.coalesce(F.try_element_at("effects", F.dayofweek("forecast_date")), F.lit(0.0))
    point = F.col("level") + F.col("slope") * (F.col("step") - F.col("middle")) + effect
    cut = [F.greatest(point + F.lit(k) * F.col("sigma"), F.lit(0.0)) for k in (0.0, -1.96, 1.96)]
    return ahead.select(
        "platform",
        "forecast_date",
        *[c.alias(name) for c, name in zip(cut, ("dau_forecast", "dau_lower", "dau_upper"), strict=True)],
        "trained_from",
        "trained_to",
        "history_points",
    )


def wrong_log_anomaly(
    enriched: DataFrame,
    catalog: DataFrame,
    baseline_days: int = 28,
    z_threshold: float = 3.0,
    most_chance: float = 1e-3,
) -> DataFrame:
    """Flag dates and segments whose wrong-event share leaves its usual level.

    A (platform, version) segment's usual share comes from all its events of
    the previous ``baseline_days`` dates. A date is flagged when two tests
    agree: its count would come about by chance less often than
    ``most_chance`` (the Chernoff bound of the binomial tail, which holds for
    any number of events), and its share lies more than ``z_threshold`` times
    the segment's day-to-day deviation away. A first date has nothing to
    depart from and is not flagged.
    """
    q = quality.log_quality_by_event(enriched, catalog).withColumn(
        "wrong_share", F.col("wrong_log_count") / F.col("log_count")
    )
    q = q.withColumn("day", F.datediff("event_date", F.lit("1970-01-01")))
    past = Window.partitionBy("platform", "version").orderBy("day").rangeBetween(-baseline_days, -1)
    # Half an event more on either side keeps the usual share off 0 and 1.
    usual = (F.sum("wrong_log_count").over(past) + 0.5) / (F.sum("log_count").over(past) + 1)
    q = q.withColumns(
        {
            "baseline_share": usual,
            "baseline_sd": F.stddev_pop("wrong_share").over(past),
            "baseline_points": F.count("wrong_share").over(past),
        }
    )
    share, p = F.col("wrong_share"), F.col("baseline_share")

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.ln(x / y)).otherwise(0.0)

    surprise = F.col("log_count") * (part(share, p) + part(1 - share, 1 - p))
    flagged = (surprise > -math.log(most_chance)) & (F.abs(share - p) > z_threshold * F.col("baseline_sd"))
    return q.select(
        "event_date",
        "platform",
        "version",
        "log_count",
        "wrong_log_count",
        "wrong_share",
        "baseline_share",
        "baseline_sd",
        F.col("baseline_points").cast("bigint").alias("baseline_points"),
        # The likelihood ratio's signed root: about normal for large counts.
        (F.signum(share - p) * F.sqrt(2 * F.greatest(surprise, F.lit(0.0)))).alias("z_score"),
        F.coalesce(flagged, F.lit(False)).alias("is_anomaly"),
    )
