"""The subscriber base: users who hold a running pass, day by day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from .events import SEOUL_DATE_SQL

USER = "user_pseudo_id"
# Days that each product runs, the date of its purchase included; other products give no pass.
PASS_DAYS = {"pass_monthly": 30, "pass_yearly": 365}
FIRST_DATE, LAST_DATE = dt.date(2022, 12, 1), dt.date(2024, 2, 29)


def subscriptions(log: DataFrame, pass_days: Mapping[str, int] = PASS_DAYS) -> DataFrame:
    """(user, number, start, stop): each user's unbroken spans of subscription, ``stop`` being the first date without.

    Passes that overlap or follow each other without a gap make one span. A
    user has at most one row per date before the window, whatever they bought.
    """
    product = C.keyed_value("event_params", "product_code", "string_value").alias("product")
    bought = log.where((F.col("event_name") == "purchase") & F.col(USER).isNotNull()).select(
        USER, C.local_date("event_timestamp").alias("start"), product
    )
    days = F.coalesce(*[F.when(F.col("product") == name, F.lit(n)) for name, n in pass_days.items()])
    passes = bought.withColumn("days", days).where("days > 0").groupBy(USER, "start").agg(F.max("days").alias("days"))
    passes = passes.select(USER, "start", F.date_add("start", F.col("days")).alias("stop"))
    by_start = Window.partitionBy(USER).orderBy("start")
    covered = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(covered.isNull() | (F.col("start") > covered), 1).otherwise(0)
    numbered = passes.withColumn("opens", opens).withColumn("number", F.sum("opens").over(by_start))
    return numbered.groupBy(USER, "number").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))


def subscriber_base(
    log: DataFrame, first: dt.date = FIRST_DATE, last: dt.date = LAST_DATE, pass_days: Mapping[str, int] = PASS_DAYS
) -> DataFrame:
    """Per date from ``first`` to ``last``: subscribers, and how many started, came back or lapsed on it.

    A span is two steps, one up on its start and one down after its end. Only
    their sums per date are ordered, so the running total is a small window.
    """
    back = F.when(F.col("number") > 1, 1).otherwise(0)
    begun = F.struct(F.col("start").alias("event_date"), F.lit(1).alias("started"), back.alias("won_back"), F.lit(0).alias("lapsed"))
    ended = F.struct(F.col("stop").alias("event_date"), F.lit(0).alias("started"), F.lit(0).alias("won_back"), F.lit(1).alias("lapsed"))
    steps = subscriptions(log, pass_days).select(F.inline(F.array(begun, ended)))
    dates = log.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("event_date"))
    dates = dates.select("event_date", *[F.lit(0).alias(c) for c in ("started", "won_back", "lapsed")])
    daily = steps.unionByName(dates).groupBy("event_date").agg(*[F.sum(c).alias(c) for c in ("started", "won_back", "lapsed")])
    running = F.sum(F.col("started") - F.col("lapsed")).over(Window.orderBy("event_date"))
    found = daily.select("event_date", running.alias("subscribers"), "started", "won_back", "lapsed")
    return found.where(F.col("event_date").between(F.lit(first), F.lit(last)))


SUBSCRIBER_BASE_SQL = f"""
WITH b AS (SELECT user_pseudo_id AS u, {SEOUL_DATE_SQL.format('event_timestamp')} AS d,
                  list_filter(event_params, lambda p: p.key = 'product_code' AND p.value.string_value IS NOT NULL)[1].value.string_value AS product
           FROM event_log WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL),
p AS (SELECT u, d, CASE product WHEN 'pass_monthly' THEN 30 WHEN 'pass_yearly' THEN 365 END AS n FROM b),
c AS (SELECT DISTINCT u, CAST(unnest(range(d, d + CAST(n AS INTEGER), INTERVAL 1 DAY)) AS DATE) AS d FROM p WHERE n IS NOT NULL),
o AS (SELECT d, lag(d) OVER w AS before, lead(d) OVER w AS after FROM c WINDOW w AS (PARTITION BY u ORDER BY d)),
s AS (SELECT d AS event_date, 1 AS held, CAST(before IS DISTINCT FROM d - 1 AS INTEGER) AS started,
             CAST(coalesce(before < d - 1, false) AS INTEGER) AS won_back, 0 AS lapsed FROM o
      UNION ALL SELECT d + 1, 0, 0, 0, 1 FROM o WHERE after IS DISTINCT FROM d + 1
      UNION ALL SELECT CAST(unnest(range(DATE '{FIRST_DATE}', DATE '{LAST_DATE}' + 1, INTERVAL 1 DAY)) AS DATE), 0, 0, 0, 0)
SELECT event_date, CAST(sum(held) AS BIGINT) AS subscribers, CAST(sum(started) AS BIGINT) AS started,
       CAST(sum(won_back) AS BIGINT) AS won_back, CAST(sum(lapsed) AS BIGINT) AS lapsed
FROM s WHERE event_date BETWEEN DATE '{FIRST_DATE}' AND DATE '{LAST_DATE}' GROUP BY 1
"""
