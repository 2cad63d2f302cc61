"""What users search for, and whether it led them to a title."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..sources.workspace import Workspace
from .hygiene import EVENT_LOG_DEDUP_SQL, event_log_dedup

USER = "user_pseudo_id"
# Characters that Unicode counts as white space.
SPACES = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
CLICK_MINUTES = 30


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Unicode's composed form (NFC), which Spark has no function for."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def composed_spellings(searches: DataFrame, work: Workspace) -> DataFrame:
    """(lowered, composed): the composed form of every distinct spelling that isn't plain ASCII.

    Python sees each of these spellings once; the searches themselves never pass through it.
    """
    spellings = searches.select(F.lower("text").alias("lowered")).where(F.octet_length("lowered") > F.char_length("lowered")).distinct()
    return work.keep(spellings.withColumn("composed", composed("lowered")), "spellings")


def clicked_searches(searches: DataFrame, clicks: DataFrame, minutes: int = CLICK_MINUTES) -> DataFrame:
    """(user, t): times of searches that a click belongs to, the latest in the ``minutes`` up to it.

    Time is cut into slices of that length. The search lies in the slice of
    its click, where it is a running maximum, or in the one before, whose last
    search is joined to it. So no task sorts all events of a user.
    """
    span = minutes * 60_000_000
    times = searches.where(F.col(USER).isNotNull()).select(USER, "t").distinct().withColumn("searched", F.col("t"))
    both = times.unionByName(clicks.select(USER, "t", F.lit(None).cast("bigint").alias("searched")))
    both = both.withColumn("slice", F.floor(F.col("t") / span))
    latest = both.withColumn("last", F.max("searched").over(Window.partitionBy(USER, "slice").orderBy("t"))).where("searched is null")
    before = times.groupBy(USER, (F.floor(F.col("t") / span) + 1).alias("slice")).agg(F.max("t").alias("carried"))
    found = latest.join(before, [USER, "slice"], "left").withColumn("search", F.coalesce("last", "carried"))
    return found.where(F.col("t") - F.col("search") <= span).select(USER, F.col("search").alias("t")).distinct()


def search_term_report(log: DataFrame, work: Workspace, minutes: int = CLICK_MINUTES) -> DataFrame:
    """Searches, searchers, searches without results and searches that led to a title, per term.

    Client retries count once, and spellings that differ in case or spaces
    are one term. Searches are summed per user and spelling before terms are
    formed.
    """
    searches = event_log_dedup(log.where(F.col("event_name") == "search"), work).select(
        USER,
        F.unix_micros("event_timestamp").alias("t"),
        C.keyed_value("event_params", "search_term", "string_value").alias("text"),
        F.coalesce(C.keyed_int("event_params", "result_count") == 0, F.lit(False)).alias("empty"),
    )
    searches = work.keep(searches.where(F.col("text").isNotNull()), "searches")
    clicks = log.where((F.col("event_name") == "content_click") & F.col(USER).isNotNull())
    clicks = clicks.select(USER, F.unix_micros("event_timestamp").alias("t")).distinct()
    clicked = clicked_searches(searches, clicks, minutes).withColumn("clicked", F.lit(True))
    counts = [F.count("*").alias("searches"), F.count_if("empty").alias("empty"), F.count("clicked").alias("clicked")]
    spelled = searches.join(clicked, [USER, "t"], "left").groupBy(F.lower("text").alias("lowered"), USER).agg(*counts)
    spelled = spelled.join(composed_spellings(searches, work), "lowered", "left")
    term = F.trim(F.regexp_replace(F.coalesce("composed", "lowered"), SPACES, " ")).alias("term")
    per_user = spelled.groupBy(term, USER).agg(*[F.sum(c).alias(c) for c in ("searches", "empty", "clicked")])
    return per_user.groupBy("term").agg(
        F.sum("searches").alias("searches"),
        F.count(USER).alias("searchers"),
        F.sum("empty").alias("no_result_searches"),
        F.sum("clicked").alias("clicked_searches"),
    )


SEARCH_TERM_REPORT_SQL = rf"""
WITH s AS (
  SELECT user_pseudo_id AS u, event_timestamp AS t,
         list_filter(event_params, lambda p: p.key = 'search_term' AND p.value.string_value IS NOT NULL)[1].value.string_value AS text,
         list_filter(event_params, lambda p: p.key = 'result_count' AND p.value.int_value IS NOT NULL)[1].value.int_value AS results
  FROM ({EVENT_LOG_DEDUP_SQL}) WHERE event_name = 'search'),
f AS (SELECT * FROM s WHERE text IS NOT NULL),
c AS (SELECT e.user_pseudo_id AS u, max(f.t) AS t
      FROM event_log e JOIN f ON f.u = e.user_pseudo_id AND f.t <= e.event_timestamp AND f.t >= e.event_timestamp - INTERVAL 30 MINUTE
      WHERE e.event_name = 'content_click' GROUP BY e.user_pseudo_id, e.event_timestamp),
k AS (SELECT DISTINCT u, t FROM c)
SELECT trim(regexp_replace(nfc_normalize(lower(text)), '{SPACES}', ' ', 'g')) AS term, count(*) AS searches, count(DISTINCT f.u) AS searchers,
       count(*) FILTER (WHERE results = 0) AS no_result_searches, count(k.t) AS clicked_searches
FROM f LEFT JOIN k ON f.u = k.u AND f.t = k.t GROUP BY 1
"""
