"""Session measures: client session ids and sessions rebuilt from event gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources.tables import checkpointed
from . import events as E
from .events import DATED_LOG_SQL, SEOUL_DATE_SQL, SUNDAY_WEEK_SQL

USER = "user_pseudo_id"


def user_session_counts(enriched: DataFrame, key: str = C.SESSION_KEY) -> DataFrame:
    """Distinct integer session ids per user and date.

    Only parameters keyed exactly ``key`` count; NULL users form one group;
    a row whose ids are all text has a count of 0. The distinct count is
    planned as a partial aggregation on (date, user, id), so a heavy user is
    reduced before the shuffle.
    """
    params = E.session_params(enriched, key)
    return params.groupBy("year", "week", "event_date", USER).agg(
        F.count_distinct("int_value").cast("bigint").alias("user_session_count")
    )


USER_SESSION_COUNTS_SQL = f"""
WITH l AS ({DATED_LOG_SQL}),
p AS (SELECT event_date, user_pseudo_id, unnest(event_params) AS p FROM l)
SELECT CAST(year(event_date) AS BIGINT) AS year, {SUNDAY_WEEK_SQL.format('event_date')} AS week, event_date,
       user_pseudo_id, CAST(count(DISTINCT p.value.int_value) AS BIGINT) AS user_session_count
FROM p WHERE p.key = 'ga_session_id' GROUP BY event_date, user_pseudo_id
"""


def session_rollup(user_sessions: DataFrame, week_keys: Sequence[str] = ("year", "week")) -> DataFrame:
    """Daily session totals, and their sum over the dates read sharing a week key.

    The per-date totals are a handful of rows, so the week sum is a window
    over that small relation.
    """
    daily = user_sessions.groupBy("event_date").agg(F.sum("user_session_count").alias("daily_session_count"))
    daily = daily.withColumns(C.calendar_fields("event_date"))
    weekly = F.sum("daily_session_count").over(Window.partitionBy(*week_keys))
    return daily.select(
        "year",
        "month",
        "week",
        "event_date",
        F.col("daily_session_count").cast("bigint").alias("daily_session_count"),
        weekly.cast("bigint").alias("weekly_session_count"),
    )


SESSION_ROLLUP_SQL = f"""
WITH u AS ({USER_SESSION_COUNTS_SQL}),
d AS (SELECT event_date, sum(user_session_count) AS daily FROM u GROUP BY 1)
SELECT CAST(year(event_date) AS BIGINT) AS year, CAST(month(event_date) AS BIGINT) AS month,
       {SUNDAY_WEEK_SQL.format('event_date')} AS week, event_date, CAST(daily AS BIGINT) AS daily_session_count,
       CAST(sum(daily) OVER (PARTITION BY year(event_date), strftime(event_date, '%U')) AS BIGINT)
         AS weekly_session_count
FROM d
"""


def session_summary(log: DataFrame, key: str = C.SESSION_KEY) -> DataFrame:
    """One row per (user, client session id), the id being the first integer keyed ``key``.

    All aggregates (min, max, count, set of platforms) combine partially, so
    a session holding a large share of rows is reduced before the shuffle.
    """
    sid = C.keyed_int("event_params", key)
    tagged = log.select(USER, sid.alias("ga_session_id"), "event_timestamp", "platform").where(
        F.col("ga_session_id").isNotNull()
    )
    grouped = tagged.groupBy(USER, "ga_session_id").agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.count("*").cast("bigint").alias("event_count"),
        F.array_sort(F.collect_set("platform")).alias("platforms"),
    )
    start, end = C.local_date("first_event_at"), C.local_date("last_event_at")
    return grouped.select(
        USER,
        "ga_session_id",
        "first_event_at",
        "last_event_at",
        start.alias("start_date"),
        end.alias("end_date"),
        (start != end).alias("crosses_midnight"),
        ((F.unix_micros("last_event_at") - F.unix_micros("first_event_at")) / F.lit(1_000_000.0)).alias(
            "duration_seconds"
        ),
        "event_count",
        "platforms",
    )


SESSION_SUMMARY_SQL = f"""
WITH s AS (
  SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)[1]
              .value.int_value AS ga_session_id
  FROM event_log),
g AS (
  SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
         CAST(count(*) AS BIGINT) AS event_count,
         coalesce(list_sort(list_distinct(list(platform) FILTER (WHERE platform IS NOT NULL))), []) AS platforms
  FROM s WHERE ga_session_id IS NOT NULL GROUP BY 1, 2)
SELECT user_pseudo_id, ga_session_id, first_event_at, last_event_at,
       {SEOUL_DATE_SQL.format('first_event_at')} AS start_date, {SEOUL_DATE_SQL.format('last_event_at')} AS end_date,
       {SEOUL_DATE_SQL.format('first_event_at')} <> {SEOUL_DATE_SQL.format('last_event_at')} AS crosses_midnight,
       (epoch_us(last_event_at) - epoch_us(first_event_at)) / 1e6 AS duration_seconds, event_count, platforms
FROM g
"""


def daily_session_stats(summary: DataFrame) -> DataFrame:
    """Per start date: sessions, those crossing midnight, mean events and length."""
    return summary.groupBy("start_date").agg(
        F.count("*").cast("bigint").alias("sessions"),
        F.count_if("crosses_midnight").cast("bigint").alias("crossing_midnight"),
        F.avg("event_count").alias("mean_event_count"),
        F.avg("duration_seconds").alias("mean_duration_seconds"),
    )


DAILY_SESSION_STATS_SQL = f"""
SELECT start_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE crosses_midnight) AS BIGINT) AS crossing_midnight,
       avg(event_count) AS mean_event_count, avg(duration_seconds) AS mean_duration_seconds
FROM ({SESSION_SUMMARY_SQL}) GROUP BY 1
"""


def shared_session_ids(summary: DataFrame) -> DataFrame:
    """Client session ids seen with two or more distinct users."""
    return (
        summary.groupBy("ga_session_id")
        .agg(
            F.count_distinct(USER).cast("bigint").alias("user_count"),
            F.sum("event_count").cast("bigint").alias("event_count"),
            F.min("start_date").alias("first_start_date"),
        )
        .where(F.col("user_count") >= 2)
    )


SHARED_SESSION_IDS_SQL = f"""
SELECT ga_session_id, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS user_count,
       CAST(sum(event_count) AS BIGINT) AS event_count, min(start_date) AS first_start_date
FROM ({SESSION_SUMMARY_SQL}) GROUP BY 1 HAVING count(DISTINCT user_pseudo_id) >= 2
"""

GAP_MINUTES = 30
# Width of the time slices a user's events are cut into for sessionising: one hour.
SLICE_MICROS = 3_600_000_000


def gap_sessions(
    log: DataFrame, gap_minutes: int = GAP_MINUTES, key: str = C.SESSION_KEY, slice_micros: int = SLICE_MICROS
) -> DataFrame:
    """Sessions rebuilt per user: a gap over ``gap_minutes`` starts a new one.

    A single window over each user's whole history would send a heavy
    device's rows to one task. Instead the events are first reduced to
    distinct (user, instant, client session id) points, then cut into time slices (an hour by
    default): the gap test runs in a window per (user, slice), and the slice
    boundaries are settled with a second window over the per-slice summaries
    (at most one row per user and hour). Session numbers are the running
    count of session starts. Client session ids are counted by grouping, so
    a session that never ends needs no more memory than a short one.
    """
    gap = gap_minutes * 60_000_000
    params = log.where(F.col(USER).isNotNull()).select(
        USER, F.unix_micros("event_timestamp").alias("t"), F.posexplode_outer(C.keys_and_ints("event_params")).alias("pos", "param")
    )
    # One row per parameter; the first (or the lone row of an event without parameters) counts the event.
    sid = F.when(F.col("param").getField("key") == F.lit(key), F.col("param").getField("int_value"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    points = params.where(first | sid.isNotNull()).groupBy(USER, "t", sid.alias("sid")).agg(F.count_if(first).alias("rows"))
    points = checkpointed(points.withColumn("slice", F.floor(F.col("t") / F.lit(slice_micros))))
    in_slice = Window.partitionBy(USER, "slice").orderBy("t")
    points = points.withColumn("prev_t", F.lag("t").over(in_slice))
    slices = points.groupBy(USER, "slice").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    by_slice = Window.partitionBy(USER).orderBy("slice")
    slices = slices.withColumn("before_t", F.lag("last_t").over(by_slice))
    # A slice's first point opens a session unless the previous slice ended within the gap.
    slices = slices.withColumn(
        "opens", F.when(F.col("before_t").isNull() | (F.col("first_t") - F.col("before_t") > gap), 1).otherwise(0)
    )
    points = points.join(slices.select(USER, "slice", "opens"), [USER, "slice"])
    points = points.withColumn(
        "start",
        F.when(F.col("prev_t").isNull(), F.col("opens")).otherwise(
            F.when(F.col("t") - F.col("prev_t") > gap, 1).otherwise(0)
        ),
    )
    starts_in_slice = points.groupBy(USER, "slice").agg(F.sum("start").alias("starts"))
    offsets = starts_in_slice.withColumn(
        "before",
        F.coalesce(
            F.sum("starts").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    points = points.join(offsets.select(USER, "slice", "before"), [USER, "slice"])
    points = points.withColumn(
        "session_index",
        # A range frame: points of one instant share their session.
        (F.col("before") + F.sum("start").over(in_slice.rangeBetween(Window.unboundedPreceding, 0))).cast("bigint"),
    )
    return points.groupBy(USER, "session_index").agg(
        F.timestamp_micros(F.min("t")).alias("start_at"),
        F.timestamp_micros(F.max("t")).alias("end_at"),
        F.sum("rows").cast("bigint").alias("event_count"),
        F.count_distinct("sid").cast("bigint").alias("client_session_ids"),
    )


GAP_SESSIONS_SQL = """
WITH e AS (
  SELECT user_pseudo_id, event_timestamp AS t,
         coalesce(list_transform(list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL),
                                 lambda p: p.value.int_value), []) AS sids
  FROM event_log WHERE user_pseudo_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000 THEN 1 ELSE 0 END
                  AS s
      FROM e WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY t)),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_pseudo_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS idx FROM f)
SELECT user_pseudo_id, CAST(idx AS BIGINT) AS session_index, min(t) AS start_at, max(t) AS end_at,
       CAST(count(*) AS BIGINT) AS event_count, CAST(len(list_distinct(flatten(list(sids)))) AS BIGINT) AS client_session_ids
FROM g GROUP BY 1, 2
"""


def weekly_session_totals(enriched: DataFrame, key: str = C.SESSION_KEY) -> DataFrame:
    """Per week: session counts as the marts sum them, and distinct sessions."""
    ids = checkpointed(E.session_params(enriched, key).select("year", "week", "event_date", USER, "int_value").distinct())
    summed = ids.groupBy("year", "week").agg(F.count("int_value").cast("bigint").alias("summed_session_count"))
    distinct = (
        ids.where(F.col("int_value").isNotNull())
        .select("year", "week", USER, "int_value")
        .distinct()
        .groupBy("year", "week")
        .agg(F.count("*").cast("bigint").alias("distinct_sessions"))
    )
    return summed.join(distinct, ["year", "week"], "left").select(
        "year", "week", "summed_session_count", F.coalesce("distinct_sessions", F.lit(0)).cast("bigint").alias(
            "distinct_sessions"
        )
    )


WEEKLY_SESSION_TOTALS_SQL = f"""
WITH l AS ({DATED_LOG_SQL}),
p AS (SELECT CAST(year(event_date) AS BIGINT) AS year, {SUNDAY_WEEK_SQL.format('event_date')} AS week, event_date,
             user_pseudo_id, unnest(event_params) AS p FROM l),
k AS (SELECT year, week, event_date, user_pseudo_id, p.value.int_value AS v FROM p WHERE p.key = 'ga_session_id'),
u AS (SELECT year, week, event_date, user_pseudo_id, count(DISTINCT v) AS n FROM k GROUP BY ALL),
d AS (SELECT year, week, count(*) AS n FROM (SELECT DISTINCT year, week, user_pseudo_id, v FROM k WHERE v IS NOT NULL)
      GROUP BY ALL)
SELECT u.year, u.week, CAST(sum(u.n) AS BIGINT) AS summed_session_count,
       CAST(coalesce(max(d.n), 0) AS BIGINT) AS distinct_sessions
FROM u LEFT JOIN d USING (year, week) GROUP BY u.year, u.week
"""


def session_param_audit(dated: DataFrame, key: str = C.SESSION_KEY) -> DataFrame:
    """How each event carries its session id, counted per date and status.

    The tests read the nested key and integer arrays with array functions,
    which run in generated code.
    """
    params = F.col("event_params")
    keys = params.getField("key")
    last = C.last_param(params)
    # Keys joined with a control character, so a case-folded match is a whole-key match.
    sep = "\u0001"
    folded = F.split(F.lower(F.array_join(keys, sep)), sep)
    status = (
        F.when(params.isNull() | (F.size(params) == 0), "no_params")
        .when(
            (last.getField("key") == F.lit(key)) & last.getField("value").getField("int_value").isNotNull(),
            "keyed_last",
        )
        .when(C.keyed_int(params, key).isNotNull(), "keyed_not_last")
        .when(F.array_contains(keys, F.lit(key)), "string_valued")
        .when(F.array_contains(folded, F.lit(key.lower())), "other_case")
        .otherwise("missing")
    )
    return dated.groupBy("event_date", status.alias("status")).agg(F.count("*").cast("bigint").alias("events"))


SESSION_PARAM_AUDIT_SQL = f"""
WITH l AS ({DATED_LOG_SQL})
SELECT event_date,
  CASE WHEN event_params IS NULL OR len(event_params) = 0 THEN 'no_params'
       WHEN event_params[-1].key = 'ga_session_id' AND event_params[-1].value.int_value IS NOT NULL THEN 'keyed_last'
       WHEN len(list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)) > 0
         THEN 'keyed_not_last'
       WHEN len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) > 0 THEN 'string_valued'
       WHEN len(list_filter(event_params, lambda p: lower(p.key) = 'ga_session_id')) > 0 THEN 'other_case'
       ELSE 'missing' END AS status,
  CAST(count(*) AS BIGINT) AS events
FROM l GROUP BY 1, 2
"""


# Quantiles of the session length report, in hundredths.
LENGTH_QUANTILES = (25, 50, 75, 90)


def session_releases(log: DataFrame, key: str = C.SESSION_KEY, marks: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per client session with its length, platform and app version.

    ``marks`` adds columns that tell whether a condition holds for any event of the session.

    A session's platform is the one most of its events name, and its version
    the one most of its events on that platform name; ties go to the smallest
    string. Events are first counted per session, platform and version, so
    that a session with many events is reduced before the shuffle.
    """
    sid = C.keyed_int("event_params", key).alias("ga_session_id")
    version = F.col("app_info").getField("version").cast("string").alias("version")
    marks = {name: F.coalesce(condition, F.lit(False)).alias(name) for name, condition in (marks or {}).items()}
    tagged = log.select(USER, sid, F.unix_micros("event_timestamp").alias("t"), "platform", version, *marks.values()).where(
        F.col("ga_session_id").isNotNull()
    )
    marked = [F.max(name).alias(name) for name in marks]
    span = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), *marked]
    counted = tagged.groupBy(USER, "ga_session_id", "platform", "version").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count("*").alias("n"), *marked
    )
    # The smallest pair of negated count and string is the most frequent string, ties to the smallest.
    most = F.min(F.when(F.col("version").isNotNull(), F.struct(-F.col("n"), "version"))).getField("version").alias("version")
    platforms = counted.groupBy(USER, "ga_session_id", "platform").agg(*span, most)
    chosen = F.min(F.when(F.col("platform").isNotNull(), F.struct(-F.col("n"), "platform", "version"))).alias("chosen")
    nameless = F.min(F.when(F.col("platform").isNull(), F.col("version"))).alias("nameless")
    return platforms.groupBy(USER, "ga_session_id").agg(F.min("first").alias("first"), F.max("last").alias("last"), chosen, nameless, *marked).select(
        USER,
        "ga_session_id",
        (F.col("last") - F.col("first")).alias("micros"),
        F.col("chosen.platform").alias("platform"),
        F.when(F.col("chosen").isNull(), F.col("nameless")).otherwise(F.col("chosen.version")).alias("version"),
        *marks,
    )


def session_length_by_platform(log: DataFrame, quantiles: Sequence[int] = LENGTH_QUANTILES) -> DataFrame:
    """Exact quantiles of session length per platform and app version, nulls being groups.

    Sessions are counted per length. Running sums over whole seconds find the
    second that holds each quantile, and running sums within that second find
    the length, so no task sorts all sessions of a large group.
    """
    # An array compares its null elements as equal, so null groups can be joined.
    release = F.array("platform", "version").alias("release")
    lengths = session_releases(log).groupBy(release, "micros").agg(F.count("*").alias("n"))
    lengths = checkpointed(lengths.withColumn("second", F.floor(F.col("micros") / 1_000_000)))
    seconds = lengths.groupBy("release", "second").agg(F.sum("n").alias("n"))
    up_to = Window.partitionBy("release").orderBy("second")
    seconds = seconds.withColumn("upto", F.sum("n").over(up_to)).withColumn("all", F.sum("n").over(Window.partitionBy("release")))
    wanted = F.explode(F.array(*map(F.lit, quantiles))).alias("q")
    # Position q of n values, rounded up, in whole numbers.
    places = seconds.select("*", wanted).withColumn("place", F.floor((F.col("all") * F.col("q") + 99) / 100))
    places = places.where("place <= upto and place > upto - n").select("release", "second", "all", "q", (F.col("place") - F.col("upto") + F.col("n")).alias("place"))
    within = Window.partitionBy("release", "second").orderBy("micros")
    found = lengths.join(places.select("release", "second").distinct(), ["release", "second"], "left_semi")
    found = found.withColumn("upto", F.sum("n").over(within)).join(places, ["release", "second"]).where("place <= upto")
    values = found.groupBy("release", "all", "q").agg((F.min("micros") / F.lit(1_000_000.0)).alias("value"))
    columns = [F.max(F.when(F.col("q") == q, F.col("value"))).alias(f"p{q}_seconds") for q in quantiles]
    return values.groupBy("release", "all").agg(*columns).select(
        F.get("release", 0).alias("platform"), F.get("release", 1).alias("version"), F.col("all").alias("sessions"),
        *[f"p{q}_seconds" for q in quantiles],
    )


# Each client session ``r`` with its length, platform and crashes, and its version in ``v``.
SESSION_RELEASES_SQL = """
WITH s AS (
  SELECT user_pseudo_id AS u, event_timestamp AS t, platform, app_info.version AS version, event_name AS name,
         list_filter(event_params, lambda p: p.key = 'fatal' AND p.value.int_value IS NOT NULL)[1].value.int_value AS fatal,
         list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)[1].value.int_value AS sid
  FROM event_log),
e AS (SELECT * FROM s WHERE sid IS NOT NULL),
d AS (SELECT u, sid, (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 AS seconds,
             coalesce(bool_or(name = 'app_exception' AND fatal = 1), false) AS crashed, bool_or(name = 'error') AS failed FROM e GROUP BY ALL),
p AS (SELECT u, sid, platform FROM e WHERE platform IS NOT NULL GROUP BY u, sid, platform
      QUALIFY row_number() OVER (PARTITION BY u, sid ORDER BY count(*) DESC, platform) = 1),
r AS (SELECT d.*, p.platform FROM d LEFT JOIN p ON d.u IS NOT DISTINCT FROM p.u AND d.sid = p.sid),
v AS (SELECT e.u, e.sid, e.version FROM e JOIN r ON e.u IS NOT DISTINCT FROM r.u AND e.sid = r.sid
        AND (r.platform IS NULL OR e.platform = r.platform)
      WHERE e.version IS NOT NULL GROUP BY e.u, e.sid, e.version
      QUALIFY row_number() OVER (PARTITION BY e.u, e.sid ORDER BY count(*) DESC, e.version) = 1)
"""

SESSION_LENGTH_BY_PLATFORM_SQL = f"""{SESSION_RELEASES_SQL}
SELECT r.platform, v.version, count(*) AS sessions, quantile_disc(seconds, 0.25) AS p25_seconds, quantile_disc(seconds, 0.5) AS p50_seconds,
       quantile_disc(seconds, 0.75) AS p75_seconds, quantile_disc(seconds, 0.9) AS p90_seconds
FROM r LEFT JOIN v ON r.u IS NOT DISTINCT FROM v.u AND r.sid = v.sid GROUP BY ALL
"""


def release_health(log: DataFrame) -> DataFrame:
    """Sessions and users of every platform and app version, and the share of them free of crashes.

    A crash is an ``app_exception`` whose ``fatal`` is 1. Sessions are summed
    per user first, so that a release's users are counted from one row each.
    """
    name = F.col("event_name")
    marks = {"crashed": (name == "app_exception") & (C.keyed_int("event_params", "fatal") == 1), "failed": name == "error"}
    per_user = session_releases(log, marks=marks).groupBy("platform", "version", USER).agg(
        F.count("*").alias("sessions"), F.count_if("crashed").alias("crashed"), F.count_if("failed").alias("failed")
    )
    found = per_user.groupBy("platform", "version").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("crashed").alias("crashed_sessions"),
        F.sum("failed").alias("error_sessions"),
        F.count(USER).alias("users"),
        F.count_if(F.col(USER).isNotNull() & (F.col("crashed") > 0)).alias("crashed_users"),
    )
    return found.select(
        "*",
        ((F.col("sessions") - F.col("crashed_sessions")) / F.col("sessions")).alias("crash_free_sessions"),
        F.when(F.col("users") > 0, (F.col("users") - F.col("crashed_users")) / F.col("users")).alias("crash_free_users"),
    )


RELEASE_HEALTH_SQL = f"""{SESSION_RELEASES_SQL}
SELECT r.platform, v.version, count(*) AS sessions, count(*) FILTER (WHERE crashed) AS crashed_sessions,
       count(*) FILTER (WHERE failed) AS error_sessions, count(DISTINCT r.u) AS users, count(DISTINCT r.u) FILTER (WHERE crashed) AS crashed_users,
       count(*) FILTER (WHERE NOT crashed) / count(*) AS crash_free_sessions,
       (count(DISTINCT r.u) - count(DISTINCT r.u) FILTER (WHERE crashed)) / nullif(count(DISTINCT r.u), 0) AS crash_free_users
FROM r LEFT JOIN v ON r.u IS NOT DISTINCT FROM v.u AND r.sid = v.sid GROUP BY ALL
"""
