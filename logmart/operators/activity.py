"""Active-user measures over the dated log.

Every distinct count first reduces the log to distinct (date, …, user) keys
with a map-side partial aggregation, so a device that sends a large share of
all rows collapses to one row per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources.tables import checkpointed
from .events import DATED_LOG_SQL, SUNDAY_WEEK_SQL

USER = "user_pseudo_id"



def daily_active_users(dated: DataFrame) -> DataFrame:
    """Distinct non-null users per local date; a date of only NULL users gives 0."""
    return dated.groupBy("event_date").agg(F.count_distinct(USER).alias("daily_active_user"))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT event_date, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS daily_active_user
FROM ({DATED_LOG_SQL}) GROUP BY event_date
"""


def daily_active_segments(enriched: DataFrame) -> DataFrame:
    """Distinct users per date, platform and version, beside the date's total.

    ``daily_active_device`` counts users, not devices. NULL platform and
    version are groups of their own; the date total is joined back on the
    date alone (a tiny relation), never through a window over raw rows. Both
    counts read the distinct keys, which are written once.
    """
    keys = checkpointed(enriched.select("event_date", "platform", "version", USER).distinct())
    segments = keys.groupBy("event_date", "platform", "version").agg(F.count(USER).alias("daily_active_device"))
    days = keys.groupBy("event_date").agg(F.count_distinct(USER).alias("daily_active_user"))
    return segments.join(days, "event_date").select(
        F.month("event_date").cast("bigint").alias("month"),
        "event_date",
        "platform",
        "version",
        "daily_active_user",
        "daily_active_device",
    )


DAILY_ACTIVE_SEGMENTS_SQL = f"""
WITH l AS ({DATED_LOG_SQL}),
d AS (SELECT event_date, count(DISTINCT user_pseudo_id) AS dau FROM l GROUP BY 1)
SELECT CAST(month(l.event_date) AS BIGINT) AS month, l.event_date, l.platform, l.app_info.version AS version,
       CAST(max(d.dau) AS BIGINT) AS daily_active_user,
       CAST(count(DISTINCT l.user_pseudo_id) AS BIGINT) AS daily_active_device
FROM l JOIN d USING (event_date)
GROUP BY l.event_date, l.platform, l.app_info.version
"""


def weekly_active_users(dated: DataFrame) -> DataFrame:
    """Distinct users per Sunday-start week of the local calendar."""
    weeks = dated.select(
        F.year("event_date").cast("bigint").alias("year"), C.sunday_week("event_date").alias("week"), "event_date", USER
    )
    return weeks.groupBy("year", "week").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count_distinct(USER).alias("weekly_active_user"),
    )


WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year(event_date) AS BIGINT) AS year, {SUNDAY_WEEK_SQL.format('event_date')} AS week,
       min(event_date) AS first_date, max(event_date) AS last_date,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS weekly_active_user
FROM ({DATED_LOG_SQL}) GROUP BY 1, 2
"""


def monthly_active_users(dated: DataFrame) -> DataFrame:
    """Distinct users per local month, per platform and over all platforms."""
    keys = dated.select(
        F.year("event_date").cast("bigint").alias("year"),
        F.month("event_date").cast("bigint").alias("month"),
        "platform",
        USER,
    )
    keys = checkpointed(keys.distinct())
    per_platform = keys.groupBy("year", "month", "platform").agg(F.count(USER).alias("monthly_active_user"))
    overall = keys.groupBy("year", "month").agg(F.count_distinct(USER).alias("monthly_active_user"))
    return per_platform.select(
        "year", "month", F.lit("platform").alias("platform_scope"), "platform", "monthly_active_user"
    ).unionByName(
        overall.select(
            "year",
            "month",
            F.lit("all").alias("platform_scope"),
            F.lit(None).cast("string").alias("platform"),
            "monthly_active_user",
        )
    )


MONTHLY_ACTIVE_USERS_SQL = f"""
WITH l AS ({DATED_LOG_SQL})
SELECT CAST(year(event_date) AS BIGINT) AS year, CAST(month(event_date) AS BIGINT) AS month,
       'platform' AS platform_scope, platform, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS monthly_active_user
FROM l GROUP BY 1, 2, platform
UNION ALL
SELECT CAST(year(event_date) AS BIGINT), CAST(month(event_date) AS BIGINT), 'all', NULL,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT)
FROM l GROUP BY 1, 2
"""


def user_days(dated: DataFrame) -> DataFrame:
    """Distinct (date, user) pairs, NULL users included, materialised once.

    Several measures read these pairs in more than one branch; checkpointing
    them in the shared checkpoint folder means the log is scanned once.
    """
    return checkpointed(dated.select("event_date", USER).distinct())


def _user_days(days: DataFrame) -> DataFrame:
    """Pairs of non-null users only."""
    return days.where(F.col(USER).isNotNull())


def trailing_active_users(dated: DataFrame, days: int, name: str) -> DataFrame:
    """Distinct users active in the ``days`` local dates ending on each date.

    Each (user, active date d) covers target dates d .. d+days-1, cut short
    before the user's next active date, so every (user, target date) is
    covered exactly once. The coverage is written as +1/-1 steps; a running
    sum over the (calendar-bounded) set of step dates gives the counts with
    no distinct aggregation and no row blow-up.
    """
    pairs = _user_days(dated)
    nxt = F.lead("event_date").over(Window.partitionBy(USER).orderBy("event_date"))
    spans = pairs.select(
        F.col("event_date").alias("start"),
        F.least(F.date_add("event_date", days - 1), F.date_sub(nxt, 1)).alias("stop"),
    )
    steps = spans.select(F.col("start").alias("d"), F.lit(1).alias("step")).unionByName(
        spans.select(F.date_add("stop", 1).alias("d"), F.lit(-1).alias("step"))
    )
    event_dates = dated.select(F.col("event_date").alias("d")).distinct().withColumn("step", F.lit(0))
    per_day = steps.unionByName(event_dates).groupBy("d").agg(F.sum("step").alias("step"))
    running = per_day.withColumn(
        name, F.sum("step").over(Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return running.join(event_dates.select("d"), "d").select(
        F.col("d").alias("event_date"), F.col(name).cast("bigint").alias(name)
    )


def rolling_7day_active_users(dated: DataFrame) -> DataFrame:
    """Per local date with events: users active that date and in the 7 days ending on it."""
    days = user_days(dated)
    daily = daily_active_users(days).withColumnRenamed("daily_active_user", "active_users_1d")
    week = trailing_active_users(days, 7, "active_users_7d")
    return daily.join(week, "event_date").select(
        "event_date", F.col("active_users_1d").cast("bigint").alias("active_users_1d"), "active_users_7d"
    )


def _trailing_sql(days: int) -> str:
    return f"""
WITH l AS ({DATED_LOG_SQL}),
d AS (SELECT DISTINCT event_date FROM l),
u AS (SELECT DISTINCT event_date, user_pseudo_id FROM l WHERE user_pseudo_id IS NOT NULL)
SELECT d.event_date,
       CAST(count(DISTINCT u.user_pseudo_id) FILTER (WHERE u.event_date = d.event_date) AS BIGINT) AS n1,
       CAST(count(DISTINCT u.user_pseudo_id) AS BIGINT) AS nw
FROM d LEFT JOIN u ON u.event_date BETWEEN d.event_date - {days - 1} AND d.event_date
GROUP BY d.event_date
"""


ROLLING_7DAY_ACTIVE_USERS_SQL = f"""
SELECT event_date, n1 AS active_users_1d, nw AS active_users_7d FROM ({_trailing_sql(7)})
"""


def stickiness_ratio(dated: DataFrame) -> DataFrame:
    """Users of the date over users of the 30 days ending on it."""
    days = user_days(dated)
    daily = daily_active_users(days).withColumnRenamed("daily_active_user", "dau")
    month = trailing_active_users(days, 30, "mau_30d")
    return daily.join(month, "event_date").select(
        "event_date",
        F.col("dau").cast("bigint").alias("dau"),
        "mau_30d",
        F.when(F.col("mau_30d") > 0, F.col("dau") / F.col("mau_30d")).alias("stickiness"),
    )


STICKINESS_RATIO_SQL = f"""
SELECT event_date, n1 AS dau, nw AS mau_30d, CASE WHEN nw > 0 THEN n1 / nw END AS stickiness
FROM ({_trailing_sql(30)})
"""


def new_returning_users(dated: DataFrame) -> DataFrame:
    """Active users per date split by whether the date is the user's first."""
    pairs = _user_days(user_days(dated))
    first = pairs.groupBy(USER).agg(F.min("event_date").alias("event_date"))
    new = first.groupBy("event_date").agg(F.count("*").alias("new_users"))
    active = pairs.groupBy("event_date").agg(F.count("*").alias("active_users"))
    return active.join(new, "event_date", "left").select(
        "event_date",
        F.col("active_users").cast("bigint").alias("active_users"),
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        (F.col("active_users") - F.coalesce("new_users", F.lit(0))).cast("bigint").alias("returning_users"),
    )


NEW_RETURNING_USERS_SQL = f"""
WITH l AS ({DATED_LOG_SQL}),
u AS (SELECT DISTINCT event_date, user_pseudo_id FROM l WHERE user_pseudo_id IS NOT NULL),
f AS (SELECT user_pseudo_id, min(event_date) AS first_date FROM u GROUP BY 1)
SELECT u.event_date, CAST(count(*) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE f.first_date = u.event_date) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE f.first_date < u.event_date) AS BIGINT) AS returning_users
FROM u JOIN f USING (user_pseudo_id) GROUP BY u.event_date
"""

DEFAULT_RETENTION_OFFSETS = (1, 7, 14, 28)


def retention_cohorts(dated: DataFrame, offsets: Sequence[int] = DEFAULT_RETENTION_OFFSETS) -> DataFrame:
    """Day-N retention of each first-seen cohort.

    The cohort date comes from a window over the user's distinct dates (at
    most one row per date per user), and returning is a plain count since
    each (user, date) pair is already unique.
    """
    pairs = _user_days(user_days(dated))
    with_cohort = pairs.withColumn("cohort_date", F.min("event_date").over(Window.partitionBy(USER)))
    with_offset = with_cohort.withColumn("day_offset", F.datediff("event_date", "cohort_date").cast("bigint"))
    retained = (
        with_offset.where(F.col("day_offset").isin(list(offsets)))
        .groupBy("cohort_date", "day_offset")
        .agg(F.count("*").alias("retained_users"))
    )
    cohorts = (
        with_offset.where(F.col("day_offset") == 0)
        .groupBy("cohort_date")
        .agg(F.count("*").alias("cohort_users"))
        .withColumn("day_offset", F.explode(F.array(*[F.lit(int(o)).cast("bigint") for o in offsets])))
    )
    return cohorts.join(retained, ["cohort_date", "day_offset"], "left").select(
        "cohort_date",
        "day_offset",
        F.col("cohort_users").cast("bigint").alias("cohort_users"),
        F.coalesce("retained_users", F.lit(0)).cast("bigint").alias("retained_users"),
        (F.coalesce("retained_users", F.lit(0)) / F.col("cohort_users")).alias("retention"),
    )


RETENTION_COHORTS_SQL = f"""
WITH l AS ({DATED_LOG_SQL}),
u AS (SELECT DISTINCT event_date, user_pseudo_id FROM l WHERE user_pseudo_id IS NOT NULL),
f AS (SELECT user_pseudo_id, min(event_date) AS cohort_date FROM u GROUP BY 1),
c AS (SELECT cohort_date, count(*) AS cohort_users FROM f GROUP BY 1),
o AS (SELECT unnest([1, 7, 14, 28]) AS day_offset)
SELECT c.cohort_date, CAST(o.day_offset AS BIGINT) AS day_offset, CAST(c.cohort_users AS BIGINT) AS cohort_users,
       CAST((SELECT count(*) FROM f JOIN u USING (user_pseudo_id)
             WHERE f.cohort_date = c.cohort_date AND u.event_date = c.cohort_date + o.day_offset) AS BIGINT)
         AS retained_users,
       (SELECT count(*) FROM f JOIN u USING (user_pseudo_id)
        WHERE f.cohort_date = c.cohort_date AND u.event_date = c.cohort_date + o.day_offset) / c.cohort_users
         AS retention
FROM c, o
"""


def version_adoption(enriched: DataFrame) -> DataFrame:
    """Share of each date's platform users seen on each version."""
    keys = checkpointed(enriched.select("event_date", "platform", "version", USER).distinct())
    versions = keys.groupBy("event_date", "platform", "version").agg(F.count(USER).alias("version_users"))
    platforms = keys.groupBy("event_date", "platform").agg(F.count_distinct(USER).alias("platform_users"))
    joined = versions.join(
        platforms.withColumnRenamed("event_date", "p_date").withColumnRenamed("platform", "p_platform"),
        (F.col("event_date") == F.col("p_date")) & F.col("platform").eqNullSafe(F.col("p_platform")),
    )
    return joined.select(
        "event_date",
        "platform",
        "version",
        F.col("version_users").cast("bigint").alias("version_users"),
        F.col("platform_users").cast("bigint").alias("platform_users"),
        F.when(F.col("platform_users") > 0, F.col("version_users") / F.col("platform_users")).alias("share"),
    )


VERSION_ADOPTION_SQL = f"""
WITH l AS ({DATED_LOG_SQL}),
p AS (SELECT event_date, platform, count(DISTINCT user_pseudo_id) AS pu FROM l GROUP BY 1, 2)
SELECT l.event_date, l.platform, l.app_info.version AS version,
       CAST(count(DISTINCT l.user_pseudo_id) AS BIGINT) AS version_users,
       CAST(max(p.pu) AS BIGINT) AS platform_users,
       CASE WHEN max(p.pu) > 0 THEN count(DISTINCT l.user_pseudo_id) / max(p.pu) END AS share
FROM l JOIN p ON l.event_date = p.event_date AND l.platform IS NOT DISTINCT FROM p.platform
GROUP BY l.event_date, l.platform, l.app_info.version
"""


def multi_platform_users(dated: DataFrame) -> DataFrame:
    """Users seen on two or more platforms the same date."""
    per_user = (
        dated.where(F.col(USER).isNotNull() & F.col("platform").isNotNull())
        .groupBy("event_date", USER)
        .agg(F.count_distinct("platform").alias("platforms"))
    )
    return per_user.groupBy("event_date").agg(
        F.count("*").cast("bigint").alias("active_users"),
        F.count_if(F.col("platforms") >= 2).cast("bigint").alias("multi_platform_users"),
        F.sum("platforms").cast("bigint").alias("segment_user_sum"),
    )


MULTI_PLATFORM_USERS_SQL = f"""
WITH u AS (
  SELECT event_date, user_pseudo_id, count(DISTINCT platform) AS n
  FROM ({DATED_LOG_SQL}) WHERE user_pseudo_id IS NOT NULL AND platform IS NOT NULL GROUP BY 1, 2)
SELECT event_date, CAST(count(*) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS multi_platform_users,
       CAST(sum(n) AS BIGINT) AS segment_user_sum
FROM u GROUP BY 1
"""


def user_version_history(log: DataFrame) -> DataFrame:
    """First and last sighting of each user on each platform and version."""
    groups = (
        log.where(F.col(USER).isNotNull())
        .withColumn("version", F.col("app_info").getField("version"))
        .groupBy(USER, "platform", "version")
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            F.count("*").cast("bigint").alias("event_count"),
        )
    )
    order = Window.partitionBy(USER, "platform").orderBy("first_seen", F.col("version").asc_nulls_first())
    return groups.withColumn("version_rank", F.row_number().over(order).cast("bigint"))


USER_VERSION_HISTORY_SQL = """
WITH g AS (
  SELECT user_pseudo_id, platform, app_info.version AS version, min(event_timestamp) AS first_seen,
         max(event_timestamp) AS last_seen, CAST(count(*) AS BIGINT) AS event_count
  FROM event_log WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(row_number() OVER (PARTITION BY user_pseudo_id, platform
                                  ORDER BY first_seen, version ASC NULLS FIRST) AS BIGINT) AS version_rank
FROM g
"""


def heaviest_users_daily(dated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most rows on each date, and their share of the date.

    The rank filter sits right above the window, so Spark keeps only a
    partial top-k per task before shuffling by date.
    """
    counts = checkpointed(dated.groupBy("event_date", USER).agg(F.count("*").alias("event_count")))
    totals = counts.groupBy("event_date").agg(F.sum("event_count").alias("date_rows"))
    order = Window.partitionBy("event_date").orderBy(F.col("event_count").desc(), F.col(USER).asc())
    top = counts.where(F.col(USER).isNotNull()).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(totals, "event_date").select(
        "event_date",
        F.col("rank").cast("bigint").alias("rank"),
        USER,
        F.col("event_count").cast("bigint").alias("event_count"),
        (F.col("event_count") / F.col("date_rows")).alias("share"),
    )


HEAVIEST_USERS_DAILY_SQL = f"""
WITH l AS ({DATED_LOG_SQL}),
t AS (SELECT event_date, count(*) AS n FROM l GROUP BY 1),
c AS (SELECT event_date, user_pseudo_id, count(*) AS event_count FROM l WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY event_count DESC, user_pseudo_id) AS rank FROM c)
SELECT r.event_date, CAST(rank AS BIGINT) AS rank, user_pseudo_id, CAST(event_count AS BIGINT) AS event_count,
       event_count / t.n AS share
FROM r JOIN t USING (event_date) WHERE rank <= 10
"""


def event_name_daily_counts(dated: DataFrame) -> DataFrame:
    """Rows and distinct users per date, platform and event name."""
    return dated.groupBy("event_date", "platform", "event_name").agg(
        F.count("*").cast("bigint").alias("events"), F.count_distinct(USER).cast("bigint").alias("users")
    )


EVENT_NAME_DAILY_COUNTS_SQL = f"""
SELECT event_date, platform, event_name, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users
FROM ({DATED_LOG_SQL}) GROUP BY 1, 2, 3
"""


def folded_platform(platform: F.Column) -> F.Column:
    """Platform with spelling variants folded: any case of web, android or ios; others kept."""
    low = F.lower(F.trim(platform))
    return (
        F.when(low == "web", F.lit("Web"))
        .when(low == "android", F.lit("Android"))
        .when(low == "ios", F.lit("iOS"))
        .otherwise(platform)
    )


def platform_folded_segments(enriched: DataFrame) -> DataFrame:
    """Active users per date, folded platform and trimmed version.

    The exact-string segments split one app release across spellings such as
    'Web'/'WEB'/'web' or '5.4.0'/'5.4.0 '. This view folds them, and counts
    how many exact segments each folded one merges, to size the effect.
    """
    keyed = enriched.select(
        "event_date",
        "platform",
        "version",
        folded_platform(F.col("platform")).alias("folded_platform"),
        F.trim("version").alias("folded_version"),
        USER,
    )
    keyed = checkpointed(keyed.distinct())
    segments = keyed.groupBy("event_date", "folded_platform", "folded_version").agg(
        F.count_distinct(USER).cast("bigint").alias("daily_active_device"),
        F.count_distinct(F.struct("platform", "version")).cast("bigint").alias("raw_segments"),
    )
    days = keyed.select("event_date", USER).distinct().groupBy("event_date").agg(
        F.count(USER).cast("bigint").alias("daily_active_user")
    )
    return segments.join(days, "event_date").select(
        "event_date",
        F.col("folded_platform").alias("platform"),
        F.col("folded_version").alias("version"),
        "daily_active_user",
        "daily_active_device",
        "raw_segments",
    )


PLATFORM_FOLDED_SEGMENTS_SQL = f"""
WITH l AS (
  SELECT event_date, user_pseudo_id, platform, app_info.version AS version,
         CASE lower(trim(platform)) WHEN 'web' THEN 'Web' WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS'
              ELSE platform END AS fp,
         trim(app_info.version) AS fv
  FROM ({DATED_LOG_SQL})),
d AS (SELECT event_date, count(DISTINCT user_pseudo_id) AS dau FROM l GROUP BY 1)
SELECT l.event_date, fp AS platform, fv AS version, CAST(any_value(d.dau) AS BIGINT) AS daily_active_user,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS daily_active_device,
       CAST(count(DISTINCT (platform, version)) AS BIGINT) AS raw_segments
FROM l JOIN d USING (event_date) GROUP BY l.event_date, fp, fv
"""
