"""The daily indicator marts.

For each local date: active users per platform and version, the log-quality
columns of the matching segment, and the date's session totals. Every input
is first reduced to a small aggregate (segments, quality groups, per-date
session totals), and only those aggregates are joined, so the plan shuffles
raw log rows once per measure, after map-side partial aggregation.

Three switches reproduce or correct the classic results:

* ``count_mode``: ``"pairs"`` multiplies the quality counts by the catalogue
  size, as the classic mart does; ``"events"`` counts each event once.
* ``week_scope``: ``"day"`` sums sessions over the dates read, so with one
  date per run the weekly count equals the daily one; ``"week"`` is meant for
  runs that read whole weeks.
* ``segment_join``: ``"web_fanout"`` matches a Web segment with every Web
  quality row whatever the version (and no NULL platform or non-Web NULL
  version matches); ``"exact"`` matches platform and version null-safely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import activity, events, quality, sessions
from ..sources import schemas

WEB = "Web"


def _segment(segment_join: str) -> Column:
    """What a mart segment and a quality row must have in common, besides the date.

    ``exact``: platform and version, nulls included. ``web_fanout``: platform
    and version, neither null; but all Web rows are one segment. Null matches
    nothing. An array compares its null elements as equal.
    """
    both = F.array("platform", "version")
    if segment_join == "exact":
        return both
    if segment_join == "web_fanout":
        known = F.col("platform").isNotNull() & F.col("version").isNotNull()
        return F.when(F.col("platform") == WEB, F.array(F.lit(WEB))).when(known, both)
    raise ValueError(f"unknown segment_join {segment_join!r}")


def _with_quality(segments: DataFrame, qual: DataFrame, segment_join: str) -> DataFrame:
    """Each segment with the quality columns of the rows it has its date and segment key in common with."""
    key = _segment(segment_join).alias("segment")
    measures = ["log_count", "wrong_log_count", "wrong_log_ratio", "wrong_log_percent"]
    return segments.select("*", key).join(qual.select("event_date", key, *measures), ["event_date", "segment"], "left")


GRAIN_KEYS = ["tag", "event_date", "platform", "version", "user_pseudo_id", "event_id", "params_count", "sid"]


def mart_grain(enriched: DataFrame) -> DataFrame:
    """The events reduced to what every mart measure needs, in one scan and one shuffle.

    Each event emits tagged records: ``u`` (date, platform, version, user)
    for active users, ``q`` (date, platform, version, event_id, params_count)
    for quality, and one ``s`` (date, user, session id) per parameter keyed
    ``ga_session_id``. One grouping with map-side combine counts them, so a
    heavy device or a hot event type collapses before the shuffle, and the
    result is far smaller than the events. Only generators and plain
    expressions are used, so the whole step runs in generated code.
    """

    def record(tag, platform, version, user, event_id, params_count, sid):
        return F.struct(
            F.lit(tag).alias("tag"),
            platform.alias("platform"),
            version.alias("version"),
            user.alias("user_pseudo_id"),
            event_id.alias("event_id"),
            params_count.alias("params_count"),
            sid.alias("sid"),
        )

    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    params = enriched.select(
        "event_date",
        "platform",
        "version",
        "user_pseudo_id",
        "event_id",
        "params_count",
        F.posexplode_outer(C.keys_and_ints("event_params")).alias("pos", "param"),
    )
    platform, version, user = F.col("platform"), F.col("version"), F.col("user_pseudo_id")
    # The first parameter (or the lone row of an event without parameters) speaks for the event.
    once = F.coalesce(F.col("pos"), F.lit(0)) == 0
    is_session = F.col("param").getField("key") == F.lit(C.SESSION_KEY)
    sid = F.col("param").getField("int_value")
    records = F.array(
        F.when(once, record("u", platform, version, user, null_l, null_l, null_l)),
        F.when(once, record("q", platform, version, null_s, F.col("event_id"), F.col("params_count"), null_l)),
        F.when(is_session, record("s", null_s, null_s, user, null_l, null_l, sid)),
    )
    tagged = params.select("event_date", F.explode(records).alias("r")).where(F.col("r").isNotNull())
    return tagged.select("event_date", "r.*").groupBy(*GRAIN_KEYS).agg(F.count("*").alias("n"))


def grain_session_counts(grain: DataFrame) -> DataFrame:
    """Distinct session ids per user and date from the grain (see ``user_session_counts``)."""
    counts = (
        grain.where(F.col("tag") == "s")
        .groupBy("event_date", "user_pseudo_id")
        .agg(F.count("sid").cast("bigint").alias("user_session_count"))
    )
    return counts.withColumns({"year": F.year("event_date").cast("bigint"), "week": C.sunday_week("event_date")})


def indicator_rows(
    enriched: DataFrame,
    catalog: DataFrame,
    loaded_at: dt.datetime,
    layout: str = "A",
    count_mode: str = "pairs",
    week_scope: str = "day",
    segment_join: str = "web_fanout",
    grain: DataFrame | None = None,
) -> DataFrame:
    """Mart rows for every date of ``enriched``.

    ``enriched`` holds the events of the dates to build (see
    :func:`logmart.operators.events.enrich`). With ``week_scope="day"`` each
    date's session columns use that date alone, so building many dates in one
    job equals building them one by one. Layout ``"A"`` takes year and week
    from the session side and month from the date; layout ``"B"`` takes month
    and week from the session side and uses the week number alone as its
    week key.
    """
    if grain is None:
        grain = mart_grain(enriched)
    segments = activity.daily_active_segments(grain.where(F.col("tag") == "u"))
    qual = quality.log_quality(grain.where(F.col("tag") == "q"), catalog, count_mode, weight="n")
    user_sessions = grain_session_counts(grain)
    week_keys = ("year", "week") if layout == "A" else ("week",)
    if week_scope not in ("day", "week"):
        raise ValueError(f"unknown week_scope {week_scope!r}")
    rollup = sessions.session_rollup(user_sessions, week_keys=("event_date",)).select(
        F.col("event_date").alias("s_date"),
        F.col("year").alias("s_year"),
        F.col("month").alias("s_month"),
        F.col("week").alias("s_week"),
        "daily_session_count",
        "weekly_session_count",
    )
    joined = _with_quality(segments, qual, segment_join).join(
        rollup, F.col("event_date") == F.col("s_date"), "left"
    )
    if week_scope == "week":
        # The week total belongs to every date of the week, with or without sessions of its own.
        weeks = (
            rollup.groupBy(*[F.col(f"s_{k}").alias(f"w_{k}") for k in week_keys])
            .agg(F.sum("daily_session_count").cast("bigint").alias("week_total"))
        )
        calendar = C.calendar_fields("event_date")
        cond = [calendar[k] == F.col(f"w_{k}") for k in week_keys]
        joined = joined.join(weeks, cond, "left").withColumn("weekly_session_count", F.col("week_total"))
    rows = joined.withColumns(
        {
            "year": F.col("s_year"),
            "week": F.col("s_week"),
            "month": F.col("month") if layout == "A" else F.col("s_month"),
            "loaded_at": C.wall_clock_literal(loaded_at),
        }
    )
    return rows.select(*schemas.MART_SCHEMAS[layout].fieldNames())


def mart_sql(
    layout: str,
    first: str | None = None,
    last: str | None = None,
    count_mode: str = "pairs",
    segment_join: str = "web_fanout",
    week_scope: str = "day",
) -> str:
    """Reference SQL of the mart rows of local dates ``[first, last]`` (default all).

    Written the naive way (a real cross join with the catalogue, distinct
    counts per group), with ``loaded_at`` left NULL.
    """
    days = "" if first is None else f"WHERE event_date BETWEEN DATE '{first}' AND DATE '{last or first}'"
    segment = "[platform, version]"
    if segment_join == "web_fanout":
        segment = f"CASE WHEN platform = '{WEB}' THEN ['{WEB}'] WHEN platform || version IS NOT NULL THEN {segment} END"
    differs = "catalogue.event_id = events.event_id AND catalogue.params_count <> events.params_count"
    if count_mode == "pairs":
        judged = f"SELECT events.*, events.event_id IS NULL OR coalesce({differs}, FALSE) AS wrong FROM events CROSS JOIN catalogue"
    else:
        judged = (
            f"SELECT *, event_id IS NULL OR EXISTS (FROM catalogue WHERE {differs}) AS wrong "
            "FROM events WHERE EXISTS (FROM catalogue)"
        )
    ratio = quality.RATIO_SQL.format(n="wrong_log_count", d="log_count")
    # Calendar columns that come from the dates with sessions; the others come from the date itself.
    of_sessions = ["year", "week"] if layout == "A" else ["month", "week"]
    of_date = [c for c in ("year", "month", "week") if c not in of_sessions]
    week = ["year", "week"] if layout == "A" else ["week"]
    weekly = "daily_session_count" if week_scope == "day" else "week_total"
    weeks = "" if week_scope == "day" else f"LEFT JOIN week_sessions USING ({', '.join(f'of_{c}' for c in week)})"
    calendar = ", ".join(f"any_value({c}) AS of_{c}" for c in ("year", "month", "week"))
    columns = {
        **{c: f"CASE WHEN daily_session_count IS NOT NULL THEN of_{c} END" for c in of_sessions},
        **{c: f"of_{c}" for c in of_date},
        "weekly_session_count": weekly,
        "loaded_at": "CAST(NULL AS TIMESTAMP)",
    }
    chosen = ", ".join(f"{columns.get(c, c)} AS {c}" for c in schemas.MART_SCHEMAS[layout].fieldNames())
    return f"""
WITH events AS (SELECT * FROM ({events.ENRICHED_SQL}) {days}),
catalogue AS ({quality.EXPECTED_SQL}),
dates AS (SELECT event_date, {calendar}, count(DISTINCT user_pseudo_id) AS daily_active_user FROM events GROUP BY event_date),
segments AS (SELECT event_date, platform, version, {segment} AS segment,
                    count(DISTINCT user_pseudo_id) AS daily_active_device
             FROM events GROUP BY event_date, platform, version),
judged AS ({judged}),
counted AS (SELECT event_date, {segment} AS segment, version AS q_version, count(*) AS log_count,
                   count_if(wrong)::BIGINT AS wrong_log_count
            FROM judged GROUP BY event_date, platform, version),
user_sessions AS (SELECT event_date, user_pseudo_id, count(DISTINCT param.value.int_value) AS sessions
                  FROM (SELECT event_date, user_pseudo_id, unnest(event_params) AS param FROM events)
                  WHERE param.key = '{C.SESSION_KEY}' GROUP BY event_date, user_pseudo_id),
date_sessions AS (SELECT event_date, sum(sessions)::BIGINT AS daily_session_count FROM user_sessions GROUP BY event_date),
week_sessions AS (SELECT {', '.join(f'of_{c}' for c in week)}, sum(daily_session_count)::BIGINT AS week_total
                  FROM date_sessions JOIN dates USING (event_date) GROUP BY ALL)
SELECT {chosen}
FROM (SELECT *, {ratio} AS wrong_log_ratio, {ratio} * 100 AS wrong_log_percent
      FROM segments LEFT JOIN counted USING (event_date, segment))
JOIN dates USING (event_date) LEFT JOIN date_sessions USING (event_date) {weeks}
"""


# Flagship run date of the examples and checks: a dense Monday of the log.
EXAMPLE_RUN_DATE = "2024-01-15"

DAILY_INDICATOR_MART_SQL = mart_sql("A", EXAMPLE_RUN_DATE)
DAILY_USER_INDICATOR_MART_SQL = mart_sql("B", EXAMPLE_RUN_DATE)
INDICATOR_MART_COUNTED_BY_EVENT_SQL = mart_sql("A", EXAMPLE_RUN_DATE, count_mode="events")
INDICATOR_MART_EXACT_SEGMENTS_SQL = mart_sql("A", EXAMPLE_RUN_DATE, segment_join="exact")
# The flagship date's Sunday-start week, as the whole-week variants rebuild it.
EXAMPLE_WEEK = ("2024-01-14", "2024-01-20")
INDICATOR_MART_WEEK_SCOPE_SQL = mart_sql("A", *EXAMPLE_WEEK, week_scope="week")
INDICATOR_MART_CORRECTED_SQL = mart_sql(
    "A", *EXAMPLE_WEEK, count_mode="events", segment_join="exact", week_scope="week"
)
# Every date of the log, each from its own events, as a range rebuild over the whole log gives.
INDICATOR_MART_ALL_DATES_SQL = mart_sql("A")
USER_INDICATOR_MART_ALL_DATES_SQL = mart_sql("B")


def week_dates(day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last date of ``day``'s Sunday-start week, cut at New Year."""
    sunday = day - dt.timedelta(days=(day.weekday() + 1) % 7)
    saturday = sunday + dt.timedelta(days=6)
    first = max(sunday, dt.date(day.year, 1, 1))
    last = min(saturday, dt.date(day.year, 12, 31))
    return first, last


def local_day(d: dt.date | str) -> dt.date:
    return C.to_date(d)


def week_over_week(enriched: DataFrame, catalog: DataFrame, grain: DataFrame | None = None) -> DataFrame:
    """Per date, platform and version: users and wrong share against the same weekday a week before.

    Built from mart rows with exact null-safe segments and events counted
    once, so each segment appears once per date; the comparison is a
    null-safe join of those small rows with themselves shifted by seven days.
    """
    rows = indicator_rows(
        enriched,
        catalog,
        dt.datetime(1970, 1, 1),
        count_mode="events",
        segment_join="exact",
        grain=grain,
    ).select(
        "event_date",
        "platform",
        "version",
        "daily_active_device",
        (F.col("wrong_log_count") / F.col("log_count")).alias("wrong_share"),
    )
    before = rows.select(
        F.date_add("event_date", 7).alias("b_date"),
        F.col("platform").alias("b_platform"),
        F.col("version").alias("b_version"),
        F.col("daily_active_device").alias("prev_week_active_device"),
        F.col("wrong_share").alias("prev_week_wrong_share"),
    )
    cond = (
        (F.col("event_date") == F.col("b_date"))
        & F.col("platform").eqNullSafe(F.col("b_platform"))
        & F.col("version").eqNullSafe(F.col("b_version"))
    )
    return rows.join(before, cond, "left").select(
        "event_date",
        "platform",
        "version",
        "daily_active_device",
        "prev_week_active_device",
        (F.col("daily_active_device") - F.col("prev_week_active_device")).alias("active_device_change"),
        "wrong_share",
        "prev_week_wrong_share",
    )


WEEK_OVER_WEEK_SQL = f"""
WITH m AS ({mart_sql("A", count_mode="events", segment_join="exact")}),
r AS (SELECT event_date, platform, version, daily_active_device, wrong_log_count / log_count AS wrong_share FROM m)
SELECT r.event_date, r.platform, r.version, r.daily_active_device, p.daily_active_device AS prev_week_active_device,
       r.daily_active_device - p.daily_active_device AS active_device_change, r.wrong_share,
       p.wrong_share AS prev_week_wrong_share
FROM r LEFT JOIN r p ON p.event_date = r.event_date - 7 AND p.platform IS NOT DISTINCT FROM r.platform
  AND p.version IS NOT DISTINCT FROM r.version
"""
