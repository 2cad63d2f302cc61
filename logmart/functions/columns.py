"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. None of them depends on the session time zone: instants are
turned into local calendar dates with explicit zone arithmetic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the business calendar: Korea Standard Time, UTC+9, no daylight saving.
LOCAL_TZ = "Asia/Seoul"
# The parameter key that carries the client session id.
SESSION_KEY = "ga_session_id"
# The parameter key that carries the catalogue id, expected in first position.
EVENT_ID_KEY = "event_id"

DAY_MICROS = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: str | Column, tz: str = LOCAL_TZ) -> Column:
    """Calendar date of an instant in zone ``tz``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant; the day number is then taken from the shifted epoch micros, so
    the session time zone never enters.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(col(ts), tz))
    return F.date_from_unix_date(F.floor(shifted / F.lit(DAY_MICROS)).cast("int"))


def sunday_week(d: str | Column) -> Column:
    """Week of the year, 0-53, weeks starting on Sunday.

    Days before the year's first Sunday are week 0 (not the ISO week).
    """
    d = col(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("bigint")


def day_of_week(d: str | Column) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(col(d)).cast("bigint")


def calendar_fields(d: str | Column) -> dict[str, Column]:
    d = col(d)
    return {
        "year": F.year(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "week": sunday_week(d),
        "week_num": day_of_week(d),
    }


def local_midnight(day: dt.date, tz: str = LOCAL_TZ) -> dt.datetime:
    """The instant at which ``day`` begins in zone ``tz`` (timezone-aware)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz))


def to_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def date_intervals(days: Iterable[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Merge dates into inclusive runs of consecutive days."""
    out: list[tuple[dt.date, dt.date]] = []
    for d in sorted(set(days)):
        if out and d == out[-1][1] + dt.timedelta(days=1):
            out[-1] = (out[-1][0], d)
        else:
            out.append((d, d))
    return out


def local_days_predicate(
    ts: str | Column,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    tz: str = LOCAL_TZ,
) -> Column | None:
    """Predicate keeping instants whose local date lies in ``[start, end]``.

    It compares the raw timestamp with half-open instant bounds, which
    Parquet can push down to row-group statistics. Either bound may be None.
    """
    ts = col(ts)
    cond = None
    if start is not None:
        cond = ts >= F.lit(local_midnight(to_date(start), tz))
    if end is not None:
        hi = ts < F.lit(local_midnight(to_date(end) + dt.timedelta(days=1), tz))
        cond = hi if cond is None else cond & hi
    return cond


def local_day_set_predicate(ts: str | Column, days: Iterable[dt.date], tz: str = LOCAL_TZ) -> Column:
    """Predicate keeping instants whose local date is one of ``days``.

    Consecutive days merge into one range, so a week costs one comparison pair.
    """
    cond = F.lit(False)
    for lo, hi in date_intervals(days):
        cond = cond | local_days_predicate(ts, lo, hi, tz)
    return cond


def first_param(params: str | Column) -> Column:
    """First array element, NULL for an empty or NULL array."""
    return F.get(col(params), 0)


def last_param(params: str | Column) -> Column:
    """Last array element, NULL for an empty or NULL array."""
    return F.try_element_at(col(params), F.lit(-1))


def catalogue_event_id(params: str | Column) -> Column:
    """``int_value`` of the first parameter when its key is exactly ``event_id``."""
    first = first_param(params)
    return F.when(first.getField("key") == F.lit(EVENT_ID_KEY), first.getField("value").getField("int_value"))


def keyed_value(params: str | Column, key: str, field: str) -> Column:
    """``field`` of the first parameter keyed exactly ``key`` that has one.

    The first exact key is found with ``array_position`` on the nested key
    array (compiled code); only when that parameter has no such value does the
    element-wise search run.
    """
    params = col(params)
    first = F.array_position(params.getField("key"), F.lit(key))
    values = params.getField("value").getField(field)
    at_first = F.when(first > 0, F.element_at(values, first.cast("int")))
    hits = F.filter(
        params,
        lambda p: (p.getField("key") == F.lit(key)) & p.getField("value").getField(field).isNotNull(),
    )
    search = F.get(hits, 0).getField("value").getField(field)
    return F.when(first > 0, F.coalesce(at_first, search))


def keyed_int(params: str | Column, key: str = SESSION_KEY) -> Column:
    """``int_value`` of the first parameter keyed exactly ``key`` with an integer."""
    return keyed_value(params, key, "int_value")


def keys_and_ints(params: str | Column) -> Column:
    """Parameters as (key, int_value) structs, so that a scan leaves their texts unread."""
    params = col(params)
    return F.arrays_zip(params.getField("key").alias("key"), params.getField("value").getField("int_value").alias("int_value"))


def text_value(value: str | Column) -> Column:
    """The string value, else the integer written as decimal text."""
    v = col(value)
    return F.coalesce(v.getField("string_value"), v.getField("int_value").cast("string"))


def expected_count(params_list: str | Column) -> Column:
    """Pieces of a comma-separated list plus one; '' gives 2, NULL gives NULL.

    ``split`` takes a regular expression; a bare comma needs no escaping.
    """
    pieces = F.size(F.split(col(params_list), ",", -1))
    return F.when(col(params_list).isNotNull(), pieces + F.lit(1)).cast("bigint")


def round_half_up(x: Column, digits: int = 2) -> Column:
    """Round halves away from zero (``round``, not banker's ``bround``)."""
    return F.round(x, digits)


def ratio_columns(wrong: str | Column, total: str | Column) -> dict[str, Column]:
    """``wrong_log_ratio`` and ``wrong_log_percent`` as the marts define them.

    The percent is the rounded ratio times 100, float noise included.
    """
    ratio = round_half_up(col(wrong).cast("double") / col(total).cast("double"), 2)
    return {"wrong_log_ratio": ratio, "wrong_log_percent": ratio * F.lit(100.0)}


def seoul_wall_clock(now: dt.datetime | None = None, tz: str = LOCAL_TZ) -> dt.datetime:
    """Current (or given) instant as a naive wall-clock time in ``tz``.

    Taken once per run on the Spark driver, so every row of one load carries
    the same stamp and recomputation cannot change it.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(ZoneInfo(tz)).replace(tzinfo=None)


def wall_clock_literal(stamp: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding exactly the wall-clock time ``stamp``.

    Built from its ISO text, so the session time zone cannot shift it.
    """
    return F.lit(stamp.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
