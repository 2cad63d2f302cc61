"""Column expressions: local dates, Sunday-start weeks, expected counts, rounding."""

from __future__ import annotations

import datetime as dt

import pytest

from logmart.functions import columns as C
from logmart.operators import quality
from logmart.sources import schemas

# Sunday-start week and day of week of dates around year ends (ISO weeks differ).
CALENDAR = [
    ("2022-12-31", 52, 7),
    ("2023-01-01", 1, 1),
    ("2023-05-21", 21, 1),
    ("2023-12-31", 53, 1),
    ("2024-01-01", 0, 2),
    ("2024-01-07", 1, 1),
    ("2024-01-15", 2, 2),
]


def test_calendar_cases(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d, _, _ in CALENDAR], "d date")
    got = {(r.d.isoformat(), r.w, r.n) for r in df.select("d", C.sunday_week("d").alias("w"), C.day_of_week("d").alias("n")).collect()}
    assert got == set(CALENDAR)


def test_sunday_week_matches_strftime_for_every_day(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2000-01-01', DATE'2040-12-31')) AS d")
    rows = days.select("d", C.sunday_week("d").alias("w")).collect()
    assert all(int(r.d.strftime("%U")) == r.w for r in rows)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Seoul", "Pacific/Kiritimati"])
def test_local_date_ignores_session_zone(spark, zone):
    instants = [
        dt.datetime(2023, 5, 20, 14, 59, 59, 999999, tzinfo=dt.timezone.utc),
        dt.datetime(2023, 5, 20, 15, 0, 0, tzinfo=dt.timezone.utc),
        dt.datetime(1969, 12, 31, 14, 0, 0, tzinfo=dt.timezone.utc),
        dt.datetime(1970, 1, 1, 7, 15, 48, tzinfo=dt.timezone.utc),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
        got = [r.d for r in df.select(C.local_date("t").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2023, 5, 20), dt.date(2023, 5, 21), dt.date(1969, 12, 31), dt.date(1970, 1, 1)]


def test_local_days_predicate_is_half_open(spark):
    instants = [
        dt.datetime(2024, 1, 14, 14, 59, 59, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 1, 14, 15, 0, 0, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 1, 15, 14, 59, 59, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 1, 15, 15, 0, 0, tzinfo=dt.timezone.utc),
    ]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    kept = df.where(C.local_days_predicate("t", "2024-01-15", "2024-01-15")).count()
    assert kept == 2
    assert df.where(C.local_day_set_predicate("t", [dt.date(2024, 1, 15), dt.date(2024, 1, 16)])).count() == 3


def test_expected_count(spark):
    cases = [("", 2), ("a,", 3), ("event_id, content_id", 3), ("event_id,k,source", 4), (None, None)]
    df = spark.createDataFrame(cases, "params string, want bigint")
    assert all(r.got == r.want for r in df.select(C.expected_count("params").alias("got"), "want").collect())


def test_ratio_rounds_halves_up_and_keeps_float_noise(spark):
    df = spark.createDataFrame([(23, 40), (29, 100), (1, 3), (0, 7)], "w bigint, n bigint")
    rows = df.select(*[v.alias(k) for k, v in C.ratio_columns("w", "n").items()]).collect()
    assert [r.wrong_log_ratio for r in rows] == [0.58, 0.29, 0.33, 0.0]
    assert rows[1].wrong_log_percent == 0.29 * 100


def test_parameter_access_is_safe(spark):
    schema = "p array<struct<key string, value struct<string_value string, int_value bigint, double_value double>>>"
    df = spark.createDataFrame(
        [
            (None,),
            ([],),
            ([("event_id", (None, 5, None)), ("ga_session_id", ("x", None, None)), ("ga_session_id", (None, 9, None))],),
            ([("EVENT_ID", (None, 5, None))],),
        ],
        schema,
    )
    rows = df.select(
        C.catalogue_event_id("p").alias("eid"),
        C.last_param("p").getField("value").getField("int_value").alias("last"),
        C.keyed_int("p").alias("sid"),
    ).collect()
    assert [(r.eid, r.last, r.sid) for r in rows] == [(None, None, None), (None, None, None), (5, 9, 9), (None, 5, None)]


def test_wall_clock_literal_is_exact(spark):
    stamp = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
    assert spark.range(1).select(C.wall_clock_literal(stamp).alias("s")).first().s == stamp
    assert C.seoul_wall_clock(dt.datetime(2024, 1, 1, 15, 0, tzinfo=dt.timezone.utc)) == dt.datetime(2024, 1, 2, 0, 0)


def test_date_intervals():
    d = dt.date(2024, 1, 1)
    days = [d, d + dt.timedelta(1), d + dt.timedelta(3), d]
    assert C.date_intervals(days) == [(d, d + dt.timedelta(1)), (d + dt.timedelta(3), d + dt.timedelta(3))]


def test_catalogue_validation_sees_tabs_and_newlines(spark):
    # Made-up catalogue rows with padding of different kinds.
    rows = [
        (1, "a", "event_id,\tpage", dt.datetime(2024, 1, 1)),
        (2, "b", " event_id\n,x", dt.datetime(2024, 1, 1)),
        (3, None, "event_id,,y", dt.datetime(2024, 1, 1)),
        (3, "c", "", dt.datetime(2024, 1, 1)),
        (4, "d", None, dt.datetime(2024, 1, 1)),
        (5, "e", "page,event_id", dt.datetime(2024, 1, 1)),
    ]
    cat = spark.createDataFrame(rows, schemas.EVENT_CATALOG)
    got = {(r.event_id, r.issue): r.rows for r in quality.catalog_validation(cat).collect()}
    assert got == {
        (1, "padded_name"): 1,
        (2, "padded_name"): 1,
        (3, "duplicate_id"): 2,
        (3, "blank_piece"): 1,
        (3, "null_name"): 1,
        (3, "empty_params"): 1,
        (4, "null_params"): 1,
        (5, "first_not_event_id"): 1,
    }
