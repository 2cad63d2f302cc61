"""The indicator marts on a hand-worked nine-event example.

Catalogue: id 1 lists 'event_id,page' (expects 3 parameters) and id 2 lists
'event_id' (expects 2). The local date is 2023-05-21, a Sunday.
"""

from __future__ import annotations

import datetime as dt

import pytest

from logmart.functions import columns as C
from logmart.operators import events
from logmart.plans import marts, refresh
from logmart.sources import schemas, tables

DAY = dt.date(2023, 5, 21)
STAMP = dt.datetime(2023, 5, 22, 7, 0, 0)


def p_int(key, v):
    return (key, (None, v, None))


def p_str(key, v):
    return (key, (v, None, None))


def utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


# (UTC time, user, platform, version, parameters); the comment says what each row tests.
EXAMPLE = [
    (utc(2023, 5, 20, 14, 59, 59), "u9", "iOS", "1.0", [p_int("event_id", 1), p_str("page", "a"), p_int("ga_session_id", 900)]),  # the day before
    (utc(2023, 5, 20, 15, 0, 0), "u1", "iOS", "1.0", [p_int("event_id", 1), p_str("page", "a"), p_int("ga_session_id", 100)]),  # first second
    (utc(2023, 5, 21, 1, 0, 0), "u1", "iOS", "1.0", [p_int("event_id", 1), p_int("ga_session_id", 101)]),  # count mismatch
    (utc(2023, 5, 21, 2, 0, 0), "u2", "iOS", "1.0", [p_str("page", "a"), p_int("event_id", 1), p_int("ga_session_id", 100)]),  # id not first
    (utc(2023, 5, 21, 3, 0, 0), "u1", "Web", None, [p_int("event_id", 2), p_int("ga_session_id", 100)]),  # two platforms
    (utc(2023, 5, 21, 4, 0, 0), "u3", "Web", "9.0", []),  # no parameters
    (utc(2023, 5, 21, 5, 0, 0), "u4", "Android", None, [p_int("event_id", 99), p_str("ga_session_id", "x")]),  # unknown id
    (utc(2023, 5, 21, 14, 59, 59), None, "iOS", "1.0", [p_int("event_id", 2), p_int("ga_session_id", 300)]),  # last second
    (utc(2023, 5, 21, 15, 0, 0), "u1", "iOS", "1.0", [p_int("event_id", 2), p_int("ga_session_id", 101)]),  # the day after
]


def make_log(spark, rows):
    data = [
        (ts, "e", user, platform, None if version is None else ("app", version), params, ts)
        for ts, user, platform, version, params in rows
    ]
    return spark.createDataFrame(data, schemas.EVENT_LOG)


def make_catalog(spark, rows):
    return spark.createDataFrame(
        [(i, f"name{i}", params, dt.datetime(2023, 1, 1)) for i, params in rows], schemas.EVENT_CATALOG
    )


@pytest.fixture
def log(spark):
    return make_log(spark, EXAMPLE)


@pytest.fixture
def catalog(spark):
    return make_catalog(spark, [(1, "event_id,page"), (2, "event_id")])


def quality_rows(df):
    return [
        (
            r.platform,
            r.version,
            r.daily_active_device,
            r.log_count,
            r.wrong_log_count,
            r.wrong_log_ratio,
            r.wrong_log_percent,
        )
        for r in df.collect()
    ]


def key(t):
    return tuple((0, "") if v is None else (1, str(v)) for v in t)


DEFAULT = sorted(
    [
        ("iOS", "1.0", 2, 8, 3, 0.38, 38.0),
        ("Web", None, 1, 2, 0, 0.0, 0.0),
        ("Web", None, 1, 2, 2, 1.0, 100.0),
        ("Web", "9.0", 1, 2, 0, 0.0, 0.0),
        ("Web", "9.0", 1, 2, 2, 1.0, 100.0),
        ("Android", None, 1, None, None, None, None),
    ],
    key=key,
)


def rows_of(log, catalog, **kw):
    return marts.indicator_rows(events.enrich(log, DAY, DAY), catalog, STAMP, **kw)


def test_default_mart_rows(log, catalog):
    df = rows_of(log, catalog)
    rows = df.collect()
    assert sorted(quality_rows(df), key=key) == DEFAULT
    assert {(r.year, r.week, r.month, r.daily_active_user) for r in rows} == {(2023, 21, 5, 4)}
    assert {(r.daily_session_count, r.weekly_session_count) for r in rows} == {(4, 4)}
    assert {r.loaded_at for r in rows} == {STAMP}
    assert df.columns == schemas.INDICATOR_MART_COLUMNS


def test_all_three_corrections(spark, log, catalog, scratch):
    target = scratch + "/mart"
    out = refresh.refresh_week(log, catalog, target, DAY, count_mode="events", segment_join="exact", loaded_at=STAMP)
    day = out.where(out.event_date == DAY)
    assert sorted(quality_rows(day), key=key) == sorted(
        [
            ("iOS", "1.0", 2, 4, 2, 0.5, 50.0),
            ("Web", None, 1, 1, 0, 0.0, 0.0),
            ("Web", "9.0", 1, 1, 1, 1.0, 100.0),
            ("Android", None, 1, 1, 0, 0.0, 0.0),
        ],
        key=key,
    )
    assert {r.weekly_session_count for r in out.collect()} == {5}
    assert {r.event_date for r in out.collect()} == {DAY, DAY + dt.timedelta(days=1)}


def test_empty_catalogue_leaves_quality_null(spark, log):
    empty = make_catalog(spark, [])
    rows = rows_of(log, empty).collect()
    assert len(rows) == 4
    assert all(r.log_count is None and r.wrong_log_ratio is None for r in rows)


def test_repeated_catalogue_row_counts_twice(spark, log):
    cat = make_catalog(spark, [(1, "event_id,page"), (1, "event_id,page"), (2, "event_id")])
    ios = [r for r in rows_of(log, cat).collect() if r.platform == "iOS"]
    assert [(r.log_count, r.wrong_log_count) for r in ios] == [(12, 5)]


def test_day_without_session_parameter(spark, catalog):
    only5 = make_log(spark, [EXAMPLE[5]])
    a = rows_of(only5, catalog).collect()
    b = rows_of(only5, catalog, layout="B").collect()
    assert [(r.year, r.week, r.month, r.daily_session_count, r.weekly_session_count) for r in a] == [
        (None, None, 5, None, None)
    ]
    assert [(r.month, r.week, r.daily_session_count) for r in b] == [(None, None, None)]


def test_mart_b_processes_the_day_before(spark, log, catalog, scratch):
    target = scratch + "/mart_b"
    out = refresh.refresh_day(log, catalog, target, DAY + dt.timedelta(days=1), lag_days=1, layout="B", loaded_at=STAMP)
    assert out.columns == schemas.USER_INDICATOR_MART_COLUMNS
    assert sorted(quality_rows(out), key=key) == DEFAULT
    assert {(r.month, r.week) for r in out.collect()} == {(5, 21)}


def test_refresh_twice_and_neighbours_untouched(spark, log, catalog, scratch):
    target = scratch + "/mart"
    other = rows_of(log, catalog).where("platform = 'iOS'").withColumn("event_date", refresh.F.lit(dt.date(2023, 5, 3)))
    tables.write_mart(other, target)
    refresh.refresh_day(log, catalog, target, DAY, loaded_at=STAMP)
    refresh.refresh_day(log, catalog, target, DAY, loaded_at=STAMP + dt.timedelta(hours=1))
    stored = tables.read_mart(spark, target)
    assert stored.where(stored.event_date == DAY).count() == 6
    assert {r.loaded_at for r in stored.where(stored.event_date == DAY).collect()} == {STAMP + dt.timedelta(hours=1)}
    assert stored.where(stored.event_date == dt.date(2023, 5, 3)).count() == 1


def test_refresh_with_empty_log_clears_the_date(spark, log, catalog, scratch):
    target = scratch + "/mart"
    refresh.refresh_day(log, catalog, target, DAY, loaded_at=STAMP)
    empty = make_log(spark, [])
    out = refresh.refresh_day(empty, catalog, target, DAY, loaded_at=STAMP)
    assert out.count() == 0
    assert tables.read_mart(spark, target).where(f"event_date = DATE'{DAY}'").count() == 0


def test_range_equals_union_of_days(spark, log, catalog, scratch):
    a, b = scratch + "/range", scratch + "/days"
    first, last = dt.date(2023, 5, 20), dt.date(2023, 5, 22)
    ranged = refresh.refresh_range(log, catalog, a, first, last, loaded_at=STAMP).collect()
    for i in range(3):
        refresh.refresh_day(log, catalog, b, first + dt.timedelta(days=i), loaded_at=STAMP)
    daily = tables.read_mart(spark, b).collect()
    assert sorted(map(tuple, ranged), key=key) == sorted(map(tuple, daily), key=key)


def test_result_ignores_input_order(spark, log, catalog):
    shuffled = make_log(spark, list(reversed(EXAMPLE)))
    assert sorted(map(tuple, rows_of(shuffled, catalog).collect()), key=key) == sorted(
        map(tuple, rows_of(log, catalog).collect()), key=key
    )


def test_keep_latest_load(spark, log, catalog, scratch):
    target = scratch + "/mart"
    first = rows_of(log, catalog)
    tables.write_mart(first, target)
    later = first.withColumn("loaded_at", C.wall_clock_literal(STAMP + dt.timedelta(days=1)))
    tables.append_rows(later.where("platform = 'iOS'"), target)
    kept = refresh.keep_latest_load(spark, target).collect()
    assert len(kept) == 1 and kept[0].platform == "iOS"
    assert len(refresh.keep_latest_load(spark, target).collect()) == 1


def test_snapshot_keeps_at_most_limit_rows(spark, catalog, scratch):
    target = scratch + "/snap"
    spark.range(5).write.parquet(target)
    out = refresh.snapshot_table(catalog, target, limit=1)
    assert out.count() == 1 and out.columns == catalog.columns
    assert refresh.snapshot_table(catalog, target).count() == 2


def test_week_total_reaches_dates_without_sessions(spark, catalog, scratch):
    quiet = (utc(2023, 5, 23, 3, 0, 0), "u7", "iOS", "1.0", [])
    log = make_log(spark, EXAMPLE + [quiet])
    out = refresh.refresh_week(log, catalog, scratch + "/mart", DAY, loaded_at=STAMP).collect()
    tuesday = [r for r in out if r.event_date == dt.date(2023, 5, 23)]
    assert [(r.year, r.week, r.daily_session_count, r.weekly_session_count) for r in tuesday] == [(None, None, None, 5)]
    assert {r.weekly_session_count for r in out} == {5}


def test_reconcile_flags_each_kind_of_date(spark, log, catalog):
    fresh = rows_of(log, catalog).unionByName(
        marts.indicator_rows(events.enrich(log, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=1)), catalog, STAMP)
    )
    # Stored: 05-21 as built; 05-22 with one value changed; 05-02 a date without events.
    changed = fresh.where(f"event_date = DATE'{DAY + dt.timedelta(days=1)}'").withColumn("daily_active_user", refresh.F.lit(99))
    ghost = fresh.where(f"event_date = DATE'{DAY}'").limit(1).withColumn("event_date", refresh.F.lit(dt.date(2023, 5, 2)))
    stored = fresh.where(f"event_date = DATE'{DAY}'").unionByName(changed).unionByName(ghost)
    status = {r.event_date: r.status for r in refresh.reconcile(stored, log, catalog).collect()}
    assert status == {
        DAY - dt.timedelta(days=1): "missing",
        DAY: "match",
        DAY + dt.timedelta(days=1): "stale",
        dt.date(2023, 5, 2): "orphan",
    }
