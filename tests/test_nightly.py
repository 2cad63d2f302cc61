"""The nightly run on named tables, and the removal of users, against the daily jobs and reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from logmart.plans import marts, nightly, refresh, removal
from logmart.sources import tables

from .compare import assert_same_rows
from .conftest import data_root, duck

DAY = dt.date(2024, 1, 3)
STAMP = dt.datetime(2024, 1, 4, 7)


@pytest.fixture(scope="module")
def path():
    return os.path.join(data_root(), "odd")


def given(spark, path, name, layout):
    return tables.read_mart(spark, tables.table_path(path, name), layout)


def test_nightly_run_replaces_its_dates_alone(spark, path, scratch):
    database = f"night_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/db'")
    names = nightly.NightlyTables(*[f"{database}.{t}" for t in ("log", "events", "mart", "users", "copy")])
    spark.catalog.createTable(names.log, tables.table_path(path, "event_log"), "parquet")
    spark.catalog.createTable(names.catalog, tables.table_path(path, "event_catalog"), "parquet")
    stored = {"A": given(spark, path, "indicator_mart", "A"), "B": given(spark, path, "user_indicator_mart", "B")}
    tables.write_mart(stored["A"], names.indicator_mart, "A")
    tables.write_mart(stored["B"], names.user_indicator_mart, "B")

    nightly.nightly_run(spark, DAY, names, STAMP)
    after = nightly.both_marts(spark, names).collect()
    for mart, layout, day in (("indicator_mart", "A", DAY), ("user_indicator_mart", "B", DAY - dt.timedelta(days=1))):
        columns = stored[layout].columns
        rows = [tuple(r[c] for c in columns) for r in after if r.mart == mart]
        date = columns.index("event_date")
        assert_same_rows([r for r in rows if r[date] != day], stored[layout].where(F.col("event_date") != day).collect())
        want = duck(path).execute(marts.mart_sql(layout, day.isoformat())).fetchall()
        assert want and {r[-1] for r in rows if r[date] == day} == {STAMP}
        assert_same_rows([r for r in rows if r[date] == day], want, drop_last=True)
    assert spark.table(names.snapshot).count() == spark.table(names.catalog).count()

    nightly.nightly_run(spark, DAY, names, STAMP)
    assert_same_rows(nightly.both_marts(spark, names).collect(), after)


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, found in os.walk(folder) for f in found if f.endswith(".parquet")}


def test_removed_users_leave_log_and_marts(spark, path, scratch):
    log_path, first, second = (f"{scratch}/{name}" for name in ("log", "mart", "users"))
    log = tables.read_event_log(spark, tables.table_path(path, "event_log"))
    catalog = tables.read_catalog(spark, tables.table_path(path, "event_catalog"))
    tables.write_log(log, log_path)
    tables.write_mart(given(spark, path, "indicator_mart", "A"), first, "A")
    tables.write_mart(given(spark, path, "user_indicator_mart", "B"), second, "B")
    # A user with few dates, so that most of the log stays as it is.
    rare = log.where("user_pseudo_id is not null").groupBy("user_pseudo_id").count().orderBy("count", "user_pseudo_id").first()[0]
    busiest = removal.busiest_user(log).first()[0]
    assert busiest == log.where("user_pseudo_id is not null").groupBy("user_pseudo_id").count().orderBy(F.desc("count"), "user_pseudo_id").first()[0]
    before = files(log_path)
    users = spark.createDataFrame([(rare,), (rare,), ("no such user",), (None,)], "user_pseudo_id string")
    got = removal.remove_users(users, log_path, catalog, first, second, STAMP).collect()

    left = tables.read_event_log(spark, log_path)
    assert_same_rows(left.collect(), log.where(~F.col("user_pseudo_id").eqNullSafe(rare)).collect())
    days = tables.log_table(spark, log_path).dates()
    changed = set(before.items()) ^ set(files(log_path).items())
    touched = {name.split("=")[1].split("/")[0] for name, _ in changed}
    assert len(touched) < len(days) and touched
    for target, layout, name in ((first, "A", "indicator_mart"), (second, "B", "user_indicator_mart")):
        whole = refresh.refresh_range(left, catalog, f"{scratch}/fresh-{layout}", "1960-01-01", "2100-01-01", layout=layout, loaded_at=STAMP)
        on = F.col("event_date").cast("string").isin(*touched)
        want = whole.where(on).collect()
        assert_same_rows(tables.read_mart(spark, target, layout).where(on).collect(), want)
        assert_same_rows(tables.read_mart(spark, target, layout).where(~on).collect(), given(spark, path, name, layout).where(~on).collect())
        if layout == "A":
            assert_same_rows(got, want)
    # Removing them again finds nothing to do.
    again = files(log_path)
    assert removal.remove_users(users, log_path, catalog, first, second, STAMP).count() == 0
    assert files(log_path) == again
