"""Copies in the log: only events that may have copies are compared in full, and no two events are mixed up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logmart.operators import events, hygiene
from logmart.sources import schemas, tables
from logmart.sources.workspace import Workspace

from .compare import assert_same_rows

AT = dt.datetime(2024, 1, 15, 3, tzinfo=dt.timezone.utc)
LATER = AT + dt.timedelta(hours=1)


@pytest.fixture
def log(spark):
    """Made-up events: two exact copies and a re-sent one, a pair that shares a fingerprint, and a single event."""
    rows = [
        (AT, "open", "u1", "iOS", None, [], AT),
        (AT, "open", "u1", "iOS", None, [], AT),
        (AT, "open", "u1", "iOS", None, [], LATER),
        (AT, "open", "x", None, None, None, AT),
        (AT, "open", None, "x", None, None, AT),
        (AT, "close", "u1", "iOS", None, None, AT),
    ]
    return spark.createDataFrame(rows, schemas.EVENT_LOG)


@pytest.mark.parametrize("sent", [0, 100])
def test_copies_are_found_and_shared_fingerprints_do_no_harm(spark, log, monkeypatch, sent):
    monkeypatch.setattr(hygiene, "SENT_FINGERPRINTS", sent)
    with Workspace(spark) as work:
        rows = log.collect()
        assert_same_rows(hygiene.event_log_dedup(log, work).collect(), [rows[0], *rows[3:]])
        counts = hygiene.duplicate_event_counts(events.with_event_date(log), work).collect()
        assert [tuple(r) for r in counts] == [(dt.date(2024, 1, 15), 6, 5, 4, 1, 1)]


def test_events_without_copies_are_not_shuffled(spark, log):
    with Workspace(spark) as work:
        repeats, single = hygiene.split_repeats(log, hygiene.repeated_fingerprints(work, log))
        assert (repeats.count(), single.count()) == (5, 1)
        assert "Exchange hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()


def test_rows_written_elsewhere_replace_their_dates_without_another_copy(spark, log, scratch):
    table = tables.log_table(spark, scratch + "/log")
    other = log.withColumn("event_timestamp", F.lit(AT + dt.timedelta(days=3)))
    tables.write_log(log.unionByName(other), table.target)
    with Workspace(spark) as work:
        kept = work.keep(tables.with_log_date(log.where("event_name = 'close'")))
        written = work.tables
        table.swap(kept, {dt.date(2024, 1, 15)}, gathered=True)
        assert work.tables == written
        assert sorted(r.local_date.day for r in table.read().collect()) == [15] + [18] * 6
