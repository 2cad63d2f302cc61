"""Sessions rebuilt from gaps agree with a plain per-user scan."""

from __future__ import annotations

import datetime as dt
import os
import random

from logmart import jobs
from logmart.operators import sessions
from logmart.sources import schemas, tables

from .conftest import data_root


def brute_force(rows, gap=dt.timedelta(minutes=30)):
    """Sessionise in plain Python: sort each user's events, split on gaps over ``gap``."""
    by_user = {}
    for ts, user, sids in rows:
        if user is not None:
            by_user.setdefault(user, []).append((ts, sids))
    out = {}
    for user, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        idx, prev = 0, None
        for ts, sids in evs:
            if prev is None or ts - prev > gap:
                idx += 1
                out[(user, idx)] = [ts, ts, 0, set()]
            s = out[(user, idx)]
            s[1] = ts
            s[2] += 1
            s[3].update(x for x in sids if x is not None)
            prev = ts
    return {k: (v[0], v[1], v[2], len(v[3])) for k, v in out.items()}


def test_gap_sessions_match_brute_force_across_day_slices(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1, 22, 0, tzinfo=dt.timezone.utc)
    rows = []
    # A heavy device with events every few minutes across several UTC midnights.
    t = base
    for _ in range(600):
        t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 45, 200]))
        rows.append((t, "heavy", [rnd.choice([1, 2, None])]))
    # Light users, a repeated row, equal times and exact 30-minute gaps.
    for u in range(20):
        t = base + dt.timedelta(hours=u)
        for _ in range(rnd.randint(1, 6)):
            t += dt.timedelta(minutes=rnd.choice([10, 30, 31, 90]))
            rows.append((t, f"u{u}", [u]))
    rows.append(rows[-1])
    rows.append((base, None, [5]))
    data = [
        (ts, "e", user, "Web", None, [("ga_session_id", (None, s, None)) for s in sids], ts) for ts, user, sids in rows
    ]
    log = spark.createDataFrame(data, schemas.EVENT_LOG)
    got = {
        (r.user_pseudo_id, r.session_index): (
            r.start_at.replace(tzinfo=dt.timezone.utc) if r.start_at.tzinfo is None else r.start_at,
            r.end_at,
            r.event_count,
            r.client_session_ids,
        )
        for r in sessions.gap_sessions(log).collect()
    }
    want = brute_force(rows)
    assert set(got) == set(want)
    for k, (start, end, n, ids) in want.items():
        g = got[k]
        assert (g[2], g[3]) == (n, ids)
        assert g[1].timestamp() == end.timestamp() and g[0].timestamp() == start.timestamp()


def test_gap_sessions_on_dirty_log(spark):
    path = os.path.join(data_root(), "odd")
    log = tables.read_event_log(spark, tables.table_path(path, "event_log"))
    rows = [
        (
            r.event_timestamp,
            r.user_pseudo_id,
            [p.value.int_value for p in (r.event_params or []) if p is not None and p.key == "ga_session_id"],
        )
        for r in log.select("event_timestamp", "user_pseudo_id", "event_params").collect()
    ]
    want = brute_force(rows)
    got = {(r.user_pseudo_id, r.session_index): (r.event_count, r.client_session_ids) for r in jobs.gap_sessions(spark, path).collect()}
    assert got == {k: (v[2], v[3]) for k, v in want.items()}
