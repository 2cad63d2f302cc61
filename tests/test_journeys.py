"""Funnels, credited purchases and derived tables on small made-up logs."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random

import pytest

from logmart.operators import catalogue, content, events, journeys, related, searches, sharing, subscriptions
from logmart.plans import refresh
from logmart.sources import schemas, tables
from logmart.sources.workspace import Workspace

START = dt.datetime(2024, 1, 15, 1, tzinfo=dt.timezone.utc)


def log_of(spark, rows):
    """Log rows from (seconds after START, name, user, platform, parameters by key)."""
    def params(values):
        fields = {str: 0, int: 1, float: 2}
        return [(k, tuple(v if fields[type(v)] == i else None for i in range(3))) for k, v in values]

    made = [(START + dt.timedelta(seconds=t), name, user, platform, None, params(values), START) for t, name, user, platform, values in rows]
    return spark.createDataFrame(made, schemas.EVENT_LOG)


def test_funnel_with_equal_times_repeats_and_detours(spark):
    opened, clicked, played, ended = journeys.VIEWING_STEPS
    rows = [(0, name, "at once", "iOS", []) for name in (ended, played, clicked, opened)] * 2
    rows += [(i, name, "backwards", "iOS", []) for i, name in enumerate((ended, played, clicked, opened))]
    # The click before the opening doesn't count, the one a minute later does; so does the playing in its minute.
    rows += [(t, name, "detour", "iOS", []) for t, name in ((0, clicked), (5, opened), (3, played), (70, clicked), (75, played), (72, ended), (74, played))]
    rows += [(0, opened, None, "Web", []), (0, "other", "u", None, [])]
    with Workspace(spark) as work:
        got = journeys.viewing_funnel(events.with_event_date(log_of(spark, rows)), work).collect()
    assert {(r.platform, r.step): r.users for r in got} == {
        ("iOS", 1): 3, ("iOS", 2): 2, ("iOS", 3): 2, ("iOS", 4): 1, **{(None, i): 0 for i in (1, 2, 3, 4)}
    }
    assert {r.share_of_first for r in got if r.platform is None} == {None}


def test_purchases_are_credited_to_the_last_push(spark):
    rng, week = random.Random(4), 7 * 86400
    rows = []
    for user in ("heavy", "u1", "u2", None):
        for _ in range(300 if user == "heavy" else 25):
            t = rng.choice([0, 3600, week, rng.randrange(3 * week)])
            if rng.random() < 0.3:
                rows.append((t, "push_open", user, "iOS", [("campaign", rng.choice(["a", "b", "c"]))] if rng.random() < 0.9 else []))
            else:
                rows.append((t, "purchase", user, "Web", [("amount", rng.randrange(9))] if rng.random() < 0.9 else []))
    wanted, once = {}, {repr(r): r for r in rows}.values()
    for t, name, user, _, values in once:
        if name == "purchase":
            pushes = [(p, v[0][1]) for p, other, u, _, v in once if other == "push_open" and u == user and user and v and t - week <= p <= t]
            last = max((p for p, _ in pushes), default=None)
            campaign = min((c for p, c in pushes if p == last), default=None)
            count, buyers, revenue = wanted.get(campaign, (0, set(), 0))
            wanted[campaign] = (count + 1, buyers | {user} - {None}, revenue + (values[0][1] if values else 0))
    with Workspace(spark) as work:
        got = journeys.campaign_revenue(log_of(spark, rows * 2), work).collect()
    assert {r.campaign: (r.purchases, r.buyers, r.revenue) for r in got} == {c: (n, len(b), r) for c, (n, b, r) in wanted.items()}


def test_derived_catalogue_serves_the_marts(spark, scratch):
    proper = [("event_id", 7), ("title", "x"), ("ga_session_id", 1)]
    rows = [(0, "play", "u", "iOS", proper)] * 3 + [(1, "play", "u", "iOS", [("event_id", 7), ("ga_session_id", 1)])] * 2
    rows += [(2, name, "u", "iOS", [("event_id", 8), ("a,b", 1), ("ga_session_id", 1)]) for name in ("z", "y")]
    log = log_of(spark, rows)
    with Workspace(spark) as work:
        found = catalogue.catalogue_from_log(events.enrich(log), work)
        assert sorted(map(tuple, found.collect())) == [(7, "play", "event_id,title", 5, 3), (8, "y", None, 2, 0)]
        catalogue.write_catalogue(found, scratch + "/catalogue")
    derived = tables.read_catalog(spark, scratch + "/catalogue")
    mart = refresh.refresh_day(log, derived, scratch + "/mart", "2024-01-15", count_mode="events").collect()
    assert [(r.log_count, r.wrong_log_count) for r in mart] == [(None, None)]  # null versions match nothing
    exact = refresh.refresh_day(log, derived, scratch + "/mart", "2024-01-15", count_mode="events", segment_join="exact").collect()
    assert [(r.log_count, r.wrong_log_count) for r in exact] == [(7, 2)]


def test_content_mart_keeps_one_copy_of_each_date(spark, scratch):
    day = 86400
    rows = [(t, "play_start", "u", "iOS", [("content_id", 5)]) for t in (0, day, 2 * day)]
    rows += [(9, "play_end", "u", "iOS", [("content_id", 5), ("watch_ratio", r)]) for r in (0.5, float("nan"))]
    log, target = log_of(spark, rows), scratch + "/titles"
    with Workspace(spark) as work:
        content.refresh_content(log, target, work)
        content.refresh_content(log, target, work)
        content.refresh_content(log.limit(0), target, work, "2024-01-16", "2024-01-16")
        stored = sorted(map(tuple, content.content_mart(spark, target).read().collect()))
    first = dt.date(2024, 1, 15)
    assert stored == [(first, 5, 1, 1, 0.5, 0, 0, None), (first + dt.timedelta(days=2), 5, 1, 1, None, 0, 0, None)]


def test_subscriptions_join_passes_without_a_gap(spark):
    day = 86400
    bought = [("u", 0), ("u", 30), ("u", 31), ("u", 70), ("v", 5), ("v", 5), ("w", 1), (None, 2)]
    rows = [(d * day, "purchase", u, "iOS", [("product_code", "pass_monthly" if u != "w" else "other")]) for u, d in bought]
    rows += [(3 * day, "purchase", "v", "iOS", []), (0, "rating", "x", "iOS", [("product_code", "pass_yearly")])]
    first = dt.date(2024, 1, 15)
    got = subscriptions.subscriber_base(log_of(spark, rows), first, first + dt.timedelta(days=110)).collect()
    held = {u: {d + i for v, d in bought if v == u for i in range(30)} for u in ("u", "v")}
    want = []
    for d in range(111):
        on = [days for days in held.values() if d in days]
        new = [days for days in on if d - 1 not in days]
        want.append((first + dt.timedelta(days=d), len(on), len(new), sum(min(days) < d for days in new), sum(d - 1 in days and d not in days for days in held.values())))
    assert sorted(map(tuple, got)) == want


def test_search_terms_fold_spellings_and_find_their_clicks(spark):
    # Made-up searches: composed and decomposed letters, wide and line spaces, a blank text.
    texts = ["Caf\u00e9  Noir", "\u3000cafe\u0301\u2028NOIR ", "\x1fx", " \t", "late"]
    rows = [(1790 * i, "search", "u", "iOS", [("search_term", t), ("result_count", i % 2)]) for i, t in enumerate(texts)]
    rows += [(0, "search", "v", "Web", [("search_term", texts[0])]), (0, "search", None, "Web", [("search_term", texts[0])]), (9, "search", "v", "Web", [])]
    rows += [(t, "content_click", u, "iOS", []) for t, u in ((1789, "u"), (1790, "u"), (1800, "v"), (4 * 1790 + 1801, "u"), (5, None))]
    with Workspace(spark) as work:
        got = searches.search_term_report(log_of(spark, rows * 2), work).collect()
    assert {r.term: tuple(r)[1:] for r in got} == {"caf\u00e9 noir": (4, 2, 1, 3), "\x1fx": (1, 1, 1, 0), "": (1, 1, 0, 0), "late": (1, 1, 1, 0)}


# Looked up where the events are, shuffled for want of room, and both: the longest events shuffled.
@pytest.mark.parametrize("limits", [{}, {"sent_bytes": 0}, {"most_places": 3}, {"most_places": 0}])
def test_shared_log_hides_users_and_rare_texts(spark, limits):
    # Made-up texts: one of three users, one of two known users and a null one, one under two keys.
    rows = [(i, "e", u, "iOS", [("a", "all"), ("n", i), ("a", "few" if i % 3 else "own" + str(u)), ("k" if i % 2 else None, "split")]) for i, u in enumerate(["x", "y", "z", None, "x", "y"])]
    log = log_of(spark, [*rows, rows[0], (9, "e", "x", "iOS", [])])
    with Workspace(spark) as work:
        got = sharing.shareable_log(log, "secret", work, 3, **limits).collect()
    sent = {}
    for r in log.collect():
        for p in r.event_params:
            sent.setdefault((p.key, p.value.string_value), set()).update({r.user_pseudo_id} - {None})

    def hidden(p):
        text = p.value.string_value
        return (p.key, (text if text is not None and len(sent[p.key, text]) >= 3 else None, *p.value[1:]))

    def token(user):
        return user and hmac.new(b"secret", user.encode(), hashlib.sha256).hexdigest()

    want = [(r.event_timestamp, token(r.user_pseudo_id), [hidden(p) for p in r.event_params]) for r in log.collect()]
    found = [(r.event_timestamp, r.user_token, [(p.key, tuple(p.value)) for p in r.event_params]) for r in got]
    assert sorted(map(repr, found)) == sorted(map(repr, want)) and "user_pseudo_id" not in got[0].asDict()


def test_shared_log_is_not_shuffled(spark):
    log = log_of(spark, [(i, "e", f"u{i % 5}", "iOS", [("a", "all"), ("b", str(i))]) for i in range(50)])
    with Workspace(spark) as work:
        shared = sharing.shareable_log(log, "secret", work, 3)
        plan = shared._jdf.queryExecution().executedPlan().toString()
        assert shared.count() == 50
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_related_titles_by_pairs_and_by_bitmaps(spark):
    rng = random.Random(8)
    rows = [(0, "play_start", f"u{rng.randrange(40)}", "iOS", [("content_id", int(rng.paretovariate(0.6)) % 90)]) for _ in range(600)]
    rows += [(1, "play_start", user, "Web", [("content_id", title)]) for user in ("all", "most") for title in range(0, 120, 1 + (user == "most"))]
    rows += [(2, "play_start", None, "Web", [("content_id", 5)]), (2, "play_start", "u1", "Web", []), (2, "play_end", "u1", "Web", [("content_id", 119)])]
    viewers: dict[int, set[str]] = {}
    for _, name, user, _, values in rows:
        if name == "play_start" and user and values:
            viewers.setdefault(values[0][1], set()).add(user)
    wanted = set()
    for a, of_a in viewers.items():
        others = [(-len(of_a & of_b) / len(of_a | of_b), b, len(of_a & of_b)) for b, of_b in viewers.items() if a != b and len(of_a & of_b) > 1]
        wanted |= {(a, i + 1, b, common, -share) for i, (share, b, common) in enumerate(sorted(others)[:10])}
    log = log_of(spark, rows)
    # All users by pairs; the two heavy ones as bits; everyone as bits, in several blocks.
    for paired, block in ((1000, 1000), (50, 40), (0, 40)):
        with Workspace(spark) as work:
            assert {tuple(r) for r in related.related_titles(log, work, paired_titles=paired, block_titles=block).collect()} == wanted
    with Workspace(spark) as work:
        assert related.related_titles(log.limit(0), work).count() == 0
