"""Re-runnable writes of the marts.

Each refresh builds the rows of the requested local dates and replaces those
dates in the target, so running it again never duplicates rows, and dates
outside the request are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import events
from ..sources import schemas, tables
from ..sources.dated import DateRange
from . import marts


def _rows_for(
    log: DataFrame,
    catalog: DataFrame,
    start: dt.date,
    end: dt.date,
    loaded_at: dt.datetime,
    layout: str,
    count_mode: str = "pairs",
    week_scope: str = "day",
    segment_join: str = "web_fanout",
) -> DataFrame:
    enriched = events.enrich(log, start, end)
    return marts.indicator_rows(
        enriched,
        catalog,
        loaded_at,
        layout=layout,
        count_mode=count_mode,
        week_scope=week_scope,
        segment_join=segment_join,
        grain=tables.checkpointed(marts.mart_grain(enriched)),
    )


def refresh_day(
    log: DataFrame,
    catalog: DataFrame,
    target: str,
    run_date: dt.date | str,
    lag_days: int = 0,
    layout: str = "A",
    count_mode: str = "pairs",
    segment_join: str = "web_fanout",
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Build the mart for ``run_date - lag_days`` and replace that date in ``target``.

    Mart A runs with ``lag_days=0`` and layout ``"A"``; Mart B processes the
    day before its run date (``lag_days=1``, layout ``"B"``). ``target`` is a
    path or the name of a catalog table. Returns the processed date's rows as
    written.
    """
    day = C.to_date(run_date) - dt.timedelta(days=lag_days)
    return refresh_range(
        log, catalog, target, day, day, layout=layout, count_mode=count_mode, segment_join=segment_join,
        loaded_at=loaded_at,
    )


def refresh_range(
    log: DataFrame,
    catalog: DataFrame,
    target: str,
    start: dt.date | str,
    end: dt.date | str,
    layout: str = "A",
    count_mode: str = "pairs",
    segment_join: str = "web_fanout",
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild every local date of ``[start, end]`` in one job.

    Each date is computed from its own events only, so the result equals a
    daily refresh of each date; range dates without events are cleared.
    """
    start, end = C.to_date(start), C.to_date(end)
    stamp = loaded_at or C.seoul_wall_clock()
    rows = _rows_for(log, catalog, start, end, stamp, layout, count_mode, "day", segment_join)
    return tables.replace_dates(rows, target, DateRange(start, end), layout)


def refresh_week(
    log: DataFrame,
    catalog: DataFrame,
    target: str,
    run_date: dt.date | str,
    layout: str = "A",
    count_mode: str = "pairs",
    segment_join: str = "web_fanout",
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild every date of ``run_date``'s Sunday-start week (cut at New Year).

    The weekly session count then covers the whole week instead of one date.
    """
    first, last = marts.week_dates(C.to_date(run_date))
    stamp = loaded_at or C.seoul_wall_clock()
    rows = _rows_for(log, catalog, first, last, stamp, layout, count_mode, "week", segment_join)
    return tables.replace_dates(rows, target, DateRange(first, last), layout)


def refresh_dates(
    log: DataFrame,
    catalog: DataFrame,
    target: str,
    days: list[dt.date],
    layout: str = "A",
    loaded_at: dt.datetime | None = None,
) -> None:
    """Rebuild an arbitrary set of local dates, each from its own events; dates without events are cleared."""
    if not days:
        return
    stamp = loaded_at or C.seoul_wall_clock()
    enriched = events.enrich(log.where(C.local_day_set_predicate("event_timestamp", days)))
    enriched = enriched.where(F.col("event_date").isin(days))
    grain = tables.checkpointed(marts.mart_grain(enriched))
    rows = marts.indicator_rows(enriched, catalog, stamp, layout=layout, grain=grain)
    tables.replace_dates(rows, target, set(days), layout)


def seed_mart(rows: DataFrame, target: str, layout: str = "A") -> None:
    """Write existing mart rows as a mart folder partitioned by date."""
    tables.write_mart(rows, target, layout)


def keep_latest_load(spark: SparkSession, target: str, layout: str = "A") -> DataFrame:
    """Keep only each date's latest load in a mart that was loaded twice for some dates.

    Only dates with more than one load time are rewritten.
    """
    mart = tables.read_mart(spark, target, layout)
    loads = mart.groupBy("event_date").agg(F.max("loaded_at").alias("latest"), F.min("loaded_at").alias("earliest"))
    twice = loads.where("earliest < latest").select("event_date", F.col("latest").alias("loaded_at"))
    tables.rewrite_dates(mart.join(twice, ["event_date", "loaded_at"], "left_semi"), target, layout)
    return tables.read_mart(spark, target, layout)


LATEST_LOAD_SQL = """
SELECT * FROM indicator_mart m
WHERE loaded_at = (SELECT max(loaded_at) FROM indicator_mart x WHERE x.event_date = m.event_date)
"""


def snapshot_table(source: DataFrame, target: str, limit: int = 1000) -> DataFrame:
    """Replace ``target`` with at most ``limit`` rows of ``source``, all columns.

    Which rows are kept is unspecified when the source is larger. The rows
    are materialised before the old target is replaced.
    """
    tables.overwrite_table(source.limit(limit), target)
    return tables.read_table(source.sparkSession, target, source.schema)


SNAPSHOT_SQL = "SELECT * FROM event_catalog LIMIT 1000"


# Relative difference up to which two doubles count as equal.
RELATIVE = 1e-9


def reconcile(
    stored: DataFrame, log: DataFrame, catalog: DataFrame, layout: str = "A"
) -> DataFrame:
    """Compare a stored mart with a fresh build of every date, ignoring load times.

    Rows are grouped on all columns but the ratio and percent. Within a group
    the two sides' pairs are compared in order, within ``RELATIVE`` of each
    other; NULL equals NULL. No join is needed.
    """
    stamp = C.seoul_wall_clock()
    enriched = events.enrich(log)
    grain = tables.checkpointed(marts.mart_grain(enriched))
    expected = marts.indicator_rows(enriched, catalog, stamp, layout=layout, grain=grain)
    doubles = ["wrong_log_ratio", "wrong_log_percent"]
    exact = [c for c in schemas.MART_SCHEMAS[layout].fieldNames() if c not in ("loaded_at", *doubles)]
    both = stored.select(*exact, F.struct(*doubles).alias("pair"), F.lit(True).alias("is_stored")).unionByName(
        expected.select(*exact, F.struct(*doubles).alias("pair"), F.lit(False).alias("is_stored"))
    )
    pairs = {side: F.sort_array(F.collect_list(F.when(cond, F.col("pair")))) for side, cond in (("old", F.col("is_stored")), ("new", ~F.col("is_stored")))}
    groups = both.groupBy(*exact).agg(*[c.alias(side) for side, c in pairs.items()])

    def close(a: Column, b: Column) -> Column:
        near = F.abs(a - b) <= RELATIVE * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))

    alike = F.forall(F.zip_with("old", "new", lambda a, b: F.struct(*[close(a[c], b[c]).alias(c) for c in doubles])), lambda x: x[doubles[0]] & x[doubles[1]])
    per_date = groups.groupBy("event_date").agg(
        F.sum(F.size("old")).alias("mart_rows"),
        F.sum(F.size("new")).alias("expected_rows"),
        F.every((F.size("old") == F.size("new")) & alike).alias("same"),
    )
    status = (
        F.when(F.col("mart_rows") == 0, "missing")
        .when(F.col("expected_rows") == 0, "orphan")
        .when(F.col("same"), "match")
        .otherwise("stale")
    )
    return per_date.select("event_date", "mart_rows", "expected_rows", status.alias("status"))
