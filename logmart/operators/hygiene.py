"""Log hygiene: retries, impossible clocks, late landings."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources import schemas, tables
from ..sources.workspace import Workspace
from .events import DATED_LOG_SQL, SEOUL_DATE_SQL

IDENTITY = schemas.EVENT_IDENTITY
QUARANTINE_COLUMNS = schemas.EVENT_LOG_COLUMNS + ["reason"]
# Client clocks before this instant are treated as reset.
CLOCK_FLOOR = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


# Fingerprints that are sent whole to every executor, some 200 MB there; with more, all rows are compared in full.
SENT_FINGERPRINTS = 4_000_000


def repeated_fingerprints(work: Workspace, *logs: DataFrame) -> DataFrame | None:
    """The 64-bit fingerprints that several events of ``logs`` have, or None if they are too many to be sent around."""
    fingerprints = [log.select(F.xxhash64(*IDENTITY).alias("fingerprint")) for log in logs]
    counts = reduce(DataFrame.unionAll, fingerprints).groupBy("fingerprint").agg(F.count("*").alias("n"))
    repeated = work.keep(counts.where(F.col("n") > 1).select("fingerprint"), "repeated")
    return F.broadcast(repeated) if repeated.count() <= SENT_FINGERPRINTS else None


def split_repeats(log: DataFrame, repeated: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """Split the log into (rows that may have copies, rows that surely have none), without a shuffle.

    Equal events have equal fingerprints, so an event whose fingerprint occurs
    once has no copy. The others must still be compared in full: different
    events can share a fingerprint. Without ``repeated``, all rows may have
    copies, and the second part is None.
    """
    if repeated is None:
        return log, None
    marked = log.withColumn("fingerprint", F.xxhash64(*IDENTITY))
    repeats, single = (marked.join(repeated, "fingerprint", how).select(*log.columns) for how in ("left_semi", "left_anti"))
    return repeats, single


def event_log_dedup(log: DataFrame, work: Workspace) -> DataFrame:
    """One row per distinct event, keeping the earliest landing time.

    Rows are the same event when every column but ``ingested_at`` is equal
    (arrays element by element, NULL equal to NULL). Only rows that may have
    copies are grouped. ``min`` combines partially, so even a group of copies
    holding a large share of the log is reduced before the shuffle.
    """
    repeats, single = split_repeats(log.select(*schemas.EVENT_LOG_COLUMNS), repeated_fingerprints(work, log))
    first = repeats.groupBy(*IDENTITY).agg(F.min("ingested_at").alias("ingested_at")).select(*schemas.EVENT_LOG_COLUMNS)
    return first if single is None else first.unionByName(single)


EVENT_LOG_DEDUP_SQL = """
SELECT event_timestamp, event_name, user_pseudo_id, platform, app_info, event_params, min(ingested_at) AS ingested_at
FROM event_log GROUP BY ALL
"""


def quarantine_reason(log: DataFrame) -> F.Column:
    return F.when(F.col("event_timestamp") < F.lit(CLOCK_FLOOR), F.lit("clock_reset")).when(
        F.col("event_timestamp") > F.col("ingested_at"), F.lit("clock_ahead")
    )


def quarantine(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into (quarantined rows with their reason, clean rows)."""
    tagged = log.withColumn("reason", quarantine_reason(log))
    held = tagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    clean = tagged.where(F.col("reason").isNull()).select(*schemas.EVENT_LOG_COLUMNS)
    return held, clean


def write_quarantine(log: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write both outputs of :func:`quarantine`, each a separate table."""
    held, clean = quarantine(log)
    held.write.mode("overwrite").parquet(quarantine_path)
    tables.write_log(clean, clean_path)


EVENT_LOG_QUARANTINE_SQL = """
SELECT *, CASE WHEN event_timestamp < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'clock_reset' ELSE 'clock_ahead' END
  AS reason
FROM event_log
WHERE event_timestamp < TIMESTAMPTZ '2000-01-01 00:00:00+00' OR event_timestamp > ingested_at
"""


def duplicate_event_counts(dated: DataFrame, work: Workspace) -> DataFrame:
    """Per date: rows, distinct rows, distinct events, and the copies among them.

    Copies are counted among the rows that may have some. Two grouping steps,
    first on the full row and then on the event, keep a huge group of copies
    from landing in one task.
    """
    repeats, _ = split_repeats(dated, repeated_fingerprints(work, dated))
    exact = repeats.groupBy("event_date", *IDENTITY, "ingested_at").agg((F.count("*") - 1).alias("exact"))
    per_event = exact.groupBy("event_date", *IDENTITY).agg(F.sum("exact").alias("exact"), (F.count("*") - 1).alias("resent"))
    none = F.lit(0).cast("bigint")
    copies = per_event.select("event_date", none.alias("rows"), "exact", "resent")
    rows = dated.groupBy("event_date").agg(F.count("*").alias("rows")).select("*", none.alias("exact"), none.alias("resent"))
    out = rows.unionByName(copies).groupBy("event_date").agg(*[F.sum(c).alias(c) for c in ("rows", "exact", "resent")])
    return out.select(
        "event_date",
        "rows",
        (F.col("rows") - F.col("exact")).alias("distinct_rows"),
        (F.col("rows") - F.col("exact") - F.col("resent")).alias("distinct_events"),
        F.col("exact").alias("exact_copies"),
        F.col("resent").alias("resent_copies"),
    )


DUPLICATE_EVENT_COUNTS_SQL = f"""
WITH l AS ({DATED_LOG_SQL}),
a AS (SELECT event_date, count(*) AS n FROM l GROUP BY 1),
b AS (SELECT event_date, count(*) AS n FROM (SELECT DISTINCT * FROM l) GROUP BY 1),
c AS (SELECT event_date, count(*) AS n
      FROM (SELECT DISTINCT event_date, event_timestamp, event_name, user_pseudo_id, platform, app_info, event_params
            FROM l) GROUP BY 1)
SELECT event_date, CAST(a.n AS BIGINT) AS rows, CAST(b.n AS BIGINT) AS distinct_rows,
       CAST(c.n AS BIGINT) AS distinct_events, CAST(a.n - b.n AS BIGINT) AS exact_copies,
       CAST(b.n - c.n AS BIGINT) AS resent_copies
FROM a JOIN b USING (event_date) JOIN c USING (event_date)
"""


def late_arrival_dates(dated: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per event date: rows, rows that landed late, and the spread of landing lag."""
    lag = F.datediff(C.local_date("ingested_at"), F.col("event_date"))
    return (
        dated.withColumn("lag_days", lag)
        .groupBy("event_date")
        .agg(
            F.count("*").cast("bigint").alias("events"),
            F.count_if(F.col("lag_days") > late_after_days).cast("bigint").alias("late_events"),
            F.max("lag_days").cast("bigint").alias("max_lag_days"),
            F.min("lag_days").cast("bigint").alias("min_lag_days"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


LATE_ARRIVAL_DATES_SQL = f"""
WITH l AS (SELECT *, {SEOUL_DATE_SQL.format('ingested_at')} - event_date AS lag FROM ({DATED_LOG_SQL}))
SELECT event_date, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE lag > 1) AS BIGINT) AS late_events,
       CAST(max(lag) AS BIGINT) AS max_lag_days, CAST(min(lag) AS BIGINT) AS min_lag_days,
       max(ingested_at) AS last_ingested_at
FROM l GROUP BY 1
"""


def dates_touched_since(log: DataFrame, since: dt.datetime, until: dt.datetime | None = None) -> DataFrame:
    """Local event dates that received rows landing in ``(since, until]``."""
    cond = F.col("ingested_at") > F.lit(since)
    if until is not None:
        cond = cond & (F.col("ingested_at") <= F.lit(until))
    return (
        log.where(cond)
        .withColumn("event_date", C.local_date("event_timestamp"))
        .groupBy("event_date")
        .agg(
            F.count("*").cast("bigint").alias("new_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


DATES_TOUCHED_SINCE_SQL = f"""
SELECT event_date, CAST(count(*) AS BIGINT) AS new_rows, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM ({DATED_LOG_SQL}) WHERE ingested_at > TIMESTAMPTZ '2024-02-01 00:00:00+00' GROUP BY 1
"""
