"""Catalogue checks: which logged events break the event catalogue.

The mart's quality measure pairs every event with every catalogue row. That
cross product is never built here: events are first counted per
(date, platform, version, event_id, params_count), the catalogue is reduced
to a per-id list of (expected count, rows), and the pair counts follow from
an equi-join on ``event_id`` plus the catalogue's row count M taken as a
scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from .events import ENRICHED_SQL

SEGMENT = ["event_date", "platform", "version"]

EXPECTED_SQL = (
    "SELECT *, CAST(CASE WHEN params IS NOT NULL THEN len(string_split(params, ',')) + 1 END AS BIGINT) "
    "AS params_count FROM event_catalog"
)
# Rounding of a ratio n/d to two places, halves up, in exact integer arithmetic.
RATIO_SQL = "(((200 * {n} + {d}) // (2 * {d})) / 100)"


def expected_param_counts(catalog: DataFrame) -> DataFrame:
    """Every catalogue row with ``params_count``: comma pieces plus one."""
    return catalog.withColumn("params_count", C.expected_count("params"))


EXPECTED_PARAM_COUNTS_SQL = EXPECTED_SQL


def expected_by_id(catalog: DataFrame) -> DataFrame:
    """Per catalogue id: its (expected count, rows) pairs, NULL counts left out.

    The result has at most one row per catalogue id and is broadcast only
    after its size has been checked.
    """
    rows = (
        expected_param_counts(catalog)
        .where(F.col("params_count").isNotNull())
        .groupBy("event_id", F.col("params_count").alias("expected"))
        .agg(F.count("*").alias("rows"))
    )
    return rows.groupBy("event_id").agg(
        F.array_sort(F.collect_list(F.struct("expected", "rows"))).alias("expected_list")
    )


def _mismatch_rows(expected_list: F.Column, params_count: F.Column) -> F.Column:
    """Catalogue rows of the event's id whose expected count differs from it."""
    differing = F.filter(expected_list, lambda x: x.getField("expected") != params_count)
    total = F.aggregate(differing, F.lit(0).cast("bigint"), lambda acc, x: acc + x.getField("rows"))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def log_quality(
    enriched: DataFrame, catalog: DataFrame, count_mode: str = "pairs", weight: str | None = None
) -> DataFrame:
    """Logged and wrong counts per date, platform and version.

    ``count_mode="pairs"`` counts (event, catalogue row) pairs, as the mart
    does: an event without id is wrong M times, and a known id is wrong once
    per catalogue row with a different expected count. ``"events"`` counts
    each event once, wrong if it has no id or any such differing row. An
    empty catalogue gives no rows. ``weight`` names a column of event counts
    when the input is already grouped; by default each row is one event.
    """
    n = F.sum(weight) if weight else F.count("*")
    groups = enriched.groupBy(*SEGMENT, "event_id", "params_count").agg(n.alias("n"))
    lookup = expected_by_id(catalog)
    joined = groups.join(lookup, "event_id", "left")
    m = catalog.select(F.count("*")).scalar()
    mismatch = _mismatch_rows(F.col("expected_list"), F.col("params_count"))
    if count_mode == "pairs":
        per_event = F.when(F.col("event_id").isNull(), m).otherwise(mismatch)
        logged = F.sum("n") * m
    elif count_mode == "events":
        per_event = F.when(F.col("event_id").isNull() | (mismatch > 0), 1).otherwise(0)
        logged = F.sum("n")
    else:
        raise ValueError(f"unknown count_mode {count_mode!r}")
    out = (
        joined.where(m > 0)
        .groupBy(*SEGMENT)
        .agg(logged.cast("bigint").alias("log_count"), F.sum(F.col("n") * per_event).cast("bigint").alias("wrong_log_count"))
    )
    return out.withColumns(C.ratio_columns("wrong_log_count", "log_count"))


LOG_QUALITY_SQL = f"""
WITH l AS ({ENRICHED_SQL}), e AS ({EXPECTED_SQL}),
q AS (
  SELECT event_date, platform, version, count(*) AS n,
         count(*) FILTER (WHERE (l.event_id = e.event_id AND l.params_count <> e.params_count) OR l.event_id IS NULL) AS w
  FROM l, e GROUP BY 1, 2, 3)
SELECT event_date, platform, version, CAST(n AS BIGINT) AS log_count, CAST(w AS BIGINT) AS wrong_log_count,
       {RATIO_SQL.format(n='w', d='n')} AS wrong_log_ratio, {RATIO_SQL.format(n='w', d='n')} * 100 AS wrong_log_percent
FROM q
"""

LOG_QUALITY_BY_EVENT_SQL = f"""
WITH l AS ({ENRICHED_SQL}), e AS ({EXPECTED_SQL}),
f AS (
  SELECT l.event_date, l.platform, l.version,
         l.event_id IS NULL OR EXISTS (SELECT 1 FROM e WHERE e.event_id = l.event_id AND e.params_count <> l.params_count)
           AS wrong
  FROM l WHERE (SELECT count(*) FROM event_catalog) > 0),
q AS (SELECT event_date, platform, version, count(*) AS n, count(*) FILTER (WHERE wrong) AS w FROM f GROUP BY 1, 2, 3)
SELECT event_date, platform, version, CAST(n AS BIGINT) AS log_count, CAST(w AS BIGINT) AS wrong_log_count,
       {RATIO_SQL.format(n='w', d='n')} AS wrong_log_ratio, {RATIO_SQL.format(n='w', d='n')} * 100 AS wrong_log_percent
FROM q
"""


def log_quality_by_event(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Logged and wrong events per segment, each event counted once."""
    return log_quality(enriched, catalog, count_mode="events")


WRONG_EVENT_COLUMNS = [
    "event_timestamp",
    "event_date",
    "platform",
    "version",
    "user_pseudo_id",
    "event_name",
    "event_id",
    "params_count",
    "reason",
    "expected_counts",
]


def wrong_event_report(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every event that breaks the catalogue, with the reason and the counts it should have had."""
    lookup = expected_by_id(catalog)
    joined = enriched.join(lookup, "event_id", "left")
    mismatch = _mismatch_rows(F.col("expected_list"), F.col("params_count"))
    reason = F.when(F.col("event_id").isNull(), F.lit("missing_event_id")).when(mismatch > 0, F.lit("count_mismatch"))
    expected = F.when(
        F.col("event_id").isNull() | F.col("expected_list").isNull(), F.array().cast("array<bigint>")
    ).otherwise(F.array_sort(F.array_distinct(F.transform("expected_list", lambda x: x.getField("expected")))))
    has_catalogue = catalog.select(F.count("*")).scalar() > 0
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull() & has_catalogue)
        .withColumn("expected_counts", expected)
        .select(*WRONG_EVENT_COLUMNS)
    )


WRONG_EVENT_REPORT_SQL = f"""
WITH l AS ({ENRICHED_SQL}), e AS ({EXPECTED_SQL})
SELECT event_timestamp, event_date, platform, version, user_pseudo_id, event_name, event_id, params_count,
       CASE WHEN event_id IS NULL THEN 'missing_event_id' ELSE 'count_mismatch' END AS reason,
       CASE WHEN event_id IS NULL THEN CAST([] AS BIGINT[])
            ELSE coalesce((SELECT list_sort(list_distinct(list(e.params_count))) FROM e
                           WHERE e.event_id = l.event_id AND e.params_count IS NOT NULL), CAST([] AS BIGINT[])) END
         AS expected_counts
FROM l
WHERE (SELECT count(*) FROM event_catalog) > 0
  AND (event_id IS NULL OR EXISTS (SELECT 1 FROM e WHERE e.event_id = l.event_id AND e.params_count <> l.params_count))
"""


def catalog_coverage(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Event ids logged, catalogued, or both, with their volumes and logged names."""
    logged = (
        enriched.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count("*").alias("logged_events"), F.array_sort(F.collect_set("event_name")).alias("logged_names"))
    )
    listed = catalog.groupBy("event_id").agg(F.count("*").alias("catalog_rows"))
    joined = logged.join(listed, "event_id", "full")
    return joined.select(
        "event_id",
        F.coalesce("logged_events", F.lit(0)).cast("bigint").alias("logged_events"),
        F.coalesce("catalog_rows", F.lit(0)).cast("bigint").alias("catalog_rows"),
        F.when(F.col("logged_events").isNull(), "catalog_only")
        .when(F.col("catalog_rows").isNull(), "log_only")
        .otherwise("both")
        .alias("status"),
        F.coalesce("logged_names", F.array().cast("array<string>")).alias("logged_names"),
    )


CATALOG_COVERAGE_SQL = f"""
WITH l AS (SELECT event_id, count(*) AS n,
                  coalesce(list_sort(list_distinct(list(event_name) FILTER (WHERE event_name IS NOT NULL))), []) AS names
           FROM ({ENRICHED_SQL}) WHERE event_id IS NOT NULL GROUP BY 1),
c AS (SELECT event_id, count(*) AS n FROM event_catalog GROUP BY 1)
SELECT coalesce(l.event_id, c.event_id) AS event_id, CAST(coalesce(l.n, 0) AS BIGINT) AS logged_events,
       CAST(coalesce(c.n, 0) AS BIGINT) AS catalog_rows,
       CASE WHEN l.n IS NULL THEN 'catalog_only' WHEN c.n IS NULL THEN 'log_only' ELSE 'both' END AS status,
       coalesce(l.names, CAST([] AS VARCHAR[])) AS logged_names
FROM l FULL JOIN c ON l.event_id = c.event_id
"""


def param_schema_drift(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct ordered key lists sent per event id, beside the catalogue's lists."""
    lists = enriched.select(
        "event_id", F.transform("event_params", lambda p: p.getField("key")).alias("key_list")
    ).groupBy("event_id", "key_list").agg(F.count("*").cast("bigint").alias("events"))
    listed = catalog.where(F.col("params").isNotNull()).groupBy("event_id").agg(
        F.array_sort(F.collect_set("params")).alias("catalog_params")
    )
    joined = lists.join(listed, "event_id", "left")
    return joined.select(
        "event_id",
        "key_list",
        "events",
        F.coalesce("catalog_params", F.array().cast("array<string>")).alias("catalog_params"),
    )


PARAM_SCHEMA_DRIFT_SQL = f"""
WITH l AS (SELECT event_id, list_transform(event_params, lambda p: p.key) AS key_list FROM ({ENRICHED_SQL})),
g AS (SELECT event_id, key_list, CAST(count(*) AS BIGINT) AS events FROM l GROUP BY ALL),
c AS (SELECT event_id, list_sort(list_distinct(list(params))) AS p FROM event_catalog WHERE params IS NOT NULL GROUP BY 1)
SELECT g.event_id, g.key_list, g.events, coalesce(c.p, CAST([] AS VARCHAR[])) AS catalog_params
FROM g LEFT JOIN c ON g.event_id = c.event_id
"""


def catalog_validation(catalog: DataFrame) -> DataFrame:
    """Catalogue rows whose entries would mislead the wrong-log measure, per id and issue."""
    pieces = F.split("params", ",", -1)
    dup = catalog.groupBy("event_id").agg(F.count("*").alias("id_rows"))
    with_dup = catalog.join(dup, "event_id")
    non_empty = F.col("params").isNotNull() & (F.col("params") != "")
    checks = {
        "duplicate_id": F.col("id_rows") > 1,
        "null_params": F.col("params").isNull(),
        "empty_params": F.col("params") == "",
        "blank_piece": non_empty & F.exists(pieces, lambda p: p == ""),
        "padded_name": F.exists(pieces, lambda p: p.rlike(r"^\s|\s$")),
        "first_not_event_id": non_empty
        & (F.regexp_replace(F.get(pieces, 0), r"^\s+|\s+$", "") != F.lit(C.EVENT_ID_KEY)),
        "null_name": F.col("event_name").isNull(),
    }
    issues = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return (
        with_dup.select("event_id", F.explode(issues).alias("issue"))
        .groupBy("event_id", "issue")
        .agg(F.count("*").cast("bigint").alias("rows"))
    )


CATALOG_VALIDATION_SQL = """
WITH c AS (SELECT *, string_split(params, ',') AS pieces, count(*) OVER (PARTITION BY event_id) AS id_rows
           FROM event_catalog),
i AS (
  SELECT event_id, 'duplicate_id' AS issue FROM c WHERE id_rows > 1
  UNION ALL SELECT event_id, 'null_params' FROM c WHERE params IS NULL
  UNION ALL SELECT event_id, 'empty_params' FROM c WHERE params = ''
  UNION ALL SELECT event_id, 'blank_piece' FROM c WHERE params <> '' AND list_contains(pieces, '')
  UNION ALL SELECT event_id, 'padded_name' FROM c
    WHERE len(list_filter(pieces, lambda p: regexp_matches(p, '^\\s|\\s$'))) > 0
  UNION ALL SELECT event_id, 'first_not_event_id' FROM c
    WHERE params <> '' AND regexp_replace(pieces[1], '^\\s+|\\s+$', '', 'g') <> 'event_id'
  UNION ALL SELECT event_id, 'null_name' FROM c WHERE event_name IS NULL)
SELECT event_id, issue, CAST(count(*) AS BIGINT) AS rows FROM i GROUP BY 1, 2
"""


_VALUE_TYPE = "struct<string_value:string,int_value:bigint,double_value:double>"
_ITEMS_TYPE = f"array<struct<key:string,value:{_VALUE_TYPE},row:boolean>>"


def param_key_profile(log: DataFrame) -> DataFrame:
    """Per parameter key: rows carrying it, occurrences, value fields used, longest text.

    Each row contributes its elements (to count occurrences and values) and
    its distinct keys (to count rows carrying a key), zipped from the nested
    key and value arrays and unpacked by one explode, all in generated code.
    """
    keys, values, size = F.col("event_params.key"), F.col("event_params.value"), F.size("event_params")
    elements = F.arrays_zip(keys, values, F.array_repeat(F.lit(False), size)).cast(_ITEMS_TYPE)
    distinct = F.array_distinct(keys)
    no_value = F.lit(None).cast(_VALUE_TYPE)
    row_keys = F.arrays_zip(
        distinct, F.array_repeat(no_value, F.size(distinct)), F.array_repeat(F.lit(True), F.size(distinct))
    ).cast(_ITEMS_TYPE)
    items = log.select(F.explode(F.concat(elements, row_keys)).alias("p")).select("p.key", "p.value", "p.row")
    v = F.col("value")
    s, n, d = v.getField("string_value"), v.getField("int_value"), v.getField("double_value")
    element = ~F.col("row")
    return items.groupBy("key").agg(
        F.count_if("row").cast("bigint").alias("events_with_key"),
        F.count_if(element).cast("bigint").alias("occurrences"),
        F.count(n).cast("bigint").alias("int_values"),
        F.count(s).cast("bigint").alias("string_values"),
        F.count(d).cast("bigint").alias("double_values"),
        F.count_if(element & s.isNull() & n.isNull() & d.isNull()).cast("bigint").alias("empty_values"),
        F.max(F.char_length(s)).cast("bigint").alias("max_string_length"),
    )


PARAM_KEY_PROFILE_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, event_params FROM event_log),
e AS (SELECT rid, unnest(event_params) AS p FROM r)
SELECT p.key AS key, CAST(count(DISTINCT rid) AS BIGINT) AS events_with_key, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(p.value.int_value) AS BIGINT) AS int_values, CAST(count(p.value.string_value) AS BIGINT) AS string_values,
       CAST(count(p.value.double_value) AS BIGINT) AS double_values,
       CAST(count(*) FILTER (WHERE p.value.string_value IS NULL AND p.value.int_value IS NULL
                             AND p.value.double_value IS NULL) AS BIGINT) AS empty_values,
       CAST(max(length(p.value.string_value)) AS BIGINT) AS max_string_length
FROM e GROUP BY p.key
"""


def _wrong_events_by_id(groups: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    """Per event id, events of ``groups`` (counts per id and params_count) wrong under ``catalog``."""
    lookup = expected_by_id(catalog)
    mismatch = _mismatch_rows(F.col("expected_list"), F.col("params_count"))
    wrong = F.when(F.col("event_id").isNull() | (mismatch > 0), F.col("n")).otherwise(0)
    has_rows = catalog.select(F.count("*")).scalar() > 0
    return (
        groups.join(lookup, "event_id", "left")
        .groupBy("event_id")
        .agg(F.sum(F.when(has_rows, wrong)).cast("bigint").alias(name))
    )


def catalogue_change_impact(enriched: DataFrame, current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Wrong events per event id under the current catalogue and under an earlier snapshot.

    Events are counted once per (event_id, params_count) group first, so both
    catalogues are tested against a small relation. A change shows which ids
    a catalogue edit fixed or broke; an empty catalogue gives NULL counts.
    """
    groups = enriched.groupBy("event_id", "params_count").agg(F.count("*").alias("n"))
    logged = groups.groupBy("event_id").agg(F.sum("n").cast("bigint").alias("logged_events"))
    now = _wrong_events_by_id(groups, current, "wrong_current").withColumnRenamed("event_id", "now_id")
    before = _wrong_events_by_id(groups, snapshot, "wrong_snapshot").withColumnRenamed("event_id", "before_id")
    out = logged.join(now, F.col("event_id").eqNullSafe(F.col("now_id"))).join(
        before, F.col("event_id").eqNullSafe(F.col("before_id"))
    )
    return out.select(
        "event_id",
        "logged_events",
        "wrong_current",
        "wrong_snapshot",
        (F.col("wrong_current") - F.col("wrong_snapshot")).alias("change"),
    )


def _wrong_under_sql(table: str) -> str:
    return f"""
SELECT l.event_id, count(*) AS n,
       count(*) FILTER (WHERE l.event_id IS NULL OR EXISTS (
         SELECT 1 FROM (SELECT event_id, CASE WHEN params IS NOT NULL THEN len(string_split(params, ',')) + 1 END AS pc
                        FROM {table}) c
         WHERE c.event_id = l.event_id AND c.pc <> l.params_count)) AS w
FROM l GROUP BY l.event_id"""


CATALOGUE_CHANGE_IMPACT_SQL = f"""
WITH l AS ({ENRICHED_SQL}),
a AS ({_wrong_under_sql('event_catalog')}),
b AS ({_wrong_under_sql('event_schema')})
SELECT a.event_id, CAST(a.n AS BIGINT) AS logged_events,
       CAST(CASE WHEN (SELECT count(*) FROM event_catalog) > 0 THEN a.w END AS BIGINT) AS wrong_current,
       CAST(CASE WHEN (SELECT count(*) FROM event_schema) > 0 THEN b.w END AS BIGINT) AS wrong_snapshot,
       CAST(CASE WHEN (SELECT count(*) FROM event_catalog) > 0 THEN a.w END
          - CASE WHEN (SELECT count(*) FROM event_schema) > 0 THEN b.w END AS BIGINT) AS change
FROM a JOIN b ON a.event_id IS NOT DISTINCT FROM b.event_id
"""
