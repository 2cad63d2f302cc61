"""An event catalogue derived from what the apps really send."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources import schemas, tables
from ..sources.workspace import Workspace
from .events import ENRICHED_SQL


def _most_frequent(groups: DataFrame, value: str) -> DataFrame:
    """The most frequent non-null ``value`` of each event id; ties go to the smallest string."""
    counts = groups.where(F.col(value).isNotNull()).groupBy("event_id", value).agg(F.sum("events").alias("n"))
    return counts.groupBy("event_id").agg(F.min(F.struct(-F.col("n"), value)).getField(value).alias(value))


def catalogue_from_log(enriched: DataFrame, work: Workspace) -> DataFrame:
    """Name, parameter list and volume of every logged event id, by what most of its events carry.

    A key list counts if it ends with the session id and no key is null or
    holds a comma; its parameters are the keys before the session id. An id
    without such a list has null ``params``. ``matching_events`` are those
    with the number of parameters that a catalogue with this list expects.
    One pass reduces the log to its distinct ids, names and lists.
    """
    keys = F.col("event_params").getField("key")
    joined = F.array_join(keys, "")
    proper = (
        (C.last_param("event_params").getField("key") == C.SESSION_KEY)
        & (F.size(F.array_compact(keys)) == F.size(keys))
        & ~F.contains(joined, F.lit(","))
    )
    listed = F.when(proper, F.array_join(F.slice(keys, 1, F.size(keys) - 1), ","))
    known = enriched.where(F.col("event_id").isNotNull())
    groups = known.groupBy("event_id", "event_name", listed.alias("params"), "params_count").agg(F.count("*").alias("events"))
    groups = work.keep(groups, "key-lists")
    found = _most_frequent(groups, "event_name").join(_most_frequent(groups, "params"), "event_id", "left")
    sizes = groups.groupBy("event_id", "params_count").agg(F.sum("events").alias("events")).join(found, "event_id")
    matching = F.when(F.col("params_count") == C.expected_count("params"), F.col("events")).otherwise(0)
    return sizes.groupBy("event_id", "event_name", "params").agg(
        F.sum("events").alias("events"), F.sum(matching).alias("matching_events")
    )


def write_catalogue(found: DataFrame, target: str, updated_at: dt.datetime | None = None) -> None:
    """Write the result of :func:`catalogue_from_log` as a catalogue table that the marts can use."""
    stamp = C.wall_clock_literal(updated_at or C.seoul_wall_clock()).alias("updated_at")
    tables.overwrite_table(found.select("event_id", "event_name", "params", stamp).select(*schemas.EVENT_CATALOG.fieldNames()), target)


CATALOGUE_FROM_LOG_SQL = f"""
WITH e AS (SELECT event_id, event_name, params_count, list_transform(event_params, lambda p: p.key) AS keys
           FROM ({ENRICHED_SQL}) WHERE event_id IS NOT NULL),
c AS (SELECT *, CASE WHEN keys[-1] = 'ga_session_id' AND len(list_filter(keys, lambda k: k IS NULL OR contains(k, ','))) = 0
                     THEN array_to_string(keys[:-2], ',') END AS params FROM e),
n AS (SELECT event_id, event_name FROM c GROUP BY event_id, event_name
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY count(*) DESC, event_name) = 1),
p AS (SELECT event_id, params FROM c WHERE params IS NOT NULL GROUP BY event_id, params
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY count(*) DESC, params) = 1)
SELECT c.event_id, n.event_name, p.params, count(*) AS events,
       count(*) FILTER (WHERE params_count = len(string_split(p.params, ',')) + 1) AS matching_events
FROM c JOIN n USING (event_id) LEFT JOIN p USING (event_id) GROUP BY ALL
"""
