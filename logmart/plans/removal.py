"""Removal of users from the log and from every mart date that they had touched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import events
from ..sources import tables
from ..sources.workspace import Workspace
from . import marts

USER = "user_pseudo_id"


def busiest_user(log: DataFrame) -> DataFrame:
    """The user with the most log rows, as one row; ties go to the smallest id."""
    counts = log.where(F.col(USER).isNotNull()).groupBy(USER).agg(F.count("*").alias("rows"))
    return counts.orderBy(F.col("rows").desc(), USER).limit(1).select(USER)


def remove_users(
    users: DataFrame,
    log: str,
    catalog: DataFrame,
    indicator_mart: str,
    user_indicator_mart: str,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Take the rows of ``users`` (user_pseudo_id) out of a log and rebuild both marts for their dates.

    ``log`` is a path or table partitioned by local date. Only the dates on
    which the users have rows are rewritten, in the log and in the marts; the
    files of all others stay as they are. Dates left without events end with
    no rows. Ids match exactly; repeated, null and unknown ones do no harm.
    The log is rewritten last: if the job fails, running it again finds the
    same dates. Returns the indicator mart's rows of these dates.
    """
    spark = users.sparkSession
    table, work, stamp = tables.log_table(spark, log), Workspace(spark), loaded_at or C.seoul_wall_clock()
    ids = work.keep(users.select(USER).where(F.col(USER).isNotNull()).distinct(), "users")
    found = table.read().join(ids, USER, "left_semi").select(tables.LOG_DATE).distinct().collect()
    days = {row[0] for row in found}
    remaining = work.keep(table.read(days).join(ids, USER, "left_anti").select(*table.schema.fieldNames()), "remaining")
    enriched = events.enrich(remaining)
    grain = work.keep(marts.mart_grain(enriched), "grain")
    built = [
        tables.replace_dates(marts.indicator_rows(enriched, catalog, stamp, layout=layout, grain=grain), target, days, layout)
        for target, layout in ((indicator_mart, "A"), (user_indicator_mart, "B"))
    ]
    # The kept rows were read date by date and are still in that order.
    table.swap(remaining, days, gathered=True)
    return built[0]
