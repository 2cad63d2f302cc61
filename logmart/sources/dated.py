"""Parquet tables with one partition per local date, at a path or known by name in the catalog.

A job that replaces some dates lists, reads and writes the partitions of
those dates alone, however many others the table has gathered.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Container, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .workspace import Workspace, file_system

# Date folders that are emptied at the same time.
CLEARED_TOGETHER = 16


def is_path(target: str) -> bool:
    """Whether ``target`` is a folder or file; otherwise it names a table of the catalog."""
    return "/" in target


@dataclass(frozen=True)
class DateRange:
    """All dates from ``start`` to ``end``."""

    start: dt.date
    end: dt.date

    def __contains__(self, day: dt.date) -> bool:
        return self.start <= day <= self.end


class DatedTable:
    """A table with the columns of ``schema``, partitioned by its date column ``date``.

    ``target`` is a folder path, or the name of a catalog table, which a
    database name may qualify. Partitions of large tables (``large``) are cut
    into files by size; those of small ones have one file each.
    """

    def __init__(self, spark: SparkSession, target: str, schema: T.StructType, date: str, large: bool = False):
        self.spark, self.target, self.schema, self.date, self.large = spark, target.rstrip("/"), schema, date, large
        self.named = not is_path(target)

    def _folder(self, day: dt.date) -> str:
        return f"{self.target}/{self.date}={day.isoformat()}"

    def _empty(self) -> DataFrame:
        return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema])

    def exists(self) -> bool:
        if self.named:
            return self.spark.catalog.tableExists(self.target)
        files, place = file_system(self.spark, self.target)
        return files.exists(place)

    def dates(self, days: Container[dt.date] | None = None) -> list[dt.date]:
        """Dates that have a partition, of ``days`` or of all."""
        if isinstance(days, DateRange) and days.start == days.end and not self.named:
            files, place = file_system(self.spark, self._folder(days.start))
            return [days.start] if files.exists(place) else []
        if not self.exists():
            return []
        if self.named:
            names = " ".join(r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.target}").collect())
        else:
            files, place = file_system(self.spark, self.target)
            names = " ".join(status.getPath().getName() for status in files.listStatus(place))
        found = (dt.date.fromisoformat(d) for d in re.findall(rf"\b{self.date}=(\d{{4}}-\d\d-\d\d)\b", names))
        return sorted(d for d in found if days is None or d in days)

    def read(self, days: Container[dt.date] | None = None) -> DataFrame:
        """The rows of ``days``, or all rows; only those dates' files are listed."""
        names = self.schema.fieldNames()
        if days is None:
            rows = self.spark.table(self.target) if self.named else self.spark.read.schema(self.schema).parquet(self.target)
            return rows.select(*names)
        stored = self.dates(days)
        if not stored:
            return self._empty()
        if self.named:
            return self.spark.table(self.target).where(F.col(self.date).isin(stored)).select(*names)
        reader = self.spark.read.schema(self.schema).option("basePath", self.target)
        return reader.parquet(*map(self._folder, stored)).select(*names)

    def write(self, rows: DataFrame, mode: str = "append", gathered: bool = False) -> None:
        """Add ``rows`` by column name, or let them replace the dates that they cover (``overwrite``).

        Replaced dates are swapped when the job commits: if it fails, they keep their old rows.
        Rows that already lie together by date (``gathered``) are written from where they are.
        """
        tasks = self.spark.sparkContext.defaultParallelism
        if gathered:
            spread = rows
        else:
            spread = rows.hint("rebalance", F.col(self.date)) if self.large else rows.repartition(tasks, self.date)
        if self.large:
            spread = spread.sortWithinPartitions(self.date, *[c for c in ("event_timestamp",) if c in rows.columns])
        writer = spread.write.option("partitionOverwriteMode", "dynamic")
        if not self.named:
            writer.mode(mode).partitionBy(self.date).parquet(self.target)
        elif not self.exists():
            writer.format("parquet").partitionBy(self.date).saveAsTable(self.target)
        else:
            # Tables take rows by position, so the columns are put in the table's order first.
            ordered = spread.select(*self.spark.table(self.target).columns).write.option("partitionOverwriteMode", "dynamic")
            ordered.insertInto(self.target, overwrite=mode == "overwrite")

    def clear(self, days: Iterable[dt.date]) -> None:
        """Leave no rows of ``days``: one command for a named table, an empty file per date folder otherwise."""
        days = list(days)
        if not days:
            return
        if self.named:
            parts = ", ".join(f"PARTITION ({self.date} = DATE'{d.isoformat()}')" for d in days)
            self.spark.sql(f"ALTER TABLE {self.target} DROP IF EXISTS {parts}")
            return
        empty = self._empty().drop(self.date)
        with ThreadPoolExecutor(CLEARED_TOGETHER) as pool:
            list(pool.map(lambda day: empty.write.mode("overwrite").parquet(self._folder(day)), days))

    def replace(self, rows: DataFrame, days: Container[dt.date], work: Workspace) -> DataFrame:
        """Make ``rows``, which lie on ``days``, all that the table holds of ``days``; return them as written.

        The rows may be read from the table itself: they are written to
        ``work`` first. A rerun leaves one copy, and other dates stay untouched.
        """
        fresh = work.keep(rows.select(*self.schema.fieldNames()), "fresh")
        self.swap(fresh, days)
        return fresh

    def swap(self, fresh: DataFrame, days: Container[dt.date], gathered: bool = False) -> None:
        """As :meth:`replace`, for rows that are written elsewhere already and so can't change meanwhile."""
        covered = {r[0] for r in fresh.select(self.date).distinct().collect()}
        emptied = [d for d in self.dates(days) if d not in covered]
        if covered:
            self.write(fresh, "overwrite", gathered)
        self.clear(emptied)
