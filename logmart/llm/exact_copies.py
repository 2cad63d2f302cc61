"""Exact copies of documents: texts that are equal once white space is folded.

A few digests can hold most of the rows of a web corpus. A Misra-Gries
summary of all digests (Spark's ``approx_top_k``) names the candidates, exact
counts confirm them, and the confirmed few are broadcast: their rows are
resolved where they lie, without a shuffle. All other digests are grouped by
an ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Workspace

# Digests the summary returns and tracks: a digest with more than rows / TRACKED copies cannot escape it.
HEAVY_DIGESTS = 1_000
TRACKED_DIGESTS = 16_384
# A digest is worth broadcasting from this many copies on.
HEAVY_COPIES = 50

COPY_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    folded = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(folded, 256)


def heavy_digests(rows: DataFrame) -> DataFrame:
    """Copies and first row of each frequent digest: at most ``HEAVY_DIGESTS`` rows."""
    summary = rows.agg(F.expr(f"approx_top_k(digest, {HEAVY_DIGESTS}, {TRACKED_DIGESTS})").alias("top"))
    names = summary.select(F.explode("top.item").alias("digest"))
    counted = rows.join(F.broadcast(names), "digest", "left_semi").groupBy("digest")
    return counted.agg(F.count("*").alias("group_size"), F.min("row").alias("first")).where(
        F.col("group_size") >= HEAVY_COPIES
    )


def exact_copies(docs: DataFrame, work: Workspace, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it stays.

    The row with the smallest id stays; of rows that repeat an id too, one
    stays. Null ids come last. Empty and null texts form one group. An empty
    table gives no rows. Other columns of ``docs`` are not read.
    """
    digests = docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.monotonically_increasing_id().alias("n"))
    rows = work.keep(digests.select("digest", order.alias("row")), "digests")
    heavy = work.keep(heavy_digests(rows), "heavy")
    # Nested, so that a row without a match stays apart from one with null ids.
    marked = rows.join(F.broadcast(heavy.select("digest", F.struct("group_size", "first").alias("hit"))), "digest", "left")
    frequent = marked.where("hit is not null").select("digest", "row", "hit.group_size", "hit.first")
    same = Window.partitionBy("digest")
    rare = marked.where("hit is null").select(
        "digest", "row", F.count("*").over(same).alias("group_size"), F.min("row").over(same).alias("first")
    )
    return frequent.unionByName(rare).select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def keep_rows(docs: DataFrame, kept: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each (doc_id, text_sha256) in ``kept``, all columns unchanged.

    Rows are told apart by id and text together, so repeated ids do no harm.
    """
    names = kept.groupBy(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest")).agg(
        F.max("repeated").alias("__repeated")
    )
    keyed = docs.withColumn("__key", text_digest(text))
    same = keyed[doc_id].eqNullSafe(names["__id"]) & (keyed["__key"] == names["__digest"])
    found = keyed.join(names.where("not __repeated"), same, "left_semi").drop("__key")
    if names.where("__repeated").isEmpty():
        return found
    # Only rows that repeat both id and text have to be grouped.
    again = keyed.join(names.where("__repeated"), same, "left_semi").dropDuplicates([doc_id, "__key"])
    return found.unionByName(again.drop("__key"))


def drop_exact_copies(docs: DataFrame, work: Workspace, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    found = work.keep(exact_copies(docs, work, doc_id, text), "copies")
    # Rows that share the id of the row that stays are told from it by nothing but their place.
    stays = found.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return keep_rows(docs, stays.withColumn("repeated", ~F.col("kept")), doc_id, text)
