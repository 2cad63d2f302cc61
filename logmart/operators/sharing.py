"""Copies of the log for people outside the team: no user ids, no texts of a few users."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources.workspace import Workspace

USER = "user_pseudo_id"
LEAST_USERS = 10
# Common texts up to this many bytes in all are sent to every executor; with more, they are joined by row.
SENT_BYTES = 32 << 20
# Events with up to this many parameters are looked up where they are, one place after the other.
PLACES = 32


def keyed_token(value: str | Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, in hexadecimal; null for null.

    Equal values get equal tokens, and nobody without the secret can compute
    the token of a value they know.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, C.col(value).cast("binary")), 256))), 256)


def common_texts(log: DataFrame, least_users: int = LEAST_USERS) -> DataFrame:
    """(key, text) of the parameter texts that at least ``least_users`` known users sent; the key is an array.

    An array compares its null element as equal, so texts without a key can be joined.
    """
    sent = log.where(F.col(USER).isNotNull()).select(USER, F.explode("event_params").alias("p"))
    sent = sent.select(USER, F.array("p.key").alias("key"), F.col("p.value.string_value").alias("text")).where("text is not null")
    users = sent.distinct().groupBy("key", "text").agg(F.count("*").alias("users"))
    return users.where(F.col("users") >= least_users).drop("users")


def _shown_in_place(log: DataFrame, common: DataFrame, places: int) -> DataFrame:
    """The log with the places of common texts in ``shown``, for events of at most ``places`` parameters.

    Every place is joined with the same small table, so no event leaves its task.
    """
    common = F.broadcast(common.withColumn("common", F.lit(True)))
    rows = log
    for at in range(places):
        p = F.get("event_params", F.lit(at))
        rows = rows.withColumns({"key": F.array(p.getField("key")), "text": p.getField("value").getField("string_value")})
        rows = rows.join(common, ["key", "text"], "left").drop("key", "text").withColumnRenamed("common", f"common_{at}")
    shown = F.array(*[F.when(F.col(f"common_{at}"), F.lit(at)) for at in range(places)]).cast("array<int>")
    return rows.select(*log.columns, shown.alias("shown"))


def _shown_by_row(log: DataFrame, common: DataFrame, work: Workspace) -> DataFrame:
    """As :func:`_shown_in_place` for any number of common texts and parameters, with a shuffle of the events.

    Rows are numbered in a written copy, so that a task which runs again gives
    them the same numbers.
    """
    rows = work.keep(log.withColumn("row", F.monotonically_increasing_id()), "rows")
    texts = rows.select("row", F.posexplode("event_params").alias("at", "p"))
    texts = texts.select("row", "at", F.array("p.key").alias("key"), F.col("p.value.string_value").alias("text")).where("text is not null")
    shown = texts.join(common, ["key", "text"]).groupBy("row").agg(F.collect_set("at").alias("shown"))
    return rows.join(shown, "row", "left").select(*log.columns, "shown")


def shareable_log(
    log: DataFrame, secret: str, work: Workspace, least_users: int = LEAST_USERS, sent_bytes: int = SENT_BYTES, most_places: int = PLACES
) -> DataFrame:
    """Every log row with a token for its user, and without the texts that fewer than ``least_users`` users sent.

    Texts are removed unless they are found to be common, so a parameter
    keeps its place, key and numbers. Common texts are looked up where the
    events are; only if they take more than ``sent_bytes``, or for events of
    more than ``most_places`` parameters, are events shuffled.
    """
    common = work.keep(common_texts(log, least_users), "common")
    length = F.octet_length("text") + F.coalesce(F.octet_length(F.col("key")[0]), F.lit(0)) + 64
    if (common.agg(F.sum(length)).first()[0] or 0) > sent_bytes:
        rows = _shown_by_row(log, common, work)
    else:
        longest = log.agg(F.max(F.size("event_params.key"))).first()[0] or 0
        places = max(0, min(longest, most_places))
        fits = F.coalesce(F.size("event_params"), F.lit(0)) <= places
        rows = _shown_in_place(log.where(fits), common, places)
        if longest > places:
            rows = rows.unionByName(_shown_by_row(log.where(~fits), common, work))

    def cleared(p: Column, at: Column) -> Column:
        value = p.getField("value")
        text = F.when(F.array_contains("shown", at), value.getField("string_value")).alias("string_value")
        kept = F.struct(text, value.getField("int_value").alias("int_value"), value.getField("double_value").alias("double_value"))
        return F.when(p.isNotNull(), F.struct(p.getField("key").alias("key"), F.when(value.isNotNull(), kept).alias("value")))

    return rows.select(
        "event_timestamp",
        "event_name",
        keyed_token(USER, secret).alias("user_token"),
        "platform",
        "app_info",
        F.transform("event_params", cleared).alias("event_params"),
        "ingested_at",
    )
