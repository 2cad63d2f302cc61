"""Titles that the same users play, for a 'viewers also watched' list.

Users of few titles are counted by their pairs of titles. A user of very many
would give a number of pairs that grows with the square, so such users become
bits: each title has a bitmap of them, and blocks of titles are compared by
matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources.workspace import Workspace

USER = "user_pseudo_id"
TOP = 10
LEAST_COMMON = 2
# Users of more titles than this are compared by bitmaps.
PAIRED_TITLES = 256
BLOCK_TITLES = 1024
# Bytes of a bitmap that are spread out at a time.
STEP_BYTES = 512
# Numbered users per partition: numbers without gaps keep the bitmaps full.
NUMBERED_USERS = 1 << 20
RELATED = "content_id bigint, related_content_id bigint, common_viewers bigint, similarity double"


def numbered_viewers(viewed: DataFrame, work: Workspace, paired_titles: int) -> DataFrame:
    """(user, number) of the users of more than ``paired_titles`` titles."""
    many = work.keep(viewed.groupBy(USER).count().where(F.col("count") > paired_titles).select(USER), "many")
    dense = many.coalesce(1 + many.count() // NUMBERED_USERS)
    return work.keep(dense.withColumn("number", F.monotonically_increasing_id()), "numbered")


def _common_bits(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many numbered users each title of ``left`` has in common with each of ``right``."""
    common = np.zeros((len(left), len(right)))
    rows = rows.filter(rows.column("bits").is_valid())
    ids, buckets = rows.column("content_id").to_numpy(), rows.column("bucket").to_numpy()
    for bucket in np.unique(buckets):
        here = np.flatnonzero(buckets == bucket)
        bits = np.stack([np.frombuffer(b, np.uint8) for b in rows.column("bits").take(pa.array(here)).to_pylist()])
        used = np.flatnonzero(bits.any(axis=0))
        sides = [(np.flatnonzero(np.isin(titles, ids[here])), titles) for titles in (left, right)]
        order = np.argsort(ids[here])
        (at, a), (to, b) = [(places, order[np.searchsorted(ids[here], titles[places], sorter=order)]) for places, titles in sides]
        for start in range(0, len(used), STEP_BYTES):
            spread = np.unpackbits(bits[:, used[start : start + STEP_BYTES]], axis=1).astype(np.float32)
            common[np.ix_(at, to)] += spread[a] @ spread[b].T
    return common


def _best(ids: np.ndarray, others: np.ndarray, common: np.ndarray, similarity: np.ndarray, top: int) -> list[np.ndarray]:
    """The ``top`` most similar of ``others`` (in rising order) for each of ``ids``; those at zero are not related."""
    best = np.argsort(-similarity, axis=1, kind="stable")[:, :top]
    row = np.repeat(np.arange(len(ids)), best.shape[1])
    column = best.ravel()
    related = similarity[row, column] > 0
    row, column = row[related], column[related]
    return [ids[row], others[column], common[row, column].astype(np.int64), similarity[row, column]]


def related_titles(
    log: DataFrame, work: Workspace, top: int = TOP, least: int = LEAST_COMMON, paired_titles: int = PAIRED_TITLES, block_titles: int = BLOCK_TITLES
) -> DataFrame:
    """The ``top`` titles most similar to each title by their viewers.

    Similarity is the share of users who played both among those who played
    either; at least ``least`` (one or more) must have played both. Ties go to the smaller
    id. Every user counts, once per title; events without user or title don't.
    """
    played = log.where((F.col("event_name") == "play_start") & F.col(USER).isNotNull())
    played = played.select(USER, C.keyed_int("event_params", "content_id").alias("content_id"))
    viewed = work.keep(played.where(F.col("content_id").isNotNull()).distinct(), "viewed")
    titles = work.keep(viewed.groupBy("content_id").agg(F.count("*").alias("viewers")), "titles")
    blocks = titles.count() // block_titles + 1
    block = F.pmod(F.xxhash64("content_id"), F.lit(blocks)).cast("int")
    viewed = work.keep(viewed.join(numbered_viewers(viewed, work, paired_titles), USER, "left").withColumn("block", block), "numbered-views")

    few = viewed.where(F.col("number").isNull())
    one = few.select(USER, "block", F.col("content_id").alias("a"))
    two = few.select(USER, F.col("block").alias("other"), F.col("content_id").alias("b"))
    pairs = one.join(two, USER).where((F.col("block") < F.col("other")) | ((F.col("block") == F.col("other")) & (F.col("a") < F.col("b"))))
    pairs = pairs.groupBy("block", "other", "a", "b").agg(F.count("*").alias("common"))

    bits = viewed.where(F.col("number").isNotNull()).groupBy("content_id", F.bitmap_bucket_number("number").alias("bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    sides = titles.join(bits, "content_id", "left").withColumn("own", block)
    sides = sides.withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sides = sides.withColumn("block", F.least("own", "across")).withColumn("other", F.greatest("own", "across"))

    def compare(key: tuple[pa.Scalar, ...], pairs: pa.Table, sides: pa.Table) -> pa.Table:
        ids, first = np.unique(sides.column("content_id").to_numpy(), return_index=True)
        own, viewers = (sides.column(c).to_numpy()[first] for c in ("own", "viewers"))
        inside = [own == k.as_py() for k in key]
        left, right = (ids[i] for i in inside)
        common = _common_bits(sides, left, right)
        a, b = np.searchsorted(left, pairs.column("a").to_numpy()), np.searchsorted(right, pairs.column("b").to_numpy())
        common[a, b] += pairs.column("common").to_numpy()
        same = key[0].as_py() == key[1].as_py()
        if same:
            common[b, a] += pairs.column("common").to_numpy()
            np.fill_diagonal(common, 0)
        either = viewers[inside[0]][:, None] + viewers[inside[1]][None, :] - common
        similarity = np.where(common >= least, common / either, 0)
        found = _best(left, right, common, similarity, top)
        if not same:
            found = [np.concatenate(c) for c in zip(found, _best(right, left, common.T, similarity.T, top), strict=True)]
        return pa.table(dict(zip(("content_id", "related_content_id", "common_viewers", "similarity"), map(pa.array, found), strict=True)))

    found = pairs.groupBy("block", "other").cogroup(sides.groupBy("block", "other")).applyInArrow(compare, RELATED)
    rank = F.row_number().over(Window.partitionBy("content_id").orderBy(F.desc("similarity"), "related_content_id")).cast("bigint")
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("content_id", "rank", "related_content_id", "common_viewers", "similarity")


RELATED_TITLES_SQL = """
WITH p AS (SELECT DISTINCT user_pseudo_id AS u,
                  list_filter(event_params, lambda p: p.key = 'content_id' AND p.value.int_value IS NOT NULL)[1].value.int_value AS t
           FROM event_log WHERE event_name = 'play_start' AND user_pseudo_id IS NOT NULL),
     s AS (SELECT t, count(*) AS n FROM p GROUP BY t),
     c AS (SELECT a.t AS a, b.t AS b, count(*) AS common FROM p a JOIN p b ON a.u = b.u AND a.t <> b.t GROUP BY ALL HAVING count(*) >= 2),
     r AS (SELECT a, b, common, common / (x.n + y.n - common) AS similarity FROM c JOIN s x ON x.t = a JOIN s y ON y.t = b)
SELECT a AS content_id, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank,
       b AS related_content_id, common AS common_viewers, similarity
FROM r QUALIFY rank <= 10
"""
