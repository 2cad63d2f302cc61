"""Exact top-k search by inner product, with one KD-tree per shard of the vectors.

A tree splits its vectors at medians and keeps the tight box around each
node. The best score that a box allows a query is known from its corners, so
nodes are visited best first and the search ends once no box can still reach
the k-th score. A first pass over one shard gives each query a k-th score
that all other shards start from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Workspace

TOP = 20
SCALE = 64
SHARD_ROWS = 8192
BLOCK_QUERIES = 8192
LEAF_ROWS = 512
LOWEST = -(1 << 62)
FOUND = "query_id bigint, vec_id bigint, score bigint"


class KDTree:
    """Median splits along the widest side of each box, down to leaves with tight boxes of their own."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.leaves, low, high = [], [], []
        stack = [np.arange(len(ids))]
        while stack:
            rows = stack.pop()
            inside = vectors[rows]
            sides = inside.min(axis=0), inside.max(axis=0)
            if len(rows) > LEAF_ROWS:
                order = np.argpartition(inside[:, (sides[1] - sides[0]).argmax()], len(rows) // 2)
                stack += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
                continue
            self.leaves.append((ids[rows], inside))
            low.append(sides[0])
            high.append(sides[1])
        self.low, self.high = np.stack(low), np.stack(high)

    def search(self, own: np.ndarray, queries: np.ndarray, floors: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, id, score) of the ``top`` best vectors of each query but its ``own``.

        A box bounds its leaf's scores from above. No node is bounded lower
        than its leaves, so best first means leaf by leaf in order of bounds:
        turn after turn, each query visits its next leaf while that can reach
        its k-th score. Queries at the same leaf are multiplied at once.
        Scores below a query's floor may be left out.
        """
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order, floors = np.argsort(-bounds, axis=1, kind="stable"), floors.copy()
        asked, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries.dtype)
        active = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            leaf = order[active, turn]
            going = bounds[active, leaf] >= floors[active]
            active, leaf = active[going], leaf[going]
            if not len(active):
                break
            found = [(asked, ids, scores)]
            for number in np.unique(leaf):
                here = active[leaf == number]
                keys, vectors = self.leaves[number]
                values = queries[here] @ vectors.T
                least = floors[here]
                if len(keys) > top + 1:  # one more, since a query may meet itself
                    least = np.maximum(least, np.partition(values, len(keys) - top - 1, axis=1)[:, len(keys) - top - 1])
                row, column = np.nonzero((values >= least[:, None]) & (keys != own[here][:, None]))
                found.append((here[row], keys[column], values[row, column]))
            asked, ids, scores = (np.concatenate(c) for c in zip(*found, strict=True))
            best = np.lexsort((ids, -scores, asked))
            asked, ids, scores = asked[best], ids[best], scores[best]
            rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
            last = rank == top - 1
            floors[asked[last]] = np.maximum(floors[asked[last]], scores[last])
            asked, ids, scores = asked[rank < top], ids[rank < top], scores[rank < top]
        return asked, ids, scores


def _scaled(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in vectors.chunks])
    return np.floor(flat.astype(np.float64) * scale).astype(np.int64).reshape(len(vectors), -1)


def _search_pairs(queries: DataFrame, vectors: DataFrame, top: int, scale: int) -> DataFrame:
    """Results of each group of queries in the shard that it is paired with (columns dim, block, shard)."""

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if asked.num_rows and shard.num_rows:
            wanted, there = (_scaled(t.column("vector"), scale) for t in (asked, shard))
            # Doubles multiply faster and are exact as long as no sum can leave their integer range.
            most = float(np.abs(wanted).max()) * float(np.abs(there).max()) * wanted.shape[1]
            kind = np.float64 if most < 2**53 else np.int64
            own, floors = asked.column("vec_id").to_numpy(), asked.column("floor").fill_null(LOWEST).to_numpy()
            tree = KDTree(shard.column("vec_id").to_numpy(), there.astype(kind))
            row, ids, scores = tree.search(own, wanted.astype(kind), floors.astype(kind), top)
            columns = [own[row], ids, scores.astype(np.int64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns), strict=True)))

    key = ["dim", "block", "shard"]
    queries, vectors = queries.toDF(*queries.columns), vectors.toDF(*vectors.columns)
    return queries.groupBy(*key).cogroup(vectors.groupBy(*key)).applyInArrow(search, FOUND)


def nearest(
    vectors: DataFrame,
    queries: Column,
    work: Workspace,
    top: int = TOP,
    scale: int = SCALE,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``top`` highest inner products of each query row among all other vectors.

    Components are taken as ``floor(scale * x)``, so scores are exact
    integers (they must fit 64 bits); ties go to the smaller id. ``queries``
    selects the query rows. Rows with a null id, a null or empty vector, or a
    null or non-finite component take no part. Vectors of different lengths
    are not compared. A vector is never compared with its own id.
    """
    sound = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).alias("vector"), queries.alias("asked"))
    usable = usable.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & sound).withColumn("dim", F.size("vector"))
    usable = work.keep(usable, "vectors")
    total, asked = usable.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = total // SHARD_ROWS + 1, asked // BLOCK_QUERIES + 1
    spread = F.xxhash64("vec_id")
    stored = usable.withColumn("shard", F.pmod(spread, F.lit(shards)).cast("int"))
    stored = stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).drop("asked")
    wanted = usable.where("asked").drop("asked").withColumn("block", F.pmod(F.shiftright(spread, 20), F.lit(blocks)).cast("int"))
    home = F.pmod("block", F.lit(shards)).cast("int")
    first = wanted.withColumn("shard", home).withColumn("floor", F.lit(None).cast("bigint"))
    found = work.keep(_search_pairs(first, stored.where(F.col("shard") == home), top, scale), "first")
    if shards > 1:
        reached = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("floor"), F.count("*").alias("n"))
        others = wanted.join(reached, "vec_id", "left").withColumn("floor", F.when(F.col("n") >= top, F.col("floor"))).drop("n")
        others = others.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
        found = found.union(_search_pairs(others, stored.where(F.col("shard") != home), top, scale))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
