"""Connected components of a large graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Workspace


def _hang_below(links: DataFrame) -> DataFrame:
    """Join all lower neighbours of each node, and the node, to the lowest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(lowest.select("high", F.col("least").alias("low")))


def _hang_above(links: DataFrame) -> DataFrame:
    """Join all higher neighbours of each node to the lowest node of its neighbourhood."""
    both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.join(lowest, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its smallest node.

    Each step keeps the graph connected and no larger, and ends with stars
    around the smallest nodes. Links may repeat or join a node to itself;
    a node that has no other link is left out.
    """
    ordered = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low")
    stars = work.keep(ordered.distinct(), "links")
    before = None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct()
            )
        before = seen
        stars = work.keep(_hang_below(_hang_above(stars).distinct()).distinct(), "links")
