"""Mixing of sources to target weights by repeating and thinning documents.

Word counts are summed per source, each source gets a target, and every
document is emitted ``floor(rate)`` times plus one further copy with
probability equal to the fraction. The draw is a hash of the document, so a
rerun repeats it. A few long documents can hold much of a source, and
independent draws would then miss its target. So draws are compared with a
bound per source and size class: the fraction, corrected by what the longer
documents' draws took too much or too little. Where a bound falls within a
document, chance decides by the part below it, as long as shorter documents
can make up for either outcome. The bounds come from a histogram of draws, so
documents are not shuffled.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Workspace

# Weights that sources take in turn, in code point order of their names.
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SEED = 7
# Draws are whole numbers below this.
DRAWS = 1024
# Sizes fall into classes by their number of binary digits.
SIZE_CLASSES = 63


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Target words of each source, from one row per source with its ``source_size``.

    Sources share all words by weight. A target stops at ``most`` times its
    source's size and the excess goes to the others by weight. With sources in
    order of that limit per weight, the common level of those below it is the
    highest of the levels found by fixing one more source at a time.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(number - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    fixed = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    free = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    leveled = limited.withColumn("all", F.sum("source_size").over(everything)).withColumn("level", (F.col("all") - fixed) / free)
    target = F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return leveled.select("source", "source_size", "weight", target.alias("target"))


def draw_bounds(source: pa.Table, seed: int = SEED) -> pa.Table:
    """For one source, the draws below which documents of each size class get a further copy.

    ``source`` holds the words by size class and draw. From the longest
    documents down, each class takes the draws that bring the words taken so
    far to the fraction of the words seen so far. The document that would go
    beyond it is taken with the chance that makes this true on average. If
    the shorter documents could not make up for one of the outcomes, the
    other is taken, and if for neither, the nearer one.
    """
    size, target = (source.column(c)[0].as_py() for c in ("source_size", "target"))
    digits, draws, words = (source.column(c).to_numpy() for c in ("digits", "draw", "words"))
    rate = target / size if size else 0.0
    whole, owed, bounds = int(rate), 0.0, np.zeros(SIZE_CLASSES, np.int64)
    rest, chance = int(words.sum()), random.Random(f"{seed} {source.column('source')[0].as_py()}")
    for chosen in sorted(set(digits.tolist()), reverse=True):
        rows = np.flatnonzero(digits == chosen)
        rows = rows[np.argsort(draws[rows])]
        taken = np.concatenate([[0], np.cumsum(words[rows])])
        owed += (rate - whole) * taken[-1]
        rest -= int(taken[-1])
        below = max(int(np.searchsorted(taken, owed, side="right")) - 1, 0)
        above = min(below + 1, len(rows))
        mended = [k for k in (below, above) if 0 <= owed - taken[k] + (rate - whole) * rest <= rest]
        if len(mended) == 2 and above > below:
            count = above if chance.random() * (taken[above] - taken[below]) < owed - taken[below] else below
        else:
            count = mended[0] if mended else int(np.abs(taken - owed).argmin())
        owed -= taken[count]
        if count:
            bounds[chosen - 1] = draws[rows[count - 1]] + 1
    found = source.slice(0, 1).select(["source", "source_size", "target"])
    return found.append_column("whole", pa.array([whole])).append_column("bounds", pa.array([bounds.tolist()], pa.list_(pa.int64())))


def mixed_copies(docs: DataFrame, work: Workspace, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = SEED) -> DataFrame:
    """``docs`` with its columns in a struct ``doc`` and how often the mix takes each row.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies``. Sources
    may be null (they form one, last in order). Documents without words add
    nothing to their source, however often they are taken; a source without
    words is not taken at all. Rows that repeat id and text share one draw.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(DRAWS)).alias("draw")
    sized = docs.select(F.struct(*docs.columns).alias("doc"), word_count(text).alias("size"), draw)
    sized = sized.withColumn("digits", F.length(F.bin("size")))
    histogram = sized.groupBy(F.col("doc")[source].alias("source"), "digits", "draw").agg(F.sum("size").alias("words"))
    histogram = work.keep(histogram, "histogram")
    targets = source_targets(work.keep(histogram.groupBy("source").agg(F.sum("words").alias("source_size")), "sizes"))
    named = targets.select(F.col("source").alias("name"), "source_size", "target")
    kind = docs.schema[source].dataType.simpleString()
    bounds = histogram.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").groupBy("source").applyInArrow(
        lambda found: draw_bounds(found, seed), f"source {kind}, source_size bigint, target double, whole bigint, bounds array<bigint>"
    )
    bounds = work.keep(bounds, "bounds")
    joined = sized.join(bounds, F.col("doc")[source].eqNullSafe(bounds["source"]))
    further = (F.col("draw") < F.element_at("bounds", F.col("digits"))).cast("bigint")
    return joined.select("doc", "size", "source_size", "target", (F.col("whole") + further).alias("copies"))


def mix(docs: DataFrame, work: Workspace, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    taken = mixed_copies(docs, work, doc_id, text, source).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
