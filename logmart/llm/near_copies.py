"""Near copies of documents: word-shingle sets with a Jaccard similarity of at least a threshold.

HyperMinHash: one hash per shingle picks a register and the register keeps its
smallest hash as a leading-zero count and a few mantissa bits. Bands of
registers group likely pairs, registers then estimate their similarity, and
the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Workspace
from .components import components
from .shingles import mix, shingle_sets

WORDS = 5
PERCENT = 80
REGISTER_BITS = 8
REGISTERS = 1 << REGISTER_BITS
MANTISSA_BITS = 10
# How likely two sets just at the threshold may share no band.
MISSED = 1e-6
# Estimates up to this many standard errors below the threshold still go to the full sets.
ERRORS = 7

SKETCH = "doc_id bigint, text_hash bigint, n_shingles bigint, low bigint, high bigint, bands array<bigint>"


def _registers(sets: list[np.ndarray]) -> np.ndarray:
    """Compressed registers of sorted, non-empty shingle sets, one row each.

    An empty register borrows from the first filled one in an order that is
    its own and the same for every document, so small sets keep the chance of
    agreeing that large ones have.
    """
    edges = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - REGISTER_BITS)
    table = np.empty((len(sets), REGISTERS), np.uint16)
    for row, found in enumerate(sets):
        at = np.searchsorted(found, edges)
        ends = np.append(at[1:], len(found))
        filled = np.flatnonzero(at < ends)
        rest = (found[at[filled]] << np.uint64(REGISTER_BITS)) | np.uint64(1)
        # A double's own exponent and leading mantissa bits are the zero count and the bits wanted.
        bits = rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
        zeros = np.uint64(1023 + 64) - (bits >> np.uint64(MANTISSA_BITS))
        values = ((zeros << np.uint64(MANTISSA_BITS)) | (bits & np.uint64((1 << MANTISSA_BITS) - 1))).astype(np.uint16)
        if len(filled) == REGISTERS:
            table[row] = values
        else:
            table[row] = values[_LENDERS[:, filled].argmin(axis=1)]
            table[row, filled] = values
    return table


# For each register, the turn of every other one when it has to borrow.
_LENDERS = mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64) + np.uint64(1)).reshape(REGISTERS, REGISTERS).argsort(axis=1).argsort(axis=1).astype(np.uint16)


def band_size(percent: int) -> int:
    """The most registers that a band may have for pairs at the threshold to share one."""
    share = percent / 100
    sizes = range(1, REGISTERS + 1)
    return max([n for n in sizes if (1 - share**n) ** (REGISTERS // n) <= MISSED], default=1)


def _bands(registers: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key per band of ``size`` registers of each row."""
    count = REGISTERS // size
    parts = registers[:, : count * size].reshape(-1, count, size).astype(np.uint64)
    keys = np.zeros(parts.shape[:2], np.uint64)
    for i in range(size):
        keys = mix(keys + parts[:, :, i] + np.uint64(1))
    return keys


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less the share that agrees by chance."""
    equal = (a == b).mean(axis=1)
    load = np.maximum((size_a + size_b) / 2 / REGISTERS, 1.0)[:, None]
    steps = np.exp2(-np.arange(0, 64 - REGISTER_BITS, dtype=np.float64))
    counts = np.exp(-load * steps / 2) - np.exp(-load * steps)
    chance = (counts**2).sum(axis=1) / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


def _node(shingles: np.ndarray) -> np.uint64:
    """Digest that names a shingle set, whatever the id of its document."""
    return mix(shingles).sum(dtype=np.uint64)


def sketches(docs: DataFrame, words: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """Set size, set digest and band keys of each document with words."""
    size = band_size(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = list(shingle_sets(part.column(1), words))
                some = np.array([i for i, s in enumerate(sets) if len(s)], dtype=np.int64)
                table = _registers([sets[i] for i in some])
                bands = _bands(table, size).view(np.int64)
                full = np.zeros((len(sets), 2), np.uint64)
                for i in some:
                    full[i] = sets[i].sum(dtype=np.uint64), _node(sets[i])
                keys: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sets)
                for row, i in enumerate(some):
                    keys[i] = bands[row]
                columns = [
                    part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(full[:, 0].view(np.int64)), pa.array(full[:, 1].view(np.int64)),
                    pa.array(keys, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "low", "high", "bands"])

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text), F.xxhash64(text)).mapInArrow(sketch, SKETCH)


def _jaccard_reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each pair has to be compared in full, and its estimated similarity.

    Registers say little about sets that fill few of them, so sets with fewer
    shingles than there are registers are always compared. For others the
    margin follows from the number of registers that the smaller set fills.
    """
    share, least = percent / 100, np.minimum(size_a, size_b)
    filled = REGISTERS * -np.expm1(-least / REGISTERS)
    likeness = estimate(a, b, size_a, size_b)
    return (least < REGISTERS) | (likeness >= share - ERRORS * np.sqrt(share * (1 - share) / filled)), likeness


def _full_sets(docs: DataFrame, ids: DataFrame, words: int, doc_id: str, text: str) -> DataFrame:
    """Registers and whole shingle set, by its digest (node), of the documents named by ``ids`` (id)."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [s for s in shingle_sets(part.column(1), words) if len(s)]
                if found:
                    registers = [r.tobytes() for r in _registers(found)]
                    nodes = np.array([_node(s) for s in found], np.uint64).view(np.int64)
                    columns = [pa.array(nodes), pa.array(registers, pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "registers", "shingles"])

    chosen = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).join(ids, "id", "left_semi")
    return chosen.mapInArrow(expand, "node bigint, registers binary, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose registers let them pass and whose full sets reach the threshold."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            registers = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (2, 4)]
            sets = [[np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column(c)] for c in (3, 5)]
            sizes = [np.array([len(s) for s in side], dtype=np.float64) for side in sets]
            likely, _ = _may_reach(*registers, *sizes, percent)
            linked = [bool(ok) and _jaccard_reaches(x, y, percent) for ok, x, y in zip(likely, *sets, strict=True)]
            yield batch.filter(pa.array(linked, pa.bool_())).select(["a", "b"])

    for side in ("a", "b"):
        pairs = pairs.join(sets.toDF(side, f"registers_{side}", f"shingles_{side}"), side)
    return pairs.select("a", "b", "registers_a", "shingles_a", "registers_b", "shingles_b").mapInArrow(
        confirm, "a bigint, b bigint"
    )


# A block of a bucket has about this many documents and shingles at most.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 20


def _links_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different components that share a bucket (band, key).

    The largest component of a bucket is never compared with itself: its
    blocks meet those of all other documents, and these meet each other. So a
    stray document in a large bucket costs one look at each of its documents.
    Each pair of blocks is one group, which returns only links that join two
    components.
    """

    def join_components(block: pa.Table) -> pa.Table:
        nodes, labels = (block.column(c).to_numpy() for c in ("node", "component"))
        main = block.column("main").to_numpy()
        registers = np.frombuffer(b"".join(block.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in block.column("shingles")]
        sizes, labels, links = np.array([len(s) for s in sets], dtype=np.float64), labels.copy(), []
        # With documents of the main component there, the others have their own groups for each other.
        crossing = main.any()
        for i in np.flatnonzero(~main):
            others = (labels != labels[i]) & (main if crossing else np.arange(len(nodes)) > i)
            others &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
            rest = np.flatnonzero(others)
            if not len(rest):
                continue
            likely, likeness = _may_reach(registers[rest], registers[i], sizes[rest], sizes[i], percent)
            rest, likeness = rest[likely], likeness[likely]
            for j in rest[np.argsort(-likeness, kind="stable")]:
                if labels[i] != labels[j] and _jaccard_reaches(sets[i], sets[j], percent):
                    links.append((nodes[i], nodes[j]))
                    labels[labels == labels[j]] = labels[i]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def blocks(rows: str, shingles: str) -> Column:
        return F.greatest(F.ceil(F.col(rows) / BLOCK_ROWS), F.ceil(F.col(shingles) / BLOCK_SHINGLES))

    bucket = ["band", "key"]
    parts = members.groupBy(*bucket, "component").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
    whole = parts.groupBy(*bucket).agg(
        F.max(F.struct("rows", "shingles", "component")).alias("main"), F.sum("rows").alias("rows"), F.sum("shingles").alias("shingles")
    )
    mixed = whole.where("rows > 2 and rows > main.rows").select(
        *bucket, F.col("main.component").alias("largest"), blocks("main.rows", "main.shingles").alias("main_blocks"),
        (F.col("rows") - F.col("main.rows")).alias("rows"), (F.col("shingles") - F.col("main.shingles")).alias("shingles"),
    ).withColumn("blocks", blocks("rows", "shingles")).drop("rows", "shingles")
    rows = members.join(mixed, bucket).withColumn("main", F.col("component") == F.col("largest"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("main"), F.col("main_blocks")).otherwise(F.col("blocks"))).alias("own")
    rows = rows.select(*bucket, "node", "component", "main", "blocks", "main_blocks", own)
    # Groups (x, y) of two blocks: of other documents both, or y negative for one of the main component.
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    mains = F.transform(F.sequence(F.lit(1), F.col("main_blocks")), lambda y: F.struct(F.col("own").alias("x"), (-y).alias("y")))
    met = F.transform(others, lambda x: F.struct(F.least("own", x).alias("x"), F.greatest("own", x).alias("y")))
    crossed = F.transform(others, lambda x: F.struct(x.alias("x"), (-F.col("own") - 1).alias("y")))
    grouped = rows.withColumn("at", F.explode(F.when(F.col("main"), crossed).otherwise(F.concat(met, mains))))
    grouped = grouped.select(*bucket, "at.x", "at.y", "node", "component", "main")
    return grouped.join(sets, "node").groupBy(*bucket, "x", "y").applyInArrow(join_components, "a bigint, b bigint")


def _judged(docs: DataFrame, work: Workspace, words: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """The columns of ``near_copies``, and ``text_hash`` to tell rows that share an id apart."""
    found = work.keep(sketches(docs, words, percent, doc_id, text), "sketches")
    digest = ["n_shingles", "low", "high"]
    linked = found.where("n_shingles > 0 and doc_id is not null")
    classes = work.keep(linked.groupBy(*digest).agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")), "classes")
    classes = classes.withColumn("node", F.col("high"))
    rows = classes.select("node", "n_shingles", F.posexplode("bands").alias("band", "key"))
    first = F.min(F.struct("node", "n_shingles")).alias("first")
    shared = rows.groupBy("band", "key").agg(first, F.count("*").alias("rows")).where("rows > 1")
    members = work.keep(rows.join(shared, ["band", "key"]), "members")
    sizes = [F.col("n_shingles"), F.col("first.n_shingles")]
    close = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    pairs = members.where(close & (F.col("node") != F.col("first.node"))).select(F.col("first.node").alias("a"), F.col("node").alias("b"))
    pairs = work.keep(pairs.distinct(), "pairs")
    crowded = members.where("rows > 2").select("node")
    ids = pairs.select("a").union(pairs.select("b")).union(crowded).toDF("node").distinct()
    ids = classes.select("node", "id").join(ids, "node", "left_semi").select("id").distinct()
    sets = work.keep(_full_sets(docs, ids, words, doc_id, text), "sets")
    links = work.keep(_confirmed(pairs, sets, percent), "links")
    stars = components(links, work)
    labelled = members.where("rows > 2").select("band", "key", "node", "n_shingles").join(stars, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    links = links.union(_links_across(labelled, sets, percent))
    stars = components(links, work)
    own = F.struct("id", "node")
    starred = classes.select("node", "id").join(stars, "node")
    stays = starred.groupBy("component").agg(F.min(own).alias("stays"))
    named = classes.drop("bands").join(starred.join(stays, "component").select("node", "stays"), "node", "left")
    named = named.select(*digest, F.coalesce("stays", own).alias("stays"))
    first = F.col("stays.id")
    return found.select("doc_id", "text_hash", *digest).join(named, digest, "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce(first, "doc_id")).alias("component_id"),
        F.coalesce((F.col("doc_id") == first) & (F.col("high") == F.col("stays.node")), F.lit(True)).alias("kept"),
    )


def near_copies(
    docs: DataFrame,
    work: Workspace,
    words: int = WORDS,
    percent: int = PERCENT,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``n_shingles``, its component of near copies, and whether it stays.

    Two texts are linked when their sets of distinct ``words``-word shingles
    have a Jaccard similarity of at least ``percent`` hundredths; components
    follow links of links, and the smallest id of each stays. Equal sets are
    folded to one document first, so copies are never paired. Large buckets
    are tested against their first document; whatever components then still
    share a bucket are compared block by block, so no link between them is
    lost. Registers only spare comparisons of large sets that are far below
    the threshold; two texts just at it share no bucket once in a million pairs. Texts without words are linked with nothing. Rows without an id
    stay, unlinked; of rows that share one, those with equal sets are taken for
    one document.
    """
    return _judged(docs, work, words, percent, doc_id, text).drop("text_hash")


def drop_near_copies(docs: DataFrame, work: Workspace, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component of near copies, all columns unchanged.

    Rows are told apart by id and text together, so repeated ids do no harm.
    """
    judged = _judged(docs, work, WORDS, PERCENT, doc_id, text).where("not kept")
    gone = judged.select(F.col("doc_id").alias("__gone"), F.col("text_hash").alias("__text"))
    gone = work.keep(gone.distinct(), "gone")
    return docs.join(gone, (docs[doc_id] == gone["__gone"]) & (F.xxhash64(docs[text]) == gone["__text"]), "left_anti")
