"""Packing of documents into training sequences of a fixed token budget.

Best-fit decreasing over the whole corpus. What fits where depends on piece
lengths alone, and there are at most ``capacity`` of them, so the plan is made
from a histogram: a segment tree over remaining capacities finds the tightest
open sequence, and a run of equal pieces is placed at once. The histogram and
the plan have a size bounded by the capacity, whatever the corpus holds. The
pieces themselves are numbered within their length and placed by Spark tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Workspace
from . import tokens

CAPACITY = 2048
# Pieces of one length are numbered in groups of about this many rows.
GROUP_ROWS = 20_000
TEXTS_PER_STEP = 64

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = f"{PIECES}, sequence_id bigint, offset bigint"


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole if it fits, else a short first piece and full ones."""
    if total <= capacity:
        return [(0, total)]
    first = total % capacity
    return ([(0, first)] if first else []) + [(s, capacity) for s in range(first, total, capacity)]


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, doc_id: str, text: str) -> DataFrame:
    """Pieces of each document with the checksum of their ids; an end-of-document id closes each one."""
    end = tokens.END_OF_DOCUMENT.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = tokens.encoder(tokenizer).packed
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_STEP):
                rows = []
                step = batch.slice(at, TEXTS_PER_STEP)
                for key, value in zip(step.column(0).to_pylist(), step.column(1), strict=True):
                    ids = packed(value.as_py()) + end
                    for number, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        rows.append((key, number, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)], _PIECE_NAMES
                )

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(encode, PIECES)


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree to find the tightest that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        self.runs.setdefault(room, []).append((first, count))
        self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        """A run (first sequence, count) of open sequences that have just ``room`` left."""
        run = self.runs[room].pop()
        if not self.runs[room]:
            self._mark(room, False)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of an open sequence that holds ``length``."""
        node = self.leaves + length
        while not self.tree[node]:
            while node & 1:  # a right child: all that lies above it is in the subtree right of an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.leaves

    def _mark(self, room: int, found: bool) -> None:
        node = self.leaves + room
        self.tree[node] = found
        while node > 1:
            node >>= 1
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]


def plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``histogram`` (pieces by length), as runs of placements.

    Each row (length, rank, sequence, each, offset) says: pieces of this length
    from number ``rank`` on go to consecutive sequences from ``sequence`` on,
    ``each`` side by side, the first at ``offset``. Placing one piece into the
    tightest sequence leaves that one tightest for the next equal piece, so a
    run gives just what placing one piece at a time gives.
    """
    opened, sequences, runs = OpenSequences(capacity), 0, []
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = opened.tightest(length)
            each = min((capacity if room is None else room) // length, left)
            if room is None:
                room, first, count = capacity, sequences, left // each
                sequences += count
            else:
                first, there = opened.take(room)
                count = min(there, left // each)
                if there > count:
                    opened.add(room, first + count, there - count)
            runs.append((length, rank, first, each, capacity - room))
            if room > each * length:
                opened.add(room - each * length, first, count)
            rank, left = rank + each * count, left - each * count
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(
    docs: DataFrame,
    work: Workspace,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Place every document into sequences of at most ``capacity`` tokens, as few as best-fit finds.

    One row per piece: its place in the document (``start``, ``length``), the
    CRC-32 of its ids and its place in a sequence (``sequence_id``,
    ``offset``). Null and empty texts are a single end-of-document id.
    Repeated rows are packed as often as they occur. An empty table gives no rows.
    """
    pieces = work.keep(document_pieces(docs, tokens.tokenizer_path(tokenizer), capacity, doc_id, text), "pieces")
    total = pieces.count()
    groups = total // GROUP_ROWS + 1
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = work.keep(grouped.groupBy("length", "group").agg(F.count("*").alias("pieces")), "sizes")
    histogram = {r["length"]: r["pieces"] for r in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    runs = plan(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "group", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece"))
    ranked = grouped.withColumn("within", within).join(before, ["length", "group"])
    ranked = ranked.select(*_PIECE_NAMES, (F.col("before") + F.col("within") - 1).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((runs[:, 1], runs[:, 0]))
        lengths, ranks, first, each, offsets = runs[order].T
        keys = (lengths << 48) + ranks
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            run = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            number = rank - ranks[run]
            placed = [first[run] + number // each[run], offsets[run] + number % each[run] * length]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *map(pa.array, placed)], [*_PIECE_NAMES, "sequence_id", "offset"]
            )

    return ranked.mapInArrow(place, PACKED)
