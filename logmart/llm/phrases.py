"""Collocations: phrases of two or three words that occur together far more often than their parts.

Counting every phrase of a large corpus by its text would shuffle many times
the corpus, nearly all of it for phrases that occur once or twice. So a first
pass shuffles 32-bit fingerprints, dealt by hash, and each hash partition
keeps a Misra-Gries summary of its own: no phrase that reaches the threshold
can drop out of it. A second pass counts the surviving phrases by their text.
Fingerprints that collide only let a phrase survive that need not have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Workspace
from .shingles import mix, span_hashes

LONGEST = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
TOP = 2000
UNKNOWN_LANGUAGE = "und"

# Bytes of text whose phrases share one hash partition, on average.
PARTITION_BYTES = 16 << 20
# Bytes of text cut into phrases in one step; a longer text is a step of its own.
STEP_BYTES = 1 << 20
# Fingerprints that a task counts before it sends them on, and how many go into one row.
HELD_PHRASES = 1_000_000
ROW_PHRASES = 512
# Bits of the filter that tells the second pass what survived: 32 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 28
# Rows that one task may rank.
RANKED_ROWS = 1_000_000

# Bytes as phrases see them: A-Z as a-z, marks and line ends that part pieces as a line feed, tabs as spaces.
_PARTS = b".,;:!?\n\v\f\r"
FOLDED = bytes(10 if b in _PARTS else 32 if b == 9 else b | 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass
class Step:
    """The words of a stretch of texts: where they lie, and the piece and the text that each belongs to."""

    data: bytes
    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    hashes: np.ndarray

    def phrases(self, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and number of words of every run of one to ``LONGEST`` words within a piece."""
        found = []
        joined = mix(languages[self.text])
        for words in range(1, LONGEST + 1):
            starts = len(self.first) - words + 1
            if starts <= 0:
                break
            joined = mix(joined[:starts] + self.hashes[words - 1 :])
            whole = np.flatnonzero(self.piece[:starts] == self.piece[words - 1 :])
            found.append((joined[whole], whole, np.full(len(whole), words)))
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes, starts, words = (np.concatenate(part) for part in zip(*found, strict=True))
        return hashes, starts, words


def steps(texts: pa.Array) -> Iterator[tuple[int, Step]]:
    """The number of the first text and the words of each stretch of ``texts``; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    whole = memoryview(texts.buffers()[2] or b"")
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, side="right")) - 1)
        raw = bytes(whole[offsets[at] : offsets[end]]).translate(FOLDED)
        data = np.frombuffer(raw, np.uint8)
        begins = offsets[at:end] - offsets[at]
        inside = np.append((data != 32) & (data != 10), False)
        fresh = np.zeros(len(data) + 1, bool)
        fresh[begins] = True
        first = np.flatnonzero(inside & (fresh | ~np.append(False, inside[:-1])))
        last = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True)) + 1
        text = np.searchsorted(begins, first, side="right") - 1
        piece = np.append(0, np.cumsum(data == 10))[first] + text
        yield at, Step(raw, first, last, piece, text, span_hashes(data, first, last))
        at = end


def _fingerprints(hashes: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash partition and 32-bit fingerprint of each phrase hash; both rise with the hash's upper half."""
    part = ((hashes >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32)
    return part, (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _positions(part: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
    """Each fingerprint's bit in the filter."""
    return (mix(np.asarray(part, np.uint64) << np.uint64(32) | keys.astype(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


class Summary:
    """Misra-Gries summary that keeps every key whose counts sum to ``least`` or more.

    It has more counters than ``mass / least``, ``mass`` being the counts that
    are expected or, where they are more, those that came. When keys outnumber
    the counters, all lose as much as brings the surplus to zero. What a key
    can have lost is the sum of these cuts, which never reaches ``least``.
    Summaries of parts of the keys' occurrences can be added like single counts.
    """

    def __init__(self, least: int, mass: int):
        self.least, self.expected, self.mass, self.lost = least, mass, 0, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.held += len(keys)
        if self.held > max(len(self.keys), HELD_PHRASES):
            self.merge()

    def merge(self) -> None:
        keys, counts = (np.concatenate(c) for c in zip((self.keys, self.counts), *self.waiting, strict=True))
        self.mass += int(sum(c.sum() for _, c in self.waiting))
        self.waiting, self.held = [], 0
        keys, counts = _counted(keys, counts.astype(np.int64))
        capacity = max(self.expected, self.mass) // self.least + 1
        if len(keys) > capacity:
            surplus = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            cut = min(surplus, self.least - 1 - self.lost)
            self.lost += cut
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts = keys, counts

    def survivors(self) -> np.ndarray:
        """Keys that may have reached ``least``; all that did are among them."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.least]


def frequent_phrases(docs: DataFrame, partitions: int, least: int) -> DataFrame:
    """Filter bits (``position``) of all phrases in ``docs`` (text, language_hash) that occur ``least`` times."""

    # A word and what parts it from the next take about five bytes.
    mass = LONGEST * PARTITION_BYTES // 5

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            languages = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            for at, step in steps(batch.column(0)):
                waiting.append(step.phrases(languages[at:])[0])
                if sum(map(len, waiting)) >= HELD_PHRASES:
                    yield from packed(waiting)
                    waiting = []
        yield from packed(waiting)

    def packed(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
        part, keys = _fingerprints(hashes, partitions)
        # A phrase that has reached the threshold here needs no higher count.
        counts = np.minimum(counts, least).astype(np.min_scalar_type(least))
        edges = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
        cuts = np.unique(np.concatenate([edges, np.arange(0, len(part), ROW_PHRASES)])).astype(np.int64)
        spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(part)], strict=True)) if len(cuts) else []
        columns = [
            pa.array(part[cuts].astype(np.int64)),
            pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary = None, Summary(least, mass)
        for batch in batches:
            for part, keys, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                if part != current:
                    if current is not None:
                        yield positions(current, summary)
                    current, summary = part, Summary(least, mass)
                summary.add(np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.min_scalar_type(least)))
        if current is not None:
            yield positions(current, summary)

    def positions(part: int, summary: Summary) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(_positions(part, summary.survivors()))], ["position"])

    sketched = docs.select("text", "language_hash").mapInArrow(sketch, "part bigint, keys binary, counts binary")
    return sketched.repartition("part").sortWithinPartitions("part").mapInArrow(summarise, "position bigint")


def phrase_filter(positions: DataFrame) -> np.ndarray:
    """The filter as packed bits, at most ``FILTER_BITS`` of them."""
    pieces = positions.groupBy(F.bitmap_bucket_number("position").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits")
    )
    found = pieces.toArrow()
    # Spark numbers the pieces of its bitmaps, of 4,096 bytes each, from 1 for positions above 0.
    bits = np.zeros((FILTER_BITS // 32768 + 2, 4096), np.uint8)
    for piece, part in zip(found["piece"].to_pylist(), found["bits"].to_pylist(), strict=True):
        bits[piece] = np.frombuffer(part, np.uint8)
    return bits


def _passes(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    piece = np.where(positions > 0, 1 + (positions - 1) // 32768, 0)
    bit = np.where(positions > 0, (positions - 1) % 32768, 0)
    return (bits[piece, bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def phrase_counts(docs: DataFrame, work: Workspace, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every run of one to three words that occurs ``least`` times.

    ``docs`` has the columns ``lang``, ``text`` and ``language_hash``. The
    empty phrase stands for the number of all words of a language.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = size // PARTITION_BYTES + 1
    survivors = docs.sparkSession.sparkContext.broadcast(phrase_filter(frequent_phrases(docs, partitions, least)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, languages = batch.column(0).to_pylist(), batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
            for at, step in steps(batch.column(1)):
                hashes, starts, words = step.phrases(languages[at:])
                chosen = np.flatnonzero(_passes(survivors.value, _positions(*_fingerprints(hashes, partitions))))
                _, one, counts = np.unique(hashes[chosen], return_index=True, return_counts=True)
                starts, words = starts[chosen[one]], words[chosen[one]]
                spans = zip(step.first[starts].tolist(), step.last[starts + words - 1].tolist(), strict=True)
                phrases = [b" ".join(step.data[a:b].split()) for a, b in spans]
                owners = step.text[starts]
                totals = np.bincount(step.text)
                some = np.flatnonzero(totals)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([names[at + i] for i in [*owners.tolist(), *some.tolist()]], pa.string()),
                        pa.array([*phrases, *[b""] * len(some)], pa.binary()).cast(pa.string()),
                        pa.array(np.concatenate([counts, totals[some]])),
                    ],
                    ["lang", "phrase", "n"],
                )

    counted = docs.select("lang", "text", "language_hash").mapInArrow(count, "lang string, phrase string, n bigint")
    exact = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return work.keep(exact.where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")


def scored_phrases(counts: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` of the phrases that no longer phrase covers.

    A phrase of three words can be cut in two places; the cut with the lower
    score counts. All products are decimals, so nothing is rounded.
    """
    words = F.split("phrase", " ")
    several = counts.withColumn("words", words).where(F.size("words") > 1).withColumnRenamed("n", "a")
    joined = [F.concat_ws(" ", F.slice("words", start, length)) for start, length in ((1, F.col("k")), (F.col("k") + 1, F.size("words")))]
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined[0].alias("left"), joined[1].alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumn("whole", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("parts", l * r)
    best = cuts.withColumn("score", F.expr("whole div parts")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    longer = several.where(F.size("words") == LONGEST)
    inner = longer.select("lang", F.explode(F.array(*[F.concat_ws(" ", F.slice("words", i, LONGEST - 1)) for i in (1, 2)])).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    free = best.join(inner, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < covered_percent * F.col("a"))
    )
    return free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame, work: Workspace, least: int = LEAST_COUNT, top: int = TOP, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are parted by spaces and tabs; a phrase doesn't reach over a
    punctuation mark or a line end. ``a`` is how often it occurs, ``l`` and
    ``r`` how often its two parts do, ``n`` the number of all words of the
    language, and the score a million times a²/(l·r). A phrase is left out if
    a longer one covers at least half of its occurrences. Ties go to the more
    frequent phrase, then to the first in byte order. Rows without a language
    form one of their own (``und``); null and empty texts, repeated rows and
    empty tables need no care. Other columns of ``docs`` are not read.
    """
    name = F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    chosen = docs.select(name.alias("lang"), F.col(text).alias("text"), F.xxhash64(name).alias("language_hash"))
    counts = phrase_counts(chosen, work, least)
    scored = work.keep(scored_phrases(counts.where("phrase <> ''")), "scored")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    # First the best of each share of a language, then the best of those, so that no task ranks a whole one.
    shares = scored.count() // RANKED_ROWS + 1
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
