"""Importance resampling: drawing documents that resemble a target collection.

Every run of one to three words is a feature that falls into a bucket by its
CRC-32. A bucket's gain says how much more common it is in the target than in
the corpus; a document's weight is the sum of its features' gains, and a draw
without replacement takes the highest weights after adding Gumbel noise.

Words are hashed once per stretch of text: its distinct words, with a
delimiter on both sides, form an Aho-Corasick automaton whose payloads are
each word's CRC and length. A scan emits the payloads in text order, and the
CRC of a run of words is composed from its words' payloads, without the run
ever being spelt out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Workspace
from .ordering import running_totals

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

# Bytes of text that share one automaton; a longer text has one of its own.
STEP_BYTES = 4 << 20
# Longer words are hashed directly, so that no automaton grows as deep as they are long.
LONGEST_WORD = 256
# Words are runs of digits, letters and anything beyond ASCII; A-Z count as a-z, all else as a space.
FOLDED = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b | 32 if chr(b).isupper() else 32 for b in range(256))
BORDER = 1 << 62


@cache
def _appenders() -> np.ndarray:
    """Tables that carry a CRC over 2**n further zero bytes, one for each of its four bytes."""
    step = np.array(
        [[zlib.crc32(b"\0", value << 8 * byte) ^ zlib.crc32(b"\0") for value in range(256)] for byte in range(4)], np.uint32
    )
    tables = [step]
    for _ in range(31):
        tables.append(_carry(tables[-1], tables[-1]))
    return np.stack(tables)


def _carry(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    carried = table[0][crcs & 255] ^ table[1][(crcs >> 8) & 255]
    return carried ^ table[2][(crcs >> 16) & 255] ^ table[3][crcs >> 24]


def composed(crcs: np.ndarray, then: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each text of ``crcs`` followed by the text of ``then``, which has ``lengths`` bytes."""
    crcs, rest, tables = crcs.copy(), lengths.copy(), _appenders()
    for n in range(int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero((rest >> n) & 1)
        crcs[chosen] = _carry(tables[n], crcs[chosen])
    return crcs ^ then


def _payload(word: bytes) -> int:
    return len(word) << 32 | zlib.crc32(word)


def word_payloads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC, length and text number of every word of ``texts``, which are folded and in order."""
    import ahocorasick

    words = {word for text in texts for word in text.split(b" ")} - {b""}
    if max(map(len, words), default=0) > LONGEST_WORD:
        found = [p for text in texts for p in (*(_payload(w) for w in text.split(b" ") if w), BORDER)]
        payloads = np.array(found, np.int64)
    else:
        automaton = ahocorasick.Automaton()
        for word in words:
            automaton.add_word(f" {word.decode('latin-1')} ", _payload(word))
        automaton.add_word("\n", BORDER)
        automaton.make_automaton()
        joined = b" " + b" \n ".join(texts) + b" \n"
        payloads = np.fromiter((p for _, p in automaton.iter(joined.decode("latin-1"))), np.int64)
    border = payloads == BORDER
    numbers = np.cumsum(border)[~border]
    payloads = payloads[~border]
    return (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32, numbers


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each stretch of ``texts``: their number, their words' counts, and each feature's text number and bucket."""
    folded = [(t or b"").translate(FOLDED) for t in texts.cast(pa.large_binary()).to_pylist()]
    at = 0
    while at < len(folded):
        end, size = at + 1, len(folded[at])
        while end < len(folded) and size + len(folded[end]) <= STEP_BYTES:
            size += len(folded[end])
            end += 1
        crcs, lengths, numbers = word_payloads(folded[at:end])
        runs, owners, buckets = crcs, [numbers], [crcs % BUCKETS]
        for extra in range(1, LONGEST_RUN):
            runs = composed(runs[:-1], np.full(len(runs[:-1]), zlib.crc32(b" "), np.uint32), np.ones(len(runs[:-1]), np.int64))
            runs = composed(runs, crcs[extra:], lengths[extra:])
            whole = numbers[extra:] == numbers[: len(runs)]
            owners.append(numbers[extra:][whole])
            buckets.append(runs[whole] % BUCKETS)
        yield end - at, np.bincount(numbers, minlength=end - at), np.concatenate(owners), np.concatenate(buckets)
        at = end


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, _, buckets in features(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    summed = texts.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in summed.collect():  # one row per bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target and in the corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((float(t) + 1) * all_corpus / ((float(s) + 1) * all_target) for s, t in zip(corpus, target, strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of each document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows, words, owners, buckets in features(batch.column(1)):
                # Sums stay far below 2**53, so the doubles that bincount adds are exact.
                weights = np.bincount(owners, weights=gains[buckets], minlength=rows).astype(np.int64)
                columns = [pa.array(words), pa.array(np.bincount(owners, minlength=rows)), pa.array(weights)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, rows), *columns], ["doc_id", "n_words", "n_features", "weight"]
                )
                at += rows

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), text).mapInArrow(
        weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint"
    )


def resampled(
    docs: DataFrame,
    target: DataFrame,
    work: Workspace,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` hundredths of the documents with at least ``least_words`` words
    are drawn, those with the highest scores; ``rank`` counts them from 1 and
    is null for all others. Ties go to the smaller id. The noise comes from a
    hash of ``seed`` and the id, so reruns draw the same documents; rows that
    share an id share it. Null texts have no features and weight 0; a null id
    counts as empty. An empty target makes common features lose, an empty
    corpus gives no rows. The text columns are called ``text`` in both tables
    unless named otherwise; other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    scored = work.keep(weighted(docs, gains, doc_id, text).withColumn("score", F.col("weight") + noise), "scores")
    able = scored.where(F.col("n_words") >= least_words).withColumn("one", F.lit(1))
    ranked = running_totals(able, [F.col("score").desc(), F.col("doc_id").asc()], "one", work)
    drawn = F.col("row") < F.floor(F.col("all_rows") * percent / 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(drawn, F.col("row") + 1).alias("rank")).unionByName(
        scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    )
