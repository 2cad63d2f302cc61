"""Quality scores of documents from a factorisation machine.

Features are hashed words, structure statistics in steps, and metadata
columns in steps. The machine adds a weight per feature and, for each pair of
features, the product of their factor vectors. The sum over all pairs equals
half the squared sum less the sum of squares, so a text is scored in time
linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shingles import STEP_BYTES, word_hashes

WORD_BITS = 16
STEPS = 32
STRUCTURE = ["length", "words", "word_length", "distinct", "upper", "digits", "marks", "symbols", "beyond_ascii", "lines", "repeats"]
FACTORS = 8
# Most labelled documents that a model is fitted on; they are gathered on the Spark driver.
TRAINING_ROWS = 12_000
EPOCHS = 12
# Small samples are passed more often, until the model has had this many steps.
LEAST_STEPS = 500
KEEP_FROM = 0.3


def _share_step(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Steps of a share, finer near zero."""
    return np.minimum(STEPS - 1, (STEPS * np.sqrt(part / np.maximum(whole, 1))).astype(np.int64))


def _size_step(size: np.ndarray) -> np.ndarray:
    return np.minimum(STEPS - 1, (2 * np.log2(1.0 + size)).astype(np.int64))


def features(texts: pa.Array, metadata: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(feature numbers, values, where each text begins), for consecutive groups of texts.

    ``metadata`` holds numeric columns; a missing value is a step of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    kinds = np.zeros((256, 6), np.int64)
    for column, chosen in enumerate([range(65, 91), range(48, 58), b".,;:'\"-()?", b"!#$%&*+/<=>@[\\]^_`{|}~", range(128, 256), b"\n"]):
        kinds[list(chosen), column] = 1
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, side="right")) - 1)
        chunk, bounds = data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        hashes, starts = word_hashes(chunk, bounds)
        count, docs = np.diff(starts), np.arange(end - at)
        keys, times = np.unique((np.repeat(docs, count) << WORD_BITS) | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
        owner, value = keys >> WORD_BITS, np.log1p(times)
        distinct = np.bincount(owner, minlength=len(docs))
        value /= np.sqrt(np.maximum(np.bincount(owner, value**2, len(docs)), 1e-9))[owner]
        size = np.diff(bounds)
        totals = np.stack([np.diff(np.concatenate([[0], np.cumsum(kinds[chunk, c])])[bounds]) for c in range(kinds.shape[1])], axis=1)
        steps = [_size_step(size), _size_step(count), _size_step(size / np.maximum(count, 1)), _share_step(distinct, count)]
        steps += [_share_step(totals[:, c], size) for c in range(5)] + [_share_step(totals[:, 5], count)]
        again = np.concatenate([[0], np.cumsum(np.append(hashes[1:] == hashes[:-1], False))])
        steps.append(_share_step(np.diff(again[starts]), count))
        for column in metadata:
            known = column[at:end]
            steps.append(np.where(np.isfinite(known), _size_step(np.abs(np.nan_to_num(known))), STEPS - 1))
        extra = (1 << WORD_BITS) + STEPS * np.arange(len(steps)) + np.stack(steps, axis=1)
        owners = np.concatenate([owner, np.repeat(docs, len(steps))])
        order = np.argsort(owners, kind="stable")
        numbers = np.concatenate([keys & ((1 << WORD_BITS) - 1), extra.ravel()])[order]
        values = np.concatenate([value, np.full(extra.size, 0.5)])[order]
        yield numbers.astype(np.int32), values.astype(np.float32), np.concatenate([[0], np.cumsum(distinct + len(steps))])
        at = end


@dataclass
class FactorisationMachine:
    """Weights and factor vectors by feature number."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text; every text has at least its structure features."""
        parts = self.factors[numbers] * values[:, None]
        sums, squares = (np.add.reduceat(x, starts[:-1], axis=0) for x in (parts, parts**2))
        linear = np.add.reduceat(self.weights[numbers] * values, starts[:-1])
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + 0.5 * (sums**2 - squares).sum(axis=1), -30, 30).astype(np.float64)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, float]], width: int, seed: int = 3) -> FactorisationMachine:
    """Fit on (feature numbers, values, label) by AdaGrad on the logistic loss.

    Without rows, or with one label only, every text gets about that label's share.
    """
    rng = np.random.default_rng(seed)
    share = float(np.clip(np.mean([y for *_, y in rows]), 0.01, 0.99)) if rows else 0.5
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(width, np.float32), rng.normal(0, 0.02, (width, FACTORS)).astype(np.float32))
    seen_w, seen_f = np.full(width, 1e-3, np.float32), np.full((width, FACTORS), 1e-3, np.float32)
    batches = max(1, len(rows) // 128)
    for _ in range(max(EPOCHS, LEAST_STEPS // batches) if rows else 0):
        for batch in np.array_split(rng.permutation(len(rows)), batches):
            numbers, values = (np.concatenate([rows[i][c] for i in batch]) for c in (0, 1))
            sizes = np.array([len(rows[i][0]) for i in batch])
            starts = np.concatenate([[0], np.cumsum(sizes)])
            error = (model.score(numbers, values, starts) - np.array([rows[i][2] for i in batch])).astype(np.float32)
            parts = model.factors[numbers] * values[:, None]
            sums = np.add.reduceat(parts, starts[:-1], axis=0)
            slope = np.repeat(error, sizes) * values
            used, place = np.unique(numbers, return_inverse=True)
            by_weight = np.bincount(place, slope, len(used)).astype(np.float32) / len(batch) + 1e-6 * model.weights[used]
            pulls = slope[:, None] * (np.repeat(sums, sizes, axis=0) - parts)
            by_factor = np.stack([np.bincount(place, pulls[:, f], len(used)) for f in range(FACTORS)], axis=1).astype(np.float32) / len(batch)
            by_factor += 1e-5 * model.factors[used]
            seen_w[used] += by_weight**2
            seen_f[used] += by_factor**2
            model.weights[used] -= 0.2 * by_weight / np.sqrt(seen_w[used])
            model.factors[used] -= 0.05 * by_factor / np.sqrt(seen_f[used])
            model.bias -= 0.05 * float(error.mean())
    return model


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A fifth of all ids, by checksum, that no model learns from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _inputs(docs: DataFrame, doc_id: str, text: str, metadata: list[str]) -> DataFrame:
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), *[F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)])


def _columns(batch: pa.RecordBatch, first: int) -> list[np.ndarray]:
    return [batch.column(i).to_numpy(zero_copy_only=False).astype(np.float64) for i in range(first, batch.num_columns)]


def train(docs: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str, metadata: list[str], rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their ids, none of them held out."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy(F.col("doc_id").alias("id")).agg(F.avg(F.col(label).cast("double")).alias("y"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    picked = _inputs(docs, doc_id, text, metadata).join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
    picked = picked.select("text", "y", *[f"m{i}" for i in range(len(metadata))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for numbers, values, starts in features(batch.column(0), _columns(batch, 2)):
                pairs = list(zip(starts[:-1], starts[1:], strict=True))
                columns = [pa.array([x[a:b].tobytes() for a, b in pairs], pa.binary()) for x in (numbers, values)]
                yield pa.RecordBatch.from_arrays([*columns, batch.column(1).slice(at, len(pairs))], ["numbers", "values", "y"])
                at += len(pairs)

    found = picked.mapInArrow(describe, "numbers binary, values binary, y double").collect()
    examples = sorted((r["numbers"], r["values"], r["y"]) for r in found)
    width = (1 << WORD_BITS) + STEPS * (len(STRUCTURE) + len(metadata))
    return fit([(np.frombuffer(n, np.int32), np.frombuffer(v, np.float32), y) for n, v, y in examples], width)


def score(docs: DataFrame, model: FactorisationMachine, doc_id: str, text: str, metadata: list[str]) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(*found) for found in features(batch.column(1), _columns(batch, 2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    return _inputs(docs, doc_id, text, metadata).mapInArrow(apply, "doc_id bigint, score double")


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    metadata: tuple[str, ...] = ("n_chars",),
) -> DataFrame:
    """One row per row of ``docs``: ``score`` (0 to 1, higher for likelier label 1) and ``predicted``.

    ``labels`` holds ``doc_id`` and a 0/1 column; null labels are left out and
    repeated ones averaged. Whole texts are scored; empty and null ones by
    their structure. ``held_out`` marks ids that never take part in fitting.
    """
    model = train(docs, labels, label, doc_id, text, list(metadata))
    scored = score(docs, model, doc_id, text, list(metadata))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, all columns unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, label, doc_id, text, list(metadata)))
    position = [docs.columns.index(c) for c in (text, *metadata)]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [batch.column(i).cast(pa.float64()).to_numpy(zero_copy_only=False) for i in position[1:]]
            scores = [model.value.score(*found) for found in features(batch.column(position[0]), known)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) >= KEEP_FROM))

    return docs.mapInArrow(keep, docs.schema)
