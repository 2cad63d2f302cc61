"""Word shingles of whole texts as sets of 64-bit hashes, computed on the raw bytes of a batch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes of text that are hashed in one step; a longer text is a step of its own.
STEP_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 5
SHORT = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of the SplitMix64 generator: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for texts below ``2 ** bits`` bytes."""
    bases = (np.full(1 << bits, b, dtype=np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
    up, down = (np.multiply.accumulate(b) for b in bases)
    return up, down


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans of ``data`` that begin at ``first`` and end before ``last``."""
    up, down = _powers(max(18, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[: len(data)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, and where each text's words begin.

    ``data`` holds the UTF-8 bytes of texts that begin at ``offsets``. Words
    are runs of anything but ASCII white space, with A-Z in lower case.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lower = np.where((data >= 65) & (data <= 90), data | 32, data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = np.empty(len(data) + 1, bool)
    begins[0], begins[1:-1], begins[-1] = True, ~inside[:-1], True
    begins[offsets[offsets < len(data)]] = True
    first = np.flatnonzero(inside & begins[:-1])
    last = np.flatnonzero(inside & (begins[1:] | np.append(~inside[1:], True))) + 1
    return span_hashes(lower, first, last), np.searchsorted(first, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``words`` words of each text.

    A text with fewer words has them all as its one shingle; a text without
    words, or a null, has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    factors = mix(np.arange(11, 11 + words, dtype=np.uint64)) | np.uint64(1)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, side="right")) - 1)
        hashes, bounds = word_hashes(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        count = max(0, len(hashes) - words + 1)
        joined = np.zeros(count, np.uint64)
        for i in range(words):
            joined += hashes[i : i + count] * factors[i]
        joined = mix(joined)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if last - first >= words:
                yield np.unique(joined[first : last - words + 1])
            elif last > first:
                whole = (hashes[first:last] * factors[: last - first]).sum(dtype=np.uint64)
                yield mix(np.array([whole ^ SHORT], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
        at = end
