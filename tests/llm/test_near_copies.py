"""Near copies just at the threshold, and large mixed buckets, against full comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from logmart.llm import near_copies
from logmart.llm.near_copies import REGISTERS, _bands, _may_reach, _registers, band_size


def pairs_at(percent, size, count, seed):
    """Pairs of random sets of about ``size`` hashes that share exactly ``percent`` of their union."""
    rng = np.random.default_rng(seed)
    union = size // 5 * 5
    for _ in range(count):
        values = np.unique(rng.integers(0, 2**64, union, np.uint64, endpoint=False))
        extra = rng.permutation(len(values))[: len(values) * (100 - percent) // 100]
        cut = rng.integers(0, len(extra) + 1)
        yield np.delete(values, extra[:cut]), np.delete(values, extra[cut:])


@pytest.mark.parametrize("percent", [60, 80])
@pytest.mark.parametrize("size", [5, 10, 60, 250, 400, 3000])
def test_no_pair_at_the_threshold_is_lost(percent, size):
    pairs = list(pairs_at(percent, size, 3000, size))
    a, b = (_registers([pair[side] for pair in pairs]) for side in (0, 1))
    sizes = [np.array([len(pair[side]) for pair in pairs], float) for side in (0, 1)]
    assert _may_reach(a, b, *sizes, percent)[0].all()
    assert (_bands(a, band_size(percent)) == _bands(b, band_size(percent))).any(axis=1).all()


def test_short_texts_at_the_threshold_are_linked(spark, work):
    # Made-up words: five shingles of four words, four of them shared.
    rng = random.Random(3)
    texts = [["".join(rng.choices("abcdef0123456789", k=7)) for _ in range(8)] for _ in range(1500)]
    texts.append("h466586 b686814 g151819 f926272 b481956 f966365 h311896 a314489".split())
    rows = [(2 * i + cut, " ".join(words[: 8 - cut])) for i, words in enumerate(texts) for cut in (0, 1)]
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), work, words=4).collect()
    assert {r.component_id for r in got} == {2 * i for i in range(len(texts))}
    assert Counter(r.kept for r in got) == {True: len(texts), False: len(texts)}


def test_large_mixed_buckets_match_all_pairs(spark, work, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 4)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(40)]
    texts = []
    for _ in range(150):  # One crowd around a text, with members on both sides of the threshold.
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(40)] = f"x{rng.randrange(30)}"
        texts.append(words)
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(table, work, words=4).collect()}
    assert got == dict(enumerate(component)) and 1 < len(set(component)) < len(texts)


def test_far_pairs_of_large_sets_are_spared():
    pairs = list(pairs_at(20, 3000, 200, 1))
    a, b = (_registers([pair[side] for pair in pairs]) for side in (0, 1))
    sizes = [np.array([len(pair[side]) for pair in pairs], float) for side in (0, 1)]
    assert a.shape == (200, REGISTERS) and not _may_reach(a, b, *sizes, 80)[0].any()
