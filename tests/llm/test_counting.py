"""Shards, collocations and importance resampling against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from logmart.llm import phrases, resampling, sharding

from .conftest import SCHEMA, prose


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_shards_are_contiguous_and_near_equal(docs, work, shards):
    placed = sharding.sharded(docs, work, shards).collect()
    rows = docs.collect()
    assert sorted(map(repr, rows)) == sorted(repr(p.doc) for p in placed)
    placed.sort(key=lambda p: (p.shard, p.slot))
    ids = [p.doc.doc_id for p in placed]
    assert ids == sorted(ids)
    total, before = sum(len((r.text or "").encode()) + 16 for r in rows), 0
    slots = Counter()
    for p in placed:
        assert p.size == len((p.doc.text or "").encode()) + 16
        assert p.shard == (2 * before + p.size) * shards // (2 * total)
        assert p.slot == slots[p.shard]
        slots[p.shard] += 1
        before += p.size


def test_shards_of_one_hot_id_and_of_nothing(spark, work, docs, tmp_path):
    same = spark.createDataFrame([(None, "same")] * 300 + [(i, "other") for i in range(100)], "doc_id bigint, text string")
    placed = sharding.sharded(same, work, 10)
    assert Counter(r.shard for r in placed.collect()) == pytest.approx({i: 40 for i in range(10)}, abs=2)
    sharding.write_shards(placed, str(tmp_path / "shards"))
    third = spark.read.parquet(str(tmp_path / "shards" / "shard=3")).collect()
    assert [r.slot for r in third] == list(range(len(third))) and all(r.doc.text == "same" for r in third)
    assert sharding.sharded(docs.limit(0), work).count() == 0


def expected_collocations(rows, least, top):
    counts, words = Counter(), Counter()
    for r in rows:
        lang = r.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i : i + n])) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    out = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least:
            continue
        longer = [n for (other, p), n in counts.items() if other == lang and len(p) == 3 > len(phrase) and phrase in (p[:2], p[1:]) and n >= least]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    return [
        (lang, rank, phrase.decode(), -a, l, r, words[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    ]


def sentences(seed, count):
    """Made-up sentences over few words, so that some phrases are frequent and most are not."""
    rng = random.Random(seed)
    vocabulary = [*prose(seed, 40), "Über", "a", "it's", "\x0b", "New", "York", "City"]
    for _ in range(count):
        words = rng.choices(vocabulary, k=rng.randint(0, 30))
        at = rng.randint(0, len(words))
        yield "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for w in [*words[:at], "new", "YORK", "city", *words[at:]])


@pytest.mark.parametrize("small", [False, True])
def test_collocations_match_brute_force(spark, docs, work, monkeypatch, small):
    if small:  # Many hash partitions, summaries that must cut, and ranking in shares.
        for name, value in {"PARTITION_BYTES": 5000, "STEP_BYTES": 900, "HELD_PHRASES": 300, "ROW_PHRASES": 7, "RANKED_ROWS": 20}.items():
            monkeypatch.setattr(phrases, name, value)
    texts = [(i, t, [None, "en", "de", "und"][i % 4 if i % 3 else 1], "s", 0, 0, "g") for i, t in enumerate(sentences(3, 400))]
    table = spark.createDataFrame(texts, SCHEMA).unionByName(docs)
    got = phrases.collocations(table, work, least=5, top=50).collect()
    assert sorted(map(tuple, got)) == sorted(expected_collocations(table.collect(), 5, 50))
    assert phrases.collocations(docs.limit(0), work).count() == 0


def test_summary_keeps_every_frequent_key(monkeypatch):
    monkeypatch.setattr(phrases, "HELD_PHRASES", 500)
    rng = np.random.default_rng(5)
    keys = np.concatenate([rng.integers(1000, 2**32, 20_000), np.repeat(np.arange(60), np.arange(60))]).astype(np.uint32)
    rng.shuffle(keys)
    summary = phrases.Summary(10, len(keys))
    for part in np.array_split(keys, 300):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.survivors()
    assert summary.lost > 0 and set(range(10, 60)) <= set(kept.tolist()) and len(kept) < 3000


def expected_draws(rows, target, percent, least):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    found = [(r.doc_id, *features(r.text)) for r in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for r in target for b in features(r.text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    out, able = [], []
    for doc_id, words, f in found:
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out.append([doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
        if words >= least:
            able.append(out[-1])
    for rank, row in enumerate(sorted(able, key=lambda row: (-row[3], row[0]))[: percent * len(able) // 100], 1):
        row[4] = rank
    return out


@pytest.mark.parametrize("step", [resampling.STEP_BYTES, 100])
def test_resampling_matches_brute_force(spark, docs, work, monkeypatch, step):
    monkeypatch.setattr(resampling, "STEP_BYTES", step)
    texts = [(100 + i, t, "en", "s", 0, 0, "g") for i, t in enumerate([*sentences(8, 60), "x" * 70_000 + " End of a LONG word " * 9])]
    table = spark.createDataFrame(texts, SCHEMA).unionByName(docs)
    target = spark.createDataFrame([(t,) for t in [None, "", *sentences(9, 5)]], "text string")
    got = resampling.resampled(table, target, work, percent=30).collect()
    want = expected_draws(table.collect(), target.collect(), 30, 20)
    assert sorted(map(repr, map(list, got))) == sorted(map(repr, want))
    assert resampling.resampled(docs.limit(0), target, work).count() == 0
