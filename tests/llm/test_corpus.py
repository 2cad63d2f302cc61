"""Corpus operators against brute force and exact round trips, on small tables with odd rows."""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmart.llm import archives, exact_copies, licences, mixing, near_copies, nearest, packing, personal_data, quality, token_files, tokens

from .conftest import prose

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def whole_ids(text):
    ids = tokens.encoder(tokens.tokenizer_path()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return array("I", [*ids, 0]).tobytes()


def test_exact_copies_match_grouping_by_folded_text(docs, work):
    rows = docs.collect()
    folded = [SPACE.sub(" ", r.text or "") for r in rows]
    first = {t: min(r.doc_id for r, f in zip(rows, folded) if f == t) for t in folded}
    got = exact_copies.exact_copies(docs, work).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == sorted((r.doc_id, first[f], folded.count(f)) for r, f in zip(rows, folded))
    assert sum(r.kept for r in got) == len(first)
    left = exact_copies.drop_exact_copies(docs, work)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(first.values())


def test_heavy_digests_take_the_broadcast_path(spark, work):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    got = exact_copies.exact_copies(docs, work)
    assert {(r.group_size, r.keep_id) for r in got.where("doc_id % 3 > 0").collect()} == {(200, 1)}
    assert got.where("kept").count() == 101


def test_near_copies_match_all_pairs(docs, work):
    rows = {r.doc_id: r.text for r in docs.collect()}

    def shingles(text):
        words = [w for w in SPACE.split((text or "").lower()) if w]
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {k: shingles(t) for k, t in rows.items()}
    component = {k: k for k in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_copies.near_copies(docs, work).distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(sets[k]), c, k == c) for k, c in component.items()}


def test_near_copies_with_a_repeated_id_take_no_other_text_along(spark, work):
    a, b = prose(5, 80), prose(6, 80)
    texts = [(1, " ".join(a)), (2, " ".join([*a[:-1], "end"])), (2, " ".join(b)), (1, " ".join(prose(7, 80))), (3, " ".join([*b[:-1], "end"]))]
    left = near_copies.drop_near_copies(spark.createDataFrame(texts, "doc_id bigint, text string"), work)
    assert sorted(map(tuple, left.collect())) == sorted([texts[0], texts[2], texts[3]])


def test_remembered_words_change_no_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 5)
    encoder = tokens.Encoder(tokens.tokenizer_path())
    for text in [" ".join(prose(i % 3, 40)) for i in range(9)]:
        assert encoder.packed(text) == encoder.whole(text)


def test_words_around_line_ends_have_the_ids_of_the_whole_text():
    encoder = tokens.Encoder(tokens.tokenizer_path())
    ends = ["", "a", "don't", "\u00e9t\u00e9", "e\u0301", "7", "_", "'s", "\u4e2d", "<|endoftext|>"]
    for text in [f"so {a}{marks}\n{b}{last} on" for a in ends for b in ends for marks in ("", ".", "?!", "\n", " ", "\r") for last in ("", ",", "\nx")]:
        assert encoder.packed(text) == encoder.whole(text), text


def test_only_repeated_words_stay_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "NEW_WORDS", 50)
    encoder = tokens.Encoder(tokens.tokenizer_path())
    for i in range(200):
        text = f"every text has word{i}x once"
        assert encoder.packed(text) == encoder.whole(text)
    assert set(encoder.spaced) == {"text", "has", "once"} and len(encoder.spaced.new) <= 50


def test_packing_keeps_every_token_once(docs, work):
    pieces = packing.pack(docs, work).collect()
    ids = {r.doc_id: whole_ids(r.text) for r in docs.collect()}
    assert all(zlib.crc32(ids[p.doc_id][4 * p.start : 4 * (p.start + p.length)]) == p.ids_crc32 for p in pieces)
    assert sum(p.length for p in pieces) == sum(len(ids[r.doc_id]) // 4 for r in docs.collect())
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= packing.CAPACITY


def test_plan_equals_best_fit_one_piece_at_a_time():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = np.sort(rng.integers(1, 60, 200))[::-1].tolist()
        rooms = []
        for length in lengths:
            fits = [r for r in rooms if r >= length]
            room = min(fits) if fits else 64
            if fits:
                rooms.remove(room)
            rooms.append(room - length)
        runs = packing.plan({n: lengths.count(n) for n in set(lengths)}, 64)
        filled = {}
        for length, rank, first, each, offset in runs.tolist():
            count = min((r for n, r, *_ in runs.tolist() if n == length and r > rank), default=lengths.count(length)) - rank
            for sequence in range(first, first + count // each):
                assert filled.get(sequence, 0) == offset
                filled[sequence] = offset + length * each
        assert sorted(64 - f for f in filled.values()) == sorted(rooms)


def test_token_files_round_trip(docs, work):
    got = sorted(token_files.token_file_index(docs, work).collect(), key=lambda r: r.start)
    ids = {r.doc_id: whole_ids(r.text) for r in docs.collect()}
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in docs.collect())
    at = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids[r.doc_id]) // 4, zlib.crc32(ids[r.doc_id]))
        at += r.n_tokens


def test_mix_reaches_targets_and_repeats(spark, work):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("some few words").alias("text"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("s"), (F.col("id") % 4).cast("string"))).alias("source"))
    mixed = mixing.mixed_copies(docs, work)
    per_source = mixed.groupBy("doc.source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n"), F.max("copies").alias("most")).collect()
    assert sum(r.t for r in per_source) == pytest.approx(18000) and all(abs(r.n / r.t - 1) < 0.15 and r.most <= 3 for r in per_source)
    assert mixing.mix(docs, work).groupBy("doc_id").count().exceptAll(mixed.where("copies > 0").select("doc.doc_id", "copies")).isEmpty()


def test_mix_stays_near_targets_when_one_document_is_half_of_its_source(spark, work):
    rows = [(i, "word " * (900 if i < 3 else 1 + i % 40), f"s{i % 3}") for i in range(150)]
    docs = spark.createDataFrame([*rows, (150, None, "s0"), (151, "", "empty")], "doc_id bigint, text string, source string")
    mixed = mixing.mixed_copies(docs, work).withColumn("taken", F.col("size") * F.col("copies"))
    found = mixed.groupBy("doc.source").agg(F.first("target").alias("t"), F.sum("taken").alias("n"), F.max("copies").alias("most")).collect()
    assert len(found) == 4 and all(abs(r.n - r.t) <= 0.02 * r.t and r.most <= 3 for r in found)


def test_nearest_equals_brute_force(spark, work):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)).round(1).tolist()
    rows = [*enumerate(vectors), (400, None), (420, [float("nan")] * 8), (440, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = np.floor(np.array(vectors) * 64).astype(int)
    want = set()
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)).tolist() if i != q][:20]
        want |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in nearest.nearest(table, F.col("vec_id") % 20 == 0, work).collect()} == want


def test_personal_data_and_disclosing_words(spark, docs, work):
    found = {r.doc_id: r for r in personal_data.personal_data_digest(docs, work).collect()}
    assert (found[13].n_email, found[13].n_ip, found[13].n_phone, found[13].n_card) == (1, 1, 1, 0) and found[0].spans == ""
    # A made-up address that always follows one rare word, in different surroundings.
    texts = [f"alpha{i} beta{i} Zorro x@y.example gamma{i}" if i < 8 else f"plain text {i}" for i in range(200)]
    rows = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), work).collect()
    words = {texts[r.doc_id][s.start : s.end] for r in rows for s in r.spans if s.kind == 4}
    assert words == {"Zorro"}


def test_words_far_from_a_value_disclose_it_wherever_they_occur(spark, work):
    # Made-up addresses. The first one's documents name Zorro far away from it, twice; the second one's are near copies.
    def text(i):
        words = [f"w{(i * 37 + j * j) % 211}" for j in range(60)]
        if i < 2:
            return " ".join(["Zorro,", *words, "x@y.example", *words[::-1], "(zorro)"])
        if i < 6:
            return " ".join(["Unique", *(f"own{j}" for j in range(60)), "a@b.example", f"copy{i}"])
        return " ".join(words)

    texts = [text(i) for i in range(3000)]
    rows = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), work).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == 4] for r in rows}
    assert {k: v for k, v in found.items() if v} == {0: ["Zorro", "zorro"], 1: ["Zorro", "zorro"]}


def test_two_meetings_can_disclose_a_value_but_one_or_copies_cannot(spark, work):
    # Made-up addresses: two unlike texts, one text alone, and two near copies.
    texts = [f"Zorro {' '.join(prose(i, 40))} x@y.example" for i in (11, 12)]
    texts += [f"Single {' '.join(prose(13, 40))} only@b.example", *(f"Copied {' '.join(prose(14, 40))} c@d.example v{i}" for i in (1, 2))]
    texts += [" ".join(prose(i, 20)) for i in range(100, 2100)]
    rows = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), work).collect()
    assert {texts[r.doc_id][s.start : s.end] for r in rows for s in r.spans if s.kind == 4} == {"Zorro"}


def test_quality_model_separates_held_out_texts(spark):
    rows = [(i, ("good plain words here " if i % 2 else "$$$ %%% BAD### ") * (5 + i % 9), None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, None), (401, "", 3)], "doc_id bigint, text string, n_chars bigint")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scored = quality.quality_scores(docs, labels).collect()
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == r.doc_id % 2 for r in scored if r.held_out and r.doc_id < 400)


def test_licence_notices(docs):
    found = licences.licence_notices(docs).collect()
    assert [(r.doc_id, r.licence, r.start, r.end) for r in found] == [(14, "Apache-2.0", 0, 46)]


def named_licences(text, known=licences.Notices(licences.NOTICES)):
    return [name for name, *_ in licences.scan(text, known)]


def test_each_wording_of_a_licence_is_found_in_a_text():
    around = "Some words before it. {} And others after it."
    wrong = {w: found for name, wordings in licences.NOTICES.items() for w in wordings if (found := named_licences(around.format(re.sub("[{}]", "", w) + "."))) != [name]}
    assert wrong == {}
    texts = {
        "Released under the MIT License.": ["MIT"],
        "Distributed under the terms of the MIT license": ["MIT"],
        "(c) A. Name. All rights reserved.": ["All-Rights-Reserved"],
        "# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "It comes with a licence from MIT.": [],
        "License: MIT": ["MIT"],
        "This project is MIT licensed": ["MIT"],
        "An MIT-licensed library": ["MIT"],
        "Released under the zlib license": ["Zlib"],
    }
    assert {text: named_licences(text) for text in texts} == texts


def test_whole_licence_texts_are_covered_in_spite_of_changes():
    known = licences.Notices(licences.NOTICES)
    for name, text in licences.WHOLE_TEXTS.items():
        plain = re.sub("[{}]", "", text)
        assert [m[:3] + m[4:] for m in licences.scan(f"Text before. {plain} Text after.", known)] == [(name, 13, 12 + len(plain), 1.0)]
        # Holders named, a line broken into comments and a sentence put in, as projects do.
        changed = re.sub("(?i)authors?|copyright holders?", "Example Makers", plain).replace(". ", ".\n# ", 3) + " No more."
        [(found, start, end, _, coverage)] = licences.scan(changed, known)
        assert (found, start) == (name, 0) and end > 0.95 * len(plain) and 0.8 <= coverage < 1


def test_licences_that_differ_in_a_word_are_told_apart():
    gnu = "This work is licensed under the GNU {}General Public License, version {}."
    texts = {
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY 4.0. Licensed under CC BY 4.0.": ["CC-BY-4.0"] * 2,
        "Licensed under CC BY-XY 4.0": [],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
        "Licensed under the Apache License, Version 7.0": [],
        gnu.format("Affero ", 3): ["AGPL-3.0"],
        gnu.format("Other ", 3): [],
        gnu.format("", 3): ["GPL-3.0"],
        gnu.format("", 2): ["GPL-2.0"],
    }
    assert {text: named_licences(text) for text in texts} == texts


def test_archive_records_refer_to_their_response(spark, scratch):
    page = "<html><title>A &amp; B</title><script>no()</script><p>Hello <b>there</b></p><a href='/x'>x</a></html>"
    rows = [("<urn:uuid:1>", "http://e.example/a/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s", page), (None, None, None, None, None)]
    records = archives.derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload string"))
    about, text = sorted(records.where("refers_to = '<urn:uuid:1>'").collect(), key=lambda r: r.type, reverse=True)
    assert text.block == "A & B\nHello there\nx" and '"http://e.example/x"' in about.block and '["Server", "s"]' in about.block
    assert text.source_digest == about.source_digest == archives.digest(page.encode())
    files = archives.write_archives(records, f"file://{scratch}/warc").collect()
    assert sum(f.records for f in files) == 4 and all(os.path.exists(f.path) for f in files)


def test_archive_records_keep_the_status_line_and_every_header():
    # Made-up headers: repeated, without a space, with colons in the value, and over two lines.
    head = "HTTP/1.1 404 Not Found\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nVia:1.1 x\r\nLink: <http://e.example/>\r\n ; rel=next\r\n\r\n"
    about = json.loads(archives.derived("<urn:uuid:1>", "http://e.example/", None, head, "")[0][-1])
    assert about["http_status"] == "HTTP/1.1 404 Not Found"
    assert about["http_headers"] == [["Set-Cookie", "a=1"], ["Set-Cookie", "b=2"], ["Via", "1.1 x"], ["Link", "<http://e.example/> ; rel=next"]]


def test_empty_tables_give_empty_results(docs, work):
    none = docs.limit(0)
    for found in (exact_copies.exact_copies(none, work), near_copies.near_copies(none, work), packing.pack(none, work), token_files.token_file_index(none, work), mixing.mix(none, work), personal_data.personal_data(none, work), licences.licence_notices(none)):
        assert found.isEmpty()
