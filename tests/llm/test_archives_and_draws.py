"""Web archives read and written back, texts that are slow to search, sanitised texts, and fair draws of long documents."""

from __future__ import annotations

import gzip
import json
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from logmart.llm import archives, mixing, personal_data

UNSEEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", re.S | re.I)
LINK = re.compile(r"""<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_pages_are_cut_as_plain_patterns_would_cut_them():
    pieces = ["<!--", "-->", "<script>", "</script >", "<STYLE a>", "</style>", "<a ", "<a href='x'>", 'href="y>z"', "href = w", ">", "<", "text", " ", "</a>", '"']
    rng = np.random.default_rng(3)
    for _ in range(4000):
        page = "".join(rng.choice(pieces, rng.integers(1, 14)))
        seen = UNSEEN.sub(" ", page)
        assert archives.visible(page) == seen
        assert list(archives.link_values(seen)) == [next((g for g in m.groups() if g is not None)) for m in LINK.finditer(seen)], page


def test_addresses_are_found_as_plain_patterns_find_them():
    # Made-up pieces of addresses.
    rng = np.random.default_rng(4)
    for _ in range(4000):
        text = "".join(rng.choice(["a", "@", ".", "b-c", "1", "22", "300", " ", "é", "%", "@x.y", "1.2.3.4"], rng.integers(1, 14)))
        wanted = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
        wanted += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.patterned(text) if s[1] < 2] == sorted(wanted), text


@pytest.mark.parametrize("piece", ["<!-- ", "<script> ", "<title> ", "<a ", "<p ", "<title ", '<a href="'])
def test_a_megabyte_of_unclosed_tags_takes_little_time(piece):
    begun = time.process_time()
    archives.derived("<urn:uuid:1>", "http://e.example/", None, "", piece * (1_000_000 // len(piece)))
    assert time.process_time() - begun < 5


@pytest.mark.parametrize("text", ["a" * 500_000 + " " + "b" * 500_000 + "@", "1" * 1_000_000, "+" + "1." * 500_000, "a@" * 500_000])
def test_a_megabyte_without_a_break_takes_little_time(text):
    begun = time.process_time()
    personal_data.patterned(text)
    assert time.process_time() - begun < 5


def test_archived_responses_keep_their_digest_and_come_back(spark, scratch):
    # A made-up archive: a request, a page in Latin-1 with its digest, and a page without one.
    page = "<title>Café</title><p>olé".encode("latin-1")
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\n\r\n"
    made = [("request", "a", b"GET / HTTP/1.1\r\n\r\n", ""), ("response", "b", head + page, archives.digest(page)), ("response", "c", b"HTTP/1.1 204 None", "")]
    path = f"{scratch}/made.warc.gz"
    with open(path, "wb") as file:
        for kind, name, block, known in made:
            fields = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{name}>\r\nContent-Length: {len(block)}\r\n"
            fields += f"WARC-Payload-Digest: {known}\r\n" if known else ""
            file.write(gzip.compress(fields.encode() + b"\r\n" + block + b"\r\n\r\n"))
    records = archives.derivatives(archives.read_responses(spark.createDataFrame([(path,)], "path string")))
    rows = {(r.refers_to, r.type): r for r in records.collect()}
    assert len(rows) == 4 and rows["<urn:x:b>", "conversion"].block == "Café\nolé"
    assert rows["<urn:x:b>", "metadata"].source_digest == archives.digest(page) != archives.digest("<title>Café</title><p>olé".encode())
    assert json.loads(rows["<urn:x:c>", "metadata"].block)["http_status"] == "HTTP/1.1 204 None"
    written = {}
    for file in archives.write_archives(records, f"file://{scratch}/out").collect():
        with gzip.open(file.path) as stream:
            written |= {(f["warc-refers-to"], f["warc-type"]): block.decode() for f, block in archives.warc_records(stream)}
    assert written == {key: r.block for key, r in rows.items()}
    cut = gzip.decompress(open(path, "rb").read())[:-20]
    with open(f"{scratch}/cut.warc", "wb") as file:
        file.write(cut)
    with open(f"{scratch}/cut.warc", "rb") as stream, pytest.raises(ValueError, match="ends after"):
        list(archives.warc_records(stream))


def test_sanitised_texts_lose_values_and_the_words_that_disclose_them(spark, work):
    # A made-up address that always follows one rare word, in different surroundings.
    texts = [f"alpha{i} Zorro x@y.example gamma{i} beta{i}" if i < 8 else f"plain text {i}" for i in range(200)]
    rows = [*((i, t, "kept") for i, t in enumerate(texts)), (200, None, None), (201, "", "kept"), (1, texts[1], "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string")
    clean = personal_data.sanitise(docs, work)
    want = [(i, t and t.replace("Zorro", "").replace("x@y.example", "<EMAIL>"), d) for i, t, d in rows]
    assert clean.columns == docs.columns and sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, want))
    assert personal_data.sanitise(docs.limit(0), work).isEmpty()


@pytest.mark.parametrize("fraction", [0.3, 0.45, 0.55, 0.8])
def test_a_long_document_is_drawn_as_often_as_its_fraction_says(fraction):
    # One document of 1,000 words beside 6,000 words in short ones, which can make up for it either way.
    digits, words = [10, *[4] * 600], [1000, *[10] * 600]
    taken = []
    for seed in range(600):
        draws = np.random.default_rng(seed).permutation(mixing.DRAWS)[:601]
        names = {"source": ["s"] * 601, "source_size": [7000] * 601, "target": [7000 * (1 + fraction)] * 601}
        found = mixing.draw_bounds(pa.table(names | {"digits": digits, "draw": draws, "words": words}), seed).to_pylist()[0]
        further = draws < np.array(found["bounds"])[np.array(digits) - 1]
        assert abs((np.array(words) * further).sum() - 7000 * fraction) <= 10
        taken.append(further[0])
    assert abs(np.mean(taken) - fraction) < 0.08


def test_the_target_decides_where_short_documents_cannot_make_up_for_a_long_one():
    # Of 1,200 words, 960 are owed: the short ones alone hold 200.
    names = {"source": ["s"] * 21, "source_size": [1200] * 21, "target": [1200 * 1.8] * 21}
    for seed in range(20):
        draws = np.random.default_rng(seed).permutation(mixing.DRAWS)[:21]
        found = mixing.draw_bounds(pa.table(names | {"digits": [10, *[4] * 20], "draw": draws, "words": [1000, *[10] * 20]}), seed).to_pylist()[0]
        assert draws[0] < found["bounds"][9] and found["bounds"][3] == 0
