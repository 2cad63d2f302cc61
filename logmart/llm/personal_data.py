"""Personal data in texts: patterned values, and the terms that give them away.

Values with a fixed form (e-mail and IP addresses, card and phone numbers) are
found by pattern. A word elsewhere in the text can disclose such a value as
well: one that the corpus hardly knows apart from it. Pointwise mutual
information between word and value, as a share of the value's own information
content, measures that over whole documents, and words above a threshold are
removed wherever they occur in the documents with the value.

A word and a value that met once may have met by chance, and copies of a text
repeat whatever it holds. So a word counts only if it met the value in more
texts, near copies aside, than chance explains.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Workspace
from .near_copies import near_copies
from .shingles import STEP_BYTES, word_hashes

KINDS = ("email", "ip", "card", "phone", "term")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME_SIGNS = string.ascii_letters + string.digits + "._%+-"
# A match can only begin where its digits do, so a long number is tried once.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Words are runs of letters, digits and signs beyond ASCII, so that "Doe," and "Doe" are one.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BETWEEN = np.array([32 if b < 128 and not chr(b).isalnum() else b for b in range(256)], np.uint8)

# A word discloses a value from this share of the value's information on.
DISCLOSURE = 0.9
# Chance that any of the words tested with a value meets it that often without a reason.
CHANCE = 0.05
# Texts that share this percentage of their word pairs are copies, and count as one meeting.
COPY_WORDS, COPY_PERCENT = 2, 60
# Bits of the filter that holds the words to count: its size is fixed, more words only make it less sharp.
FILTER_BITS = 24

FOUND = "row bigint, doc_id bigint, spans array<struct<start:int,kind:int,end:int>>, values array<bigint>, text string"
_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def patterned(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of each value, leftmost and without overlap within a kind, in order."""
    spans, last = [], 0
    if "@" in text:
        for found in EMAIL_DOMAIN.finditer(text):
            # All that may stand before the sign does belong to the address, back to the one before.
            at = found.start()
            start = at - len(_name_before(text, last, at))
            if start < at:
                spans.append((start, 0, found.end()))
                last = found.end()
    if any(digit in text for digit in "0123456789"):
        for found in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
                spans.append((found.start(), 1, found.end()))
        for found in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", found[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((found.start(), 2, found.end()))
        if "+" in text:
            for found in PHONE.finditer(text):
                if 10 <= len(re.sub("[^0-9]", "", found[0])) <= 15:
                    spans.append((found.start(), 3, found.end()))
    return sorted(spans)


def _name_before(text: str, last: int, at: int) -> str:
    """The run of address characters that ends at ``at``, looked for in growing steps."""
    width = 64
    while True:
        begin = max(last, at - width)
        before = text[begin:at]
        other = len(before.rstrip(NAME_SIGNS))
        if other or begin == last:
            return before[other:]
        width *= 4


def _hashes(words: list[str]) -> np.ndarray:
    """One hash per word, as the word counts use it."""
    data = [w.encode("utf-8", "surrogatepass") for w in words]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data], dtype=np.int64)]).astype(np.int64)
    return word_hashes(np.frombuffer(b"".join(data), np.uint8), offsets)[0].view(np.int64)


def _spans(found: list[list[tuple[int, int, int]]]) -> pa.Array:
    return pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in spans] for spans in found], pa.list_(_SPAN))


def patterned_values(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Places and hashes of each document's patterned values, with the text where there are any."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value.as_py() or "" for value in batch.column(2)]
            spans = [patterned(content) for content in texts]
            # Each value is hashed as if it were one word.
            hashes = iter(_hashes([re.sub(r"\s", "_", t[a:b]) for t, found in zip(texts, spans, strict=True) for a, _, b in found]).tolist())
            values = pa.array([[next(hashes) for _ in found] for found in spans], pa.list_(pa.int64()))
            kept = pa.array([t if found else None for t, found in zip(texts, spans, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _spans(spans), values, kept], ["row", "doc_id", "spans", "values", "text"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("bigint"), F.col(text))
    return rows.mapInArrow(find, FOUND)


def _word_steps(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, word hashes, where each text's words begin) for a few texts at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data, at = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, side="right")) - 1)
        yield at, *word_hashes(BETWEEN[data[offsets[at] : offsets[end]]], offsets[at : end + 1] - offsets[at])
        at = end


def document_words(texts: DataFrame) -> DataFrame:
    """(row, term): the distinct words of each text (row, text)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for at, hashes, starts in _word_steps(batch.column(1)):
                terms = [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                owners = np.repeat(rows[at : at + len(terms)], [len(t) for t in terms])
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.concatenate(terms).view(np.int64))], ["row", "term"])

    return texts.select("row", "text").mapInArrow(split, "row bigint, term bigint")


def word_documents(docs: DataFrame, terms: DataFrame, text: str) -> DataFrame:
    """(term, documents): how many documents hold each word of ``terms``, and maybe some others."""
    place = F.pmod("term", F.lit(1 << FILTER_BITS))
    chosen = terms.select(place.alias("place")).distinct()
    packed = chosen.groupBy(F.expr("place div 32768").alias("bucket")).agg(F.expr("bitmap_construct_agg(place % 32768)").alias("bits"))
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for found in packed.collect():
        table[found["bucket"] * 4096 : (found["bucket"] + 1) * 4096] = np.frombuffer(found["bits"], np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.value, bitorder="little").view(bool)
        for batch in batches:
            held = []
            for _, hashes, starts in _word_steps(batch.column(0)):
                hit = np.flatnonzero(bits[hashes & np.uint64((1 << FILTER_BITS) - 1)])
                owner = np.searchsorted(starts, hit, side="right")
                pairs = np.stack([hashes[hit], owner.astype(np.uint64)], axis=1)
                held.append(np.unique(pairs, axis=0)[:, 0] if len(hit) else hashes[:0])
            terms, documents = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(documents)], ["term", "documents"])

    counted = docs.select(text).mapInArrow(count, "term bigint, documents bigint")
    return counted.groupBy("term").agg(F.sum("documents").alias("documents"))


def disclosing_words(found: DataFrame, docs: DataFrame, text: str, work: Workspace) -> DataFrame:
    """(row, term) where the term gives away a value of the row, by counts over all documents."""
    total = float(found.count())
    held = found.select("row", F.explode(F.array_distinct("values")).alias("value"))
    # A value of one document met each of its words once, which says nothing about any of them.
    repeated = held.groupBy("value").agg(F.count("*").alias("with_value")).where("with_value > 1")
    held = work.keep(held.join(repeated, "value"), "held")
    if held.isEmpty():
        return held.select("row", F.col("value").alias("term"))
    texts = work.keep(found.select("row", "text").join(held.select("row").distinct(), "row", "left_semi"), "texts")
    copies = near_copies(texts, work, COPY_WORDS, COPY_PERCENT, doc_id="row")
    held = held.join(copies.select(F.col("doc_id").alias("row"), F.col("component_id").alias("source")), "row")
    sources = held.groupBy("value").agg(F.count_distinct("source").alias("sources")).where("sources > 1")
    held = work.keep(held.join(sources, "value"), "sources")
    if held.isEmpty():
        return held.select("row", F.col("value").alias("term"))
    # The most documents, for each one shared with the value, that a disclosing word may be in.
    reach = F.pow(total / F.col("with_value"), F.lit(1 - DISCLOSURE))
    words = work.keep(document_words(texts), "words")
    rare = words.groupBy("term").agg(F.count("*").alias("least")).where("least > 1")
    met = held.join(words.join(rare, "term"), "row").where(F.col("least") <= F.col("with_value") * reach)
    pairs = met.groupBy("value", "term", "with_value", "sources", "least").agg(F.count("*").alias("both"), F.count_distinct("source").alias("met"))
    pairs = work.keep(pairs, "pairs")
    tested = pairs.groupBy("value").agg(F.count("*").alias("tested"))
    likely = work.keep(pairs.where((F.col("met") > 1) & (F.col("least") <= F.col("both") * reach)), "likely")
    counted = likely.join(word_documents(docs, likely.select("term"), text), "term").join(tested, "value")
    # Given one meeting, the chance of the others is at most the expected number of such sets of meetings.
    again = F.sequence(F.lit(1), F.least(F.col("met") - 1, F.lit(50)).cast("int"))
    odds = F.transform(again, lambda i: F.log((F.col("documents") - i) * (F.col("sources") - i) / (i * F.greatest(total - i, F.lit(1.0)))))
    chance = F.aggregate(odds, F.log(F.col("tested").cast("double")), lambda a, b: a + b)
    disclosing = counted.where((F.col("documents") <= F.col("both") * reach) & (F.col("with_value") < total) & (chance <= float(np.log(CHANCE))))
    return held.select("row", "value").join(disclosing.select("value", "term"), "value").select("row", "term").distinct()


def term_spans(found: DataFrame, words: DataFrame) -> DataFrame:
    """(row, added): every place of the row's disclosing words (row, term) outside its values."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = []
            for content, spans, terms in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                free = np.ones(len(content) + 1, bool)
                for s in spans:
                    free[s["start"] : s["end"]] = False
                places = [m.span() for m in WORD.finditer(content)]
                hits = np.isin(_hashes([content[a:b] for a, b in places]), terms)
                added.append([(a, KINDS.index("term"), b) for (a, b), hit in zip(places, hits, strict=True) if hit and free[a:b].all()])
            yield pa.RecordBatch.from_arrays([batch.column(0), _spans(added)], ["row", "added"])

    chosen = words.groupBy("row").agg(F.collect_set("term").alias("terms"))
    return found.join(chosen, "row").select("row", "text", "spans", "terms").mapInArrow(mark, "row bigint, added array<struct<start:int,kind:int,end:int>>")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, in order, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, work: Workspace, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its ``spans`` (start, kind number, end), in code points.

    ``base`` holds the patterned values alone, ``spans`` also the disclosing
    words of the same document (kind ``term``). Null and empty texts have none. Ids
    may be null or repeat: each row is judged by its own text.
    """
    return _judged(docs, work, doc_id, text).drop("text")


def _judged(docs: DataFrame, work: Workspace, doc_id: str, text: str) -> DataFrame:
    """Spans as :func:`personal_data` returns them, with the text of each row that has any."""
    found = work.keep(patterned_values(docs, doc_id, text), "found")
    added = term_spans(found, work.keep(disclosing_words(found, docs, text, work), "disclosing"))
    both = F.sort_array(F.concat("spans", F.coalesce("added", F.slice("spans", 1, 0))))
    return found.join(added, "row", "left").select("doc_id", F.col("spans").alias("base"), both.alias("spans"), "text")


def personal_data_digest(docs: DataFrame, work: Workspace) -> DataFrame:
    """Counts by kind, the digest of the patterned spans, and all spans as text."""
    found = personal_data(docs, work)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def sanitised(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each value replaced by its kind, and disclosing words removed."""
    parts, last = [], 0
    for start, kind, end in sorted(spans):
        if end > last:
            parts += [text[last : max(start, last)], "" if KINDS[kind] == "term" else f"<{KINDS[kind].upper()}>"]
            last = end
    return "".join([*parts, text[last:]])


def sanitise(docs: DataFrame, work: Workspace, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with values replaced by their kinds in every text, and the words that disclose them removed.

    Equal texts hold equal values, so each text is cleaned once and found
    again by its digest. All columns, rows without values and nulls stay as
    they are.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
            texts = [sanitised(content, [(s["start"], s["kind"], s["end"]) for s in spans]) for content, spans in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["digest", "clean"])

    held = _judged(docs, work, doc_id, text).where(F.size("spans") > 0)
    held = held.select(F.sha2("text", 256).alias("digest"), "text", "spans").dropDuplicates(["digest"])
    cleaned = work.keep(held.mapInArrow(clean, "digest string, clean string"), "cleaned")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.sha2(text, 256).alias("digest")).join(cleaned, "digest", "left")
    return whole.select(*[F.coalesce("clean", F.col("doc")[c]).alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
