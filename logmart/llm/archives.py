"""Derived records of web archives: links and plain text of archived responses.

For each response of a WARC archive, a ``metadata`` record lists its title and
links, and a ``conversion`` record holds its plain text. Both name the
response they come from and carry over its address, date and payload digest;
the metadata record also keeps the status line and all HTTP headers in order. Records can be written as
compressed WARC files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urljoin

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNSEEN = re.compile(r"<!--|<(script|style|noscript|template)\b", re.I)
UNSEEN_END = {kind: re.compile(rf"</{kind}\s*>", re.I) for kind in ("script", "style", "noscript", "template", "title")} | {"": re.compile("-->")}
TITLE = re.compile(r"<title[^>]*>", re.I)
ANCHOR = re.compile(r"<a\s[^>]*", re.I)
HREF = re.compile(r"href\s*=\s*", re.I)
TARGET = re.compile(r"""(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre|title)\b[^>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
BLANKS = re.compile(r"[^\S\n]+")
HEADER_END = re.compile(r"\r\n|\r|\n")
LINES = re.compile(r" ?\n\s*")

RESPONSE = ["record_id", "target_uri", "date", "http_headers", "payload"]
PAYLOAD_DIGEST = "payload_digest"
CHARSET = re.compile(r"^content-type:[^\r\n]*charset\s*=\s*[\"']?([\w.:-]+)", re.I | re.M)
# Responses are handed on when their blocks reach this size.
READ_BYTES = 4 << 20
RECORDS = (
    "record_id string, type string, refers_to string, target_uri string, date string, content_type string, "
    "source_digest string, block_digest string, length bigint, block string"
)
_NAMES = [c.split()[0] for c in RECORDS.split(", ")]


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def visible(page: str) -> str:
    """``page`` with a space for each comment, script, style sheet and template.

    One that is never closed stays. Its kind is then not looked for again, so
    the time grows with the length of the page alone.
    """
    parts, kept, at, unclosed = [], 0, 0, set()
    while opening := UNSEEN.search(page, at):
        kind, at = (opening[1] or "").lower(), opening.end()
        end = None if kind in unclosed else UNSEEN_END[kind].search(page, at)
        if end:
            parts += [page[kept : opening.start()], " "]
            kept = at = end.end()
        else:
            unclosed.add(kind)
    return "".join([*parts, page[kept:]])


def page_title(page: str) -> str | None:
    """Text of the first title that is closed, with single spaces."""
    opening = TITLE.search(page, 0, page.rfind(">") + 1)
    end = opening and UNSEEN_END["title"].search(page, opening.end())
    return html.unescape(" ".join(page[opening.end() : end.start()].split())) if end else None


def plain_text(page: str) -> str:
    """Visible text of a page: one line per block, without blank lines."""
    seen = visible(BLANKS.sub(" ", page).replace("\n", " "))
    # Behind the last closing bracket no tag can end.
    last = seen.rfind(">") + 1
    marked = TAG.sub("", BREAK.sub("\n", seen[:last])) + seen[last:]
    return LINES.sub("\n", BLANKS.sub(" ", html.unescape(marked))).strip()


def link_values(page: str) -> Iterator[str]:
    """The ``href`` value of each link as written; a quoted one may hold a closing bracket."""
    after = 0
    for anchor in ANCHOR.finditer(page):
        if anchor.start() < after:
            continue
        for name in HREF.finditer(anchor[0]):
            if value := TARGET.match(page, anchor.start() + name.end()):
                after = value.end()
                yield value[value.lastindex]
                break


def links(page: str, base: str) -> list[str]:
    """Distinct absolute targets of the page's links, in order; malformed ones stay as they are."""
    found = dict.fromkeys(html.unescape(value).strip() for value in link_values(visible(page)) if value)
    targets = []
    for link in found:
        try:
            targets.append(urljoin(base, link))
        except ValueError:
            targets.append(link)
    return list(dict.fromkeys(targets))


def parsed_headers(head: str) -> tuple[str | None, list[list[str | None]]]:
    """The status line, and (name, value) of each header in order; a line without a colon has no value."""
    status, headers = None, []
    for at, line in enumerate(HEADER_END.split(head)):
        if not at and line.startswith("HTTP/"):
            status = line
        elif line[:1] in (" ", "\t") and headers:
            # An indented line goes on with the value before it.
            headers[-1][1] = f"{headers[-1][1] or ''} {line.strip()}".strip()
        elif line.strip():
            name, colon, value = line.partition(":")
            headers.append([name.strip(), value.strip() if colon else None])
    return status, headers


def derived(record_id: str, uri: str, date: str | None, headers: str, payload: str, archived: str | None = None) -> list[tuple]:
    """The metadata and the conversion record of one response, whose ``archived`` digest is kept if it has one."""
    source = archived or digest(payload.encode("utf-8", "surrogatepass"))
    status, fields = parsed_headers(headers)
    about = {
        "title": page_title(payload),
        "links": links(payload, uri),
        "http_status": status,
        "http_headers": fields,
    }
    blocks = [("metadata", "application/json", json.dumps(about, ensure_ascii=False)), ("conversion", "text/plain", plain_text(payload))]
    rows = []
    for kind, content, block in blocks:
        data = block.encode("utf-8", "surrogatepass")
        # Named after its source, so that a repeated run gives the same identifiers.
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>"
        rows.append((own, kind, record_id, uri, date, content, source, digest(data), len(data), block))
    return rows


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response (record_id, target_uri, date, http_headers, payload).

    A column ``payload_digest`` gives the digests of the payloads as archived;
    where it is null or missing, that of the payload in UTF-8 is taken. Null addresses, headers and payloads count as empty and a null date stays
    null; a response without an identifier is named after its address and
    payload. Repeated responses repeat their records. Other columns are not read.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for name, uri, date, headers, payload, archived in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                    uri, payload = uri or "", payload or ""
                    name = name or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {digest(payload.encode())}')}>"
                    rows += derived(name, uri, date, headers or "", payload, archived)
                columns = [pa.array(c, pa.int64() if n == "length" else pa.string()) for n, c in zip(_NAMES, zip(*rows, strict=True), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, _NAMES)

    archived = F.col(PAYLOAD_DIGEST) if PAYLOAD_DIGEST in responses.columns else F.lit(None).cast("string")
    return responses.select(*RESPONSE, archived.alias(PAYLOAD_DIGEST)).mapInArrow(derive, RECORDS)


def warc_record(row: dict) -> bytes:
    """One record in WARC 1.1 form."""
    fields = {
        "WARC-Type": row["type"], "WARC-Record-ID": row["record_id"], "WARC-Refers-To": row["refers_to"],
        "WARC-Target-URI": row["target_uri"], "WARC-Date": row["date"], "WARC-Source-Payload-Digest": row["source_digest"],
        "WARC-Block-Digest": row["block_digest"], "Content-Type": row["content_type"], "Content-Length": row["length"],
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, ""))
    return f"WARC/1.1\r\n{head}\r\n{row['block']}\r\n\r\n".encode("utf-8", "surrogatepass")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` as one compressed WARC file per task; return (path, records) of each file.

    Every record is a gzip member of its own, so readers can start at any. A
    file gets its final name when it is whole, so repeated tasks do no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        final, own, count = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz", f"{root}/_{uuid.uuid4().hex}", 0
        with store.open_output_stream(own, compression=None) as sink:
            for batch in batches:
                for row in batch.to_pylist():
                    sink.write(gzip.compress(warc_record(row), mtime=0))
                    count += 1
        store.move(own, final)
        yield pa.RecordBatch.from_arrays([pa.array([final]), pa.array([count], pa.int64())], ["path", "records"])

    return records.select(*_NAMES).mapInArrow(write, "path string, records bigint")


def warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of each record of a WARC file; a cut-off record is an error."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {fields.get('warc-record-id')} ends after {len(block)} of {size} bytes")
        yield fields, block


def decoded(head: str, body: bytes) -> str:
    """A response's body by the character set that its headers name, else UTF-8; wrong bytes are replaced."""
    named = CHARSET.search(head)
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def read_responses(files: DataFrame) -> DataFrame:
    """The responses in the WARC files that the column ``path`` names, as :func:`derivatives` takes them.

    Files may be compressed (``.gz``) and are read record by record, one file
    per task at a time. Bodies are taken as stored, so they must not be
    compressed or chunked themselves. Other records are passed over.
    """
    names = [*RESPONSE, PAYLOAD_DIGEST]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(place, compression=None) as raw, gzip.open(raw) if path.endswith(".gz") else raw as stream:
                for fields, block in warc_records(stream):
                    if fields.get("warc-type") != "response":
                        continue
                    head, _, body = block.partition(b"\r\n\r\n")
                    head = head.decode("utf-8", "replace")
                    about = [fields.get(f"warc-{name}") for name in ("record-id", "target-uri", "date", "payload-digest")]
                    rows.append((*about[:3], head, decoded(head, body), about[3]))
                    size += len(block)
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows, strict=True)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows, strict=True)], names)

    return files.select("path").mapInArrow(read, ", ".join(f"{name} string" for name in names))
