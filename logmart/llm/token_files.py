"""Token ids of a corpus in compressed binary files.

A file holds blocks of ids in patched frame-of-reference form: the block's
smallest id is subtracted, the rest is packed at the width that most of the
block needs, and the few wider values go to an exception list. An index at the
end names each block's first byte and each document's length, so any document
can be read without the others.

    magic | block ... | document ids, document lengths, block starts | counts | magic
    block: smallest id u32, width u8, exceptions u16 | packed words u64 | positions u16 | values u32
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Workspace
from . import tokens

MAGIC = b"PFORIDS1"
BLOCK = 1024
# Share of a block's values that fit the packed width; the others are exceptions.
PACKED_SHARE = 0.95
# Ids that a sequential reader decodes at once.
RUN = 512 * BLOCK
HEAD = struct.Struct("<IBH")
COUNTS = struct.Struct("<QQQQ")
NO_ID = np.iinfo(np.int64).min
# Ids held back before they are packed and written.
BUFFERED_BYTES = 8 << 20

MANIFEST = "part int, path string, documents bigint, ids bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def pack_words(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values below ``2 ** width`` as rows of ``width`` 64-bit words."""
    words = np.zeros((len(values), width), dtype=np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        words[:, word] |= values[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= values[:, i] >> np.uint64(64 - shift)
    return words


def unpack_words(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of :func:`pack_words`."""
    values = np.zeros((len(words), 64), dtype=np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        values[:, i] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
        values[:, i] &= mask
    return values


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of ``BLOCK`` ids each; the last one is filled up with its smallest id."""
    if not len(ids):
        return []
    count = -(-len(ids) // BLOCK)
    table = np.full(count * BLOCK, ids[-(len(ids) % BLOCK or BLOCK) :].min(), dtype=np.uint32)
    table[: len(ids)] = ids
    table = table.reshape(count, BLOCK)
    smallest = table.min(axis=1)
    rest = table - smallest[:, None]
    usual = np.partition(rest, int(PACKED_SHARE * (BLOCK - 1)), axis=1)[:, int(PACKED_SHARE * (BLOCK - 1))]
    widths = np.frexp(usual.astype(np.float64))[1]
    blocks: list[bytes] = [b""] * count
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        values = rest[chosen].astype(np.uint64)
        wide = values >= np.uint64(1 << int(width))
        words = pack_words(np.where(wide, 0, values).astype(np.uint64).reshape(-1, 64), int(width))
        words = words.astype("<u8").reshape(len(chosen), -1)
        for row, block in enumerate(chosen):
            at = np.flatnonzero(wide[row])
            head = HEAD.pack(int(smallest[block]), int(width), len(at))
            blocks[block] = b"".join(
                [head, words[row].tobytes(), at.astype("<u2").tobytes(), values[row, at].astype("<u4").tobytes()]
            )
    return blocks


def decode_blocks(data: bytes, starts: list[int]) -> np.ndarray:
    """The ids of the blocks that begin at the bytes ``starts``; blocks of one width are unpacked at once."""
    heads = [HEAD.unpack_from(data, start) for start in starts]
    table = np.zeros((len(starts), BLOCK), np.uint32)
    widths = np.array([width for _, width, _ in heads])
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        packed = b"".join([data[starts[i] + HEAD.size : starts[i] + HEAD.size + width * BLOCK // 8] for i in chosen] if width else [])
        words = np.frombuffer(packed, "<u8").reshape(-1, width) if width else np.zeros((len(chosen) * BLOCK // 64, 0), np.uint64)
        table[chosen] = unpack_words(words, width).reshape(-1, BLOCK)
    for row, (start, (_, width, exceptions)) in enumerate(zip(starts, heads, strict=True)):
        at = start + HEAD.size + width * BLOCK // 8
        table[row, np.frombuffer(data, "<u2", exceptions, at)] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return (table + np.array([head[0] for head in heads], np.uint32)[:, None]).reshape(-1)


class Writer:
    """Appends documents to one file; the ids of several documents share blocks."""

    def __init__(self, sink):
        self.sink, self.size = sink, 0
        self.held: list[bytes] = []
        self.held_bytes = self.total = 0
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.starts: list[int] = []
        self._put(MAGIC)

    def _put(self, data: bytes) -> None:
        self.sink.write(data)
        self.size += len(data)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.lengths.append(len(ids) // 4)
        self.total += len(ids) // 4
        self.held.append(ids)
        self.held_bytes += len(ids)
        if self.held_bytes >= BUFFERED_BYTES:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.held), "<u4")
        full = len(ids) if last else len(ids) // BLOCK * BLOCK
        for block in encode_blocks(ids[:full]):
            self.starts.append(self.size)
            self._put(block)
        self.held = [ids[full:].tobytes()]
        self.held_bytes = len(self.held[0])

    def close(self) -> None:
        self._flush(last=True)
        index = self.size
        for column in (self.doc_ids, self.lengths, self.starts):
            self._put(np.array(column, dtype="<i8").tobytes())
        self._put(COUNTS.pack(len(self.doc_ids), len(self.starts), self.total, index) + MAGIC)


class Reader:
    """Documents of one file, in the order in which they were written."""

    def __init__(self, data: bytes):
        if data[: len(MAGIC)] != MAGIC or data[-len(MAGIC) :] != MAGIC:
            raise ValueError("not a complete token file")
        documents, blocks, self.total, index = COUNTS.unpack_from(data, len(data) - len(MAGIC) - COUNTS.size)
        table = np.frombuffer(data, "<i8", 2 * documents + blocks, index)
        self.data, self.doc_ids, self.lengths = data, table[:documents], table[documents : 2 * documents]
        self.starts, self.firsts = table[2 * documents :], np.cumsum(self.lengths) - self.lengths

    def ids(self, first: int, length: int) -> np.ndarray:
        """``length`` ids from number ``first`` on, from the blocks that hold them."""
        if not length:
            return np.zeros(0, np.uint32)
        blocks = self.starts[first // BLOCK : (first + length - 1) // BLOCK + 1]
        return decode_blocks(self.data, blocks.tolist())[first % BLOCK :][:length]

    def __iter__(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(id, number of its first token in the file, ids) of each document; a run of blocks is decoded at once."""
        run, held = -1, np.zeros(0, np.uint32)
        for doc_id, first, length in zip(self.doc_ids.tolist(), self.firsts.tolist(), self.lengths.tolist(), strict=True):
            parts, at, left = [], first, length
            while left:
                if at // RUN != run:
                    run = at // RUN
                    held = decode_blocks(self.data, self.starts[run * RUN // BLOCK :][: RUN // BLOCK].tolist())
                part = held[at % RUN :][:left]
                parts.append(part)
                at, left = at + len(part), left - len(part)
            yield (None if doc_id == NO_ID else doc_id), first, np.concatenate(parts) if parts else held[:0]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all documents to files in ``folder``, in ascending id order; return the list of files.

    Each task writes one file under a name of its own and then gives it its
    final name, so a repeated task leaves one whole file. Rows with one id may
    be spread over neighbouring files. Null ids come first; null texts are
    empty; each document ends with the end-of-document id.
    """
    path, end = tokens.tokenizer_path(tokenizer), tokens.END_OF_DOCUMENT.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, part = tokens.encoder(path).packed, TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        final = f"{root}/part-{part:06d}.ids"
        own = f"{root}/_{part:06d}-{uuid.uuid4().hex}"
        with store.open_output_stream(own) as sink:
            writer = Writer(sink)
            for batch in batches:
                for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    writer.add(key, packed(value.as_py()) + end)
            writer.close()
        if not writer.doc_ids:
            store.delete_file(own)
            return
        store.move(own, final)
        columns = [pa.array([x], t) for x, t in ((part, pa.int32()), (final, pa.string()), (len(writer.doc_ids), pa.int64()), (writer.total, pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "path", "documents", "ids"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    # The text's hash spreads rows that share one id over several files.
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, MANIFEST)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Each document's place, length and checksum, read from the files that ``files`` lists."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with store.open_input_file(path) as source:
                    reader = Reader(source.read())
                rows = [(key, before + first, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for key, first, ids in reader]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count()), "part").select("path", "before").mapInArrow(read, DOCUMENTS)


def token_file_index(
    docs: DataFrame, work: Workspace, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write ``docs`` as token files into the workspace and read every document back from them."""
    folder = work.folder("ids")
    files = work.keep(write_token_files(docs, folder, tokenizer, doc_id, text), "files")
    return read_token_files(files, folder)
