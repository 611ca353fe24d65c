"""Token ids in binary files from which single documents can be read.

A file is a row of independent Zstandard frames.  Data frames hold the documents'
ids one after another, as little-endian unsigned 32-bit numbers.  The last data
frame is the directory: every document's id and number of tokens, in order.  A
seek table in a skippable frame ends the file.  It lists each frame's compressed
and plain size and a check sum (the low half of its XXH64), in the seekable format
that Zstandard tools share, so they can also decompress the whole file.

A reader takes the seek table and the directory from a file's end, and then only
the frames that hold the documents asked for.

Tasks write the files under names that no other attempt uses.  The table of files
is committed by Spark, so files of lost or repeated attempts are never referred to.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import open_folder, small, stored
from eventide.llm.tokens import worker_ids

FRAME_IDS = 1 << 16         # a frame ends after the document that passes this, and splits longer ones
FILE_BYTES = 64 << 20       # text in a file, about
MOST_FILES = 200_000        # larger corpora get larger files
FILES = "file string, first_id bigint, last_id bigint, tie bigint, n_docs bigint, n_tokens bigint"
TOKENS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_SKIPPABLE, _SEEKABLE, _CHECKED = 0x184D2A5E, 0x8F92EAB1, 1 << 7
_NO_ID = -1 << 63           # stands for a null id


class TokenWriter:
    """Writes one file to an open binary stream."""

    def __init__(self, out):
        self.out, self.packer = out, zstandard.ZstdCompressor(level=3)
        self.seek, self.docs, self.parts, self.held = [], [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((_NO_ID if doc_id is None else doc_id, len(ids) // 4))
        for at in range(0, len(ids), 4 * FRAME_IDS):
            self.parts.append(ids[at:at + 4 * FRAME_IDS])
            self.held += len(self.parts[-1])
            if self.held >= 4 * FRAME_IDS:
                self._flush()

    def _flush(self) -> None:
        if self.held:
            self._frame(b"".join(self.parts))
            self.parts, self.held = [], 0

    def _frame(self, data: bytes) -> None:
        frame = self.packer.compress(data)
        self.out.write(frame)
        self.seek.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        self._flush()
        self._frame(np.array(self.docs, "<i8").tobytes())
        table = np.array(self.seek, "<u4").tobytes() + struct.pack("<IBI", len(self.seek), _CHECKED, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class TokenReader:
    """Reads documents from one open, seekable file (``size`` and ``read_at``)."""

    def __init__(self, file):
        self.file, size = file, file.size()
        frames, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _SEEKABLE or not flags & _CHECKED:
            raise ValueError("the file does not end with a checked seek table")
        self.seek = np.frombuffer(file.read_at(12 * frames, size - 9 - 12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        self.places = np.concatenate([[0], np.cumsum(self.seek[:, 0])])
        self.ends = np.cumsum(self.seek[:-1, 1])  # of the ids in each frame, in bytes
        self.docs = np.frombuffer(self.frame(frames - 1), "<i8").reshape(-1, 2)
        self.starts = np.concatenate([[0], np.cumsum(self.docs[:, 1])])
        self.latest = -1, b""

    def frame(self, n: int) -> bytes:
        packed, plain, check = self.seek[n].tolist()
        data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.places[n])))
        if len(data) != plain or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {n} does not match its check sum")
        return data

    def document(self, n: int) -> tuple[int | None, int, int, bytes]:
        """(doc_id, tokens before it in the file, its tokens, ids) of the file's n-th document."""
        doc_id, count = self.docs[n].tolist()
        start = int(self.starts[n])
        low, high, parts = 4 * start, 4 * (start + count), []
        at = int(np.searchsorted(self.ends, low, "right"))
        while low < high:
            if self.latest[0] != at:  # neighbours share frames
                self.latest = at, self.frame(at)
            first = int(self.ends[at] - self.seek[at, 1])
            parts.append(self.latest[1][low - first:high - first])
            low, at = int(self.ends[at]), at + 1
        return None if doc_id == _NO_ID else doc_id, start, count, b"".join(parts)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) to files in ``folder``; return the stored table of files.

    Documents are in ascending order of ``doc_id``.  ``start`` is the number of
    tokens in all files before a file.  ``end_id`` closes every document, so a null or
    empty text is that one token.  Rows without an id come first; rows that share one
    follow each other by a hash of their text.  An empty table has no files.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first, tokens = worker_ids(vocabulary.value), None, None, 0
        for batch in small(batches):
            for doc_id, tie, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if writer is None:
                    store, path = open_folder(folder)
                    store.create_dir(path, recursive=True)
                    name, first = f"{uuid.uuid4().hex}.tokens.zst", (doc_id, tie)
                    writer = TokenWriter(store.open_output_stream(f"{path}/{name}", compression=None))
                ids = encoder.text(text.as_py() or "") + end
                writer.add(doc_id, ids)
                tokens += len(ids) // 4
        if writer is not None:
            writer.close()
            row = name, first[0], doc_id, first[1], len(writer.docs), tokens
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "first_id", "last_id", "tie", "n_docs", "n_tokens"), row))],
                                             pa.schema([("file", pa.string()), *((c, pa.int64()) for c in (
                                                 "first_id", "last_id", "tie", "n_docs", "n_tokens"))]))

    key = F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("tie")
    ordered = (docs.select(*key, "text").repartitionByRange(min(MOST_FILES, 1 + size // FILE_BYTES), "doc_id", "tie")
               .sortWithinPartitions("doc_id", "tie"))
    files = stored(ordered.mapInArrow(write, FILES), "token-files")
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "tie").rowsBetween(Window.unboundedPreceding, -1)
    # A row per file, so their running sum is small.
    return stored(files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).drop("tie"), "token-files")


def _rows(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    types = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    rows, size = [], 0
    for row in found:
        rows.append(row)
        size += len(row[3])
        if size > 8 << 20 or len(rows) == 10_000:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))
            rows, size = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Every document of ``files``: its id, the number of tokens before it, its own number, and its ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)

        def documents() -> Iterator[tuple]:
            for batch in batches:
                for name, before in zip(*(c.to_pylist() for c in batch.columns)):
                    with store.open_input_file(f"{path}/{name}") as file:
                        reader = TokenReader(file)
                        for n in range(len(reader.docs)):
                            doc_id, start, count, ids = reader.document(n)
                            yield doc_id, before + start, count, ids

        yield from _rows(documents())

    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(read, TOKENS)


def fetch_tokens(wanted: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """The documents whose ids are in ``wanted`` (``doc_id``), from the frames that hold them.

    Ids that no file holds, and null ones, give no rows; repeated ones count once.
    """
    listed = [tuple(r) for r in files.where("last_id is not null").orderBy("start")  # about MOST_FILES rows at most
              .select(F.coalesce("first_id", F.lit(_NO_ID)), "last_id", "file", "start").collect()]
    shared = wanted.sparkSession.sparkContext.broadcast(listed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, lasts = (np.array([f[i] for f in shared.value], np.int64) for i in (0, 1))
        for batch in batches:
            ids = batch.column(0).to_numpy()
            low, high = np.searchsorted(lasts, ids), np.searchsorted(firsts, ids, "right")
            n = np.maximum(high - low, 0)  # an id may go on in the next file
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)
            yield pa.record_batch([pa.array(np.repeat(ids, n)), pa.array(at)], ["doc_id", "at"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)

        def documents() -> Iterator[tuple]:
            current, file, reader = None, None, None
            for batch in batches:
                for doc_id, at in zip(*(c.to_pylist() for c in batch.columns)):
                    if at != current:
                        if file is not None:
                            file.close()
                        current, file = at, store.open_input_file(f"{path}/{shared.value[at][2]}")
                        reader = TokenReader(file)
                    for n in range(*(int(np.searchsorted(reader.docs[:, 0], doc_id, side)) for side in ("left", "right"))):
                        found, start, count, ids = reader.document(n)
                        yield found, shared.value[at][3] + start, count, ids
            if file is not None:
                file.close()

        yield from _rows(documents())

    ids = wanted.select(F.col("doc_id").cast("bigint")).where("doc_id is not null").distinct()
    return (ids.mapInArrow(place, "doc_id bigint, at bigint").repartition("at").sortWithinPartitions("at", "doc_id")
            .mapInArrow(read, TOKENS))
