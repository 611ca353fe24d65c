"""WARC archives of web captures, with a two-level index for range reads.

Archives hold one gzip member per record.  The index sorts the captures by
reversed-host URL key and keeps them in compressed blocks; a sparse directory
names each block's first key.  A look-up searches the small directory, then one
block, and reads only the record's own bytes from its archive.

Files are written by the tasks themselves under names no other attempt uses.
The table of where each record lies is committed by Spark, so files left by a
lost or repeated attempt are never referred to.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import open_folder, small, stored

ARCHIVE_BYTES = 1 << 30      # an archive file ends after the record that passes this size
BLOCK_ENTRIES = 3000         # index entries in a block, at least
DIRECTORY_BLOCKS = 50_000    # blocks, at most: larger indexes get larger blocks
PLACE = "capture_id bigint, url_key string, archive string, offset bigint, length bigint"
RECORD = ("capture_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
          "payload_bytes bigint, payload binary")


def url_key(url: Column) -> Column:
    """``https://www.Example.com:80/a?b#c`` as ``com,example,www:80)/a?b``; null as the empty key.

    A user name before the host is left out.
    """
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://|#.*$", "")
    place = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*", 0), r"^.*@", "")
    host, port = F.regexp_replace(place, r":[0-9]*$", ""), F.regexp_extract(place, r":[0-9]+$", 0)
    path = F.regexp_replace(rest, r"^[^/?]*", "")
    return F.concat(F.concat_ws(",", F.reverse(F.split(F.lower(host), r"\."))), port, F.lit(")"), path)


def _record(capture_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record.  A revisit keeps the HTTP headers and points to the record with its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:capture:{'' if capture_id is None else capture_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:capture:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _places(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                           ["capture_id", "url_key", "archive", "offset", "length"])


def write_archives(captures: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``captures`` (``capture_id``, ``url``, ``payload`` text) to archives in ``folder``.

    Returns where each record lies.  Of captures with equal payloads the one with
    the smallest id holds the payload and the others refer to it.  Captures that
    repeat that id, or have none, hold theirs too.  A null url or payload counts as
    empty.  Other columns are ignored.
    """
    captures = captures.select("capture_id", F.coalesce("url", F.lit("")).alias("url"),
                               F.coalesce(F.col("payload"), F.lit("")).alias("payload"))
    digest = F.unhex(F.sha1("payload")).alias("digest")
    digests = captures.select("capture_id", digest)
    firsts = digests.groupBy("digest").agg(F.min("capture_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (digests.join(firsts, "digest").where("capture_id > refers_to")
                .select("capture_id", "digest", "refers_to").distinct())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        for batch in small(batches):
            rows = []
            for capture_id, url, payload, key, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = payload.encode("utf-8", "surrogatepass")
                digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
                packer = zlib.compressobj(3, wbits=31)
                member = packer.compress(_record(capture_id, url, data, digest, refers_to, date)) + packer.flush()
                out.write(member)
                rows.append((capture_id, key, name, at, len(member)))
                at += len(member)
            if rows:
                yield _places(rows)
        if out is not None:
            out.close()

    rows = (captures.select("*", digest).join(revisits, ["capture_id", "digest"], "left")
            .select("capture_id", "url", "payload", url_key(F.col("url")).alias("url_key"), "refers_to"))
    return stored(rows.mapInArrow(write, PLACE), "warc-records")


def write_index(places: DataFrame, folder: str) -> list[tuple[str, str, str, int, int]]:
    """Write the index blocks of ``places`` to ``folder``; return the block directory.

    The directory lists (first key, last key, file, offset, length) by key, with
    at most about ``DIRECTORY_BLOCKS`` rows.
    """
    n = places.count()
    entries = max(BLOCK_ENTRIES, n // DIRECTORY_BLOCKS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, out, at, block, directory = f"{uuid.uuid4().hex}.cdx.gz", None, 0, [], []

        def flush() -> None:
            nonlocal out, at, block
            if out is None:
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            data = zlib.compress("\n".join(json.dumps(e) for e in block).encode())
            out.write(data)
            directory.append((block[0][0], block[-1][0], name, at, len(data)))
            at, block = at + len(data), []

        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                block.append(entry)
                if len(block) == entries:
                    flush()
        if block:
            flush()
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array(c) for c in zip(*directory)], ["first", "last", "file", "offset", "length"])

    parts = 1 + n // (20 * entries)
    ordered = (places.select("url_key", "capture_id", "archive", "offset", "length")
               .repartitionByRange(parts, "url_key", "capture_id").sortWithinPartitions("url_key", "capture_id"))
    directory = stored(ordered.mapInArrow(write, "first string, last string, file string, offset bigint, length bigint"),
                       "warc-directory")
    return sorted(tuple(r) for r in directory.collect())


def locate(keys: DataFrame, folder: str, directory: list[tuple[str, str, str, int, int]]) -> DataFrame:
    """Where the captures of each URL key lie.  ``keys`` has distinct ``url_key`` values.

    Keys without captures give no rows.  A key with very many captures spans
    several blocks, which are searched apart.
    """
    shared = keys.sparkSession.sparkContext.broadcast(directory)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lasts = [d[1] for d in shared.value]
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                at = bisect.bisect_left(lasts, key)
                while at < len(lasts) and shared.value[at][0] <= key:
                    found.append((key, at))
                    at += 1
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], ["url_key", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        current, block, names = -1, [], []
        for batch in batches:
            rows = []
            for key, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at != current:
                    _, _, file, offset, length = shared.value[at]
                    with store.open_input_file(f"{path}/{file}") as f:
                        block = [json.loads(x) for x in zlib.decompress(f.read_at(length, offset)).split(b"\n")]
                    current, names = at, [e[0] for e in block]
                for e in block[bisect.bisect_left(names, key):bisect.bisect_right(names, key)]:
                    rows.append((e[1], e[0], *e[2:]))
            if rows:
                yield _places(rows)

    return (keys.select("url_key").mapInArrow(blocks, "url_key string, block bigint")
            .repartition("block").sortWithinPartitions("block", "url_key").mapInArrow(search, PLACE))


def parse_record(data: bytes) -> tuple:
    """(capture id, url, type, refers to, digest, payload bytes, payload) of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    ids = {k: v.removeprefix("<urn:capture:").removesuffix(">") for k, v in fields.items()}
    number = lambda name: int(ids[name]) if ids[name] else None
    if fields["WARC-Type"] == "revisit":
        return number("WARC-Record-ID"), fields["WARC-Target-URI"], "revisit", number("WARC-Refers-To"), digest, size, None
    if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return number("WARC-Record-ID"), fields["WARC-Target-URI"], "response", None, digest, size, payload


def fetch(places: DataFrame, folder: str) -> DataFrame:
    """The records at ``places``, each read by its byte range and checked against its digest.

    A revisit's ``payload`` is null; ``refers_to`` names the capture that holds it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        schema = pa.schema([("capture_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        name, file = None, None
        for batch in batches:
            rows, size = [], 0
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    if file is not None:
                        file.close()
                    name, file = archive, store.open_input_file(f"{path}/{archive}")
                rows.append(parse_record(zlib.decompress(file.read_at(length, offset), wbits=31)))
                size += rows[-1][5]
                if size > 16 << 20:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)
        if file is not None:
            file.close()

    slice_ = F.floor(F.col("offset") / (64 << 20))
    return (places.withColumn("__slice", slice_).repartition("archive", "__slice")
            .sortWithinPartitions("archive", "offset").drop("__slice").mapInArrow(read, RECORD))
