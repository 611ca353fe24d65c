"""Passages that recur anywhere in the corpus, located with Aho-Corasick automata.

A passage is a window of 35 words.  Comparing all windows would shuffle the
corpus many times over, so recurring phrases of eight words lead to them:

1. Of the phrases in each window, the one with the smallest hash is its anchor.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs.
   Anchors that occur at least twice are confirmed.
   Only hashes of phrases are compared for that, since their words would weigh as much as the corpus.
2. Documents are dealt into shards of about equal text.  The confirmed phrases of
   a shard are compiled into an automaton, and its documents are streamed through,
   which locates every occurrence.
3. Windows around an occurrence are counted by a 64-bit hash over the whole
   corpus.  The words of those that start at two places or more are removed.

Of documents with equal texts only one takes part in the counting: all their
windows recur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import small, stored

WINDOW, PHRASE = 35, 8
SHARD_BYTES = 8 << 20


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _mix(a: np.ndarray, b: np.ndarray, salt: int) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15 + 2 * salt) + b
    x ^= x >> np.uint64(29)
    return x * np.uint64(0xBF58476D1CE4E5B9)


def run_hashes(tokens: list[bytes], *lengths: int) -> list[np.ndarray]:
    """For each length, the hashes of all runs of that many words (empty if there are fewer words)."""
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    powers, width = {1: one}, 1
    while 2 * width <= max(lengths):
        h = powers[width]
        powers[2 * width] = _mix(h[:max(0, len(h) - width)], h[width:], width)
        width *= 2
    out = []
    for length in lengths:
        n, total, at = max(0, len(one) - length + 1), None, 0
        for width in sorted(powers, reverse=True):
            if length & width:
                part = powers[width][at:at + n]
                total = part if total is None else _mix(total, part, at)
                at += width
        out.append(total[:n])
    return out


def least_places(hashes: np.ndarray, span: int) -> np.ndarray:
    """Where the smallest of each ``span`` neighbouring hashes lies, each place once."""
    found, low = [], np.uint64((1 << 20) - 1)
    for at in range(0, len(hashes) - span + 1, 1 << 16):
        part = hashes[at:at + (1 << 16) + span - 1]
        # With its place in the low bits, a hash still says where it was once it is the smallest.
        least, width = part & ~low | np.arange(len(part), dtype=np.uint64), 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = span - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        found.append((least & low).astype(np.int64) + at)
    places = np.concatenate(found)  # in ascending order
    return places[np.append(True, places[1:] != places[:-1])]


SPAN = WINDOW - PHRASE + 1  # phrases in a window


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(phrase's hash, shard, occurrences) of the anchors in each batch of documents."""
    for batch in batches:
        found, shards = [], []
        for shard, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            tokens = words(text.as_py())
            if len(tokens) >= WINDOW:
                phrases, = run_hashes(tokens, PHRASE)
                found.append(phrases[least_places(phrases, SPAN)].view(np.int64))
                shards.append(np.full(len(found[-1]), shard))
        if found:
            hashes, shards = np.concatenate(found), np.concatenate(shards)
            order = np.lexsort((hashes, shards))
            hashes, shards = hashes[order], shards[order]
            first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (shards[1:] != shards[:-1])))
            yield pa.record_batch([pa.array(hashes[first]), pa.array(shards[first], pa.int32()),
                                   pa.array(np.diff(np.append(first, len(hashes))))], ["phrase", "shard", "n"])


def _automaton(texts: list[list[bytes]], confirmed: np.ndarray) -> ahocorasick.Automaton:
    """The confirmed phrases of some documents, each between spaces."""
    automaton = ahocorasick.Automaton()
    for tokens in texts:
        if len(tokens) >= WINDOW and len(confirmed):
            phrases, = run_hashes(tokens, PHRASE)
            places = least_places(phrases, SPAN)
            own = phrases[places].view(np.int64)
            known = confirmed[np.minimum(np.searchsorted(confirmed, own), len(confirmed) - 1)] == own
            for p in places[known].tolist():
                automaton.add_word(f" {b' '.join(tokens[p:p + PHRASE]).decode('utf-8', 'surrogatepass')} ", 0)
    automaton.make_automaton()
    return automaton


_LOCATED = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("text", pa.string()),
                      ("digest", pa.string()), ("hashes", pa.list_(pa.int64())), ("copied", pa.bool_())])


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document the windows with a confirmed phrase.

    A shard's confirmed phrases (``kind`` 0, their hash in ``number``) come before its documents (3), as do the
    digests of documents with copies: of those counted for all their copies (1) and of the others (2).
    """
    current, confirmed, copies, docs, held = None, [], {}, [], 0
    for batch in small(batches):
        for shard, kind, number, data in zip(*(c.to_pylist() for c in batch.columns)):
            if shard != current or held > 2 * SHARD_BYTES:
                yield from _windows(current, docs, np.array(confirmed, np.int64), copies)
                docs, held = [], 0
                if shard != current:
                    current, confirmed, copies = shard, [], {}
            if kind == 0:
                confirmed.append(number)
            elif kind < 3:
                copies.setdefault(number, {})[data] = kind
            else:
                docs.append((number, data))
                held += len(data or "")
    yield from _windows(current, docs, np.array(confirmed, np.int64), copies)


def _windows(shard: int, docs: list[tuple], confirmed: np.ndarray, copies: dict) -> Iterator[pa.RecordBatch]:
    """``confirmed`` is sorted."""
    automaton = _automaton([words(text) for _, text in docs], confirmed)
    rows, size = [], 0
    for doc_id, data in docs:
        tokens = words(data)
        copy = 0
        if doc_id in copies and len(tokens) >= WINDOW:
            # rows may share an id, so it takes the text to tell
            copy = copies[doc_id].get(hashlib.md5(data.encode("utf-8", "surrogatepass")).hexdigest(), 0)
        hashes = None
        if copy < 2 and len(automaton) and len(tokens) >= WINDOW:
            padded = f" {b' '.join(tokens).decode('utf-8', 'surrogatepass')} "
            ends = [end for end, _ in automaton.iter(padded)]
            if ends:
                # an occurrence ends on the space after its last word
                first = np.searchsorted(_spaces(padded)[1:], ends) - PHRASE + 1
                edge = np.zeros(len(tokens) + WINDOW + 1, np.int64)
                np.add.at(edge, np.maximum(0, first + PHRASE - WINDOW), 1)
                np.add.at(edge, first + 1, -1)
                hashes = run_hashes(tokens, WINDOW)[0][np.cumsum(edge)[:len(tokens) - WINDOW + 1] > 0].view(np.int64)
        touched = hashes is not None and not copy
        joined = b" ".join(tokens)
        rows.append((shard, doc_id, len(tokens), joined.decode("utf-8", "surrogatepass") if touched else None,
                     _digest(b"") if copy else None if touched else _digest(joined), hashes, copy > 0))
        size += len(joined)
        if size > 4 << 20:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _LOCATED.types)], _LOCATED)
            rows, size = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _LOCATED.types)], _LOCATED)


def _digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def _spaces(text: str) -> np.ndarray:
    """The places of the spaces, in code points."""
    if text.isascii():
        return np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 32)
    return np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") == 32)


RESULT = ("doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, "
          "kept_sha256 string")


def _result(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                           ["doc_id", "n_words", "n_removed", "spans", "kept_sha256"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each document; the recurring windows of its shard come before it."""
    current, parts, recurring = None, [], None
    for batch in small(batches, 5000):
        shards, hashes = batch.column("shard").to_numpy(), batch.column("hash")
        rows = []
        for shard in np.unique(shards).tolist():  # sorted, as the rows are
            own = pa.array(shards == shard)
            if shard != current:
                current, parts, recurring = shard, [], None
            parts.append(hashes.filter(own).drop_null().to_numpy())
            docs = batch.filter(own)
            docs = docs.filter(docs.column("hash").is_null())
            for part in small([docs], 500):
                if recurring is None:
                    recurring, parts = np.sort(np.concatenate(parts)), []
                rows += [_cut(doc_id, text.split(" "), recurring) for doc_id, text in zip(
                    part.column("doc_id").to_pylist(), part.column("text").to_pylist())]
        if rows:
            yield _result(rows)


def _cut(doc_id: int | None, tokens: list[str], recurring: np.ndarray) -> tuple:
    n, spans, kept, end = len(tokens), [], [], 0
    if len(recurring):
        hashes = run_hashes([w.encode("utf-8", "surrogatepass") for w in tokens], WINDOW)[0].view(np.int64)
        place = np.minimum(np.searchsorted(recurring, hashes), len(recurring) - 1)
        for s in np.flatnonzero(recurring[place] == hashes).tolist():
            if spans and s <= end:
                spans[-1]["end"] = s + WINDOW
            else:
                kept += tokens[end:s]
                spans.append({"start": s, "end": s + WINDOW})
            end = s + WINDOW
    return doc_id, n, sum(s["end"] - s["start"] for s in spans), spans, _digest(" ".join(kept + tokens[end:]).encode("utf-8", "surrogatepass"))


def _untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without recurring windows, and copies, which are nothing else."""
    for batch in batches:
        rows = [(d, n, n if copied else 0, [{"start": 0, "end": n}] if copied else [], digest) for d, n, copied, digest
                in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_words", "copied", "digest")))]
        if rows:
            yield _result(rows)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The words of each document that lie in a recurring passage.

    ``docs`` has ``doc_id`` and ``text``.  Returns a row per document: ``n_words``,
    ``n_removed``, ``spans`` (word numbers, end exclusive) and ``kept_sha256``, the
    digest of the other words joined by spaces.  A passage may recur within one
    document.  Null texts have no words, and repeated rows are documents of their own.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(1 + size // SHARD_BYTES)).cast("int").alias("shard")
    anchors = stored(docs.select(shard, "text").mapInArrow(_anchors, "phrase bigint, shard int, n bigint"), "anchors")
    # A phrase in very many documents is met in a join, which Spark can split, not in one group.
    often = anchors.groupBy("phrase").agg(F.sum("n").alias("total")).where("total > 1").select("phrase")
    confirmed = anchors.join(often, "phrase").select("shard", "phrase").distinct()

    texts = docs.select(F.col("doc_id").cast("bigint"), F.md5("text").alias("digest")).where("digest is not null")
    groups = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = (texts.join(groups, "digest")
              .select("doc_id", F.when(F.col("doc_id").eqNullSafe(F.col("first")), 1).otherwise(2).alias("kind"), "digest"))

    none = F.lit(None).cast("string")
    rows = (confirmed.select("shard", F.lit(0).alias("kind"), F.col("phrase").alias("number"), none.alias("data"))
            .union(copies.select(shard, "kind", "doc_id", "digest"))
            .union(docs.select(shard, F.lit(3), F.col("doc_id").cast("bigint"), "text")))
    located = (rows.repartition("shard").sortWithinPartitions("shard", "kind", F.when(F.col("kind") == 0, F.col("number")))
               .mapInArrow(_locate, "shard int, doc_id bigint, n_words bigint, text string, digest string, "
                                    "hashes array<bigint>, copied boolean"))
    located = stored(located, "passages")

    windows = located.where("hashes is not null").select("shard", F.explode("hashes").alias("hash"))
    counted = windows.groupBy("hash", "shard").agg(F.count("*").alias("n"))  # a row for each shard, however common
    often = counted.groupBy("hash").agg(F.sum("n").alias("total")).where("total > 1").select("hash")
    recurring = counted.join(often, "hash").select("shard", "hash")
    touched = (recurring.select("shard", "hash", F.lit(None).cast("bigint").alias("doc_id"), none.alias("text"))
               .union(located.where("text is not null").select("shard", F.lit(None).cast("bigint"), "doc_id", "text")))
    cut = (touched.repartition("shard").sortWithinPartitions("shard", F.col("hash").asc_nulls_last())
           .mapInArrow(_remove, RESULT))
    untouched = located.where("text is null").select("doc_id", "n_words", "copied", "digest")
    return cut.union(untouched.mapInArrow(_untouched, RESULT))
