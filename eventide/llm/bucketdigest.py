"""Locality-sensitive digests of documents from quartiles of byte-triplet counts.

Every triplet of neighbouring bytes is hashed to one of 256 buckets.  The digest
says in which quartile each bucket's count lies, and how long the text is.  An
edit moves few buckets to another quartile, so digests of similar texts differ little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import range_of, small

BUCKETS = 256
RANGE_BYTES, MOST_RANGES = 16 << 20, 10_000
NO_ID = -1 << 63  # stands for a null id
_CHUNK = 1 << 20
_LENGTH_STEP = np.log(1.25)


def digest(text: str | None) -> str:
    """130 hex digits: the length code, then two bits per bucket."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(0, len(data) - 2), _CHUNK):
        part = data[at:at + _CHUNK + 2].astype(np.uint32)
        mixed = (part[:-2] * np.uint32(0x9E3779B1)) ^ (part[1:-1] * np.uint32(0x85EBCA77)) ^ (part[2:] * np.uint32(0xC2B2AE3D))
        counts += np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.partition(counts, (63, 127, 191))[[63, 127, 191]]
    codes = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    return f"{min(255, round(np.log1p(len(data)) / _LENGTH_STEP)):02x}" + packed.astype(np.uint8).tobytes().hex()


def _codes(digests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    body = raw[:, 1:]
    return raw[:, 0].astype(np.int64), np.stack([body >> 6, body >> 4 & 3, body >> 2 & 3, body & 3], axis=2).reshape(len(digests), -1).astype(np.int64)


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """1 for equal digests, towards 0 for unrelated ones, pair by pair.

    The difference adds up the distance between quartiles, doubled for opposite
    ones, and the difference in length.  It is bounded by what unrelated texts reach.
    """
    if not left:
        return np.zeros(0)
    (long_a, a), (long_b, b) = _codes(left), _codes(right)
    apart = np.abs(a - b)
    score = (apart + 3 * (apart == 3)).sum(axis=1) + 4 * np.maximum(0, np.abs(long_a - long_b) - 1)
    return 1 - np.minimum(1, score / (1.6 * BUCKETS))


def edit(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of another text."""
    k = len(text) // 4
    return text[:len(text) - k] + following[:k]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Digest every document, an edited copy of it, and compare both with it.

    The edited copy ends with the beginning of the next document by ``doc_id``
    (after the last comes the first).  Null texts count as empty.  Rows without an
    id come first, and rows that share one follow each other by text.  The likeness
    of the next document shows what unrelated texts score.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    n = min(MOST_RANGES, 1 + (size or 0) // RANGE_BYTES)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()[0] if n > 1 else []
    ranged = docs.withColumn("range", range_of(F.col("doc_id"), sorted(set(cuts or []))))
    firsts = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.min("doc_id")).collect())  # a row per range

    # Each range also gets the document that follows its last one.
    after = docs.sparkSession.createDataFrame(
        [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "doc_id bigint, owner int")
    places = F.array(F.struct("range", F.lit(0).alias("borrowed")), F.struct(F.col("owner").alias("range"), F.lit(1).alias("borrowed")))
    rows = (ranged.join(F.broadcast(after), "doc_id", "left").withColumn("at", F.explode(places))
            .select("at.*", "doc_id", "text").where("range is not null")
            .repartition("range").sortWithinPartitions("range", "borrowed", "doc_id", "text"))
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return rows.mapInArrow(_compare, schema).withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None  # (range, borrowed, doc_id, text, digest) of the row before
    for batch in small(batches):
        rows, following = [], []
        for where, borrowed, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            row = (where, borrowed, doc_id, text, digest(text))
            if last is not None and last[0] == where and not last[1]:
                edited = edit(last[3], text)
                rows.append((last[2], len(last[3]), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                             last[4], digest(edited)))
                following.append(row[4])
            last = row
        if rows:
            own = [r[3] for r in rows]
            yield pa.record_batch([*map(pa.array, zip(*rows)), pa.array(likeness(own, [r[4] for r in rows])),
                                   pa.array(likeness(own, following))],
                                  ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                   "near_edited", "near_next"])
