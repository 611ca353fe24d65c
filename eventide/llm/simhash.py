"""Near-duplicate documents by SimHash, with covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles.  Documents whose fingerprints differ in at most two bits are linked.

Candidates come from seven tables.  Every bit position has a non-zero label of
three bits, and a table keeps the positions whose label has an odd overlap with
the table's number.  For any two differing positions some table drops both, so
fingerprints within two bits always meet in a table, and others hardly ever do.

A bucket may hold very many fingerprints, so its pairs are never listed.  Two
fingerprints are within two bits exactly if some value is within one bit of
both.  Every candidate names its 65 such values; at most 65 fingerprints share
one, and all of those are links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.tables import stored

SHINGLE = 3
SEED = 42
_CHUNK = 1 << 16  # shingles whose bits are counted at a time


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks() -> list[int]:
    """Seven masks, at least one of which drops any two given bits."""
    label = [1 + i % 7 for i in range(64)]
    return [_signed(sum(1 << i for i in range(64) if (label[i] & table).bit_count() % 2)) for table in range(1, 8)]


def simhash(text: str | None) -> int:
    """The fingerprint as a signed 64-bit number; zero for a text without words."""
    data = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not data:
        return 0
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1]).tolist()
    ends = np.append(spaces, len(data)).tolist()
    last = max(0, len(starts) - SHINGLE)
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, last + 1, _CHUNK):
        upto = min(at + _CHUNK, last + 1)
        hashes = [digest(data[s:e], SEED) for s, e in zip(starts[at:upto], ends[min(SHINGLE, len(ends)) - 1 + at:])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last + 1, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``simhash`` (bigint) of every document, from its ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, simhash bigint")


def near_links(values: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (column ``simhash``) that keep every component whole."""
    tables = F.explode(F.array(*[F.struct(F.lit(t).alias("t"), F.col("simhash").bitwiseAND(F.lit(m)).alias("key"))
                                 for t, m in enumerate(covering_masks())]))
    keyed = values.select("simhash", tables.alias("k")).select("simhash", "k.*")
    shared = keyed.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = keyed.join(shared, ["t", "key"]).select("simhash").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << i)) for i in range(64)])
    around = candidates.select("simhash", F.explode(F.transform(flips, lambda x: x.bitwiseXOR(F.col("simhash")))).alias("near"))
    groups = around.groupBy("near").agg(F.collect_list("simhash").alias("members")).where(F.size("members") > 1)  # 65 at most
    return (groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a != b").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id``, the smallest id of the linked documents.

    Null and empty texts have fingerprint zero and are linked like any others.
    Null ids are passed over when the smallest is sought.
    Equal fingerprints are one node, however many documents share them.
    """
    prints = stored(fingerprints(docs), "simhash")
    values = prints.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(values.select("simhash")))
    rooted = stored(values.join(roots, F.col("simhash") == F.col("node"), "left")
                    .select("simhash", "first", F.coalesce("root", "simhash").alias("root")), "simhash-roots")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(rooted.join(smallest, "root").select("simhash", "component_id"), "simhash")
            .select("doc_id", "simhash", "component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document, that with the smallest id, of every group of near-duplicates.

    Of rows that repeat a ``doc_id`` all stay, and so do rows without one.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))
