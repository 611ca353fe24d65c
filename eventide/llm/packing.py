"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents of more than a third of the capacity are the hard part: at most two
of them share a sequence.  They are matched greedily, largest first, each with
the largest partner that fits.  Smaller documents then go, largest first, into
the tightest remaining gap.

Only the number of documents of each length matters for that plan, so it is
made from a histogram with at most ``capacity`` rows, whatever the size of the
corpus.  The plan says which ranks of each length go where; every document
finds its place from its rank among the documents of its length.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tokens import default_tokenizer, worker_ids

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
RANKED_TOGETHER = 20_000  # documents of one length that one task numbers: at most about 160 MB of ids


def tokenize(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Without a file
    the default vocabulary is used.  ``end_id``
    closes every document, so a null or empty text is the single token
    ``end_id``.  ``ids`` holds little-endian unsigned 32-bit ids.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_ids(vocabulary.value)
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.text(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                    size += len(part)
                if size > 4 << 20:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the items of each length go, given how many there are of each.

    Rows are (length, first rank, first sequence, items per sequence, offset):
    from that rank on, items fill sequences from that one on, so many in each,
    side by side from the offset.
    """
    left, taken = dict(counts), dict.fromkeys(counts, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, sequences)
    sizes: list[int] = []  # gaps in use, ascending
    n_sequences = 0

    def put(length: int, items: int, first: int, each: int, offset: int) -> None:
        runs.append((length, taken[length], first, each, offset))
        taken[length] += items
        left[length] -= items

    def open_gap(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                bisect.insort(sizes, gap)
            gaps[gap].append((first, n))

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for length in large:
        for partner in large:
            if partner > min(length, capacity - length) or not left[partner]:
                continue
            n = left[length] // 2 if partner == length else min(left[length], left[partner])
            if n:
                if partner == length:
                    put(length, 2 * n, n_sequences, 2, 0)
                else:
                    put(length, n, n_sequences, 1, 0)
                    put(partner, n, n_sequences, 1, length)
                open_gap(capacity - length - partner, n_sequences, n)
                n_sequences += n
            if not left[length]:
                break
        if n := left[length]:
            put(length, n, n_sequences, 1, 0)
            open_gap(capacity - length, n_sequences, n)
            n_sequences += n

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                n = -(-left[length] // (capacity // length))
                open_gap(capacity, n_sequences, n)
                n_sequences += n
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                sizes.pop(at)
            # a sequence stays the tightest fit until it has no room for this length
            each = min(gap // length, left[length])
            used = min(n, left[length] // each)
            put(length, used * each, first, each, capacity - gap)
            open_gap(gap - each * length, first, used)
            open_gap(gap, first + used, n - used)
    return runs


def pack(items: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every row of ``items`` (with its ``length``) in a sequence.

    Adds ``sequence_id`` and ``offset`` (replacing columns of those names); the
    rows of a sequence fill it from 0 without gaps.  Lengths lie between 1 and
    ``capacity``.  ``items`` is read more than once, so it should be a stored
    table.  Equal rows are separate items.  An empty table stays empty.
    """
    items = items.drop("sequence_id", "offset")
    counts = {r[0]: r[1] for r in items.groupBy("length").count().collect()}  # at most ``capacity`` rows
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    runs = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)

    # Rank among the items of a length.  Many items may share one length, so
    # they are numbered within buckets, and each bucket starts where the last ended.
    buckets = 1 + max(counts.values(), default=0) // RANKED_TOGETHER
    row = F.xxhash64(*[F.col(f"`{c}`") for c in items.columns])
    keyed = items.withColumn("__row", row).withColumn("__bucket", F.pmod("__row", F.lit(buckets)))
    starts = (keyed.groupBy("length", "__bucket").count()
              .select("length", "__bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("__bucket"))
                                             - F.col("count")).alias("__before")))
    ranked = (keyed.withColumn("__rank", F.row_number().over(
                  Window.partitionBy("length", "__bucket").orderBy("__row")))
              .join(starts, ["length", "__bucket"])
              .withColumn("__rank", F.col("__before") + F.col("__rank") - 1))

    width = 1 << 40
    keys = runs[:, 0] * width + runs[:, 1]

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        run = runs[np.searchsorted(keys, length * width + rank, "right") - 1]
        nth = rank - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3], "offset": run[:, 4] + nth % run[:, 3] * length})

    # Only lengths and ranks go to Python; the ids stay where they are.
    place = F.pandas_udf(place, "sequence_id bigint, offset bigint")
    return (ranked.withColumn("__place", place("length", "__rank"))
            .select(*[F.col(f"`{c}`") for c in items.columns], "__place.sequence_id", "__place.offset"))
