"""Shards of near-equal bytes, from sampled splitters.

Records are ordered by a key.  A sample that draws records in proportion to
their size gives quantiles that cut the key space into ranges of about equal
bytes.  A key so common that several quantiles fall on it gets a range of its own, which
is subdivided.  The exact sizes of the ranges, a small table, then tell where
each shard begins and ends.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import range_of, stored

RANGES = 1024    # ranges the key space is cut into
PER_RANGE = 24   # expected sample rows in each; the sample never depends on the input's size


def assign_shards(records: DataFrame, shards: int, key: str, size: str, tie: str, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards hold equal sums of ``size`` (positive, not null), up to one record.
    Records with equal ``key`` (a bigint spread over its whole range, such as a
    hash) lie together, except where a shard ends among them; ``tie`` orders
    them.  Null keys come first.  Columns named ``shard`` or ``slot`` are replaced.  ``records`` is
    read several times, so it should be a stored table.  No rows, no shards.
    """
    records = records.drop("shard", "slot")
    total = records.agg(F.sum(size)).first()[0] or 0
    rate = RANGES * PER_RANGE / max(total, 1)
    draws = F.floor(F.col(size) * rate + F.rand(seed)).cast("int")  # its expectation is size * rate
    drawn = records.select(F.col(key).alias("k"), draws.alias("n")).where("n > 0 and k is not null")
    sample = sorted(k for k, n in drawn.collect() for _ in range(n))
    quantiles = Counter(sample[i * len(sample) // RANGES] for i in range(1, RANGES)) if sample else Counter()
    hot = {k for k, n in quantiles.items() if n > 1}
    splitters = sorted(set(quantiles) | {k + 1 for k in hot if k + 1 < 1 << 63})
    own = [i + 1 for i, k in enumerate(splitters) if k in hot]  # ranges that hold one key

    ranged = records.withColumn("__range", range_of(F.col(key), splitters))
    quota = max(1, total // RANGES)
    parts = (ranged.groupBy("__range").agg(F.sum(size).alias("__bytes"))
             .select("__range", F.when(F.col("__range").isin(own), F.ceil(F.col("__bytes") / (2 * quota)))
                     .otherwise(1).alias("__parts")))  # at most 2 * RANGES rows
    part = F.pmod(F.xxhash64(tie), F.col("__parts"))
    ranged = ranged.join(F.broadcast(parts), "__range").withColumn("__part", part).drop("__parts")

    # Bytes and records before each part: the running sum of a table whose size is bounded by RANGES.
    before = Window.orderBy("__range", "__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("__range", "__part").agg(F.sum(size).alias("b"), F.count("*").alias("n"))
              .select("__range", "__part", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("__b"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__n")))
    within = Window.partitionBy("__range", "__part").orderBy(key, tie)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("__b") + F.sum(size).over(upto) - F.col(size) / 2
    placed = (ranged.join(F.broadcast(starts), ["__range", "__part"])
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int"))
              .withColumn("slot", F.col("__n") + F.row_number().over(within) - 1)
              .drop("__range", "__part", "__b", "__n"))
    placed = stored(placed, "shards")
    firsts = placed.groupBy("shard").agg(F.min("slot").alias("__first"))  # a row per shard
    return (placed.join(F.broadcast(firsts), "shard")
            .select(*[F.col(f"`{c}`") for c in records.columns], "shard", (F.col("slot") - F.col("__first")).alias("slot")))
