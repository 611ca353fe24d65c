"""Exact per-key row numbers that stay balanced when one key is huge.

``row_number() over (partition by key order by ...)`` sends every row of a key
to one task, so a key holding a third of the data would be sorted by a single
task.  :func:`split_row_number` cuts keys into consecutive segments of the full
order, numbers the rows of each segment in parallel, and adds the row count of the
key's earlier segments.

A segment begins at every so many-th row, chosen by a hash of the row.  A key
therefore has segments in proportion to its rows, however they bunch, and most keys have one.
Rows with equal times are cut apart by the later ordering columns.  The hash always chooses the same
rows, so a task that runs again after a lost executor cuts alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows in a segment, on average.
DEFAULT_SEGMENT_ROWS = 500_000
# Segments of all keys together, about.  Larger tables get larger segments, so that
# what is known of the segments can always be broadcast (some 2 MB).
MOST_SEGMENTS = 16_384


def _segment(place: Column) -> Column:
    """How many of the key's sorted ``__cuts`` are at or before ``place``: first by every ``__step``-th, then between two."""
    block = F.size(F.filter("__firsts", lambda cut: cut <= place))
    begin = (block - 1) * F.col("__step")
    inside = F.size(F.filter(F.slice("__cuts", begin + 1, F.col("__step")), lambda cut: cut <= place))
    return F.when(F.col("__cuts").isNull() | (block == 0), 0).otherwise(begin + inside)


def split_row_number(df: DataFrame, key: str, order: list[str], rn: str = "rn",
                     segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Add ``rn``: the 1-based position of each row within its ``key``, ascending by the columns ``order``.

    Rows without a key are numbered together, in one segment.  Rows that are equal in
    ``order`` lie in one segment too, and are numbered in any order.
    """
    place = F.struct(*order)
    every = max(segment_rows, df.count() // MOST_SEGMENTS)
    chosen = df.where(F.pmod(F.xxhash64(key, *order), F.lit(every)) == 0)
    cuts = chosen.groupBy(key).agg(F.array_sort(F.collect_set(place)).alias("__cuts"))
    cuts = cuts.withColumn("__step", F.ceil(F.sqrt(F.size("__cuts"))).cast("int"))
    cuts = F.broadcast(cuts.withColumn("__firsts", F.expr("transform(sequence(1, size(__cuts), __step), i -> __cuts[i - 1])")))

    split = df.join(cuts, key).select(key, _segment(place).alias("__seg"))  # only keys of several segments
    before = Window.partitionBy(key).orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (split.groupBy(key, "__seg").agg(F.count("*").alias("__n"))
               .select(key, "__seg", F.sum("__n").over(before).alias("__before")))
    segmented = df.join(cuts, key, "left").select(*df.columns, _segment(place).alias("__seg"))
    local = segmented.withColumn("__nth", F.row_number().over(Window.partitionBy(key, "__seg").orderBy(*order)))
    numbered = local.join(F.broadcast(offsets), [key, "__seg"], "left")
    return numbered.select(*[c for c in df.columns if c != rn], (F.col("__nth") + F.coalesce("__before", F.lit(0))).alias(rn))
