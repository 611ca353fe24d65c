"""Intervals per key, joined where they overlap or lie close together.

Joining is associative: intervals joined in parts and then together give the same as
all at once, so partial results can be stored and merged later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(rows: DataFrame, keys: list[str], start: str, end: str, gap: Column, total: str | None = None) -> DataFrame:
    """Intervals at most ``gap`` apart become one; ``total``, if given, is summed.

    Returns the columns ``keys``, ``start``, ``end`` (inclusive) and ``total``.
    """
    order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(F.col(start) <= reached + gap, 0).otherwise(1)
    numbered = rows.withColumn("__first", first).withColumn(
        "__nth", F.sum("__first").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sums = [F.sum(total).alias(total)] if total else []
    return numbered.groupBy(*keys, "__nth").agg(F.min(start).alias(start), F.max(end).alias(end), *sums).drop("__nth")
