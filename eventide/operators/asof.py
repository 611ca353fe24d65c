"""The latest earlier row of another table, key by key.

A key may hold a large part of all rows, so time is cut into stretches.  Within a stretch, rows
find their match by a running maximum; what lies in earlier stretches is known from one
row for each key and stretch.  No task therefore sees more of a key than a stretch of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stretch_of(ts: str, seconds: int) -> Column:
    """The number of the stretch of so many seconds that holds a time."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def latest_before(left: DataFrame, right: DataFrame, by: str, ts: str, value: str, found_ts: str, found: str,
                  within: str, stretch_seconds: int = 3600, strict: bool = False) -> DataFrame:
    """Add to ``left`` the latest row of ``right`` with the same ``by``, at or before its ``ts`` (only before, if ``strict``).

    ``found_ts`` and ``found`` are that row's ``ts`` and ``value`` (the greatest if several share the
    time), or null if there is none within the interval ``within``.  Columns of ``left`` that are named
    like those two are replaced.
    """
    left = left.drop(found_ts, found)
    offer = F.struct(F.col(ts).alias("ts"), F.col(value).alias("value"))
    rows = (left.select(by, ts, F.struct(*left.columns).alias("__row"), F.lit(None).cast(right.select(offer.alias("o")).schema["o"].dataType).alias("__offer"))
            .unionByName(right.select(by, ts, offer.alias("__offer")), allowMissingColumns=True)
            .withColumn("__stretch", stretch_of(ts, stretch_seconds)).withColumn("__us", F.unix_micros(ts)))
    inside = Window.partitionBy(by, "__stretch").orderBy("__us").rangeBetween(Window.unboundedPreceding, -1 if strict else Window.currentRow)
    near = rows.withColumn("__near", F.max("__offer").over(inside)).where("__row is not null")
    earlier = Window.partitionBy(by).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(by, "__stretch").agg(F.max("__offer").alias("__last"))
              .select(by, "__stretch", F.max("__last").over(earlier).alias("__before")))
    best = F.coalesce("__near", "__before")
    fits = F.col("__best.ts") >= F.col(ts) - F.expr(f"INTERVAL {within}")
    return (near.join(before, [by, "__stretch"], "left").withColumn("__best", best)
            .select("__row.*", F.when(fits, F.col("__best.ts")).alias(found_ts), F.when(fits, F.col("__best.value")).alias(found)))
