"""Event counts by type: per batch, running, sliding-window and signed totals.

Batches and windows are epoch-aligned and half-open on an event time column
(the log's ``event_ts`` or the feed's ``received_at``).  Every count is first
combined per task (partial aggregation), so a dominant type or customer never
funnels raw rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.buckets import bucket_end, utc_timestamp

BATCH_SECONDS = 5
WINDOW_SECONDS = 10
SLIDE_SECONDS = 5


def _seconds(value) -> float:
    return value.total_seconds() if isinstance(value, dt.timedelta) else float(value)


def _interval(seconds: float) -> str:
    us = int(round(seconds * 1_000_000))
    return f"{us // 1_000_000} seconds" if us % 1_000_000 == 0 else f"{us} microseconds"


def event_weights(log: DataFrame, key: str = "event_type") -> DataFrame:
    """Every stored row as (row key, key value, weight 1): the input of all counts."""
    return log.select("customer_id", "event_uuid", "id", key, F.lit(1).cast("long").alias("weight"))


def batch_counts(
    events: DataFrame, ts: str = "event_ts", key: str = "event_type", seconds: float = BATCH_SECONDS
) -> DataFrame:
    """Events per (batch, key); only non-empty pairs. Columns batch_end, key, count."""
    return (
        events.groupBy(bucket_end(ts, seconds).alias("batch_end"), F.col(key))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def running_count_history(
    events: DataFrame, ts: str = "event_ts", key: str = "event_type", seconds: float = BATCH_SECONDS
) -> DataFrame:
    """The running count of each key after every batch in which it occurs.

    The cumulative window runs over per-batch counts, at most one row per
    batch and key, so its size follows the time span, not the event volume.
    """
    per_batch = batch_counts(events, ts, key, seconds)
    upto = Window.partitionBy(key).orderBy("batch_end").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select("batch_end", key, F.sum("count").over(upto).cast("long").alias("count"))


def sliding_counts(
    events: DataFrame,
    ts: str = "event_ts",
    key: str = "event_type",
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
) -> DataFrame:
    """Events per (window, key) for windows of ``length`` starting every ``slide``.

    Columns window_start, window_end, key, count; empty windows give no row.
    """
    length, slide = _seconds(length), _seconds(slide)
    win = F.window(F.col(ts), _interval(length), _interval(slide))
    counted = events.groupBy(win.alias("w"), F.col(key)).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "count"
    )


def latest_window_counts(
    events: DataFrame,
    as_of,
    ts: str = "event_ts",
    key: str = "event_type",
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
) -> DataFrame:
    """Per key, its count in the latest window closed by ``as_of`` that holds it.

    A window is closed when its end is at or before ``as_of``.  The value stays
    however long ago that window closed, as a table updated only by non-empty
    windows shows it.  Columns: key, count.
    """
    length = _seconds(length)
    cutoff = utc_timestamp(as_of)
    early = events.where(F.col(ts) < cutoff)
    closed = sliding_counts(early, ts, key, length, slide).where(F.col("window_end") <= cutoff)
    return closed.groupBy(key).agg(F.max_by("count", "window_end").alias("count"))


def window_counts(
    events: DataFrame, start, end, ts: str = "event_ts", key: str = "event_type"
) -> DataFrame:
    """Events per key with ``start <= ts < end``; keys without events give no row."""
    picked = events.where((F.col(ts) >= utc_timestamp(start)) & (F.col(ts) < utc_timestamp(end)))
    return picked.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def current_window_counts(
    events: DataFrame, as_of, ts: str = "event_ts", key: str = "event_type", length: float = WINDOW_SECONDS
) -> DataFrame:
    """Counts in the one window [as_of - length, as_of); quiet keys are absent."""
    end = utc_timestamp(as_of)
    start = end - F.expr(f"interval {_interval(_seconds(length))}")
    return window_counts(events, start, end, ts, key)


def batch_preview(
    events: DataFrame,
    ts: str = "received_at",
    tiebreak: str = "feed_seq",
    n: int = 10,
    seconds: float = BATCH_SECONDS,
) -> DataFrame:
    """The first ``n`` events of every non-empty batch, by (ts, tiebreak).

    Columns batch_end, rn (int), tiebreak.  Planned as a partial top-n per
    task before the shuffle, so a crowded batch costs n rows per task.
    """
    batched = events.withColumn("batch_end", bucket_end(ts, seconds))
    w = Window.partitionBy("batch_end").orderBy(F.col(ts), F.col(tiebreak))
    ranked = batched.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= F.lit(n))
    return ranked.select("batch_end", F.col("rn").cast("int").alias("rn"), tiebreak)


def signed_weight(col: str = "event_type", plus: str = "BUY", minus: str = "RETURN") -> Column:
    """+1 for exactly ``plus``, -1 for exactly ``minus``, else 0 (nulls too)."""
    c = F.col(col)
    return F.when(c == F.lit(plus), F.lit(1)).when(c == F.lit(minus), F.lit(-1)).otherwise(F.lit(0)).cast("long")


def net_weights(
    events: DataFrame, key: str = "customer_id", weight: Column | None = None
) -> DataFrame:
    """Total signed weight per key, keeping only keys whose total is not zero.

    Rows of weight 0 are dropped before the shuffle; they cannot change a total.
    """
    weight = signed_weight() if weight is None else weight
    weighted = events.select(key, weight.alias("w")).where(F.col("w") != 0)
    totals = weighted.groupBy(key).agg(F.sum("w").cast("long").alias("count"))
    return totals.where(F.col("count") != 0)
