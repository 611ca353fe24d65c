"""Stateful and per-micro-batch counts over an event stream.

Results leave each query through ``foreachBatch`` as rows tagged with
(run, batch_id) and appended to a table (see :mod:`eventide.sources.sinks`).
A micro-batch replayed after a failure reads the same input and restores the
same state version, so it appends identical rows; the readers below collapse
them.  Each reader gives the table a job would otherwise keep updated in
place, without ever rewriting a file.  Tables with a row per key are folded as
they grow, so a reader opens a bounded number of files however long a query runs.

Queries take the decoded event stream (columns feed_seq, received_at or
event_ts, customer_id, id, event_type, staff_id), already de-duplicated.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.buckets import bucket_end, bucket_start
from eventide.operators import counts as batch_counts
from eventide.sources import sinks
from eventide.sources.sinks import append_batch, read_batches
from eventide.streaming.ingest import AVAILABLE_NOW, drop_local_copies

_KEYED = T.StructType([T.StructField("key", T.StringType()), T.StructField("count", T.LongType())])


def _start(df: DataFrame, handler: Callable, checkpoint: str, trigger: dict | None, mode: str) -> StreamingQuery:
    return (
        df.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _appender(path: str, run: int, single_file: bool = False, fold: Callable | None = None) -> Callable:
    def handler(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, path, run, batch_id, single_file=single_file)
        if fold:
            fold_when_due(batch, batch_id, path, run, fold, single_file=single_file)

    return handler


def fold_when_due(batch: DataFrame, batch_id: int, path: str, run: int, fold: Callable,
                  schema: T.StructType = _KEYED, single_file: bool = True) -> None:
    """Fold the table at ``path`` if this micro-batch begins a new folder of it."""
    if batch_id and batch_id % sinks.SPAN == 0:
        sinks.fold_batches(batch.sparkSession, path, schema, fold, run, batch_id, single_file=single_file)


def _folded_latest(rows: DataFrame) -> DataFrame:
    """The latest row of every key."""
    at = F.struct("run", "batch_id")
    return rows.groupBy("key").agg(F.max_by(F.struct("count", "run", "batch_id"), at).alias("v")).select("key", "v.*")


def _folded_sum(rows: DataFrame) -> DataFrame:
    """One row per key with the sum of its counts, each batch counted once."""
    once = rows.dropDuplicates(["run", "batch_id", "key"])
    none = F.lit(None).cast("long")
    return once.groupBy("key").agg(F.sum("count").alias("count")).select("key", "count", none.alias("run"), none.alias("batch_id"))


def _folded_window(rows: DataFrame) -> DataFrame:
    """One row per key with its latest bucket and the count there."""
    once = rows.dropDuplicates(["run", "batch_id", "key"])
    per_bucket = once.groupBy("key", "run", "bucket").agg(F.sum("count").alias("count"), F.max("batch_id").alias("batch_id"))
    top = F.max_by(F.struct("bucket", "count", "run", "batch_id"), F.struct("run", "bucket"))
    return per_bucket.groupBy("key").agg(top.alias("v")).select("key", "v.*")


def _few_keys(key: str) -> bool:
    """Outputs keyed by event type hold about a dozen rows per micro-batch."""
    return key == "event_type"


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the value written by the latest (run, batch_id)."""
    order = F.struct("run", "batch_id")
    return df.groupBy(*keys).agg(F.max_by("count", order).alias("count"))


# --- running count kept in the state store ----------------------------------


def start_running_counts(
    events: DataFrame, key: str, out: str, checkpoint: str, run: int = 0, trigger: dict | None = None
) -> StreamingQuery:
    """Running count per ``key`` in Spark's state store (update mode).

    The aggregation combines each task's rows before the shuffle to the state
    store, so a hot key costs one partial row per task.  Each micro-batch
    appends the keys it changed with their new totals.
    """
    totals = events.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).cast("long").alias("count"))
    return _start(totals, _appender(out, run, _few_keys(key), _folded_latest), checkpoint, trigger, "update")


def read_running_counts(spark: SparkSession, out: str, key: str = "event_type") -> DataFrame:
    """Last written running count per key."""
    return _latest(read_batches(spark, out, _KEYED), ["key"]).withColumnRenamed("key", key)


# --- running total that frees a key's state when it returns to zero ---------


def start_evicting_totals(
    events: DataFrame,
    key: str,
    weight,
    out: str,
    checkpoint: str,
    run: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Total ``weight`` per ``key`` in state; the state is dropped at zero.

    Rows of weight 0 never reach the state.  Each Arrow batch of
    rows is first summed per key, so a hot key reaches its stateful task as at
    most one row per batch.  A key
    returning to zero is written with count 0, which the reader drops.
    """
    # The two Python steps are closures so that they travel to executors by
    # value; executors need pandas but not this package.
    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.groupby("key", sort=False, dropna=False)["w"].sum().reset_index()

    def evolve(key, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total = state.get[0] if state.exists else 0
        for part in parts:
            total += int(part["w"].sum())
        if total == 0:
            state.remove()
        else:
            state.update((total,))
        yield pd.DataFrame({"key": [key[0]], "count": [total]})

    weighted = events.select(F.col(key).alias("key"), weight.cast("long").alias("w")).where(F.col("w") != 0)
    combined = weighted.mapInPandas(combine, "key string, w long")
    totals = combined.groupBy("key").applyInPandasWithState(
        evolve, _KEYED, T.StructType([T.StructField("total", T.LongType())]), "update", GroupStateTimeout.NoTimeout
    )
    return _start(totals, _appender(out, run, fold=_folded_latest), checkpoint, trigger, "update")


def read_evicting_totals(spark: SparkSession, out: str, key: str = "customer_id") -> DataFrame:
    """Keys whose last written total is not zero."""
    latest = _latest(read_batches(spark, out, _KEYED), ["key"])
    return latest.where(F.col("count") != 0).withColumnRenamed("key", key)


# --- durable counter: per-micro-batch increments ----------------------------

_PREVIEW = T.StructType(
    [
        T.StructField("batch_end", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("feed_seq", T.LongType()),
    ]
)


def write_counter_increments(
    batch: DataFrame,
    batch_id: int,
    out: str,
    run: int,
    ts: str = "event_ts",
    preview_out: str | None = None,
    preview_rows: int = 10,
) -> None:
    """Append one micro-batch's count per type (and, optionally, its preview rows)."""
    inc = batch.groupBy(F.col("event_type").alias("key")).agg(F.count(F.lit(1)).cast("long").alias("count"))
    append_batch(inc, out, run, batch_id, single_file=True)
    fold_when_due(batch, batch_id, out, run, _folded_sum)
    if preview_out:
        in_batch = Window.partitionBy("batch_end").orderBy(F.col(ts), F.col("feed_seq"))
        shown = (
            batch.withColumn("batch_end", bucket_end(ts, batch_counts.BATCH_SECONDS))
            .withColumn("rn", F.row_number().over(in_batch))
            .where(F.col("rn") <= F.lit(preview_rows))
            .select("batch_end", F.col(ts).alias("ts"), "feed_seq")
        )
        append_batch(shown, preview_out, run, batch_id)


def start_counter_increments(
    events: DataFrame,
    out: str,
    checkpoint: str,
    run: int = 0,
    trigger: dict | None = None,
    ts: str = "event_ts",
    preview_out: str | None = None,
    preview_rows: int = 10,
) -> StreamingQuery:
    """Append each micro-batch's count per type: the counter's increments.

    With ``preview_out`` it also appends, per 5-second batch of ``ts``, the
    first ``preview_rows`` events of the micro-batch; the preview reader keeps
    the first ones across micro-batches.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_counter_increments(batch, batch_id, out, run, ts, preview_out, preview_rows)
        finally:
            batch.unpersist()

    return _start(events, handler, checkpoint, trigger, "append")


def read_counter_increments(spark: SparkSession, out: str) -> DataFrame:
    """Total increments per type, each (run, batch_id) counted once."""
    inc = read_batches(spark, out, _KEYED).dropDuplicates(["run", "batch_id", "key"])
    return inc.groupBy(F.col("key").alias("event_type")).agg(F.sum("count").cast("long").alias("count"))


def read_preview(spark: SparkSession, out: str, n: int = 10) -> DataFrame:
    """First ``n`` events of every 5-second batch across all micro-batches."""
    shown = read_batches(spark, out, _PREVIEW).dropDuplicates(["run", "feed_seq"])
    return batch_counts.batch_preview(shown.drop("batch_end"), "ts", "feed_seq", n)


# --- latest window per type --------------------------------------------------


def write_latest_window(
    batch: DataFrame, batch_id: int, out: str, run: int, ts: str = "event_ts",
    slide: float = batch_counts.SLIDE_SECONDS,
) -> None:
    """Append, per type, one micro-batch's newest slide bucket and its count there."""
    per_bucket = batch.groupBy(F.col("event_type").alias("key"), bucket_start(ts, slide).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )
    newest = per_bucket.groupBy("key").agg(F.max_by(F.struct("bucket", "n"), "bucket").alias("b"))
    rows = newest.select("key", F.col("b.bucket").alias("bucket"), F.col("b.n").cast("long").alias("count"))
    append_batch(rows, out, run, batch_id, single_file=True)
    fold_when_due(batch, batch_id, out, run, _folded_window, _LATEST)


def start_latest_window(
    events: DataFrame,
    out: str,
    checkpoint: str,
    run: int = 0,
    trigger: dict | None = None,
    ts: str = "event_ts",
    slide: float = batch_counts.SLIDE_SECONDS,
) -> StreamingQuery:
    """Track each type's count in its latest window (length = 2 x slide).

    The latest window holding a type starts at the slide bucket of the type's
    newest event, and nothing of that type is newer, so its count is the
    type's count in that one bucket.  Each micro-batch appends, per type, its
    newest bucket and the count there; late events are included exactly, and
    no per-window state is kept.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_latest_window(batch, batch_id, out, run, ts, slide)

    return _start(events, handler, checkpoint, trigger, "append")


def start_batch_tables(
    events: DataFrame,
    increments_out: str,
    latest_out: str,
    checkpoint: str,
    run: int = 0,
    trigger: dict | None = None,
    ts: str = "event_ts",
    preview_out: str | None = None,
) -> StreamingQuery:
    """Counter increments, preview and latest windows from one pass per micro-batch.

    All three are computed from the micro-batch alone, so one query serves
    them: each micro-batch of the log is read once, and the few columns in use
    are cached while the three small results are written.
    """
    used = events.select("event_type", ts, *(["feed_seq"] if preview_out else []))

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_counter_increments(batch, batch_id, increments_out, run, ts, preview_out)
            write_latest_window(batch, batch_id, latest_out, run, ts)
        finally:
            batch.unpersist()

    return _start(used, handler, checkpoint, trigger, "append")


_LATEST = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("bucket", T.TimestampType()),
        T.StructField("count", T.LongType()),
    ]
)


def read_latest_window(spark: SparkSession, out: str) -> DataFrame:
    """Per type, the count in its latest window (the latest run's, if several)."""
    rows = read_batches(spark, out, _LATEST).dropDuplicates(["run", "batch_id", "key"])
    newest = rows.groupBy("key").agg(F.max(F.struct("run", "bucket")).alias("top"))
    picked = rows.join(newest, "key").where(F.struct("run", "bucket") == F.col("top"))
    return picked.groupBy(F.col("key").alias("event_type")).agg(F.sum("count").cast("long").alias("count"))


# --- sliding window counts with a lateness allowance -------------------------

_WINDOWED = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def start_window_counts(
    events: DataFrame,
    out: str,
    checkpoint: str,
    run: int = 0,
    trigger: dict | None = None,
    ts: str = "received_at",
    length: str = "10 seconds",
    slide: str = "5 seconds",
    lateness: str = "2 hours",
) -> StreamingQuery:
    """Count per (sliding window, type), bounding state by ``lateness``.

    The watermark trails the newest time seen by ``lateness``: windows that
    end behind it are final and leave the state store, and events arriving for
    them are dropped.  Records are de-duplicated within the same bound, after
    each task has dropped the copies among its own rows.
    """
    # Spark drops rows at the watermark itself; an event exactly that late still counts.
    marked = drop_local_copies(events).withWatermark(ts, f"{lateness} 1 millisecond").dropDuplicates(["feed_seq", ts])
    counted = marked.groupBy(F.window(F.col(ts), length, slide).alias("w"), F.col("event_type").alias("key")).agg(
        F.count(F.lit(1)).cast("long").alias("count")
    )
    flat = counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key", "count"
    )
    return _start(flat, _appender(out, run), checkpoint, trigger, "update")


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final count per (window, type): the last version written."""
    latest = _latest(read_batches(spark, out, _WINDOWED), ["window_start", "window_end", "key"])
    return latest.select("window_start", "window_end", F.col("key").alias("event_type"), "count")


# --- counts per processing-time batch ------------------------------------------

_TICKED = T.StructType(
    [
        T.StructField("batch_end", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def start_tick_counts(
    events: DataFrame, out: str, checkpoint: str, run: int = 0, interval: str = "5 seconds"
) -> StreamingQuery:
    """Count per type in each micro-batch cut by the clock every ``interval``.

    A micro-batch holds what arrived since the previous tick and is labelled
    with its own trigger time, as a receiver-based stream batches events.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        per_type = batch.groupBy("batch_end", F.col("event_type").alias("key"))
        append_batch(per_type.agg(F.count(F.lit(1)).cast("long").alias("count")), out, run, batch_id, single_file=True)

    # In the stream's own plan this is the trigger's time, which a replay keeps.
    return _start(events.withColumn("batch_end", F.current_timestamp()), handler, checkpoint, {"processingTime": interval}, "append")


def read_tick_counts(spark: SparkSession, out: str) -> DataFrame:
    ticks = read_batches(spark, out, _TICKED).dropDuplicates(["run", "batch_id", "key"])
    return ticks.select("batch_end", F.col("key").alias("event_type"), "count")
