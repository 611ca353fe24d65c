"""Checks of the stored log and of the count tables kept beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.intervals import merge_intervals


def audit_counter(counter: DataFrame, log: DataFrame) -> DataFrame:
    """Per event type, what the durable counter says against what the log holds.

    Types of either table have a row; the log's null types share one.
    """
    counted = counter.select("event_type", F.col("count").alias("counted"), F.lit(0).cast("long").alias("logged"))
    logged = log.groupBy("event_type").agg(F.lit(0).cast("long").alias("counted"), F.count(F.lit(1)).alias("logged"))
    both = counted.unionByName(logged).groupBy("event_type").agg(F.sum("counted").alias("counted"), F.sum("logged").alias("logged"))
    return both.withColumn("difference", F.col("counted") - F.col("logged"))


def _with_repeated(log: DataFrame, gap: str) -> DataFrame:
    """The log with ``repeats``, the time and UUID of the equal event stored at most ``gap`` earlier."""
    alike = Window.partitionBy("customer_id", "id", "event_type", "staff_id").orderBy("event_ts", "event_uuid")
    before = F.lag(F.struct("event_ts", "event_uuid")).over(alike)
    near = F.col("event_ts") <= F.col("__before.event_ts") + F.expr(f"INTERVAL {gap}")
    return log.withColumn("__before", before).withColumn("repeats", F.when(near, F.col("__before"))).drop("__before")


def retried_writes(log: DataFrame, gap: str = "3 seconds") -> DataFrame:
    """Events stored again within ``gap`` of an equal one, with the row each repeats.

    Equal means the same customer, id, type and staff member, nulls included.
    """
    return _with_repeated(log, gap).where("repeats is not null").select(
        "customer_id", "event_uuid", "id", F.col("repeats.event_uuid").alias("repeats_uuid"))


def without_retries(log: DataFrame, gap: str = "3 seconds") -> DataFrame:
    """The log without the events that :func:`retried_writes` lists.  Doing it again removes nothing."""
    return _with_repeated(log, gap).where("repeats is null").drop("repeats")


def repaired_counter(counter: DataFrame, log: DataFrame, repaired: DataFrame) -> DataFrame:
    """Per event type: the counter's old value, the rows that the repair removed, and how many are left to count."""
    zero = F.lit(0).cast("bigint")
    rows = (counter.select("event_type", F.col("count").alias("old_count"), zero.alias("stored"), zero.alias("count"))
            .union(log.groupBy("event_type").agg(zero, F.count("*"), zero))
            .union(repaired.groupBy("event_type").agg(zero, zero, F.count("*"))))
    total = rows.where("event_type is not null").groupBy("event_type").agg(*[F.sum(c).alias(c) for c in ("old_count", "stored", "count")])
    return total.select("event_type", "old_count", (F.col("stored") - F.col("count")).alias("removed"), "count")


def first_snapshot(stored: DataFrame) -> DataFrame:
    """Count tables (``table_name``, ``event_type``, ``count``) as a snapshot that holds no micro-batches yet."""
    none = F.lit(None).cast("bigint")
    return stored.select("table_name", "event_type", "count", none.alias("run"), none.alias("batch_id"), none.alias("first_batch"))


def fold_counts(snapshot: DataFrame, writes: DataFrame) -> DataFrame:
    """A new snapshot of the count tables, with what whole micro-batches wrote to them folded in.

    ``writes`` says which ``run`` and ``batch_id`` wrote a ``count`` for an ``event_type`` to a
    ``table_name``, and may repeat rows of replayed batches.  Writes to ``event_counts`` are
    added, those to other tables replace what was there, the latest last.  Nothing is deleted.

    A snapshot has a row per table and type, with the batch that wrote its value, and rows without a
    type that list the batches it holds as ranges.  Held batches are passed over when they come again, so
    batches may be folded in any order and number of steps.
    """
    key, batch = ["table_name", "event_type"], ["table_name", "run"]
    held = snapshot.where("first_batch is not null").select(*batch, "first_batch", F.col("batch_id").alias("last_batch"))
    new = writes.join(held.toDF("t", "r", "first_batch", "last_batch"), (F.col("table_name") == F.col("t")) & (F.col("run") == F.col("r"))
                      & F.col("batch_id").between(F.col("first_batch"), F.col("last_batch")), "left_anti")
    once = new.groupBy(*key, "run", "batch_id").agg(F.max("count").alias("count"))
    values = snapshot.where("first_batch is null").select(*key, "run", "batch_id", "count").unionByName(once)
    latest = F.max_by(F.struct("count", "run", "batch_id"), F.struct("run", "batch_id"))  # stored values, without a run, come first
    folded = values.groupBy(*key).agg(F.sum("count").alias("total"), latest.alias("latest"))
    count = F.when(F.col("table_name") == "event_counts", F.col("total")).otherwise(F.col("latest.count"))
    # Neighbouring batches are first joined in blocks: a run may have very many.
    batches = new.select(*batch, F.floor(F.col("batch_id") / 4096).alias("block"), F.col("batch_id").alias("first_batch"),
                         F.col("batch_id").alias("last_batch")).distinct()
    blocks = merge_intervals(batches, [*batch, "block"], "first_batch", "last_batch", F.lit(1)).drop("block")
    ranges = merge_intervals(held.unionByName(blocks), batch, "first_batch", "last_batch", F.lit(1))
    return folded.select(*key, count.alias("count"), "latest.run", "latest.batch_id", F.lit(None).cast("bigint").alias("first_batch")).unionByName(
        ranges.select("table_name", F.lit(None).cast("string").alias("event_type"), F.lit(None).cast("bigint").alias("count"), "run",
                      F.col("last_batch").alias("batch_id"), "first_batch"))


def snapshot_counts(snapshot: DataFrame) -> DataFrame:
    """The count tables that a snapshot holds."""
    return snapshot.where("first_batch is null").select("table_name", "event_type", "count")
