"""Customers' visits, put together from events as they arrive.

Each micro-batch appends the visits among its own events.  Visits at most the gap apart are one
visit, whichever batches they come from, so readers join what the batches wrote: an event
that comes late, even by days, closes the gap between two earlier visits.  The table is folded as it grows, and
no state is kept besides it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.asof import stretch_of
from eventide.operators.intervals import merge_intervals
from eventide.sources.sinks import append_batch, read_batches
from eventide.streaming.counts import fold_when_due
from eventide.streaming.ingest import AVAILABLE_NOW

GAP = "30 minutes"
VISITS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("events", T.LongType()),
])


def join_visits(visits: DataFrame, gap: str = GAP) -> DataFrame:
    """Visits of a customer that lie at most ``gap`` apart become one.

    They are joined within every hour first, so a busy customer's rows are spread over many tasks.
    """
    step = F.expr(f"INTERVAL {gap}")
    hourly = visits.withColumn("hour", stretch_of("session_start", 3600))
    joined = merge_intervals(hourly, ["customer_id", "hour"], "session_start", "session_end", step, "events").drop("hour")
    return merge_intervals(joined, ["customer_id"], "session_start", "session_end", step, "events")


def start_sessions(events: DataFrame, out: str, checkpoint: str, ts: str = "received_at", gap: str = GAP,
                   run: int = 0, trigger: dict | None = None) -> StreamingQuery:
    """Write the visits among the stream of distinct ``events`` to the table at ``out``."""
    none = F.lit(None).cast("long")

    def fold(rows: DataFrame) -> DataFrame:
        return join_visits(rows.distinct(), gap).withColumns({"run": none, "batch_id": none})

    def handler(batch: DataFrame, batch_id: int) -> None:
        single = batch.groupBy("customer_id", F.col(ts).alias("session_start")).agg(F.count("*").alias("events"))
        visits = join_visits(single.withColumn("session_end", F.col("session_start")), gap)
        append_batch(visits.select(*VISITS.fieldNames()), out, run, batch_id)
        fold_when_due(batch, batch_id, out, run, fold, VISITS, single_file=False)

    return (events.writeStream.foreachBatch(handler).outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def read_sessions(spark: SparkSession, out: str, gap: str = GAP) -> DataFrame:
    """Every visit so far: customer, first and last time, and number of events."""
    return join_visits(read_batches(spark, out, VISITS).distinct(), gap).select(*VISITS.fieldNames())
