"""Events joined, as they arrive, with the stored history of their customer.

The history is summed up once, to a row per customer, and stays as it is while
the stream runs.  The stream reads the ingest's log, whose records are already
distinct, so the join keeps no state: each micro-batch broadcasts a small
summary, and splits a hot customer's rows where the join has to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.schemas import LOG_FIELDS
from eventide.streaming.ingest import AVAILABLE_NOW

ENRICHED = ("feed_seq bigint, customer_id string, id string, event_type string, staff_id string, "
            "stored_events bigint, last_event_ts timestamp")


def stored_activity(log: DataFrame) -> DataFrame:
    """Per customer, the number of stored events and the time of the latest one."""
    return log.groupBy("customer_id").agg(F.count("*").alias("stored_events"), F.max("event_ts").alias("last_event_ts"))


def with_activity(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Every event with its customer's stored activity: 0 events and no time for a new customer."""
    return events.join(activity, "customer_id", "left").select(
        "feed_seq", *LOG_FIELDS, F.coalesce("stored_events", F.lit(0)).alias("stored_events"), "last_event_ts")


def start_enrichment(
    events: DataFrame, activity: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the stream of distinct ``events`` with their customers' activity to ``out``, each once.

    ``activity`` is read in every micro-batch, so it should be a stored table.
    """
    return (
        with_activity(events, activity).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(out)
    )


def read_enriched(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ENRICHED).parquet(out)
