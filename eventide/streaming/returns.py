"""Returned goods matched with their purchases.

The stream keeps purchases and returns, each record once.  The match is made when it is
read: a purchase may be delivered long after its return, and would change an earlier answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.asof import latest_before
from eventide.streaming.ingest import AVAILABLE_NOW

TRADES = "feed_seq bigint, customer_id string, traded_at timestamp, id string, event_type string"


def start_trades(events: DataFrame, out: str, checkpoint: str, ts: str = "received_at", trigger: dict | None = None) -> StreamingQuery:
    """Append the purchases and returns of a stream of distinct ``events`` to ``out``, each once."""
    trades = events.where(F.col("event_type").isin("BUY", "RETURN"))
    return (trades.select("feed_seq", "customer_id", F.col(ts).alias("traded_at"), "id", "event_type")
            .writeStream.format("parquet").partitionBy("event_type").option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or AVAILABLE_NOW)).start(out))


def match_returns(spark: SparkSession, out: str, log: DataFrame, within: str = "14 days") -> DataFrame:
    """Every return with the time and id of the customer's latest purchase up to then.

    Purchases come from the stream and from ``log``.  Of several at one time the greatest id is taken.
    Both columns are null where no purchase lies ``within`` that time before the return.
    """
    trades = spark.read.schema(TRADES).parquet(out)
    returns = trades.where("event_type = 'RETURN'").select("feed_seq", "customer_id", F.col("traded_at").alias("returned_at"))
    bought = trades.where("event_type = 'BUY'").select("customer_id", F.col("traded_at").alias("returned_at"), "id")
    stored = log.where("event_type = 'BUY'").select("customer_id", F.col("event_ts").alias("returned_at"), "id")
    return latest_before(returns, bought.union(stored), "customer_id", "returned_at", "id", "bought_at", "purchase_id", within)
