"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never with inferred ones, so a
file with a drifting layout fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

# Field names of the JSON wire format of one event, in their documented order.
WIRE_FIELDS = ("customerId", "id", "eventType", "staffId")

# Log column that each wire field lands in, in the same order.
LOG_FIELDS = ("customer_id", "id", "event_type", "staff_id")

# Raw feed: one JSON body per record as delivered.
FEED = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Stored event log.  Key (customer_id, event_uuid, id); order within a
# customer (event_ts, event_uuid, id).
LOG = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_uuid", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("staff_id", T.StringType()),
    ]
)

LOG_KEY = ("customer_id", "event_uuid", "id")
LOG_ORDER = ("event_ts", "event_uuid", "id")

# Later writes to the log: each replaces the non-key columns of its key.
CHANGES = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_uuid", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("staff_id", T.StringType()),
    ]
)

# event_counts, running_count and sliding_count all share this shape.
COUNT_TABLE = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

# What each micro-batch wrote to the count tables.
COUNT_WRITES = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

# Accepted feed events after decoding and stamping.
STAMPED = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_uuid", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("staff_id", T.StringType()),
    ]
)

# Output of one streaming ingest: accepted and rejected records side by side,
# told apart by the partition column `accepted`.
INTAKE = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_uuid", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("staff_id", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "event_feed": FEED,
    "event_log": LOG,
    "log_changes": CHANGES,
    "event_counts": COUNT_TABLE,
    "running_count": COUNT_TABLE,
    "sliding_count": COUNT_TABLE,
    "count_writes": COUNT_WRITES,
}
