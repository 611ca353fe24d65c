"""Raw feed intake: validate, decode, quarantine and stamp event bodies.

Feed records may be delivered more than once; copies repeat the whole row and
share ``feed_seq``, so every operator here counts a record once per
``feed_seq``.  Validation and decoding are row-local and run before the
de-duplicating shuffle, so only the narrow decoded columns (not the raw
bodies) of accepted records cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.stamp import time_uuid
from eventide.functions.wire import decode_wire
from eventide.schemas import LOG_FIELDS


def decode_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with a ``valid`` flag and the four decoded columns."""
    return decode_wire(feed, "payload", "valid")


def once_per_record(rows: DataFrame) -> DataFrame:
    """One copy of every feed record.

    Copies of a record repeat the whole row, so the rows derived from them are
    equal too and ``distinct()`` keeps one per ``feed_seq``.  It plans as a
    hash aggregate with a map-side step that drops copies within each task
    before the shuffle (``dropDuplicates`` on a key with string payload
    columns would fall back to a sort-based aggregate).
    """
    return rows.distinct()


def accepted_events(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid records, once per ``feed_seq``, with their decoded fields.

    Columns: feed_seq, received_at, customer_id, id, event_type, staff_id.
    """
    events = decode_feed(feed).where("valid").select("feed_seq", "received_at", *LOG_FIELDS)
    return once_per_record(events) if dedupe else events


def feed_rejects(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records that are not valid events, once per ``feed_seq``, unchanged."""
    rejects = decode_feed(feed).where(~F.col("valid")).select("feed_seq", "received_at", "payload")
    return once_per_record(rejects) if dedupe else rejects


def stamp_events(events: DataFrame, ts: str = "received_at", seq: str = "feed_seq") -> DataFrame:
    """Add ``event_ts`` (the supplied time) and ``event_uuid`` (see stamp)."""
    return events.withColumn("event_ts", F.col(ts)).withColumn("event_uuid", time_uuid(ts, seq))


def stamp_on_arrival(events: DataFrame, seq: str = "feed_seq") -> DataFrame:
    """Stamp with the time the job processes the rows instead of a given time.

    ``current_timestamp()`` is fixed once per query (per micro-batch in a
    stream), so all rows of one run share it and the UUIDs stay distinct
    through their position field.
    """
    return events.withColumn("event_ts", F.current_timestamp()).withColumn(
        "event_uuid", time_uuid(F.col("event_ts"), seq)
    )


def stamped_events(feed: DataFrame) -> DataFrame:
    """Accepted, de-duplicated, stamped events in stamped-log column order."""
    stamped = stamp_events(accepted_events(feed))
    return stamped.select("feed_seq", "customer_id", "event_ts", "event_uuid", *LOG_FIELDS[1:])
