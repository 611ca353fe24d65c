"""Continuous feed ingest with exactly-once output.

One streaming query validates, de-duplicates and stamps the feed and writes
every distinct record once to an *intake* table through Spark's file sink,
partitioned by ``accepted``: ``accepted=true`` is the event log, and
``accepted=false`` the quarantine holding rejected bodies unchanged.  The file
sink commits each micro-batch in its metadata log, so a replayed or retried
batch adds no rows, and the checkpoint lets a stopped job resume where it
left off.  Readers of the folder see only committed files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide import schemas
from eventide.functions.stamp import time_uuid
from eventide.operators.feed import decode_feed
from eventide.schemas import LOG_FIELDS
from eventide.sources.streams import read_table_stream

AVAILABLE_NOW = {"availableNow": True}


def drop_local_copies(rows: DataFrame) -> DataFrame:
    """Drop repeated ``feed_seq`` values within each Arrow batch of each task.

    Streaming de-duplication has no map-side step: every copy of a record is
    shuffled to the one task that owns its key, so a record delivered a
    million times would load one task with a million rows.  Copies are whole
    identical rows, so they cannot be salted apart; dropping them inside each
    source task first (vectorised, one batch of rows at a time) leaves at most
    one copy per batch to cross the shuffle.
    """

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.unique(batch.column("feed_seq").to_numpy(), return_index=True)[1]
            yield batch.take(pa.array(first))

    return rows.mapInArrow(drop, rows.schema)


LANE_BITS, BLOCK_BITS = 6, 16


def first_copies(rows: DataFrame) -> DataFrame:
    """Keep one copy of every ``feed_seq`` across the whole stream, with one bit of state for each.

    Numbers are dealt into 64 lanes, and each lane into blocks of 65,536 numbers.  A block's state
    is a compressed bitmap: some 30 bytes once a gapless feed has filled it, 8 KB at most.
    Neighbouring records lie in different lanes, so a busy feed keeps many tasks at work.
    """
    schema = rows.schema
    instants = [f.name for f in schema if isinstance(f.dataType, T.TimestampType)]
    # Times travel as numbers: pandas would read them in local time, where an hour can occur twice.
    plain = rows.withColumns({c: F.unix_micros(c) for c in instants})

    def keep(key, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        packed = np.frombuffer(zlib.decompress(state.get[0]), np.uint8) if state.exists else np.zeros(1 << BLOCK_BITS - 3, np.uint8)
        seen = np.unpackbits(packed).astype(bool)
        for part in parts:
            at = part["feed_seq"].to_numpy() >> LANE_BITS & (1 << BLOCK_BITS) - 1
            first = np.unique(at, return_index=True)[1]
            new = first[~seen[at[first]]]
            seen[at[new]] = True
            yield part.iloc[new].drop(columns=["__block", "__lane"])
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    block = F.shiftright("feed_seq", LANE_BITS + BLOCK_BITS)
    lane = F.col("feed_seq").bitwiseAND(F.lit((1 << LANE_BITS) - 1))
    kept = plain.withColumns({"__block": block, "__lane": lane}).groupBy("__block", "__lane").applyInPandasWithState(
        keep, plain.schema, T.StructType([T.StructField("seen", T.BinaryType())]), "append", GroupStateTimeout.NoTimeout)
    return kept.withColumns({c: F.timestamp_micros(c) for c in instants})


def dedupe_records(decoded: DataFrame, compact: bool = True) -> DataFrame:
    """Keep one copy of every ``feed_seq`` across the whole stream, however far apart copies arrive.

    Copies within a task are dropped before the shuffle (see :func:`drop_local_copies`).  Without ``compact`` the state
    holds every ``feed_seq`` as a key of its own; queries whose own state function writes
    updates need that, since Spark runs no two such functions in that mode.
    """
    rows = drop_local_copies(decoded)
    return first_copies(rows) if compact else rows.dropDuplicates(["feed_seq"])


def intake_rows(feed_stream: DataFrame, stamp_on_arrival: bool = False) -> DataFrame:
    """Distinct feed records in the intake layout (see :data:`schemas.INTAKE`).

    Accepted rows carry the decoded, stamped event and no body; rejected rows
    carry only feed_seq, received_at and the body.  ``stamp_on_arrival`` stamps
    with the micro-batch's processing time instead of ``received_at``.
    """
    decoded = decode_feed(feed_stream)
    ok = F.col("valid")
    slim = decoded.select(
        "feed_seq",
        "received_at",
        F.when(~ok, F.col("payload")).alias("payload"),
        *LOG_FIELDS,
        ok.alias("accepted"),
    )
    distinct = dedupe_records(slim)
    event_ts = F.current_timestamp() if stamp_on_arrival else F.col("received_at")
    accepted = F.col("accepted")
    stamped = distinct.withColumn("event_ts", F.when(accepted, event_ts))
    stamped = stamped.withColumn("event_uuid", F.when(accepted, time_uuid(F.col("event_ts"), "feed_seq")))
    return stamped.select(*schemas.INTAKE.fieldNames())


def start_ingest(
    feed_stream: DataFrame,
    intake_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    stamp_on_arrival: bool = False,
) -> StreamingQuery:
    """Start the ingest query writing to ``intake_dir``."""
    rows = intake_rows(feed_stream, stamp_on_arrival)
    return (
        rows.writeStream.format("parquet")
        .partitionBy("accepted")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(intake_dir)
    )


def read_intake(spark: SparkSession, intake_dir: str) -> DataFrame:
    return spark.read.schema(schemas.INTAKE).parquet(intake_dir)


def read_ingested(spark: SparkSession, intake_dir: str) -> DataFrame:
    """Accepted events: feed_seq plus the stamped log columns."""
    return read_intake(spark, intake_dir).where(F.col("accepted")).select(*schemas.STAMPED.fieldNames())


def read_quarantine(spark: SparkSession, intake_dir: str) -> DataFrame:
    return read_intake(spark, intake_dir).where(~F.col("accepted")).select("feed_seq", "received_at", "payload")


def read_log_stream(
    spark: SparkSession, intake_dir: str, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The accepted events of an intake table, as a stream of new commits.

    Either limit bounds a micro-batch when a consumer catches up on a long backlog.
    """
    stream = read_table_stream(spark, intake_dir, schemas.INTAKE, None, max_files_per_trigger,
                               max_bytes_per_trigger=max_bytes_per_trigger)
    return stream.where(F.col("accepted")).select(*schemas.STAMPED.fieldNames())
