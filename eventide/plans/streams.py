"""Structured Streaming jobs over the feed under ``root``.

Each job streams ``event_feed`` with its declared schema, processes everything
available (``availableNow``), stops, and returns its result read back from the
tables it wrote.  Outputs, checkpoints and stream state go to a new folder
under ``spark.checkpoint.dir`` per call, except for the ingest jobs, which keep
one lasting folder per feed; calling the ``start_*`` building blocks again
with the same folders resumes a query from its saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.buckets import utc_timestamp
from eventide.functions.wire import may_hold
from eventide.operators.counts import signed_weight
from eventide.operators.feed import decode_feed
from eventide.plans.count_tables import add_counts, labelled, replace_counts
from eventide.schemas import LOG_FIELDS
from eventide.session import fresh_dir, stable_dir
from eventide.sources.sinks import write_table
from eventide.sources.streams import feed_identity, read_feed_stream
from eventide.sources.tables import read_count_table, read_log
from eventide.streaming import counts as sc
from eventide.streaming.app import AppLayout, roll_over, run_once
from eventide.streaming.enrich import read_enriched, start_enrichment, stored_activity
from eventide.streaming.ingest import dedupe_records, read_ingested, read_log_stream, start_ingest
from eventide.streaming.returns import match_returns, start_trades
from eventide.streaming.sessions import read_sessions, start_sessions

# Version of the ingest's output: bump it whenever the intake layout or the
# decoding or stamping rules change, so a lasting ingest folder made under
# older rules is never resumed.
INTAKE_LAYOUT = "intake-v1"

# Stored bytes that one micro-batch of the continuous ingest or of the application takes.
STREAM_BYTES = 64 << 30
# The application is stopped at this time and restarted as a new run.
RESTART_AT = "2026-03-01 12:00:00"


def valid_stream(feed_stream: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded valid feed events (feed_seq, received_at, four fields)."""
    events = decode_feed(feed_stream).where("valid").select("feed_seq", "received_at", *LOG_FIELDS)
    return dedupe_records(events) if dedupe else events


def _finish(q) -> None:
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise err


def _persisted(spark: SparkSession, df: DataFrame, work: str, name: str) -> DataFrame:
    path = write_table(df, f"{work}/{name}")
    return spark.read.schema(df.schema).parquet(path)


def running_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running count per event type in stream state; final totals."""
    work = fresh_dir(spark, "running_count_stream")
    _finish(sc.start_running_counts(valid_stream(read_feed_stream(spark, root)), "event_type", f"{work}/out", f"{work}/ckpt"))
    return sc.read_running_counts(spark, f"{work}/out", "event_type")


def customer_running_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running count per customer in stream state (a high-cardinality key)."""
    work = fresh_dir(spark, "customer_running_count_stream")
    _finish(sc.start_running_counts(valid_stream(read_feed_stream(spark, root)), "customer_id", f"{work}/out", f"{work}/ckpt"))
    return sc.read_running_counts(spark, f"{work}/out", "customer_id")


def running_count_evict_stream(spark: SparkSession, root: str) -> DataFrame:
    """Net BUY minus RETURN per customer, state freed when a total hits zero."""
    work = fresh_dir(spark, "running_count_evict_stream")
    # Bodies that cannot name a weighted type need no parsing.
    feed = read_feed_stream(spark, root).where(may_hold("payload", "BUY", "RETURN"))
    # Copies of a record share its type, so keeping only weighted events before
    # de-duplicating gives the same totals with far less de-duplication state.
    weighted = valid_stream(feed, dedupe=False).where(signed_weight() != 0)
    events = dedupe_records(weighted.select("feed_seq", "customer_id", "event_type"), compact=False)
    _finish(sc.start_evicting_totals(events, "customer_id", signed_weight(), f"{work}/out", f"{work}/ckpt"))
    return sc.read_evicting_totals(spark, f"{work}/out", "customer_id")


def running_count_update(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of a new run written over the stored running_count table."""
    work = fresh_dir(spark, "running_count_update")
    _finish(sc.start_running_counts(valid_stream(read_feed_stream(spark, root)), "event_type", f"{work}/out", f"{work}/ckpt"))
    table = replace_counts(read_count_table(spark, root, "running_count"), sc.read_running_counts(spark, f"{work}/out"))
    return _persisted(spark, table, work, "running_count")


def sliding_count_update(spark: SparkSession, root: str) -> DataFrame:
    """Each type's latest 10-second window count written over sliding_count."""
    work = fresh_dir(spark, "sliding_count_update")
    events = valid_stream(read_feed_stream(spark, root))
    _finish(sc.start_latest_window(events, f"{work}/out", f"{work}/ckpt", ts="received_at"))
    table = replace_counts(read_count_table(spark, root, "sliding_count"), sc.read_latest_window(spark, f"{work}/out"))
    return _persisted(spark, table, work, "sliding_count")


def sliding_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """10-second windows every 5 seconds over the stream, 2-hour lateness bound."""
    work = fresh_dir(spark, "sliding_counts_stream")
    events = valid_stream(read_feed_stream(spark, root), dedupe=False)
    _finish(sc.start_window_counts(events, f"{work}/out", f"{work}/ckpt", ts="received_at", lateness="2 hours"))
    return sc.read_window_counts(spark, f"{work}/out")


def counter_totals_update(spark: SparkSession, root: str) -> DataFrame:
    """The stored counter plus the feed's events per type, written as a table."""
    work = fresh_dir(spark, "counter_totals_update")
    events = valid_stream(read_feed_stream(spark, root))
    _finish(sc.start_counter_increments(events, f"{work}/out", f"{work}/ckpt", ts="received_at"))
    table = add_counts(read_count_table(spark, root, "event_counts"), sc.read_counter_increments(spark, f"{work}/out"))
    return _persisted(spark, table, work, "event_counts")


def _ingest(spark: SparkSession, root: str, work: str, bytes_per_trigger=None, stamp_on_arrival=False) -> DataFrame:
    feed = read_feed_stream(spark, root, max_bytes_per_trigger=bytes_per_trigger)
    _finish(start_ingest(feed, f"{work}/intake", f"{work}/ckpt", stamp_on_arrival=stamp_on_arrival))
    return read_ingested(spark, f"{work}/intake")


def ingest_event_feed(spark: SparkSession, root: str) -> DataFrame:
    """Validated, stamped feed events appended once to this feed's log.

    The log, its quarantine and the progress live in one folder per feed
    location, so running the job again over the same feed adds no rows and
    only new feed files are ingested.
    """
    return _ingest(spark, root, stable_dir(spark, f"ingest_event_feed/{INTAKE_LAYOUT}", feed_identity(spark, root)))


def ingest_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """The ingest as a stream, in micro-batches of bounded size, resuming where it stopped."""
    return _ingest(spark, root, stable_dir(spark, f"ingest_event_stream/{INTAKE_LAYOUT}", feed_identity(spark, root)),
                   bytes_per_trigger=STREAM_BYTES)


def ingest_stamped_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """The ingest stamping events with their processing time (a new log per call)."""
    return _ingest(spark, root, fresh_dir(spark, "ingest_stamped_on_arrival"), stamp_on_arrival=True)


def enrich_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every valid feed event with what the log already holds of its customer."""
    work = fresh_dir(spark, "enrich_event_stream")
    _ingest(spark, root, work, STREAM_BYTES)
    activity = _persisted(spark, stored_activity(read_log(spark, root)), work, "activity")
    events = read_log_stream(spark, f"{work}/intake", max_bytes_per_trigger=STREAM_BYTES)
    _finish(start_enrichment(events, activity, f"{work}/out", f"{work}/ckpt-enriched"))
    return read_enriched(spark, f"{work}/out")


def customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's visits: events at most 30 minutes apart, however late they arrive."""
    work = fresh_dir(spark, "customer_sessions")
    events = valid_stream(read_feed_stream(spark, root, max_bytes_per_trigger=STREAM_BYTES))
    _finish(start_sessions(events, f"{work}/out", f"{work}/ckpt"))
    return read_sessions(spark, f"{work}/out")


def returned_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Every return of the stream with the purchase it most likely reverses, streamed or stored."""
    work = fresh_dir(spark, "returned_purchases")
    events = valid_stream(read_feed_stream(spark, root, max_bytes_per_trigger=STREAM_BYTES), dedupe=False)
    trades = dedupe_records(events.where(F.col("event_type").isin("BUY", "RETURN")))
    _finish(start_trades(trades, f"{work}/trades", f"{work}/ckpt"))
    return match_returns(spark, f"{work}/trades", read_log(spark, root))


def processing_time_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per type per micro-batch cut by the clock every 5 seconds."""
    work = fresh_dir(spark, "processing_time_counts")
    q = sc.start_tick_counts(valid_stream(read_feed_stream(spark, root)), f"{work}/out", f"{work}/ckpt")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return sc.read_tick_counts(spark, f"{work}/out")


def _stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_count_table(spark, root, name) for name in ("event_counts", "running_count", "sliding_count")}


def _written_tables(spark: SparkSession, layout: AppLayout, root: str, names) -> DataFrame:
    """Write the application's count tables beside its folders; read them back."""
    tables_root = roll_over(spark, layout, _stored(spark, root), f"{layout.work}/tables")
    return labelled({n: read_count_table(spark, tables_root, n) for n in names})


def event_stream_app(spark: SparkSession, root: str) -> DataFrame:
    """One run of the whole application; the three count tables it leaves."""
    layout = AppLayout(fresh_dir(spark, "event_stream_app"))
    run_once(spark, read_feed_stream(spark, root, max_bytes_per_trigger=STREAM_BYTES), layout, 1, STREAM_BYTES)
    return _written_tables(spark, layout, root, ("event_counts", "running_count", "sliding_count"))


def restart_new_run(spark: SparkSession, root: str, restart_at: str = RESTART_AT) -> DataFrame:
    """Run 1 takes events before ``restart_at``; run 2, with fresh state, the rest."""
    layout = AppLayout(fresh_dir(spark, "restart_new_run"))
    cut = utc_timestamp(restart_at)
    feed = read_feed_stream(spark, root, max_bytes_per_trigger=STREAM_BYTES)
    run_once(spark, feed.where(F.col("received_at") < cut), layout, 1, STREAM_BYTES)
    run_once(spark, feed.where(F.col("received_at") >= cut), layout, 2, STREAM_BYTES)
    return _written_tables(spark, layout, root, ("event_counts", "running_count"))

