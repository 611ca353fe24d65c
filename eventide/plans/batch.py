"""Batch jobs over the stored tables under ``root``.

Jobs that must leave a table behind (quarantine, merged log, lookup
documents, updated counter) write it to a new folder under the session's
``spark.checkpoint.dir`` and return it read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.wire import encode_wire
from eventide.operators import audits, counts, customers, feed, history, reports, upsert
from eventide.plans.count_tables import add_counts, labelled
from eventide.schemas import COUNT_WRITES, LOG, LOG_FIELDS
from eventide.session import fresh_dir
from eventide.sources.sinks import write_table
from eventide.sources.tables import read_changes, read_table, read_count_table, read_feed, read_log, register_tables

# Parameters of the lookup jobs.
DEFAULT_CUSTOMER = "anonymous"
DEFAULT_N = 5
# Cut-off times of the point-in-time window jobs (UTC).
SLIDING_TABLE_AS_OF = "2026-02-15 00:00:00"
CURRENT_WINDOW_AS_OF = "2026-03-01 12:00:00"


def event_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored log, read with its declared schema, unaltered."""
    return read_log(spark, root)


def event_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.event_count(read_log(spark, root))


def event_count_text(spark: SparkSession, root: str) -> DataFrame:
    return reports.event_count_text(read_log(spark, root))


def group_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.group_count(read_log(spark, root))


def group_count_sql(spark: SparkSession, root: str) -> DataFrame:
    """The per-type report as SQL over the stored tables registered by name.

    Every stored table under ``root`` becomes a view named after it, with the
    log known as ``events``; the report is then one SQL statement.
    """
    register_tables(spark, root, aliases={"event_log": "events"})
    return spark.sql(reports.EVENTS_PER_TYPE_SQL)


def group_count_json(spark: SparkSession, root: str) -> DataFrame:
    return reports.group_count_json(read_log(spark, root))


def customer_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_counts(read_log(spark, root))


def customer_filter(spark: SparkSession, root: str, customer: str = DEFAULT_CUSTOMER) -> DataFrame:
    return history.customer_filter(read_log(spark, root), customer)


def customer_events(
    spark: SparkSession, root: str, customer: str = DEFAULT_CUSTOMER, n: int = DEFAULT_N
) -> DataFrame:
    return history.customer_events(read_log(spark, root), customer, n)


def customer_events_sql(
    spark: SparkSession, root: str, customer: str = DEFAULT_CUSTOMER, n: int = DEFAULT_N
) -> DataFrame:
    """The first-n lookup as one SQL statement with bound parameters."""
    return history.customer_events_sql(spark, read_log(spark, root), customer, n)


def customer_timeline(spark: SparkSession, root: str) -> DataFrame:
    return history.customer_timeline(read_log(spark, root))


def customers_first_events(spark: SparkSession, root: str, n: int = DEFAULT_N) -> DataFrame:
    return history.first_events(read_log(spark, root), n, newest=False)


def customers_latest_events(spark: SparkSession, root: str, n: int = DEFAULT_N) -> DataFrame:
    return history.first_events(read_log(spark, root), n, newest=True)


def customer_history_json(spark: SparkSession, root: str, n: int = DEFAULT_N) -> DataFrame:
    """Latest-n lookup documents per customer, written as a table and read back."""
    docs = history.customer_history_json(read_log(spark, root), n)
    path = write_table(history.lookup_layout(docs), fresh_dir(spark, "customer_history"))
    return spark.read.schema(docs.schema).parquet(path)


def json_encode(spark: SparkSession, root: str) -> DataFrame:
    log = read_log(spark, root)
    return log.select("customer_id", "event_uuid", "id", encode_wire().alias("payload"))


def event_weights(spark: SparkSession, root: str) -> DataFrame:
    return counts.event_weights(read_log(spark, root))


def sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    return counts.sliding_counts(read_log(spark, root), "event_ts", "event_type", 10, 5)


def sliding_counts_wide(spark: SparkSession, root: str) -> DataFrame:
    return counts.sliding_counts(read_log(spark, root), "event_ts", "event_type", 7200, 3600)


def sliding_count_table(spark: SparkSession, root: str, as_of: str = SLIDING_TABLE_AS_OF) -> DataFrame:
    return counts.latest_window_counts(read_log(spark, root), as_of, "event_ts", "event_type", 10, 5)


def running_count_evict(spark: SparkSession, root: str) -> DataFrame:
    return counts.net_weights(read_log(spark, root), "customer_id")


def event_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The log with later writes applied, written as a new table and read back."""
    merged = upsert.upsert_log(read_log(spark, root), read_changes(spark, root))
    # Sorting each file by customer keeps per-customer reads of the merged log
    # selective (row-group statistics), at no extra shuffle.
    path = write_table(merged.sortWithinPartitions("customer_id", "event_ts"), fresh_dir(spark, "event_log_upsert"))
    return spark.read.schema(LOG).parquet(path)


# --- jobs over the raw feed -------------------------------------------------


def json_decode(spark: SparkSession, root: str) -> DataFrame:
    return feed.accepted_events(read_feed(spark, root)).select("feed_seq", *LOG_FIELDS)


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Invalid feed records, written to a quarantine table and read back."""
    rejects = feed.feed_rejects(read_feed(spark, root))
    path = write_table(rejects, fresh_dir(spark, "quarantine"))
    return spark.read.schema(rejects.schema).parquet(path)


def event_stamp(spark: SparkSession, root: str) -> DataFrame:
    stamped = feed.stamp_events(feed.accepted_events(read_feed(spark, root)))
    return stamped.select("feed_seq", "event_ts", "event_uuid")


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    events = feed.accepted_events(read_feed(spark, root))
    return counts.batch_counts(events, "received_at", "event_type", 5)


def running_count_history(spark: SparkSession, root: str) -> DataFrame:
    events = feed.accepted_events(read_feed(spark, root))
    return counts.running_count_history(events, "received_at", "event_type", 5)


def batch_preview(spark: SparkSession, root: str) -> DataFrame:
    events = feed.accepted_events(read_feed(spark, root))
    return counts.batch_preview(events, "received_at", "feed_seq", 10, 5)


def sliding_count_current(spark: SparkSession, root: str, as_of: str = CURRENT_WINDOW_AS_OF) -> DataFrame:
    events = feed.accepted_events(read_feed(spark, root))
    return counts.current_window_counts(events, as_of, "received_at", "event_type", 10)


def current_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-type report of the up-to-date log: stored rows with later writes
    applied, plus the valid feed events.

    The merged log is never materialised: the stored per-type counts are
    adjusted by the changed keys' old and new types, and the feed's valid
    events are added, all in one final aggregate.
    """
    log = read_log(spark, root)
    base = log.select("event_type", F.lit(1).cast("long").alias("delta"))
    adjust = upsert.type_count_changes(log, read_changes(spark, root))
    fed = feed.accepted_events(read_feed(spark, root)).select(
        "event_type", F.lit(1).cast("long").alias("delta")
    )
    totals = base.unionByName(adjust).unionByName(fed).groupBy("event_type").agg(F.sum("delta").alias("count"))
    return totals.where(F.col("count") > 0).select(
        F.col("event_type").alias("event"), F.col("count").cast("long").alias("count")
    )


def counter_totals_batch(spark: SparkSession, root: str) -> DataFrame:
    """Stored counter plus the feed's valid events per type, in one batch job."""
    stored = read_count_table(spark, root, "event_counts")
    events = feed.accepted_events(read_feed(spark, root))
    return add_counts(stored, events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count")))


def staff_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored events per staff member; events without one form a group of their own."""
    return read_log(spark, root).groupBy("staff_id").agg(F.count(F.lit(1)).alias("count"))


def counter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The durable counter against the log, to find lost or twice-counted events."""
    return audits.audit_counter(read_count_table(spark, root, "event_counts"), read_log(spark, root))


def retried_writes(spark: SparkSession, root: str) -> DataFrame:
    """Events that a retried write stored twice, each with the row it repeats."""
    return audits.retried_writes(read_log(spark, root))


def counter_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One new snapshot of the three count tables, with all micro-batch writes folded in.

    The application goes on writing meanwhile: the snapshot is a new table, and
    folding is exact for whatever writes it has read.
    """
    names = ("event_counts", "running_count", "sliding_count")
    stored = labelled({n: read_count_table(spark, root, n) for n in names})
    folded = audits.fold_counts(audits.first_snapshot(stored), read_table(spark, root, "count_writes", COUNT_WRITES))
    # A file for each table and task at most, however many micro-batches wrote before.
    path = write_table(folded.repartition("table_name", "event_type"), fresh_dir(spark, "counter_rollup"), ["table_name"])
    return audits.snapshot_counts(spark.read.schema(folded.schema).parquet(path))


def log_repair(spark: SparkSession, root: str) -> DataFrame:
    """The log without events that retried writes stored twice, and the counter set to what it then holds.

    Both are written as tables; returned is what changed per event type.
    """
    folder, log = fresh_dir(spark, "log_repair"), read_log(spark, root)
    write_table(audits.without_retries(log), f"{folder}/event_log.parquet")
    changed = audits.repaired_counter(read_count_table(spark, root, "event_counts"), log, read_log(spark, folder))
    path = write_table(changed, f"{folder}/changes")
    changed = spark.read.schema(changed.schema).parquet(path)
    write_table(changed.select("event_type", "count"), f"{folder}/event_counts.parquet")
    return changed


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The customer table, built from the up-to-date log: stored rows with later writes applied, plus the feed."""
    columns = ("customer_id", "event_ts", "event_type", "staff_id")
    current = upsert.upsert_log(read_log(spark, root), read_changes(spark, root)).select(*columns)
    fed = feed.accepted_events(read_feed(spark, root)).withColumnRenamed("received_at", "event_ts").select(*columns)
    table = customers.profiles(current.unionByName(fed))
    return spark.read.schema(table.schema).parquet(write_table(table, fresh_dir(spark, "customer_profiles")))


def event_log_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each stored event with the time it was valid, written as a table for reports as of a past time."""
    versions = upsert.log_versions(read_log(spark, root), read_changes(spark, root))
    return spark.read.schema(versions.schema).parquet(write_table(versions, fresh_dir(spark, "event_log_versions")))


def active_customers(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Distinct customers per event type over the last seven days, day by day, from stored daily sketches."""
    daily = customers.daily_customers(read_log(spark, root))
    path = write_table(daily, fresh_dir(spark, "daily_customers"))
    return customers.active_customers(spark.read.schema(daily.schema).parquet(path), days)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers who first appeared in a week come back in each later one."""
    return customers.weekly_retention(read_log(spark, root))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many customers get from viewing to filling the basket to buying within a week."""
    return customers.funnel(read_log(spark, root))


def repeat_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase made within two weeks of a return, with that return and the purchase before it."""
    return customers.repeat_purchases(read_log(spark, root))


def busiest_customers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten customers with most events on each day, to find robots and shared accounts."""
    return customers.busiest_customers(read_log(spark, root), n)


def log_difference(spark: SparkSession, root: str) -> DataFrame:
    """What the later writes really alter in the stored log: rows added, and rows whose values differ."""
    log = read_log(spark, root)
    return upsert.log_difference(log, upsert.upsert_log(log, read_changes(spark, root)))
