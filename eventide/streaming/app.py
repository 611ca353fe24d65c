"""The event application: one feed stream fanned out to a log and three tables.

Layout under the application folder ``work``::

    runs/<run>/intake/            log + quarantine (file sink, exactly once)
    event_counts_increments/      counter increments per micro-batch
    running_count_versions/       running counts written per micro-batch
    sliding_count_latest/         newest window per type per micro-batch
    preview/                      first events of each 5-second batch
    checkpoints/<run>/<query>/    progress and state of each query

The ingest query stamps the feed once into the run's intake folder; the two
count queries stream from that log, so every table sees the same events with
the same stamps.  A *run* is one life of the application's state: a new run
starts with empty stream state (running counts start over) and its own log,
while the counter increments and table versions of earlier runs are kept, so
the durable counter continues.  Restarting the same run resumes every query
from its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.count_tables import add_counts, labelled, replace_counts
from eventide.streaming import counts as sc
from eventide.streaming.ingest import read_log_stream, start_ingest


@dataclass(frozen=True)
class AppLayout:
    work: str

    def intake(self, run: int) -> str:
        return f"{self.work}/runs/{run}/intake"

    def checkpoint(self, run: int, query: str) -> str:
        return f"{self.work}/checkpoints/{run}/{query}"

    @property
    def increments(self) -> str:
        return f"{self.work}/event_counts_increments"

    @property
    def running(self) -> str:
        return f"{self.work}/running_count_versions"

    @property
    def sliding(self) -> str:
        return f"{self.work}/sliding_count_latest"

    @property
    def preview(self) -> str:
        return f"{self.work}/preview"


def start_ingest_stage(
    feed_stream: DataFrame, layout: AppLayout, run: int, trigger: dict | None = None
) -> StreamingQuery:
    return start_ingest(feed_stream, layout.intake(run), layout.checkpoint(run, "ingest"), trigger)


def start_count_stage(
    spark: SparkSession,
    layout: AppLayout,
    run: int,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the two count queries over the log.

    Each micro-batch is cached while its results are written, so bound it by
    one of the limits where a long backlog can build up.

    One stateless query writes the counter increments, the preview and the
    latest windows from each micro-batch; the other keeps running counts in
    the state store.
    """
    log = read_log_stream(spark, layout.intake(run), max_files_per_trigger, max_bytes_per_trigger)
    return [
        sc.start_batch_tables(
            log, layout.increments, layout.sliding, layout.checkpoint(run, "batch_tables"), run, trigger,
            "event_ts", layout.preview,
        ),
        sc.start_running_counts(log, "event_type", layout.running, layout.checkpoint(run, "running"), run, trigger),
    ]


def start_console_preview(
    spark: SparkSession, layout: AppLayout, run: int, rows: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Print the first ``rows`` events of every micro-batch to the driver's console.

    For watching a running application; the durable preview table is written
    by the counter query.
    """
    log = read_log_stream(spark, layout.intake(run))
    return (
        log.writeStream.format("console")
        .option("numRows", str(rows))
        .option("truncate", "false")
        .option("checkpointLocation", layout.checkpoint(run, "console"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_once(
    spark: SparkSession, feed_stream: DataFrame, layout: AppLayout, run: int, max_bytes_per_trigger: int | None = None
) -> None:
    """Process everything available now through all queries, then stop.

    ``max_bytes_per_trigger`` bounds the count queries' micro-batches; the
    feed stream carries its own limit.
    """
    ingest = start_ingest_stage(feed_stream, layout, run)
    ingest.awaitTermination()
    _raise(ingest)
    queries = start_count_stage(spark, layout, run, max_bytes_per_trigger=max_bytes_per_trigger)
    for q in queries:
        q.awaitTermination()
        _raise(q)


def _raise(q: StreamingQuery) -> None:
    err = q.exception()
    if err is not None:
        raise err


def count_tables(spark: SparkSession, layout: AppLayout, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three count tables as the application leaves them.

    ``stored`` holds the tables' contents before the first run
    (``event_counts``, ``running_count``, ``sliding_count``).
    """
    return {
        "event_counts": add_counts(stored["event_counts"], sc.read_counter_increments(spark, layout.increments)),
        "running_count": replace_counts(stored["running_count"], sc.read_running_counts(spark, layout.running)),
        "sliding_count": replace_counts(stored["sliding_count"], sc.read_latest_window(spark, layout.sliding)),
    }


def roll_over(spark: SparkSession, layout: AppLayout, stored: dict[str, DataFrame], snapshot_root: str) -> str:
    """Write the count tables as a new stored snapshot under ``snapshot_root``.

    Each table lands at ``<snapshot_root>/<name>.parquet``, the layout every
    reader expects, so the application's next epoch starts from the snapshot
    as its stored tables, with a new ``AppLayout`` folder and a new run.  The
    old epoch's per-batch folders are then no longer read; they stay for
    audit until a retention policy removes them.  Stop the application first.
    """
    from eventide.sources.sinks import write_table
    from eventide.sources.tables import table_path

    for name, table in count_tables(spark, layout, stored).items():
        write_table(table, table_path(snapshot_root, name))
    return snapshot_root


def count_tables_labelled(spark: SparkSession, layout: AppLayout, stored: dict[str, DataFrame]) -> DataFrame:
    return labelled(count_tables(spark, layout, stored))
