"""Invariants that tie the reports and the stream tables together."""

import os
import random
import time
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventide.plans import batch
from eventide.sources.streams import read_feed_stream
from eventide.streaming import counts as sc
from eventide.streaming.app import AppLayout, run_once
from tests.helpers import valid_events


def _total(df, col="count"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_counts_add_up(spark, data_dir):
    root = f"{data_dir}/odd"
    n = batch.event_count(spark, root).first()["count"]
    assert _total(batch.group_count(spark, root)) == n
    assert _total(batch.customer_counts(spark, root)) == n
    assert _total(batch.sliding_counts(spark, root)) == 2 * n
    assert _total(batch.sliding_counts_wide(spark, root)) == 2 * n
    assert _total(batch.event_weights(spark, root), "weight") == n


def test_stream_tables_agree_and_ignore_the_split(spark, data_dir, scratch_dir):
    """Counter increments, running counts and the batch report agree for any cut of the feed."""
    root = f"{data_dir}/sf0.001"
    want = Counter(v[3] for v in valid_events(root).values())
    table = pq.read_table(f"{root}/event_feed.parquet").sort_by("received_at")
    rng = random.Random(7)
    for attempt in range(2):
        cuts = sorted(rng.sample(range(1, table.num_rows), rng.randint(1, 4)))
        feed_dir = f"{scratch_dir}/feed{attempt}/event_feed.parquet"
        os.makedirs(feed_dir)
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, table.num_rows])):
            path = f"{feed_dir}/part-{i:03d}.parquet"
            pq.write_table(table.slice(a, b - a), path)
            os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))
        layout = AppLayout(f"{scratch_dir}/app{attempt}")
        run_once(spark, read_feed_stream(spark, f"{scratch_dir}/feed{attempt}", max_files_per_trigger=1), layout, 1)
        increments = {r.event_type: r["count"] for r in sc.read_counter_increments(spark, layout.increments).collect()}
        running = {r.event_type: r["count"] for r in sc.read_running_counts(spark, layout.running).collect()}
        assert increments == running == dict(want)
