"""Count tables that are folded while micro-batches go on writing to them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.sources import sinks
from eventide.sources.sinks import append_batch
from eventide.streaming import counts as sc
from tests.helpers import rows


@pytest.fixture()
def short_spans(monkeypatch):
    monkeypatch.setattr(sinks, "SPAN", 4)


def _write(spark, folder, run, batch_id, types):
    """What the counting queries do with one micro-batch of these event types."""
    made_up = [(t, i) for i, t in enumerate(types)]
    batch = spark.createDataFrame(made_up, "event_type string, n int").withColumn(
        "event_ts", F.timestamp_seconds(F.lit(1_000_000 + 3 * batch_id)))
    sc.write_counter_increments(batch, batch_id, f"{folder}/sums", run)
    sc.write_latest_window(batch, batch_id, f"{folder}/windows", run)


def _read(spark, folder):
    return rows(sc.read_counter_increments(spark, f"{folder}/sums")), rows(sc.read_latest_window(spark, f"{folder}/windows"))


def test_folds_while_running_and_survives_replays(spark, scratch_dir, short_spans):
    rng = random.Random(1)
    batches = [(run, b, rng.choices("abcde", k=rng.randint(0, 4))) for run, n in ((1, 10), (2, 14)) for b in range(n)]
    for i, (run, b, types) in enumerate(batches):
        _write(spark, scratch_dir, run, b, types)
        if rng.random() < 0.2:
            _write(spark, scratch_dir, *rng.choice(batches[:i + 1]))
    total = Counter(t for _, _, types in batches for t in types)
    newest = {}
    for run, b, types in batches:
        for t in types:
            newest[t] = max(newest.get(t, (0, 0)), (run, 3 * b // 5))
    last = Counter((t, newest[t]) for run, b, types in batches for t in types if newest[t] == (run, 3 * b // 5))
    want = Counter(total.items()), Counter((t, n) for (t, _), n in last.items())
    assert _read(spark, scratch_dir) == want
    for batch in batches:  # every batch again, also those that were folded long ago
        _write(spark, scratch_dir, *batch)
    assert _read(spark, scratch_dir) == want


def test_readers_open_a_bounded_number_of_files(spark, scratch_dir, short_spans):
    opened = []
    for b in range(25):
        _write(spark, scratch_dir, 1, b, ["a", "b"])
        opened.append(len(sinks.read_batches(spark, f"{scratch_dir}/sums", sc._KEYED).inputFiles()))
    assert max(opened[8:]) <= 2 * sinks.SPAN + 1
    assert _read(spark, scratch_dir)[0] == Counter({("a", 25): 1, ("b", 25): 1})


def test_an_unfinished_snapshot_is_passed_over(spark, scratch_dir, short_spans):
    for b in range(6):
        _write(spark, scratch_dir, 1, b, ["a"])
    spark.createDataFrame([("a", 99)], "key string, count long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/sums/_snapshots/1.5.cut-short")
    assert _read(spark, scratch_dir)[0] == Counter({("a", 6): 1})


def test_running_counts_keep_the_latest_of_every_key(spark, scratch_dir, short_spans):
    path = f"{scratch_dir}/running"
    for run, b, key, count in [(1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 5), (2, 0, "a", 2), (2, 1, "c", 1), (2, 4, "c", 3)]:
        batch = spark.createDataFrame([(key, count)], "key string, count long")
        append_batch(batch, path, run, b)
        sc.fold_when_due(batch, b, path, run, sc._folded_latest)
    assert rows(sc.read_running_counts(spark, path)) == Counter({("a", 2): 1, ("b", 1): 1, ("c", 3): 1})
