"""Visits, matched returns and compact de-duplication over the stream, against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from eventide.plans import streams
from eventide.sources.streams import read_feed_stream
from eventide.sources.tables import read_log
from eventide.streaming.ingest import BLOCK_BITS, LANE_BITS, dedupe_records
from eventide.streaming.returns import match_returns, start_trades
from eventide.streaming.sessions import read_sessions, start_sessions
from tests.helpers import norm, rows, valid_events
from tests.test_streams import _write_split_feed


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def want_visits(root):
    times = defaultdict(list)
    for at, customer, *_ in valid_events(root).values():
        times[customer].append(at)
    out = Counter()
    for customer, all_ in times.items():
        visit = []
        for at in [*sorted(all_), dt.datetime.max]:
            if visit and at - visit[-1] > dt.timedelta(minutes=30):
                out[customer, visit[0], visit[-1], len(visit)] += 1
                visit = []
            visit.append(at)
    return out


@pytest.fixture(scope="module")
def want_returns(root):
    log = duckdb.sql(f"SELECT customer_id, event_ts, id FROM '{root}/event_log.parquet' WHERE event_type = 'BUY'").fetchall()
    bought = defaultdict(list)
    for customer, at, i in [*log, *((c, at, i) for at, c, i, t, _ in valid_events(root).values() if t == "BUY")]:
        bought[customer].append((norm(at), i))
    out = Counter()
    for seq, (at, customer, _, kind, _) in valid_events(root).items():
        if kind == "RETURN":
            near = [b for b in bought[customer] if at - dt.timedelta(days=14) <= b[0] <= at]
            out[seq, customer, at, *max(near, default=(None, None))] += 1
    return out


def test_jobs(spark, root, want_visits, want_returns):
    assert rows(streams.customer_sessions(spark, root)) == want_visits
    assert rows(streams.returned_purchases(spark, root)) == want_returns and want_returns


def test_stopped_and_resumed_over_files_in_any_order(spark, root, scratch_dir, want_visits, want_returns):
    folder = f"{scratch_dir}/feed/event_feed.parquet"
    for upto in (2, 4):
        _write_split_feed(root, folder, 4, upto=upto)
        feed = read_feed_stream(spark, f"{scratch_dir}/feed", max_files_per_trigger=1)
        for q in (start_sessions(streams.valid_stream(feed), f"{scratch_dir}/visits", f"{scratch_dir}/a"),
                  start_trades(streams.valid_stream(feed), f"{scratch_dir}/trades", f"{scratch_dir}/b")):
            streams._finish(q)
    assert rows(read_sessions(spark, f"{scratch_dir}/visits")) == want_visits
    assert rows(match_returns(spark, f"{scratch_dir}/trades", read_log(spark, root))) == want_returns


def test_copies_in_any_batch_and_numbers_in_any_block(spark, scratch_dir):
    rng = random.Random(2)
    block = 1 << LANE_BITS + BLOCK_BITS
    numbers = [0, 1, 63, 64, block - 1, block, 3 * block + 5, 2**62, -1, -block, *range(1000, 1500)]
    for i in range(3):
        batch = [(n, f"made up {n}") for n in rng.choices(numbers, k=900)] + [(n, f"made up {n}") for n in numbers[i::3]]
        spark.createDataFrame(batch, "feed_seq long, body string").write.mode("append").parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema("feed_seq long, body string").option("maxFilesPerTrigger", "3").parquet(f"{scratch_dir}/in")
    q = dedupe_records(stream).writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/c").trigger(
        availableNow=True).start(f"{scratch_dir}/out")
    streams._finish(q)
    assert rows(spark.read.parquet(f"{scratch_dir}/out")) == Counter((n, f"made up {n}") for n in numbers)
