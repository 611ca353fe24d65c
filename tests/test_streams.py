"""Streaming jobs against brute-force results, under splits, restarts and replays."""

import datetime as dt
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide import schemas
from eventide.operators.counts import signed_weight
from eventide.plans import batch, streams
from eventide.plans.count_tables import labelled
from eventide.sources.sinks import append_batch
from eventide.sources.streams import read_feed_stream
from eventide.sources.tables import read_log
from eventide.streaming import counts as sc
from eventide.streaming.app import AppLayout, count_tables, run_once
from eventide.streaming.enrich import read_enriched, start_enrichment, stored_activity
from eventide.streaming.ingest import read_ingested, read_log_stream, read_quarantine, start_ingest
from tests.helpers import read_duck, rows, strict_event, valid_events, feed_records

EPOCH = dt.datetime(1970, 1, 1)


def _bucket(at, seconds=5):
    us = (at - EPOCH) // dt.timedelta(microseconds=1)
    return us - us % (seconds * 1_000_000)


def _latest_window_counts(valid):
    newest = {}
    for v in valid.values():
        t, b = v[3], _bucket(v[0])
        newest[t] = max(newest.get(t, b), b)
    out = Counter()
    for v in valid.values():
        if _bucket(v[0]) == newest[v[3]]:
            out[v[3]] += 1
    return out


def _as_rows(mapping):
    return Counter({(k, v): 1 for k, v in mapping.items()})


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, valid_events(root)


def test_running_counts(spark, case):
    root, valid = case
    assert rows(streams.running_count_stream(spark, root)) == _as_rows(Counter(v[3] for v in valid.values()))
    assert rows(streams.customer_running_count_stream(spark, root)) == _as_rows(Counter(v[1] for v in valid.values()))


def test_evicting_totals(spark, case):
    root, valid = case
    net = Counter()
    for v in valid.values():
        net[v[1]] += 1 if v[3] == "BUY" else -1 if v[3] == "RETURN" else 0
    want = _as_rows({k: n for k, n in net.items() if n != 0})
    assert rows(streams.running_count_evict_stream(spark, root)) == want


def test_table_updates(spark, case):
    root, valid = case
    per_type = Counter(v[3] for v in valid.values())
    stored_running = dict(read_duck(root, "running_count").keys())
    assert rows(streams.running_count_update(spark, root)) == _as_rows({**stored_running, **per_type})
    stored_sliding = dict(read_duck(root, "sliding_count").keys())
    assert rows(streams.sliding_count_update(spark, root)) == _as_rows({**stored_sliding, **_latest_window_counts(valid)})
    stored_counter = dict(read_duck(root, "event_counts").keys())
    counter = {t: stored_counter.get(t, 0) + per_type.get(t, 0) for t in set(stored_counter) | set(per_type)}
    assert rows(streams.counter_totals_update(spark, root)) == _as_rows(counter)


def test_ingest_matches_batch_stamping(spark, case):
    root, valid = case
    from eventide.operators.feed import stamped_events
    from eventide.sources.tables import read_feed

    want = rows(stamped_events(read_feed(spark, root)))
    got = rows(streams.ingest_event_feed(spark, root))
    assert Counter(r[0] for r in got) == Counter(valid.keys())
    for r in got:
        assert r[2] == valid[r[0]][0] and r[1] == valid[r[0]][1] and r[5] == valid[r[0]][3]
    assert len({r[3] for r in got}) == len(got)
    assert got == want
    assert rows(streams.ingest_event_stream(spark, root)) == want


def test_sliding_counts_stream_single_batch_counts_everything(spark, case):
    root, _ = case
    got = rows(streams.sliding_counts_stream(spark, root))
    from eventide.operators.counts import sliding_counts
    from eventide.operators.feed import accepted_events
    from eventide.sources.tables import read_feed

    want = rows(sliding_counts(accepted_events(read_feed(spark, root)), "received_at", "event_type", 10, 5))
    assert got == want


def test_event_app_and_restart(spark, case):
    root, valid = case
    per_type = Counter(v[3] for v in valid.values())
    stored = {n: dict(read_duck(root, n).keys()) for n in ("event_counts", "running_count", "sliding_count")}
    want = Counter()
    for t in set(stored["event_counts"]) | set(per_type):
        want[("event_counts", t, stored["event_counts"].get(t, 0) + per_type.get(t, 0))] += 1
    for t, n in {**stored["running_count"], **per_type}.items():
        want[("running_count", t, n)] += 1
    for t, n in {**stored["sliding_count"], **_latest_window_counts(valid)}.items():
        want[("sliding_count", t, n)] += 1
    assert rows(streams.event_stream_app(spark, root)) == want

    noon = dt.datetime(2026, 3, 1, 12)
    run1 = Counter(v[3] for v in valid.values() if v[0] < noon)
    run2 = Counter(v[3] for v in valid.values() if v[0] >= noon)
    want = Counter()
    for t in set(stored["event_counts"]) | set(per_type):
        want[("event_counts", t, stored["event_counts"].get(t, 0) + per_type.get(t, 0))] += 1
    for t, n in {**stored["running_count"], **run1, **run2}.items():
        want[("running_count", t, n)] += 1
    assert rows(streams.restart_new_run(spark, root)) == want


# --- the same results whatever the split into micro-batches ------------------


def _write_split_feed(src_root, dest, parts, upto=None, by_seq=False):
    """Cut the feed, in stored (or feed_seq) order, into ``parts`` files with rising mtimes."""
    table = pq.read_table(f"{src_root}/event_feed.parquet")
    if by_seq:
        table = table.sort_by("feed_seq")
    n = table.num_rows
    step = -(-n // parts)
    os.makedirs(dest, exist_ok=True)
    now = time.time() - 1000
    for i in range(parts if upto is None else upto):
        path = f"{dest}/part-{i:04d}.parquet"
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (now + i, now + i))


def test_split_feed_restart_and_replay(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    valid = valid_events(root)
    records = feed_records(root)
    feed_dir = f"{scratch_dir}/feed/event_feed.parquet"
    layout = AppLayout(f"{scratch_dir}/app")
    stored = {n: spark.read.schema(schemas.COUNT_TABLE).parquet(f"{root}/{n}.parquet")
              for n in ("event_counts", "running_count", "sliding_count")}

    # First two of five files, then stop; the rest arrive and the same run resumes.
    _write_split_feed(root, feed_dir, 5, upto=2)
    run_once(spark, read_feed_stream(spark, f"{scratch_dir}/feed", max_files_per_trigger=1), layout, run=1)
    _write_split_feed(root, feed_dir, 5)
    run_once(spark, read_feed_stream(spark, f"{scratch_dir}/feed", max_files_per_trigger=1), layout, run=1)
    # A third start finds nothing new and changes nothing.
    run_once(spark, read_feed_stream(spark, f"{scratch_dir}/feed", max_files_per_trigger=1), layout, run=1)

    ingested = read_ingested(spark, layout.intake(1))
    assert Counter(r.feed_seq for r in ingested.collect()) == Counter(valid.keys())
    quarantined = rows(read_quarantine(spark, layout.intake(1)))
    assert quarantined == Counter((s, at, p) for s, (at, p) in records.items() if strict_event(p) is None)

    before = rows(labelled(count_tables(spark, layout, stored)))
    # Replay the last micro-batch of every table writer: identical rows again.
    for path in (layout.increments, layout.running, layout.sliding):
        df = spark.read.parquet(path)
        last = df.agg(F.max("batch_id")).first()[0]
        again = df.where(F.col("batch_id") == last).drop("run", "batch_id")
        append_batch(again, path, 1, last)
    after = rows(labelled(count_tables(spark, layout, stored)))
    assert after == before

    per_type = Counter(v[3] for v in valid.values())
    got = {(t, k): n for (t, k, n) in before}
    for t, n in per_type.items():
        assert got[("running_count", t)] == n
    for t, n in _latest_window_counts(valid).items():
        assert got[("sliding_count", t)] == n

    preview = rows(sc.read_preview(spark, layout.preview))
    assert preview == rows(batch.batch_preview(spark, root))


def _with_activity(root, valid):
    history = {}
    for (customer, at, *_), n in read_duck(root, "event_log").items():
        count, last = history.get(customer, (0, at))
        history[customer] = count + n, max(last, at)
    return Counter((seq, *v[1:], *history.get(v[1], (0, None))) for seq, v in valid.items())


def test_events_get_their_customers_activity(spark, case):
    root, valid = case
    assert rows(streams.enrich_event_stream(spark, root)) == _with_activity(root, valid)


def test_enrichment_resumes_where_it_stopped(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    activity = stored_activity(read_log(spark, root))
    for upto in (2, 5, 5):  # the last start finds nothing new
        _write_split_feed(root, f"{scratch_dir}/feed/event_feed.parquet", 5, upto)
        start_ingest(read_feed_stream(spark, f"{scratch_dir}/feed"), f"{scratch_dir}/in", f"{scratch_dir}/c1").awaitTermination()
        events = read_log_stream(spark, f"{scratch_dir}/in", max_files_per_trigger=3)
        start_enrichment(events, activity, f"{scratch_dir}/out", f"{scratch_dir}/c2").awaitTermination()
    assert rows(read_enriched(spark, f"{scratch_dir}/out")) == _with_activity(root, valid_events(root))


def test_ingest_rerun_adds_nothing(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    intake, ckpt = f"{scratch_dir}/intake", f"{scratch_dir}/ckpt"
    for _ in range(2):
        q = start_ingest(read_feed_stream(spark, root), intake, ckpt)
        q.awaitTermination()
    assert read_ingested(spark, intake).count() == len(valid_events(root))


def test_evicting_state_is_dropped_at_zero(spark, scratch_dir):
    """Weights +2, -2, +1 for one key in three micro-batches: 2, gone, 1."""
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = "customer_id string, event_type string"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).json(src)
    seen = []
    batches = [["BUY", "BUY"], ["RETURN", "RETURN"], ["BUY"]]
    for i, types in enumerate(batches):
        path = f"{src}/b{i}.json"
        with open(path, "w") as fh:
            fh.write("".join('{"customer_id":"c1","event_type":"%s"}\n' % t for t in types))
            fh.write('{"customer_id":"c2","event_type":"VIEW"}\n')
        os.utime(path, (1000 + i, 1000 + i))
        q = sc.start_evicting_totals(stream, "customer_id", signed_weight(), out, ckpt)
        q.awaitTermination()
        seen.append(rows(sc.read_evicting_totals(spark, out, "customer_id")))
    assert seen == [Counter({("c1", 2): 1}), Counter(), Counter({("c1", 1): 1})]


def test_processing_time_jobs_obey_their_laws(spark, data_dir):
    """Clock-cut batches count every valid event once; arrival stamps fall in the run."""
    import uuid

    root = f"{data_dir}/sf0.001"
    valid = valid_events(root)
    ticks = streams.processing_time_counts(spark, root).collect()
    per_type = Counter()
    for r in ticks:
        per_type[r.event_type] += r["count"]
    assert per_type == Counter(v[3] for v in valid.values())

    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    got = streams.ingest_stamped_on_arrival(spark, root).collect()
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert Counter(r.feed_seq for r in got) == Counter(valid.keys())
    assert len({r.event_uuid for r in got}) == len(got)
    for r in got:
        assert started - dt.timedelta(seconds=1) <= r.event_ts <= ended
        assert (r.customer_id, r.id, r.event_type, r.staff_id) == valid[r.feed_seq][1:]
        u = uuid.UUID(r.event_uuid)
        assert u.version == 1 and u.time == (r.event_ts - EPOCH) // dt.timedelta(microseconds=1) * 10 + 122192928000000000


def test_sliding_stream_lateness_bounds(spark, data_dir, scratch_dir):
    """Over a feed cut into files, every count lies between on-time and all events."""
    root = f"{data_dir}/odd"
    valid = valid_events(root)
    records = feed_records(root)
    feed_dir = f"{scratch_dir}/feed/event_feed.parquet"
    _write_split_feed(root, feed_dir, 6, by_seq=True)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    events = streams.valid_stream(read_feed_stream(spark, f"{scratch_dir}/feed", max_files_per_trigger=1), dedupe=False)
    q = sc.start_window_counts(events, out, ckpt, ts="received_at", lateness="2 hours")
    q.awaitTermination()
    got = {(r.window_start, r.event_type): r["count"] for r in sc.read_window_counts(spark, out).collect()}

    newest_before, on_time = None, set()
    for seq in sorted(records):
        at = records[seq][0]
        if seq in valid and (newest_before is None or at >= newest_before - dt.timedelta(hours=2)):
            on_time.add(seq)
        newest_before = at if newest_before is None else max(newest_before, at)
    low, high = Counter(), Counter()
    for seq, v in valid.items():
        start = EPOCH + dt.timedelta(microseconds=_bucket(v[0]))
        for w in (start, start - dt.timedelta(seconds=5)):
            high[(w, v[3])] += 1
            if seq in on_time:
                low[(w, v[3])] += 1
    assert set(low) <= set(got)
    for k, n in got.items():
        assert 0 < n and low[k] <= n <= high[k]
    assert len(on_time) < len(valid)


def test_application_runs_continuously(spark, data_dir, scratch_dir):
    """Both stages live at once on a 1-second trigger while feed files arrive."""
    from eventide.streaming.app import start_count_stage, start_ingest_stage

    root = f"{data_dir}/sf0.001"
    valid = valid_events(root)
    feed_dir = f"{scratch_dir}/feed/event_feed.parquet"
    layout = AppLayout(f"{scratch_dir}/app")
    _write_split_feed(root, feed_dir, 3, upto=1)
    trigger = {"processingTime": "1 second"}
    ingest = start_ingest_stage(read_feed_stream(spark, f"{scratch_dir}/feed"), layout, 1, trigger)
    ingest.processAllAvailable()
    queries = [ingest, *start_count_stage(spark, layout, 1, trigger, max_files_per_trigger=1)]
    try:
        _write_split_feed(root, feed_dir, 3)
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    stored = {n: spark.read.schema(schemas.COUNT_TABLE).parquet(f"{root}/{n}.parquet")
              for n in ("event_counts", "running_count", "sliding_count")}
    got = {(t, k): n for t, k, n in rows(labelled(count_tables(spark, layout, stored)))}
    for t, n in Counter(v[3] for v in valid.values()).items():
        assert got[("running_count", t)] == n
    assert read_ingested(spark, layout.intake(1)).count() == len(valid)


def test_console_preview_runs(spark, data_dir, scratch_dir):
    from eventide.streaming.app import start_console_preview

    layout = AppLayout(f"{scratch_dir}/app")
    q = start_ingest(read_feed_stream(spark, f"{data_dir}/sf0.001"), layout.intake(1), layout.checkpoint(1, "ingest"))
    q.awaitTermination()
    preview = start_console_preview(spark, layout, 1, rows=3)
    preview.awaitTermination()
    assert preview.exception() is None
    assert preview.lastProgress["numInputRows"] == len(valid_events(f"{data_dir}/sf0.001"))


def test_roll_over_to_a_new_epoch(spark, data_dir, scratch_dir):
    """Epoch 1 takes the morning, rolls its tables over; epoch 2 starts from them."""
    from eventide.sources.tables import read_count_table
    from eventide.streaming.app import roll_over

    root = f"{data_dir}/sf0.001"
    valid = valid_events(root)
    stored = {n: read_count_table(spark, root, n) for n in ("event_counts", "running_count", "sliding_count")}
    noon = F.to_timestamp(F.lit("2026-03-01 12:00:00"))
    first = AppLayout(f"{scratch_dir}/epoch1")
    run_once(spark, read_feed_stream(spark, root).where(F.col("received_at") < noon), first, run=1)
    snap = roll_over(spark, first, stored, f"{scratch_dir}/snapshot")
    second = AppLayout(f"{scratch_dir}/epoch2")
    run_once(spark, read_feed_stream(spark, root).where(F.col("received_at") >= noon), second, run=1)
    base = {n: read_count_table(spark, snap, n) for n in stored}
    got = {(t, k): n for t, k, n in rows(labelled(count_tables(spark, second, base)))}
    total = Counter(v[3] for v in valid.values())
    counter = dict(read_duck(root, "event_counts").keys())
    for t in total:
        assert got[("event_counts", t)] == counter.get(t, 0) + total[t]
    for t, n in Counter(v[3] for v in valid.values() if v[0] >= dt.datetime(2026, 3, 1, 12)).items():
        assert got[("running_count", t)] == n


def test_a_storm_of_copies_is_one_record(spark, scratch_dir):
    """One record delivered 5,000 times across files and tasks gives one event."""
    import pyarrow as pa

    feed_dir = f"{scratch_dir}/feed/event_feed.parquet"
    os.makedirs(feed_dir)
    at = dt.datetime(2026, 3, 1, 8)
    # Made-up bodies for the test.
    storm = '{"customerId":"anonymous","id":"1","eventType":"BUY","staffId":""}'
    for i in range(5):
        seqs = [7] * 1000 + [100 + i * 10 + k for k in range(10)]
        bodies = [storm] * 1000 + ['{"customerId":"c%d","id":"%d","eventType":"VIEW","staffId":"s"}' % (k, k) for k in range(10)]
        table = pa.table({"feed_seq": pa.array(seqs, pa.int64()),
                          "received_at": pa.array([at] * len(seqs), pa.timestamp("us", tz="UTC")),
                          "payload": pa.array(bodies)})
        pq.write_table(table, f"{feed_dir}/part-{i}.parquet", row_group_size=300)
    q = start_ingest(read_feed_stream(spark, f"{scratch_dir}/feed", max_files_per_trigger=2),
                     f"{scratch_dir}/intake", f"{scratch_dir}/ckpt")
    q.awaitTermination()
    got = Counter(r.feed_seq for r in read_ingested(spark, f"{scratch_dir}/intake").collect())
    assert got[7] == 1 and len(got) == 51 and set(got.values()) == {1}


def test_ingest_job_rerun_is_a_no_op(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = rows(streams.ingest_event_feed(spark, root))
    second = rows(streams.ingest_event_feed(spark, root))
    assert first == second and sum(first.values()) == len(valid_events(root))


def test_empty_feed_leaves_the_stored_tables(spark, data_dir, scratch_dir):
    import pyarrow as pa

    root = f"{data_dir}/sf0.001"
    feed_dir = f"{scratch_dir}/feed/event_feed.parquet"
    os.makedirs(feed_dir)
    empty = pa.table({"feed_seq": pa.array([], pa.int64()),
                      "received_at": pa.array([], pa.timestamp("us", tz="UTC")),
                      "payload": pa.array([], pa.string())})
    pq.write_table(empty, f"{feed_dir}/part-0.parquet")
    stored = {n: spark.read.schema(schemas.COUNT_TABLE).parquet(f"{root}/{n}.parquet")
              for n in ("event_counts", "running_count", "sliding_count")}
    layout = AppLayout(f"{scratch_dir}/app")
    run_once(spark, read_feed_stream(spark, f"{scratch_dir}/feed"), layout, run=1)
    got = rows(labelled(count_tables(spark, layout, stored)))
    want = rows(labelled(stored))
    assert got == want
    assert read_ingested(spark, layout.intake(1)).count() == 0


def _feed_file(path, seqs, when):
    """Made-up valid events, one for each number, received at the given times."""
    body = '{"customerId":"c","id":"i","eventType":"VIEW","staffId":""}'
    table = pa.table({"feed_seq": pa.array(seqs, pa.int64()), "received_at": pa.array(when, pa.timestamp("us", "UTC")),
                      "payload": [body] * len(seqs)})
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_files_of_any_age_are_ingested(spark, scratch_dir):
    folder = f"{scratch_dir}/event_feed.parquet"
    _feed_file(f"{folder}/a.parquet", [1], [NOON])

    def ingest():
        start_ingest(read_feed_stream(spark, scratch_dir), f"{scratch_dir}/intake", f"{scratch_dir}/ckpt").awaitTermination()
        return sorted(r.feed_seq for r in read_ingested(spark, f"{scratch_dir}/intake").collect())

    assert ingest() == [1]
    _feed_file(f"{folder}/b.parquet", [2], [NOON])
    os.utime(f"{folder}/b.parquet", (time.time() - 40 * 86400,) * 2)
    assert ingest() == [1, 2]


def test_a_rewritten_feed_file_is_a_new_feed(spark, scratch_dir):
    path = f"{scratch_dir}/event_feed.parquet"
    _feed_file(path, [1], [NOON])
    assert streams.ingest_event_feed(spark, scratch_dir).count() == 1
    _feed_file(path, [1, 2, 3], [NOON] * 3)
    assert streams.ingest_event_feed(spark, scratch_dir).count() == 3


def test_instants_survive_a_clock_change(spark, scratch_dir):
    when = [dt.datetime(2026, 11, 1, hour, 30, tzinfo=dt.timezone.utc) for hour in (5, 6)]  # both 01:30 in New York
    _feed_file(f"{scratch_dir}/event_feed.parquet", [1, 2], when)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = streams.ingest_event_stream(spark, scratch_dir).selectExpr("feed_seq", "unix_seconds(event_ts) s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.feed_seq: r.s for r in got} == {i + 1: int(w.timestamp()) for i, w in enumerate(when)}


def test_an_event_exactly_at_the_lateness_bound_counts_after_a_restart(spark, scratch_dir):
    folder = f"{scratch_dir}/event_feed.parquet"

    def count():
        events = streams.valid_stream(read_feed_stream(spark, scratch_dir), dedupe=False)
        sc.start_window_counts(events, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
        return sum(r["count"] for r in sc.read_window_counts(spark, f"{scratch_dir}/out").collect())

    _feed_file(f"{folder}/a.parquet", [1], [NOON])
    assert count() == 2  # each event lies in two windows
    _feed_file(f"{folder}/b.parquet", [2], [NOON])
    assert count() == 4
    _feed_file(f"{folder}/c.parquet", [3, 4], [NOON - dt.timedelta(hours=2), NOON - dt.timedelta(hours=3)])
    assert count() == 6


def test_evicting_totals_of_odd_bodies(spark, scratch_dir):
    """Weighted types count however they are spelled; repeated, null and broken bodies add nothing."""
    # Made-up bodies for the test, some of them corrupted on purpose.
    body = '{"customerId":%s,"id":"i","eventType":"%s","staffId":""}'
    bodies = [body % ('"a"', "BUY"), body % ('"a"', r"\u0042UY"), body % ('""', "RETURN"), body % ('"b"', "BUY"),
              body % ('"b"', r"\u0052ETURN"), body % ("null", "BUY"), body % ('"c"', "BUY") + "]", None, "", '"BUY"',
              body % ('"BUY"', "VIEW"), body % ('"d"', "buy")]
    seqs = [*range(len(bodies)), 0, 0]
    table = pa.table({"feed_seq": pa.array(seqs, pa.int64()), "received_at": pa.array([NOON] * len(seqs), pa.timestamp("us", "UTC")),
                      "payload": pa.array([bodies[s] for s in seqs], pa.string())})
    pq.write_table(table, f"{scratch_dir}/event_feed.parquet")
    assert rows(streams.running_count_evict_stream(spark, scratch_dir)) == Counter({("a", 2): 1, ("", -1): 1})


def test_evicting_totals_of_keys_with_many_rows(spark, scratch_dir):
    """A key's rows reach its state in several pieces, and a null key has a total too."""
    spark.range(0, 4000, 1, 8).selectExpr(
        "nullif(concat('c', id % 3), 'c2') customer_id", "if(id % 3 = 1 and id % 2 = 0, 'RETURN', 'BUY') event_type"
    ).write.parquet(f"{scratch_dir}/src")
    stream = spark.readStream.schema("customer_id string, event_type string").parquet(f"{scratch_dir}/src")
    sc.start_evicting_totals(stream, "customer_id", signed_weight(), f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
    want = Counter()
    for i in range(4000):
        want[(None if i % 3 == 2 else f"c{i % 3}")] += -1 if i % 3 == 1 and i % 2 == 0 else 1
    assert rows(sc.read_evicting_totals(spark, f"{scratch_dir}/out")) == _as_rows({k: n for k, n in want.items() if n})


def test_bodies_without_a_purchase_are_dropped_before_parsing(spark, data_dir):
    """The check on the raw text lets every weighted event pass, and spares most others the parser."""
    from eventide.functions.wire import decode_wire, may_hold
    from eventide.sources.tables import read_feed

    feed = decode_wire(read_feed(spark, f"{data_dir}/odd").withColumn("kept", may_hold("payload", "BUY", "RETURN")))
    assert feed.where((signed_weight() != 0) & ~F.col("kept")).count() == 0
    plain = spark.createDataFrame([('{"eventType":"VIEW"}', False), (r'{"eventType":"\u0042UY"}', True)], "payload string, want boolean")
    assert plain.where(may_hold("payload", "BUY") != F.col("want")).count() == 0


def test_batch_tables_cache_only_the_columns_in_use(spark, data_dir, scratch_dir, monkeypatch):
    from eventide.streaming.app import start_count_stage, start_ingest_stage

    layout = AppLayout(f"{scratch_dir}/app")
    start_ingest_stage(read_feed_stream(spark, f"{data_dir}/odd"), layout, 1).awaitTermination()
    cached, write = [], sc.write_latest_window

    def watched(batch, *rest):
        cached.append((batch.is_cached, batch.columns))
        write(batch, *rest)

    monkeypatch.setattr(sc, "write_latest_window", watched)
    for q in start_count_stage(spark, layout, 1):
        q.awaitTermination()
    assert cached == [(True, ["event_type", "event_ts", "feed_seq"])]
    assert rows(sc.read_preview(spark, layout.preview)) == rows(batch.batch_preview(spark, f"{data_dir}/odd"))
