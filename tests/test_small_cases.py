"""Hand-made tables: empty logs, exact-text groups, ordering ties, upserts, timelines."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide import schemas
from eventide.operators import counts, history, reports, upsert
from eventide.operators.ranking import split_row_number
from eventide.plans.count_tables import add_counts, replace_counts
from eventide.sources.tables import read_log, register_tables
from tests.helpers import rows

T0 = dt.datetime(2024, 1, 1)


def _log(spark, items):
    """Rows (customer, seconds after T0, uuid, id, type, staff)."""
    data = [(c, T0 + dt.timedelta(seconds=s), u, i, t, st) for c, s, u, i, t, st in items]
    return spark.createDataFrame(data, schemas.LOG)


def test_empty_log(spark):
    log = spark.createDataFrame([], schemas.LOG)
    assert [tuple(r) for r in reports.event_count(log).collect()] == [(0,)]
    assert [tuple(r) for r in reports.event_count_text(log).collect()] == [("0",)]
    assert reports.group_count(log).count() == 0
    assert reports.group_count_json(log).collect()[0].body == "[]"
    assert history.customer_timeline(log).count() == 0


def test_types_compared_exactly(spark):
    log = _log(spark, [("a", 0, "u1", "1", "BUY", "s"), ("a", 1, "u2", "2", "buy", "s"),
                       ("a", 2, "u3", "3", None, "s"), ("a", 3, "u4", "4", None, None),
                       ("b", 4, "u5", "5", " BUY", ""), ("b", 5, "u6", "6", "", "")])
    assert rows(reports.group_count(log)) == Counter({("BUY", 1): 1, ("buy", 1): 1, (None, 2): 1, (" BUY", 1): 1, ("", 1): 1})
    doc = json.loads(reports.group_count_json(log).collect()[0].body)
    assert Counter((d["event"], d["count"]) for d in doc) == Counter({("BUY", 1): 1, ("buy", 1): 1, (None, 2): 1, (" BUY", 1): 1, ("", 1): 1})


def test_seven_events_first_and_latest(spark):
    log = _log(spark, [("c", s, f"u{s}", str(s), "VIEW", "s") for s in range(1, 8)]
               + [("C", 0, "x", "0", "VIEW", "s")])
    first = history.customer_events(log, "c", 5).orderBy("rn").select("id").collect()
    assert [r.id for r in first] == ["1", "2", "3", "4", "5"]
    latest = history.customer_events(log, "c", 5, newest=True).orderBy("rn").select("id").collect()
    assert [r.id for r in latest] == ["7", "6", "5", "4", "3"]
    assert history.customer_events(log, "nobody", 5).count() == 0
    assert history.customer_filter(log, "c").count() == 7


def test_equal_stamps_order_ids_as_text(spark):
    log = _log(spark, [("c", 0, "same", "2", "A", "s"), ("c", 0, "same", "10", "B", "s")])
    out = history.customer_events(log, "c", 5).orderBy("rn").collect()
    assert [r.id for r in out] == ["10", "2"]
    tl = {r.id: r.rn for r in history.customer_timeline(log).collect()}
    assert tl == {"10": 1, "2": 2}


def test_hot_customer_split_matches_plain_numbering(spark):
    items = [("hot", s // 3, f"u{s:04d}", str(s % 7), "V", None) for s in range(400)]
    items += [("cold", s, f"v{s}", "1", "V", None) for s in range(5)]
    log = _log(spark, items)
    plain = history.customer_timeline(log, segment_rows=10**9)
    for size in (1, 13):
        assert rows(history.customer_timeline(log, segment_rows=size)) == rows(plain)
    split = history.customer_timeline(log, segment_rows=13)
    assert sorted(r.rn for r in split.where("customer_id = 'hot'").collect()) == list(range(1, 401))


def test_events_of_one_moment_are_split_too(spark):
    log = _log(spark, [("hot", 0, f"u{s // 2:04d}", str(s), "V", None) for s in range(300)])
    place = {(f"u{s // 2:04d}", str(s)) for s in range(300)}
    want = {p: n for n, p in enumerate(sorted(place), 1)}
    timeline = history.customer_timeline(log, segment_rows=10)
    assert {(r.event_uuid, r.id): r.rn for r in timeline.collect()} == want
    numbered = split_row_number(log.withColumn("rn", F.lit("old")), "customer_id", ["event_uuid", "id"], segment_rows=10)
    assert sorted(r.rn for r in numbered.collect()) == list(range(1, 301))


def test_rows_without_a_key_are_numbered_together(spark):
    log = _log(spark, [(None, s, f"u{s}", "1", "V", None) for s in range(30)] + [("c", 0, "u", "1", "V", None)])
    numbered = split_row_number(log, "staff_id", ["event_ts", "event_uuid"], segment_rows=3)
    assert sorted(r.rn for r in numbered.collect()) == list(range(1, 32))


def test_upsert_rules_and_idempotence(spark):
    log = _log(spark, [("c", 0, "u1", "1", "BUY", "s1"), ("c", 1, "u2", "1", "BUY", "s1")])
    ch = spark.createDataFrame(
        [(1, T0 + dt.timedelta(days=1), "c", T0, "u1", "1", "RETURN", None),
         (2, T0 + dt.timedelta(days=1), "c", T0, "u1", "1", "LATER", "s9"),   # same time, larger seq wins
         (3, T0, "c", T0, "u1", "1", "EARLIER", "s0"),
         (4, T0, "d", T0 + dt.timedelta(seconds=9), "u9", "7", None, None)],
        schemas.CHANGES,
    )
    once = upsert.upsert_log(log, ch)
    got = {(r.customer_id, r.event_uuid, r.id): (r.event_type, r.staff_id) for r in once.collect()}
    assert got == {("c", "u1", "1"): ("LATER", "s9"), ("c", "u2", "1"): ("BUY", "s1"), ("d", "u9", "7"): (None, None)}
    assert rows(upsert.upsert_log(once, ch)) == rows(once)
    adjusted = reports.group_count(log).select(F.col("event").alias("event_type"), F.col("count").alias("delta"))
    totals = adjusted.unionByName(upsert.type_count_changes(log, ch)).groupBy("event_type").agg(F.sum("delta").alias("n"))
    assert rows(totals.where("n > 0")) == rows(reports.group_count(once))


def test_hand_worked_stream_timeline(spark):
    """BUY at 0, 1, 5; VIEW at 4, 15, 16; RETURN at 19 (seconds after T0)."""
    ev = _log(spark, [("c", s, f"u{s}", str(s), t, "s") for s, t in
                      [(0, "BUY"), (1, "BUY"), (5, "BUY"), (4, "VIEW"), (15, "VIEW"), (16, "VIEW"), (19, "RETURN")]])
    def at(s):
        return T0 + dt.timedelta(seconds=s)

    assert rows(counts.batch_counts(ev)) == Counter({(at(5), "BUY", 2): 1, (at(5), "VIEW", 1): 1, (at(10), "BUY", 1): 1,
                                                     (at(20), "VIEW", 2): 1, (at(20), "RETURN", 1): 1})
    assert rows(counts.running_count_history(ev)) == Counter({(at(5), "BUY", 2): 1, (at(5), "VIEW", 1): 1, (at(10), "BUY", 3): 1,
                                                              (at(20), "VIEW", 3): 1, (at(20), "RETURN", 1): 1})
    sliding = {(r.window_end, r.event_type): r["count"] for r in counts.sliding_counts(ev).collect()}
    assert sliding[(at(5), "BUY")] == 2 and sliding[(at(10), "BUY")] == 3 and sliding[(at(15), "BUY")] == 1
    assert sliding[(at(20), "VIEW")] == 2 and sliding[(at(25), "VIEW")] == 2 and (at(30), "VIEW") not in sliding
    assert sum(sliding.values()) == 2 * 7
    table = rows(counts.latest_window_counts(ev, at(15)))
    assert table == Counter({("BUY", 1): 1, ("VIEW", 1): 1})
    table = rows(counts.latest_window_counts(ev, at(20)))
    assert table == Counter({("BUY", 1): 1, ("VIEW", 2): 1, ("RETURN", 1): 1})
    assert rows(counts.current_window_counts(ev, at(15))) == Counter({("BUY", 1): 1})
    assert rows(counts.current_window_counts(ev, at(30))) == Counter()


def test_count_table_merges(spark):
    stored = spark.createDataFrame([("BUY", 3), ("OLD", 7)], schemas.COUNT_TABLE)
    new = spark.createDataFrame([("BUY", 2), ("NEW", 1)], schemas.COUNT_TABLE)
    assert rows(add_counts(stored, new)) == Counter({("BUY", 5): 1, ("OLD", 7): 1, ("NEW", 1): 1})
    assert rows(replace_counts(stored, new)) == Counter({("BUY", 2): 1, ("OLD", 7): 1, ("NEW", 1): 1})


def test_register_tables(spark, data_dir):
    views = register_tables(spark, f"{data_dir}/sf0.001", aliases={"event_log": "events"})
    assert "events" in views and "event_feed" in views
    assert spark.sql("select count(*) from events").first()[0] == read_log(spark, f"{data_dir}/sf0.001").count() > 0
    with pytest.raises(Exception):
        register_tables(spark, f"{data_dir}/sf0.001", names=["no_such_table"])


def test_missing_table_reads_empty_when_allowed(spark, scratch_dir):
    from eventide.sources.tables import read_count_table

    empty = read_count_table(spark, scratch_dir, "event_counts", missing_ok=True)
    assert empty.count() == 0 and empty.schema == schemas.COUNT_TABLE
    with pytest.raises(Exception):
        read_count_table(spark, scratch_dir, "event_counts").count()


def test_history_documents_serve_point_lookups(spark, data_dir):
    from eventide.plans import batch

    docs = batch.customer_history_json(spark, f"{data_dir}/sf0.001")
    one = history.lookup_customer(docs, "anonymous")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(customer_id,anonymous)" in plan
    got = json.loads(one.first().events)
    assert 1 <= len(got) <= 5 and all(e["customerId"] == "anonymous" for e in got)
