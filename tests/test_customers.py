"""Customer jobs on small made-up logs and against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict

import duckdb

from eventide import schemas
from eventide.operators import audits, customers, upsert
from eventide.operators.asof import latest_before
from eventide.plans import batch
from tests.helpers import rows, valid_events

T0 = dt.datetime(2024, 1, 1)


def _log(spark, items):
    """Rows (customer, seconds after T0, type)."""
    data = [(c, T0 + dt.timedelta(seconds=s), f"u{i}", str(i), t, "") for i, (c, s, t) in enumerate(items)]
    return spark.createDataFrame(data, schemas.LOG)


def test_funnel_by_trying_every_triple(spark):
    rng = random.Random(3)
    week = 7 * 86400
    items = [(f"c{rng.randrange(60)}", rng.choice([0, 1, 3599, 3600, week, week + 1, rng.randrange(3 * week)]),
              rng.choice(["VIEW", "BASKET_ADD", "BUY", "buy", None])) for _ in range(1500)]
    times = defaultdict(lambda: defaultdict(list))
    for c, s, t in items:
        times[c][t].append(s)
    two = {c for c, x in times.items() if any(v < b <= v + week for v in x["VIEW"] for b in x["BASKET_ADD"])}
    three = {c for c, x in times.items() if any(v < b < p <= v + week for v in x["VIEW"] for b in x["BASKET_ADD"] for p in x["BUY"])}
    want = [(1, "VIEW", sum(bool(x["VIEW"]) for x in times.values())), (2, "BASKET_ADD", len(two)), (3, "BUY", len(three))]
    assert want[1][2] > want[2][2] > 3
    for stretch in (7, 3600, 10**9):
        assert sorted(map(tuple, customers.funnel(_log(spark, items), stretch_seconds=stretch).collect())) == want
    assert [r.customers for r in customers.funnel(_log(spark, [])).collect()] == [0, 0, 0]


def test_buying_again_by_trying_every_triple(spark):
    rng = random.Random(5)
    day = 86400
    items = [(f"c{rng.randrange(25)}", rng.choice([0, 1, 3600, 14 * day, 14 * day + 1, rng.randrange(40 * day)]),
              rng.choice(["BUY", "RETURN", "VIEW", None])) for _ in range(500)]
    want = Counter()
    for i, (c, s, t) in enumerate(items):
        if t == "BUY":
            before = lambda end, kind: max(((u, str(j)) for j, (d, u, k) in enumerate(items) if (d, k) == (c, kind) and end - 14 * day <= u < end),
                                           default=None)
            back = before(s, "RETURN")
            first = back and before(back[0], "BUY")
            if first:
                want[c, str(i), s, *back, *first] += 1
    assert len(want) > 30
    seconds = lambda at: int((at - T0).total_seconds())
    for stretch in (7, 3600, 10**9):
        got = customers.repeat_purchases(_log(spark, items), stretch_seconds=stretch).collect()
        assert Counter((r.customer_id, r.id, seconds(r.bought_at), seconds(r.returned_at), r.return_id, seconds(r.first_bought_at), r.first_id)
                       for r in got) == want
    assert customers.repeat_purchases(_log(spark, [])).count() == 0


def test_busiest_customers_rank_ties_by_id(spark):
    log = _log(spark, [("b", 1, "V"), ("a", 2, None), ("c", 3, "V"), ("c", 86399, "V"), ("a", 86400, "V")])
    got = [(str(r.day), r["rank"], r.customer_id, r.events) for r in customers.busiest_customers(log, 2).collect()]
    assert sorted(got) == [("2024-01-01", 1, "c", 2), ("2024-01-01", 2, "a", 1), ("2024-01-02", 1, "a", 1)]


def test_latest_earlier_row_in_any_stretch(spark):
    rng = random.Random(4)
    left = [(i, rng.choice("ab"), T0 + dt.timedelta(seconds=rng.randrange(300))) for i in range(80)]
    right = [(rng.choice("abc"), T0 + dt.timedelta(seconds=rng.randrange(300)), str(i)) for i in range(60)]

    def best(c, t):
        found = [(u, v) for d, u, v in right if d == c and t - dt.timedelta(seconds=20) <= u <= t]
        return max(found, default=(None, None))

    want = Counter((i, c, t, *best(c, t)) for i, c, t in left)
    ldf = spark.createDataFrame(left, "n int, who string, ts timestamp")
    rdf = spark.createDataFrame(right, "who string, ts timestamp, name string")
    for stretch in (1, 30, 3600):
        assert rows(latest_before(ldf, rdf, "who", "ts", "name", "found_at", "found", "20 seconds", stretch)) == want


def test_profiles(spark, data_dir):
    root = f"{data_dir}/odd"
    merged = rows(batch.event_log_upsert(spark, root))
    people = defaultdict(list)
    for (c, at, _, _, kind, staff), n in merged.items():
        people[c] += [(at, kind, staff)] * n
    for at, c, _, kind, staff in valid_events(root).values():
        people[c].append((at, kind, staff))
    want = Counter((c, len(e), min(x[0] for x in e), max(x[0] for x in e), sum(x[1] == "BUY" for x in e),
                    sum(x[1] == "RETURN" for x in e), len({x[2] for x in e} - {None, ""})) for c, e in people.items())
    assert rows(batch.customer_profiles(spark, root)) == want


def test_active_customers_are_close(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    log = duckdb.sql(f"SELECT DISTINCT event_ts::DATE, event_type, customer_id FROM '{root}/event_log.parquet'").fetchall()
    days = sorted({d for d, _, _ in log})
    want = defaultdict(set)
    for d, t, c in log:
        for i in range(7):
            if d + dt.timedelta(days=i) <= days[-1]:
                want[d + dt.timedelta(days=i), t].add(c)
    got = {(r.day, r.event_type): r.customers for r in batch.active_customers(spark, root).collect()}
    assert set(got) == set(want)
    assert all(n > 0 and abs(n - len(want[k])) <= max(1, 0.05 * len(want[k])) for k, n in got.items())

    daily = customers.daily_customers(_log(spark, [("a", 0, "X"), ("b", 86400, "X"), ("a", 90000, "X"), ("c", 3 * 86400, "X")]))
    assert [tuple(r) for r in customers.customers_between(daily, "2024-01-01", "2024-01-02").collect()] == [("X", 2)]


def test_a_repaired_log_needs_no_repair(spark, data_dir):
    log = batch.event_scan(spark, f"{data_dir}/odd")
    once = audits.without_retries(log)
    assert once.count() < log.count() and rows(audits.without_retries(once)) == rows(once)


def test_a_difference_turns_one_log_into_the_other(spark, data_dir):
    old = batch.event_scan(spark, f"{data_dir}/odd")
    new = batch.event_log_upsert(spark, f"{data_dir}/odd").where("pmod(hash(event_uuid), 5) != 0")
    for a, b in ((old, new), (new, old), (old, old)):
        difference = upsert.log_difference(a, b)
        assert rows(upsert.apply_difference(a, difference)) == rows(b)
    assert difference.count() == 0


def test_reports_as_of_a_past_time(spark):
    log = _log(spark, [("a", 0, "VIEW")])
    at = lambda s: T0 + dt.timedelta(seconds=s)
    changes = spark.createDataFrame([(2, at(20), "a", at(0), "u0", "0", None, None), (1, at(10), "a", at(0), "u0", "0", "BUY", ""),
                                     (3, at(20), "b", at(5), "u9", "9", "BUY", "")], schemas.CHANGES)
    versions = upsert.log_versions(log, changes)
    seen = lambda when: sorted((r.customer_id, r.version, r.event_type) for r in upsert.as_of(versions, when).collect())
    assert seen("2024-01-01 00:00:00") == [("a", 1, "VIEW")]
    assert seen("2024-01-01 00:00:10") == [("a", 2, "BUY")]
    assert seen("2024-01-01 00:01:00") == [("a", 3, None), ("b", 1, "BUY")]


WRITES = "run bigint, batch_id bigint, table_name string, event_type string, count bigint"


def test_folds_in_any_order_and_replays_change_nothing(spark):
    stored = spark.createDataFrame([("event_counts", "a", 10), ("running_count", "a", 1), ("sliding_count", "q", 7)],
                                   "table_name string, event_type string, count bigint")
    writes = [(1, 0, "event_counts", "a", 3), (1, 0, "running_count", "a", 4), (1, 1, "event_counts", "b", 2), (1, 1, "running_count", "a", 6),
              (2, 0, "running_count", "a", 9), (2, 0, "event_counts", "a", 5), (2, 3, "sliding_count", "a", 2)]
    want = Counter({("event_counts", "a", 18): 1, ("event_counts", "b", 2): 1, ("running_count", "a", 9): 1,
                    ("sliding_count", "q", 7): 1, ("sliding_count", "a", 2): 1})
    steps = [[(1, 0), (1, 1), (2, 0), (2, 3)], [(2, 0)], [(1, 1), (2, 3)], [(1, 0)], [(1, 1), (2, 0)]]
    for order in (steps[:1], steps[1:4], steps[1:], [steps[3], steps[2], steps[1], steps[0]]):
        snapshot = audits.first_snapshot(stored)
        for batches in order:
            part = [w for w in writes if w[:2] in batches]
            snapshot = audits.fold_counts(snapshot, spark.createDataFrame(part + part[:1], WRITES))
        assert rows(audits.snapshot_counts(snapshot)) == want
    ranges = snapshot.where("first_batch is not null and table_name = 'event_counts'").select("run", "first_batch", "batch_id")
    assert rows(ranges) == Counter({(1, 0, 1): 1, (2, 0, 0): 1})
