"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb

TABLES = ("event_feed", "event_log", "log_changes", "event_counts", "running_count", "sliding_count", "count_writes")


def norm(value):
    """Make Spark and DuckDB values comparable (UTC-naive datetimes)."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck(root: str, sql: str):
    """Run ``sql`` in DuckDB over the tables under ``root``; (columns, Counter)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(v) for v in r) for r in cur.fetchall())


def read_duck(root: str, table: str):
    return duck(root, f"SELECT * FROM {table}")[1]


def strict_event(payload):
    """Strict reading of a wire body: the four strings, or None if invalid."""
    if payload is None:
        return None

    def no_repeats(pairs):
        names = [k for k, _ in pairs]
        if len(names) != len(set(names)):
            raise ValueError("repeated name")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        obj = json.loads(payload, object_pairs_hook=no_repeats, parse_constant=no_constants,
                         parse_int=len, parse_float=len)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    values = tuple(obj.get(k) for k in ("customerId", "id", "eventType", "staffId"))
    return values if all(isinstance(v, str) for v in values) else None


def feed_records(root: str):
    """Distinct feed records as {feed_seq: (received_at, payload)}."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    out = {}
    for seq, at, payload in con.execute(
        f"SELECT feed_seq, received_at, payload FROM read_parquet('{root}/event_feed.parquet')"
    ).fetchall():
        out[seq] = (norm(at), payload)
    return out


def valid_events(root: str):
    """{feed_seq: (received_at, customer_id, id, event_type, staff_id)} by brute force."""
    out = {}
    for seq, (at, payload) in feed_records(root).items():
        ev = strict_event(payload)
        if ev is not None:
            out[seq] = (at, *ev)
    return out
