"""The service's behaviours as DataFrame tests: post, look up, count, report."""

import datetime as dt
import json

import pytest

from eventide import schemas
from eventide.operators import feed, history, reports


def test_posted_event_is_decoded_stored_and_found(spark):
    # Made up for the test.
    body = '\n{"staffId": "till 4", "eventType": "REFUND",\t"id": "r/2207", "note": null, "customerId": "Ünal & Co"}'
    raw = spark.createDataFrame([(1, dt.datetime(2026, 3, 1, 9), body)], schemas.FEED)
    decoded = feed.accepted_events(raw).collect()
    assert [(r.customer_id, r.id, r.event_type, r.staff_id) for r in decoded] == [("Ünal & Co", "r/2207", "REFUND", "till 4")]
    log = feed.stamped_events(raw).drop("feed_seq")
    found = history.customer_filter(log, "Ünal & Co").collect()
    assert [tuple(r) for r in found] == [("Ünal & Co", "r/2207", "REFUND", "till 4")]


def test_count_of_one_is_rendered_as_text(spark):
    log = spark.createDataFrame([("c", dt.datetime(2026, 3, 1), "u", "1", "BUY", "s")], schemas.LOG)
    assert reports.event_count_text(log).first().body == "1"


def test_report_passes_through_and_empty_report_is_an_empty_list(spark):
    report = spark.createDataFrame([("VIEW", 41), ("return", 2)], "event string, count bigint")
    assert json.loads(reports.report_json(report).first().body) == [{"event": "VIEW", "count": 41}, {"event": "return", "count": 2}]
    empty = spark.createDataFrame([], "event string, count bigint")
    assert reports.report_json(empty).first().body == "[]"


def test_a_failing_count_raises(spark, scratch_dir):
    from eventide.sources.tables import read_log

    with pytest.raises(Exception):
        reports.event_count(read_log(spark, scratch_dir)).collect()
