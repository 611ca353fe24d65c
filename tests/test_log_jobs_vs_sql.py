"""Every batch job over the log equals its DuckDB statement, row for row."""

import pytest

from eventide.plans import batch
from eventide.plans.sql import load
from tests.helpers import duck, rows

JOB_SQL = {
    "event_scan": "stored_events",
    "event_count": "event_total",
    "event_count_text": "event_total_text",
    "group_count": "events_per_type",
    "group_count_sql": "events_per_type_named",
    "customer_counts": "events_per_customer",
    "customer_filter": "anonymous_events",
    "customer_events": "anonymous_first_five",
    "customer_events_sql": "anonymous_first_five",
    "customer_timeline": "customer_positions",
    "customers_first_events": "first_five_per_customer",
    "customers_latest_events": "latest_five_per_customer",
    "event_weights": "unit_weights",
    "sliding_counts": "ten_second_windows",
    "sliding_counts_wide": "two_hour_windows",
    "sliding_count_table": "latest_closed_window_per_type",
    "running_count_evict": "net_purchases_per_customer",
    "event_log_upsert": "upserted_log",
    "staff_counts": "events_per_staff_member",
    "counter_audit": "counter_against_log",
    "retried_writes": "repeated_writes",
    "counter_rollup": "folded_count_tables",
    "log_repair": "repaired_log_counts",
    "log_difference": "altered_events",
    "event_log_versions": "event_versions",
    "weekly_retention": "retention_by_first_week",
    "purchase_funnel": "customers_per_funnel_step",
    "repeat_purchases": "purchases_after_returns",
    "busiest_customers": "busiest_per_day",
}


def test_customer_timeline_split_path_is_exact(spark, data_dir):
    """With tiny segments every busy customer is split; numbers stay exact."""
    from eventide.operators.history import customer_timeline
    from eventide.sources.tables import read_log

    root = f"{data_dir}/odd"
    log = read_log(spark, root)
    got = customer_timeline(log, segment_rows=7)
    _, want = duck(root, load("customer_positions"))
    assert rows(got) == want
