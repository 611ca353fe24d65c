"""Physical-plan checks: pruning, push-down, partial steps, no Python on batch jobs."""

import re

import pytest

from eventide.plans import batch

BATCH_JOBS = [
    "event_scan", "event_count", "event_count_text", "group_count", "group_count_sql", "group_count_json",
    "customer_counts", "customer_filter", "customer_events", "customer_events_sql", "customer_timeline", "customers_first_events",
    "customers_latest_events", "json_encode", "event_weights", "sliding_counts", "sliding_counts_wide",
    "sliding_count_table", "running_count_evict", "json_decode", "event_stamp", "batch_counts",
    "running_count_history", "batch_preview", "sliding_count_current", "current_log_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _bracket_groups(text: str) -> int:
    """Number of top-level [...] groups in an operator line."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            groups += depth == 0
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_no_python_and_no_global_window(spark, root, job):
    """Windows are partitioned, except one numbering the few rows a limit kept."""
    plan = _plan(getattr(batch, job)(spark, root))
    assert "Python" not in plan and "ArrowEval" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        found = re.search(r"\bWindow (\[.*)$", line)
        if found and _bracket_groups(found.group(1)) < 3:
            assert re.search(r"TakeOrderedAndProject|GlobalLimit", lines[i + 1]), line


def test_scans_read_only_needed_columns(spark, root):
    assert "ReadSchema: struct<>" in _plan(batch.event_count(spark, root))
    assert "ReadSchema: struct<event_type:string>" in _plan(batch.group_count(spark, root))
    assert "ReadSchema: struct<event_ts:timestamp,event_type:string>" in _plan(batch.sliding_counts(spark, root))


def test_filters_reach_the_scan(spark, root):
    assert "EqualTo(customer_id,anonymous)" in _plan(batch.customer_filter(spark, root))
    assert "EqualTo(customer_id,anonymous)" in _plan(batch.customer_events(spark, root))
    assert "EqualTo(customer_id,anonymous)" in _plan(batch.customer_events_sql(spark, root))
    assert "LessThan(event_ts," in _plan(batch.sliding_count_table(spark, root))
    assert "GreaterThanOrEqual(received_at," in _plan(batch.sliding_count_current(spark, root))


def test_top_n_is_limited_before_the_shuffle(spark, root):
    plan = _plan(batch.customers_first_events(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_counts_aggregate_partially_before_the_shuffle(spark, root):
    for job in ("group_count", "customer_counts", "running_count_evict", "batch_counts"):
        plan = _plan(getattr(batch, job)(spark, root))
        assert "partial_count" in plan or "partial_sum" in plan, job


def test_feed_is_parsed_once_per_wrapper(spark, root):
    plan = _plan(batch.json_decode(spark, root))
    assert plan.count("from_json(") == 2
    assert "SortAggregate" not in plan


def test_timeline_window_is_split_by_segment(spark, root):
    plan = _plan(batch.customer_timeline(spark, root))
    assert re.search(r"hashpartitioning\(customer_id#\d+, __seg#\d+L?, \d+\)", plan)
    assert plan.count("BroadcastExchange") >= 2 or plan.count("BroadcastHashJoin") >= 2
