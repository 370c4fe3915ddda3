"""Plan shape: arrival-order jobs stay parallel and stay on the JVM."""

from __future__ import annotations

import re

import pytest

from tidepool.plans import chat, operations, readings, sales

ORDERED_JOBS = {
    "avg_profit_per_month": sales.avg_profit_per_month,
    "profit_every_fifth_line": sales.profit_every_fifth_line,
    "reading_tumbling_sum": readings.reading_tumbling_sum,
    "reading_arrival_index": readings.reading_arrival_index,
    "late_reading_report": readings.late_reading_report,
    "word_count_running": chat.word_count_running,
    "latest_operation_every_fifth": operations.latest_operation_every_fifth,
    "reading_session_sum": readings.reading_session_sum,
    "feed_sessions": readings.feed_sessions,
    "feed_replay_runs": readings.feed_replay_runs,
}


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def _exchange_inputs(plan: str):
    """Lines of single-partition exchanges with the operator right below them."""
    lines = plan.splitlines()
    return [(line, lines[i + 1] if i + 1 < len(lines) else "")
            for i, line in enumerate(lines) if "SinglePartition" in line]


@pytest.mark.parametrize("name", sorted(ORDERED_JOBS))
def test_no_rows_gather_in_one_task(spark, small_dir, name):
    plan = _plan(ORDERED_JOBS[name](spark, small_dir))
    for exchange, below in _exchange_inputs(plan):
        # the only single-partition step allowed is over bucket totals, which
        # holds one row per order range, never the rows themselves
        assert "HashAggregate" in below or "_t_count" in below, (exchange, below)
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas", plan)


def test_record_dedup_is_hash_aggregated(spark, small_dir):
    plan = _plan(chat.topic_echo(spark, small_dir))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    from tidepool.plans import orders
    plan = _plan(orders.shipped_orders(spark, small_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Shipped)]" in plan
    plan = _plan(readings.repeated_reading_lines(spark, small_dir))
    assert re.search(r"ReadSchema: struct<seq:bigint,feed:string,line:string>", plan)
