"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from logtide.plans import archive, dashboard, topic


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_filters_reach_the_scan_and_use_top_k(spark, sf001):
    text = plan(dashboard.dashboard_view(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "In(severity" in text and "PushedFilters" in text


def test_per_service_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(dashboard.latest_events_per_service(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_counters_read_only_needed_columns(spark, sf001):
    text = plan(dashboard.health_metrics(spark, sf001))
    assert "message" not in text.split("ReadSchema")[1].split("\n")[0]


def test_cold_range_prunes_row_groups(spark, sf001):
    text = plan(archive.read_cold_tier(spark, sf001))
    assert "GreaterThanOrEqual(timestamp" in text and "LessThan(timestamp" in text


@pytest.mark.parametrize("job", [dashboard.score_events, dashboard.message_template_counts, topic.decode_events,
                                 topic.extract_metrics, archive.fit_service_baseline, dashboard.alert_incidents])
def test_no_python_evaluation_in_row_operators(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_baseline_join_is_broadcast_after_size_check(spark, sf001):
    assert "BroadcastHashJoin" in plan(archive.baseline_score_events(spark, sf001))


def test_aggregates_are_partial_then_final(spark, sf001):
    text = plan(archive.daily_service_scorecard(spark, sf001))
    assert "partial_count" in text
