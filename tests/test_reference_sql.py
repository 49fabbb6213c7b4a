"""Each job against its reference SQL, run by DuckDB over the same tables.

Runs on sf0.01 and on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from logtide.plans import archive, dashboard, insights, topic
from tests.helpers import assert_same_rows

TABLES = ("hot_events", "archive_events", "topic_messages", "log_lines", "sink_offsets")

CASES = {
    "health_metrics": (dashboard.health_metrics, dashboard.HEALTH_METRICS_SQL),
    "event_type_distribution": (dashboard.event_type_distribution, dashboard.EVENT_TYPE_DISTRIBUTION_SQL),
    "severity_distribution": (dashboard.severity_distribution, dashboard.SEVERITY_DISTRIBUTION_SQL),
    "events_over_time": (dashboard.events_over_time, dashboard.EVENTS_OVER_TIME_SQL),
    "filter_severity": (dashboard.filter_severity, dashboard.FILTER_SEVERITY_SQL),
    "filter_service": (dashboard.filter_service, dashboard.FILTER_SERVICE_SQL),
    "filter_event_type": (dashboard.filter_event_type, dashboard.FILTER_EVENT_TYPE_SQL),
    "filter_combined": (dashboard.filter_combined, dashboard.FILTER_COMBINED_SQL),
    "latest_events": (dashboard.latest_events, dashboard.LATEST_EVENTS_SQL),
    "latest_events_per_service": (dashboard.latest_events_per_service, dashboard.LATEST_EVENTS_PER_SERVICE_SQL),
    "search_events": (dashboard.search_events, dashboard.SEARCH_EVENTS_SQL),
    "dashboard_view": (dashboard.dashboard_view, dashboard.DASHBOARD_VIEW_SQL),
    "dashboard_kpis": (dashboard.dashboard_kpis, dashboard.DASHBOARD_KPIS_SQL),
    "dashboard_event_types": (dashboard.dashboard_event_types, dashboard.DASHBOARD_EVENT_TYPES_SQL),
    "dashboard_severities": (dashboard.dashboard_severities, dashboard.DASHBOARD_SEVERITIES_SQL),
    "dashboard_minutes": (dashboard.dashboard_minutes, dashboard.DASHBOARD_MINUTES_SQL),
    "event_timeline": (dashboard.event_timeline, dashboard.EVENT_TIMELINE_SQL),
    "read_hot_tier": (dashboard.read_hot_tier, dashboard.READ_HOT_TIER_SQL),
    "score_events": (dashboard.score_events, dashboard.SCORE_EVENTS_SQL),
    "classify_events": (dashboard.classify_events, dashboard.CLASSIFY_EVENTS_SQL),
    "route_alerts": (dashboard.route_alerts, dashboard.ROUTE_ALERTS_SQL),
    "scorer_agreement": (dashboard.scorer_agreement, dashboard.SCORER_AGREEMENT_SQL),
    "stamp_processing_time": (dashboard.stamp_processing_time, dashboard.STAMP_PROCESSING_TIME_SQL),
    "event_id_conflicts": (dashboard.event_id_conflicts, dashboard.EVENT_ID_CONFLICTS_SQL),
    "vocabulary_drift": (dashboard.vocabulary_drift, dashboard.VOCABULARY_DRIFT_SQL),
    "null_field_profile": (dashboard.null_field_profile, dashboard.NULL_FIELD_PROFILE_SQL),
    "message_template_counts": (dashboard.message_template_counts, dashboard.MESSAGE_TEMPLATE_COUNTS_SQL),
    "alert_incidents": (dashboard.alert_incidents, dashboard.ALERT_INCIDENTS_SQL),
    "incident_summary_by_service": (dashboard.incident_summary_by_service,
                                    dashboard.INCIDENT_SUMMARY_BY_SERVICE_SQL),
    "events_per_minute_by_service": (archive.events_per_minute_by_service, archive.EVENTS_PER_MINUTE_BY_SERVICE_SQL),
    "severity_by_service": (archive.severity_by_service, archive.SEVERITY_BY_SERVICE_SQL),
    "hourly_error_rate_by_service": (archive.hourly_error_rate_by_service, archive.HOURLY_ERROR_RATE_BY_SERVICE_SQL),
    "top_services_by_alerts": (archive.top_services_by_alerts, archive.TOP_SERVICES_BY_ALERTS_SQL),
    "error_rate_spikes": (archive.error_rate_spikes, archive.ERROR_RATE_SPIKES_SQL),
    "busiest_minutes": (archive.busiest_minutes, archive.BUSIEST_MINUTES_SQL),
    "cold_history_health": (archive.cold_history_health, archive.COLD_HISTORY_HEALTH_SQL),
    "read_cold_tier": (archive.read_cold_tier, archive.READ_COLD_TIER_SQL),
    "daily_service_scorecard": (archive.daily_service_scorecard, archive.DAILY_SERVICE_SCORECARD_SQL),
    "cold_partition_counts": (archive.cold_partition_counts, archive.COLD_PARTITION_COUNTS_SQL),
    "metric_summary_by_service": (archive.metric_summary_by_service, archive.METRIC_SUMMARY_BY_SERVICE_SQL),
    "fit_service_baseline": (archive.fit_service_baseline, archive.FIT_SERVICE_BASELINE_SQL),
    "replay_duplicate_report": (archive.replay_duplicate_report, archive.REPLAY_DUPLICATE_REPORT_SQL),
    "tier_reconciliation": (archive.tier_reconciliation, archive.TIER_RECONCILIATION_SQL),
    "baseline_score_events": (archive.baseline_score_events, archive.BASELINE_SCORE_EVENTS_SQL),
    "topic_partition_progress": (topic.topic_partition_progress, topic.TOPIC_PARTITION_PROGRESS_SQL),
    "service_health_score": (insights.service_health_score, insights.SERVICE_HEALTH_SCORE_SQL),
    "silent_services": (insights.silent_services, insights.SILENT_SERVICES_SQL),
    "new_error_messages": (insights.new_error_messages, insights.NEW_ERROR_MESSAGES_SQL),
    "co_failing_services": (insights.co_failing_services, insights.CO_FAILING_SERVICES_SQL),
    "incident_timeline": (insights.incident_timeline, insights.INCIDENT_TIMELINE_SQL),
}


# Jobs free to pick any row among ties: compared on the columns the rules fix.
TIE_FREE = {
    "dedupe_stored_events": (dashboard.dedupe_stored_events, dashboard.DEDUPE_STORED_EVENTS_SQL,
                             ["event_id", "processing_time"]),
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    df = job(spark, folder)
    expected = con.execute(sql)
    assert [d[0] for d in expected.description] == df.columns
    assert_same_rows(df.collect(), expected.fetchall(), name)


@pytest.mark.parametrize("name", sorted(TIE_FREE))
def test_tie_free_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql, columns = TIE_FREE[name]
    df = job(spark, folder)
    expected = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    assert_same_rows(df.select(*columns).collect(), expected, name)
