"""Dashboard and hot-tier jobs.

The dashboard's default view is the 500 newest hot-tier WINDOWS_LOG events at
WARNING, ERROR or CRITICAL severity; its panels (counters, distributions, the
per-minute chart, the event table) are computed from that one result set.  The
uncapped reports run the same operators over the whole hot tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logtide.operators import aggregates as agg
from logtide.operators import dedupe, incidents, profiling, scoring, selection
from logtide.operators.enrich import score_events as apply_default_rule
from logtide.operators.enrich import stamp_processing_time as stamp
from logtide.plans.tables import hot_events, utc
from logtide.schema import (DASHBOARD_ROWS, DEFAULT_EVENT_TYPE_SELECTION, DEFAULT_SEVERITY_SELECTION,
                            ENRICHED_COLUMNS, ENRICHED_SCHEMA)
from logtide.sources.sizing import run_dir
from logtide.sources.tiers import read_hot_tier as load_hot_tier

_ROUTED_SCHEMA = T.StructType(list(ENRICHED_SCHEMA.fields) + [T.StructField("route", T.StringType())])


def dashboard_rows(df: DataFrame, severities=DEFAULT_SEVERITY_SELECTION, services=(),
                   event_types=DEFAULT_EVENT_TYPE_SELECTION, n: int = DASHBOARD_ROWS) -> DataFrame:
    """Filter first, then the ``n`` newest rows (unranked)."""
    return selection.latest_events(selection.filter_events(df, severities, services, event_types), n,
                                   rank_col=None)


# ------------------------------------------------------------ whole hot tier

def health_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, critical, error and anomaly events over the whole hot tier."""
    return agg.health_metrics(hot_events(spark, tables_dir))


def event_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per event type over the whole hot tier, ranked."""
    return agg.distribution(hot_events(spark, tables_dir), "event_type")


def severity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per severity (exact text) over the whole hot tier, ranked."""
    return agg.distribution(hot_events(spark, tables_dir), "severity")


def events_over_time(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Events per UTC minute over the whole hot tier, empty minutes as zero."""
    return agg.events_over_time(hot_events(spark, tables_dir), start=start, end=end)


def latest_events_per_service(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` newest events of every service, ranked within the service."""
    return selection.latest_per_group(hot_events(spark, tables_dir), "service_name", n)


def filter_severity(spark: SparkSession, tables_dir: str,
                    severities=DEFAULT_SEVERITY_SELECTION) -> DataFrame:
    """Hot-tier events whose severity is selected (an empty selection keeps all)."""
    return selection.filter_events(hot_events(spark, tables_dir), severities=severities)


def filter_service(spark: SparkSession, tables_dir: str, services=("auth-service", "CBS", "unknown")) -> DataFrame:
    """Hot-tier events of the selected services (an empty selection keeps all)."""
    return selection.filter_events(hot_events(spark, tables_dir), services=services)


def filter_event_type(spark: SparkSession, tables_dir: str,
                      event_types=DEFAULT_EVENT_TYPE_SELECTION) -> DataFrame:
    """Hot-tier events of the selected event types (an empty selection keeps all)."""
    return selection.filter_events(hot_events(spark, tables_dir), event_types=event_types)


def filter_combined(spark: SparkSession, tables_dir: str, severities=("ERROR", "CRITICAL"), services=(),
                    event_types=("CPU_SPIKE", "APPLICATION_ERROR")) -> DataFrame:
    """Hot-tier events passing all three selections together."""
    return selection.filter_events(hot_events(spark, tables_dir), severities, services, event_types)


def latest_events(spark: SparkSession, tables_dir: str, n: int = 1000, severities=(), services=(),
                  event_types=()) -> DataFrame:
    """The ``n`` newest hot-tier events after filtering, ranked."""
    filtered = selection.filter_events(hot_events(spark, tables_dir), severities, services, event_types)
    return selection.latest_events(filtered, n)


def search_events(spark: SparkSession, tables_dir: str, terms=("failed", "timeouterror")) -> DataFrame:
    """Hot-tier events whose message holds every term as a word, ignoring case."""
    return selection.search_events(hot_events(spark, tables_dir), terms)


def read_hot_tier(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """The hot tier as a typed table; an optional SQL predicate selects rows."""
    return load_hot_tier(spark, f"{tables_dir.rstrip('/')}/hot_events.parquet", query=query)


# ------------------------------------------------------------ the dashboard's view

def dashboard_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's default result set."""
    return dashboard_rows(hot_events(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health counters of the dashboard's default view (at most 500 events)."""
    return agg.health_metrics(dashboard_view(spark, tables_dir))


def dashboard_event_types(spark: SparkSession, tables_dir: str, severities=DEFAULT_SEVERITY_SELECTION,
                          services=(), event_types=()) -> DataFrame:
    """Event-type chart: counts among the 500 newest matching events."""
    rows = dashboard_rows(hot_events(spark, tables_dir), severities, services, event_types)
    return agg.distribution(rows, "event_type")


def dashboard_severities(spark: SparkSession, tables_dir: str, severities=(), services=(),
                         event_types=DEFAULT_EVENT_TYPE_SELECTION) -> DataFrame:
    """Severity chart: counts among the 500 newest matching events."""
    rows = dashboard_rows(hot_events(spark, tables_dir), severities, services, event_types)
    return agg.distribution(rows, "severity")


def dashboard_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute chart of the default view, empty minutes as zero."""
    return agg.events_over_time(dashboard_view(spark, tables_dir))


def event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default view oldest first, numbered for the event table."""
    return selection.event_timeline(dashboard_view(spark, tables_dir))


def dashboard_panels(spark: SparkSession, tables_dir: str, severities=DEFAULT_SEVERITY_SELECTION, services=(),
                     event_types=DEFAULT_EVENT_TYPE_SELECTION, n: int = DASHBOARD_ROWS) -> dict[str, DataFrame]:
    """Every panel of one dashboard refresh, from one materialised result set.

    The top-``n`` view is computed once and checkpointed (at most ``n`` rows),
    then the counters, both distributions, the per-minute chart and the event
    table are computed from it.
    """
    view = dashboard_rows(hot_events(spark, tables_dir), severities, services, event_types, n)
    view = view.checkpoint() if spark.sparkContext.getCheckpointDir() else view.cache()
    return {
        "kpis": agg.health_metrics(view),
        "event_types": agg.distribution(view, "event_type"),
        "severities": agg.distribution(view, "severity"),
        "minutes": agg.events_over_time(view),
        "timeline": selection.event_timeline(view),
    }


# ------------------------------------------------------------ scoring and alerts

def score_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot-tier events re-scored with the hand-set default rule."""
    return apply_default_rule(hot_events(spark, tables_dir)).select(*ENRICHED_COLUMNS)


def classify_events(spark: SparkSession, tables_dir: str, low: float = 0.5, high: float = 0.7) -> DataFrame:
    """Hot-tier events relabelled by the band of their stored score."""
    return scoring.classify_events(hot_events(spark, tables_dir), low, high)


def route_alerts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Hot-tier events routed to the critical or anomaly alert output.

    Each route's rows are written to their own folder under ``output`` and the
    alerts are read back from there.
    """
    target = output or run_dir(spark, "alerts")
    scoring.write_routed_alerts(hot_events(spark, tables_dir), target)
    routed = spark.read.schema(_ROUTED_SCHEMA).parquet(target)
    return routed.select(*ENRICHED_COLUMNS, "route")


def scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion table of stored labels against the default rule's labels."""
    labelled = scoring.rule_label(hot_events(spark, tables_dir)).withColumnRenamed("ai_category", "stored")
    return agg.cross_tab(labelled, "stored", "rule")


def stamp_processing_time(spark: SparkSession, tables_dir: str, now=utc(2026, 11, 1)) -> DataFrame:
    """Hot-tier rows re-stamped with the given processing time."""
    rows = hot_events(spark, tables_dir).drop("processing_time")
    return stamp(rows, now).select(*ENRICHED_COLUMNS)


def alert_incidents(spark: SparkSession, tables_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Each service's critical and error events grouped into incidents."""
    return incidents.alert_incidents(hot_events(spark, tables_dir), gap_minutes)


def incident_summary_by_service(spark: SparkSession, tables_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Per service: how many incidents, how many alerts, and how long incidents last."""
    return incidents.incident_summary(incidents.alert_incidents(hot_events(spark, tables_dir), gap_minutes))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of the stored anomaly score."""
    return agg.score_quantiles(hot_events(spark, tables_dir))


# ------------------------------------------------------------ data quality

def dedupe_stored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id, the most recently processed copy."""
    return dedupe.keep_latest(hot_events(spark, tables_dir)).select(*ENRICHED_COLUMNS)


def event_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids whose copies disagree in content."""
    return dedupe.event_id_conflicts(hot_events(spark, tables_dir))


def vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the dashboard's filter vocabularies."""
    return profiling.vocabulary_drift(hot_events(spark, tables_dir))


def null_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count per hot-tier column."""
    return profiling.null_field_profile(hot_events(spark, tables_dir))


def message_template_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per message template (numeric tokens masked)."""
    return profiling.message_templates(hot_events(spark, tables_dir))




# ------------------------------------------------------------ reference SQL
# DuckDB statements over the tables registered as views under their names; each
# states what the job of the same name returns and is compared with it in tests.

_ENRICHED = ("timestamp, event_id, event_type, service_name, severity, message, processing_time, cpu_usage, "
             "memory_usage_mb, disk_io_rate, network_latency_ms, user_id, ai_score, ai_category")
_NEWEST = "timestamp DESC NULLS LAST, event_id DESC NULLS LAST, processing_time DESC"
_DASHBOARD_VIEW = f"""(SELECT {_ENRICHED} FROM hot_events
  WHERE severity IN ('WARNING', 'ERROR', 'CRITICAL') AND event_type = 'WINDOWS_LOG'
  ORDER BY {_NEWEST} LIMIT 500)"""
_HEALTH = """count(*) AS total_events,
  count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_events,
  count(*) FILTER (WHERE severity = 'ERROR') AS error_events,
  count(*) FILTER (WHERE ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY')) AS anomaly_events"""


def _distribution_sql(column: str, source: str) -> str:
    return f"""SELECT {column}, count(*) AS events,
  CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) AS INTEGER) AS rank
FROM {source} WHERE {column} IS NOT NULL GROUP BY {column}"""


def _minutes_sql(source: str) -> str:
    return f"""WITH m AS (
  SELECT date_trunc('minute', timezone('UTC', timestamp)) AS minute, count(event_id) AS n
  FROM {source} WHERE timestamp IS NOT NULL GROUP BY 1),
grid AS (
  SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM m)
SELECT timezone('UTC', grid.minute) AS minute, coalesce(m.n, 0) AS event_count
FROM grid LEFT JOIN m USING (minute)"""


HEALTH_METRICS_SQL = f"SELECT {_HEALTH} FROM hot_events"
EVENT_TYPE_DISTRIBUTION_SQL = _distribution_sql("event_type", "hot_events")
SEVERITY_DISTRIBUTION_SQL = _distribution_sql("severity", "hot_events")
EVENTS_OVER_TIME_SQL = _minutes_sql("hot_events")
FILTER_SEVERITY_SQL = f"SELECT {_ENRICHED} FROM hot_events WHERE severity IN ('ERROR', 'CRITICAL', 'WARNING')"
FILTER_SERVICE_SQL = f"SELECT {_ENRICHED} FROM hot_events WHERE service_name IN ('auth-service', 'CBS', 'unknown')"
FILTER_EVENT_TYPE_SQL = f"SELECT {_ENRICHED} FROM hot_events WHERE event_type IN ('WINDOWS_LOG')"
FILTER_COMBINED_SQL = f"""SELECT {_ENRICHED} FROM hot_events
WHERE severity IN ('ERROR', 'CRITICAL') AND event_type IN ('CPU_SPIKE', 'APPLICATION_ERROR')"""
LATEST_EVENTS_SQL = f"""SELECT {_ENRICHED}, CAST(row_number() OVER (ORDER BY {_NEWEST}) AS INTEGER) AS rank
FROM hot_events ORDER BY {_NEWEST} LIMIT 1000"""
LATEST_EVENTS_PER_SERVICE_SQL = f"""SELECT * FROM (
  SELECT {_ENRICHED}, CAST(row_number() OVER (PARTITION BY service_name ORDER BY {_NEWEST}) AS INTEGER) AS rank
  FROM hot_events WHERE service_name IS NOT NULL) WHERE rank <= 5"""
SEARCH_EVENTS_SQL = f"""SELECT {_ENRICHED} FROM hot_events
WHERE list_contains(regexp_split_to_array(lower(message), '[^\\p{{L}}\\p{{Nd}}]+'), 'failed')
  AND list_contains(regexp_split_to_array(lower(message), '[^\\p{{L}}\\p{{Nd}}]+'), 'timeouterror')"""
DASHBOARD_VIEW_SQL = f"SELECT * FROM {_DASHBOARD_VIEW}"
DASHBOARD_KPIS_SQL = f"SELECT {_HEALTH} FROM {_DASHBOARD_VIEW}"
DASHBOARD_EVENT_TYPES_SQL = _distribution_sql("event_type", f"""(SELECT * FROM hot_events
  WHERE severity IN ('ERROR', 'CRITICAL', 'WARNING') ORDER BY {_NEWEST} LIMIT 500)""")
DASHBOARD_SEVERITIES_SQL = _distribution_sql("severity", f"""(SELECT * FROM hot_events
  WHERE event_type IN ('WINDOWS_LOG') ORDER BY {_NEWEST} LIMIT 500)""")
DASHBOARD_MINUTES_SQL = _minutes_sql(_DASHBOARD_VIEW)
EVENT_TIMELINE_SQL = f"""SELECT *, CAST(row_number() OVER (ORDER BY timestamp ASC NULLS LAST,
  event_id ASC NULLS LAST, processing_time ASC) AS INTEGER) AS position FROM {_DASHBOARD_VIEW}"""
READ_HOT_TIER_SQL = f"SELECT {_ENRICHED} FROM hot_events"
_RULE_POINTS = """(10 + CASE severity WHEN 'CRITICAL' THEN 50 WHEN 'ERROR' THEN 30 WHEN 'WARNING' THEN 15 ELSE 0 END
  + CASE WHEN cpu_usage IS NULL OR isnan(cpu_usage) THEN 0
         ELSE CAST(floor(least(greatest(cpu_usage, 0), 100) * 3 / 10) AS INTEGER) END)"""


def _band_sql(score: str) -> str:
    return f"""CASE WHEN {score} IS NULL OR isnan({score}) THEN 'NORMAL' WHEN {score} >= 0.7 THEN 'CRITICAL_ANOMALY'
  WHEN {score} >= 0.5 THEN 'ANOMALY' ELSE 'NORMAL' END"""


SCORE_EVENTS_SQL = f"""SELECT timestamp, event_id, event_type, service_name, severity, message, processing_time,
  cpu_usage, memory_usage_mb, disk_io_rate, network_latency_ms, user_id,
  CAST({_RULE_POINTS} AS DOUBLE) / 100 AS ai_score, {_band_sql(f'CAST({_RULE_POINTS} AS DOUBLE) / 100')} AS ai_category
FROM hot_events"""
CLASSIFY_EVENTS_SQL = f"""SELECT timestamp, event_id, event_type, service_name, severity, message, processing_time,
  cpu_usage, memory_usage_mb, disk_io_rate, network_latency_ms, user_id, ai_score, {_band_sql('ai_score')} AS ai_category
FROM hot_events"""
ROUTE_ALERTS_SQL = f"""SELECT * FROM (SELECT {_ENRICHED},
  CASE WHEN severity = 'CRITICAL' OR ai_category = 'CRITICAL_ANOMALY' THEN 'critical'
       WHEN ai_category = 'ANOMALY' THEN 'anomaly' ELSE 'none' END AS route FROM hot_events)
WHERE route <> 'none'"""
SCORER_AGREEMENT_SQL = f"""SELECT ai_category AS stored, {_band_sql(f'CAST({_RULE_POINTS} AS DOUBLE) / 100')} AS rule,
  count(*) AS events FROM hot_events GROUP BY ALL"""
STAMP_PROCESSING_TIME_SQL = """SELECT timestamp, event_id, event_type, service_name, severity, message,
  TIMESTAMPTZ '2026-11-01 00:00:00+00' AS processing_time, cpu_usage, memory_usage_mb, disk_io_rate,
  network_latency_ms, user_id, ai_score, ai_category FROM hot_events"""
EVENT_ID_CONFLICTS_SQL = """SELECT event_id, sum(n) AS rows, count(*) AS versions FROM (
  SELECT event_id, count(*) AS n FROM hot_events WHERE event_id IS NOT NULL
  GROUP BY event_id, timestamp, event_type, service_name, severity, message, cpu_usage, memory_usage_mb,
           disk_io_rate, network_latency_ms, user_id)
GROUP BY event_id HAVING count(*) >= 2"""
VOCABULARY_DRIFT_SQL = """SELECT field, value, count(*) AS rows FROM (
  SELECT 'severity' AS field, severity AS value FROM hot_events
  WHERE severity NOT IN ('INFO', 'WARNING', 'ERROR', 'CRITICAL', 'UNKNOWN')
  UNION ALL SELECT 'service_name', service_name FROM hot_events
  WHERE service_name NOT IN ('CBS', 'CSI', 'auth-service', 'data-ingestion', 'analytics-engine', 'frontend-api',
                             'user-management', 'unknown')
  UNION ALL SELECT 'event_type', event_type FROM hot_events
  WHERE event_type NOT IN ('WINDOWS_LOG', 'CPU_SPIKE', 'MEMORY_LEAK', 'DISK_OVERLOAD', 'NETWORK_LATENCY',
                           'APPLICATION_ERROR', 'SERVICE_UNAVAILABLE', 'UNPARSED_LOG'))
GROUP BY field, value"""
NULL_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM hot_events"
    for c in ENRICHED_COLUMNS)
MESSAGE_TEMPLATE_COUNTS_SQL = """SELECT regexp_replace(message, '[\\p{L}\\p{Nd}]*\\p{Nd}[\\p{L}\\p{Nd}]*', '<*>', 'g')
  AS template, count(*) AS events, count(DISTINCT service_name) AS services
FROM hot_events WHERE message IS NOT NULL GROUP BY 1"""
DEDUPE_STORED_EVENTS_SQL = f"""SELECT {_ENRICHED} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY processing_time DESC) AS rn
  FROM hot_events WHERE event_id IS NOT NULL) WHERE rn = 1"""
ALERT_INCIDENTS_SQL = """WITH a AS (
  SELECT service_name, timestamp, severity,
    lag(timestamp) OVER (PARTITION BY service_name ORDER BY timestamp) AS prev
  FROM hot_events WHERE severity IN ('CRITICAL', 'ERROR') AND timestamp IS NOT NULL AND service_name IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR timestamp - prev > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
  OVER (PARTITION BY service_name ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS incident FROM a)
SELECT service_name, min(timestamp) AS incident_start, max(timestamp) AS incident_end, count(*) AS alerts,
  count(*) FILTER (WHERE severity = 'CRITICAL') AS critical
FROM s GROUP BY service_name, incident"""
INCIDENT_SUMMARY_BY_SERVICE_SQL = f"""SELECT service_name, count(*) AS incidents, sum(alerts) AS alerts,
  sum(critical) AS critical,
  max(epoch_us(incident_end) - epoch_us(incident_start)) / 1e6 AS longest_incident_seconds,
  avg(epoch_us(incident_end) - epoch_us(incident_start)) / 1e6 AS mean_incident_seconds
FROM ({ALERT_INCIDENTS_SQL}) GROUP BY service_name"""
