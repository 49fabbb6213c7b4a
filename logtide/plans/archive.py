"""Reports over the cold archive, and baselines fitted from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import aggregates as agg
from logtide.operators import dedupe, learning, rollup, scoring
from logtide.plans.tables import archive_events, hot_events, stream_path, table_path, utc
from logtide.schema import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from logtide.sources.sizing import run_dir
from logtide.sources.tiers import read_cold_tier as load_cold_tier
from logtide.streaming import monitors
from logtide.streaming.runner import available_now

BASELINE_CUTOFF = utc(2026, 10, 15)
HOT_RETENTION_START = utc(2026, 10, 15)


def events_per_minute_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and critical-or-error events per service per UTC minute."""
    return agg.per_service_minute(archive_events(spark, tables_dir))


def severity_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows per (service, severity)."""
    return agg.cross_tab(archive_events(spark, tables_dir), "service_name", "severity")


def hourly_error_rate_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly error rate per service."""
    return agg.hourly_error_rate(archive_events(spark, tables_dir))


def error_rate_spikes(spark: SparkSession, tables_dir: str, sigmas: float = 3.0, min_hours: int = 24) -> DataFrame:
    """Service hours whose error rate stands out from the service's usual hourly rate."""
    return agg.error_rate_spikes(agg.hourly_error_rate(archive_events(spark, tables_dir)), sigmas, min_hours)


def top_services_by_alerts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The services with the most critical and error events."""
    return agg.top_services_by_alerts(archive_events(spark, tables_dir), n)


def busiest_minutes(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The busiest UTC minutes of the archive."""
    return agg.busiest_minutes(archive_events(spark, tables_dir), n)


def cold_history_health(spark: SparkSession, tables_dir: str, start=utc(2026, 10, 1),
                        end=utc(2026, 10, 29)) -> DataFrame:
    """Daily health counters over a half-open event-time range."""
    return agg.daily_health(archive_events(spark, tables_dir), start, end)


def read_cold_tier(spark: SparkSession, tables_dir: str, start=utc(2026, 10, 10),
                   end=utc(2026, 10, 17)) -> DataFrame:
    """A half-open time range of the archive in enriched column order."""
    return load_cold_tier(spark, table_path(tables_dir, "archive_events"), start, end)


def metric_percentiles_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of network latency per service."""
    return agg.latency_percentiles(archive_events(spark, tables_dir))


def distinct_users_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per service."""
    return agg.approx_distinct_users(archive_events(spark, tables_dir))


def rollup_history(spark: SparkSession, tables_dir: str, start=utc(2026, 10, 5, 6), end=utc(2026, 10, 19, 18)) -> DataFrame:
    """Volume, errors, users and latency percentiles per service for a range of hours, from an hourly rollup.

    The rollup follows the archive's files: each run adds those that are new to it.
    """
    root = run_dir(spark, "rollup")
    history = spark.readStream.schema(ENRICHED_SCHEMA).parquet(stream_path(tables_dir, "archive_events"))
    monitors.start_count_log(history, rollup.hourly_rollup, f"{root}/hours", f"{root}/ckpt", rollup.KEYS, available_now(),
                             merges=rollup.MERGES).awaitTermination()
    hours = monitors.read_count_log(spark, f"{root}/hours", rollup.KEYS, merges=rollup.MERGES)
    return rollup.range_report(hours, start, end)


def learning_baseline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived event scored against what its service's metrics were at that hour of the week on earlier days."""
    parts = f"{run_dir(spark, 'learning')}/parts"
    history = archive_events(spark, tables_dir)
    learning.learn_days(history, parts)
    return learning.score_days(history, spark.read.schema(learning.PARTS).parquet(parts))


def daily_service_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, errors, anomalies, mean latency and distinct users per service."""
    return agg.daily_scorecard(archive_events(spark, tables_dir))


def cold_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and time range per archive partition (service, event type)."""
    return agg.partition_counts(archive_events(spark, tables_dir))


def metric_summary_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact n, min, max and mean of each metric per service."""
    return agg.metric_summary(archive_events(spark, tables_dir))


def replay_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service, events archived more than once and the extra rows."""
    return dedupe.replay_duplicates(archive_events(spark, tables_dir))


def fit_service_baseline(spark: SparkSession, tables_dir: str, cutoff=BASELINE_CUTOFF) -> DataFrame:
    """Per service and metric: n, mean and stddev from archive rows processed before ``cutoff``."""
    history = archive_events(spark, tables_dir).where(F.col("processing_time") < F.lit(cutoff))
    return scoring.fit_service_baseline(history)


def baseline_score_events(spark: SparkSession, tables_dir: str, cutoff=BASELINE_CUTOFF) -> DataFrame:
    """Hot-tier events scored against per-service baselines fitted before ``cutoff``."""
    baseline = fit_service_baseline(spark, tables_dir, cutoff)
    return scoring.baseline_scorer(hot_events(spark, tables_dir), baseline).select(*ENRICHED_COLUMNS)


def tier_reconciliation(spark: SparkSession, tables_dir: str, since=HOT_RETENTION_START) -> DataFrame:
    """Event ids whose row counts differ between hot tier and archive since ``since``."""
    window = F.col("processing_time") >= F.lit(since)
    return dedupe.tier_reconciliation(hot_events(spark, tables_dir).where(window),
                                      archive_events(spark, tables_dir).where(window))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the tables registered as views under their names.

_ENRICHED = ("timestamp, event_id, event_type, service_name, severity, message, processing_time, cpu_usage, "
             "memory_usage_mb, disk_io_rate, network_latency_ms, user_id, ai_score, ai_category")
_MINUTE = "timezone('UTC', date_trunc('minute', timezone('UTC', timestamp)))"
_DAY = "CAST(timezone('UTC', timestamp) AS DATE)"
_METRICS_LONG = """(SELECT service_name, metric, value FROM (
  SELECT service_name, 'cpu_usage' AS metric, cpu_usage AS value FROM archive_events {where}
  UNION ALL SELECT service_name, 'memory_usage_mb', CAST(memory_usage_mb AS DOUBLE) FROM archive_events {where}
  UNION ALL SELECT service_name, 'disk_io_rate', disk_io_rate FROM archive_events {where}
  UNION ALL SELECT service_name, 'network_latency_ms', CAST(network_latency_ms AS DOUBLE) FROM archive_events {where})
  WHERE service_name IS NOT NULL AND value IS NOT NULL AND NOT isnan(value))"""

EVENTS_PER_MINUTE_BY_SERVICE_SQL = f"""SELECT service_name, {_MINUTE} AS minute, count(*) AS events,
  count(*) FILTER (WHERE severity IN ('CRITICAL', 'ERROR')) AS critical_or_error
FROM archive_events WHERE timestamp IS NOT NULL AND service_name IS NOT NULL GROUP BY ALL"""
SEVERITY_BY_SERVICE_SQL = "SELECT service_name, severity, count(*) AS events FROM archive_events GROUP BY ALL"
HOURLY_ERROR_RATE_BY_SERVICE_SQL = """SELECT service_name,
  timezone('UTC', date_trunc('hour', timezone('UTC', timestamp))) AS hour, count(*) AS events,
  count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS errors,
  count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) / count(*) AS error_rate
FROM archive_events WHERE timestamp IS NOT NULL AND service_name IS NOT NULL GROUP BY ALL"""
TOP_SERVICES_BY_ALERTS_SQL = """SELECT CAST(row_number() OVER (ORDER BY alerts DESC, service_name) AS INTEGER) AS rank,
  service_name, alerts, critical FROM (
  SELECT service_name, count(*) AS alerts, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical
  FROM archive_events WHERE service_name IS NOT NULL AND severity IN ('CRITICAL', 'ERROR') GROUP BY 1)
ORDER BY alerts DESC, service_name LIMIT 10"""
BUSIEST_MINUTES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY events DESC, minute) AS INTEGER) AS rank,
  minute, events, services FROM (
  SELECT {_MINUTE} AS minute, count(*) AS events, count(DISTINCT service_name) AS services
  FROM archive_events WHERE timestamp IS NOT NULL GROUP BY 1)
ORDER BY events DESC, minute LIMIT 20"""
COLD_HISTORY_HEALTH_SQL = f"""SELECT {_DAY} AS day, count(*) AS total_events,
  count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_events,
  count(*) FILTER (WHERE severity = 'ERROR') AS error_events,
  count(*) FILTER (WHERE ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY')) AS anomaly_events
FROM archive_events
WHERE timestamp >= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-10-29 00:00:00+00'
GROUP BY 1"""
READ_COLD_TIER_SQL = f"""SELECT {_ENRICHED} FROM archive_events
WHERE timestamp >= TIMESTAMPTZ '2026-10-10 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-10-17 00:00:00+00'"""
DAILY_SERVICE_SCORECARD_SQL = f"""SELECT service_name, {_DAY} AS day, count(*) AS events,
  count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS errors,
  count(*) FILTER (WHERE ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY')) AS anomalies,
  avg(network_latency_ms) AS mean_latency_ms, count(DISTINCT user_id) AS users
FROM archive_events WHERE timestamp IS NOT NULL AND service_name IS NOT NULL GROUP BY ALL"""
COLD_PARTITION_COUNTS_SQL = """SELECT service_name, event_type, count(*) AS events, min(timestamp) AS first_event,
  max(timestamp) AS last_event FROM archive_events GROUP BY ALL"""
METRIC_SUMMARY_BY_SERVICE_SQL = f"""SELECT service_name, metric, count(*) AS n, min(value) AS min_value,
  max(value) AS max_value, avg(value) AS mean FROM {_METRICS_LONG.format(where='')} GROUP BY ALL"""
FIT_SERVICE_BASELINE_SQL = f"""SELECT service_name, metric, count(*) AS n, avg(value) AS mean,
  stddev_pop(value) AS stddev
FROM {_METRICS_LONG.format(where="WHERE processing_time < TIMESTAMPTZ '2026-10-15 00:00:00+00'")} GROUP BY ALL"""
REPLAY_DUPLICATE_REPORT_SQL = """WITH d AS (SELECT event_id, count(*) AS n FROM archive_events
  WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
s AS (SELECT DISTINCT event_id, service_name FROM archive_events WHERE event_id IS NOT NULL)
SELECT s.service_name, count(*) AS duplicated_ids, sum(d.n - 1) AS extra_rows
FROM s JOIN d USING (event_id) GROUP BY 1"""
TIER_RECONCILIATION_SQL = """WITH h AS (SELECT event_id, count(*) AS n FROM hot_events
  WHERE processing_time >= TIMESTAMPTZ '2026-10-15 00:00:00+00' AND event_id IS NOT NULL GROUP BY 1),
c AS (SELECT event_id, count(*) AS n FROM archive_events
  WHERE processing_time >= TIMESTAMPTZ '2026-10-15 00:00:00+00' AND event_id IS NOT NULL GROUP BY 1)
SELECT event_id, coalesce(h.n, 0) AS hot_rows, coalesce(c.n, 0) AS cold_rows,
  CASE WHEN c.n IS NULL THEN 'hot_only' WHEN h.n IS NULL THEN 'cold_only' ELSE 'count_mismatch' END AS status
FROM h FULL OUTER JOIN c USING (event_id) WHERE coalesce(h.n, 0) <> coalesce(c.n, 0)"""


def _z_sql(metric: str) -> str:
    v = f"CAST(h.{metric} AS DOUBLE)"
    return (f"CASE WHEN {v} IS NULL OR isnan({v}) OR b_{metric}.stddev IS NULL OR b_{metric}.stddev = 0 THEN NULL "
            f"ELSE abs(({v} - b_{metric}.mean) / b_{metric}.stddev) END")


_BASELINE_METRICS = ("cpu_usage", "memory_usage_mb", "disk_io_rate", "network_latency_ms")
BASELINE_SCORE_EVENTS_SQL = f"""WITH b AS ({FIT_SERVICE_BASELINE_SQL}),
z AS (SELECT h.*, greatest({', '.join(_z_sql(m) for m in _BASELINE_METRICS)}) AS zmax
  FROM hot_events h
  {' '.join(f"LEFT JOIN b AS b_{m} ON b_{m}.service_name = h.service_name AND b_{m}.metric = '{m}'"
            for m in _BASELINE_METRICS)}),
s AS (SELECT *, 0.1 + 0.2 * (CASE WHEN zmax IS NULL THEN 0 ELSE least(zmax, 4) END) AS score FROM z)
SELECT timestamp, event_id, event_type, service_name, severity, message, processing_time, cpu_usage, memory_usage_mb,
  disk_io_rate, network_latency_ms, user_id, score AS ai_score,
  CASE WHEN score >= 0.7 THEN 'CRITICAL_ANOMALY' WHEN score >= 0.5 THEN 'ANOMALY' ELSE 'NORMAL' END AS ai_category
FROM s"""
ERROR_RATE_SPIKES_SQL = f"""SELECT service_name, hour, events, errors, error_rate, mean_rate, stddev_rate,
  (error_rate - mean_rate) / stddev_rate AS z FROM (
  SELECT *, avg(error_rate) OVER w AS mean_rate, stddev_pop(error_rate) OVER w AS stddev_rate, count(*) OVER w AS n
  FROM ({HOURLY_ERROR_RATE_BY_SERVICE_SQL}) WINDOW w AS (PARTITION BY service_name))
WHERE n >= 24 AND stddev_rate > 0 AND error_rate > mean_rate + 3 * stddev_rate"""
