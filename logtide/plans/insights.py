"""Reports on service health over the stored tiers, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import incidents, insights
from logtide.plans.dashboard import ALERT_INCIDENTS_SQL
from logtide.plans.tables import archive_events, hot_events, utc


def service_health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health score and rank of every service."""
    return insights.service_health_score(archive_events(spark, tables_dir))


def silent_services(spark: SparkSession, tables_dir: str, factor: int = 5) -> DataFrame:
    """Periods in which a service stopped reporting."""
    return insights.silent_services(archive_events(spark, tables_dir), factor)


def new_error_messages(spark: SparkSession, tables_dir: str, since=utc(2026, 10, 22)) -> DataFrame:
    """Kinds of error message that appeared since a given time."""
    return insights.new_error_messages(archive_events(spark, tables_dir), since)


def co_failing_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services that fail in the same minutes."""
    return insights.co_failing_services(archive_events(spark, tables_dir))


def incident_timeline(spark: SparkSession, tables_dir: str, gap_minutes: int = 5) -> DataFrame:
    """The messages behind each incident of the hot tier."""
    return incidents.incident_timeline(hot_events(spark, tables_dir), gap_minutes)


# DuckDB statements over the tables registered as views under their names.
TEMPLATE = r"regexp_replace(message, '[\p{L}\p{Nd}]*\p{Nd}[\p{L}\p{Nd}]*', '<*>', 'g')"

SERVICE_HEALTH_SCORE_SQL = """WITH d AS (
  SELECT service_name, CAST(timestamp AT TIME ZONE 'UTC' AS date) AS day, count(*) AS events,
    count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) / count(*) AS error_rate,
    count(*) FILTER (WHERE ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY')) / count(*) AS anomaly_rate,
    quantile_disc(network_latency_ms, 0.5) AS latency_p50, quantile_disc(network_latency_ms, 0.95) AS latency_p95
  FROM archive_events WHERE timestamp IS NOT NULL AND service_name IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, 100 * (1 - (error_rate + anomaly_rate + coalesce((SELECT count(*) FILTER (WHERE o.latency_p95 < d.latency_p95)
    / nullif(count(o.latency_p95), 0) FROM d o WHERE o.day = d.day AND d.latency_p95 IS NOT NULL), 0)) / 3) AS health_score FROM d)
SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY round(health_score, 6) DESC, service_name) AS int) AS rank FROM s"""

SILENT_SERVICES_SQL = """WITH t AS (SELECT DISTINCT service_name, timestamp AS ts FROM archive_events
  WHERE timestamp IS NOT NULL AND service_name IS NOT NULL),
g AS (SELECT service_name, ts, lead(ts) OVER (PARTITION BY service_name ORDER BY ts) AS nxt FROM t),
p AS (SELECT service_name, epoch_us(max(ts)) - epoch_us(min(ts)) AS span, count(*) - 1 AS gaps FROM t GROUP BY 1),
l AS (SELECT g.*, span, gaps, epoch_us(coalesce(nxt, (SELECT max(ts) FROM t))) - epoch_us(ts) AS len
  FROM g JOIN p USING (service_name) WHERE gaps > 0)
SELECT service_name, ts AS silent_from, nxt AS silent_until, len / 1e6 AS silence_seconds,
  span / gaps / 1e6 AS usual_gap_seconds FROM l WHERE len * gaps > span * 5"""

NEW_ERROR_MESSAGES_SQL = f"""SELECT service_name, {TEMPLATE} AS template, min(timestamp) AS first_seen, count(*) AS events,
  arg_min(message, (timestamp, message)) AS example FROM archive_events
WHERE severity IN ('ERROR', 'CRITICAL') AND timestamp IS NOT NULL AND service_name IS NOT NULL AND message IS NOT NULL
GROUP BY 1, 2 HAVING min(timestamp) >= TIMESTAMPTZ '2026-10-22 00:00:00+00'"""

CO_FAILING_SERVICES_SQL = """WITH f AS (SELECT DISTINCT service_name AS s, date_trunc('minute', timestamp) AS m
  FROM archive_events WHERE severity IN ('ERROR', 'CRITICAL') AND timestamp IS NOT NULL AND service_name IS NOT NULL),
n AS (SELECT s, count(*) AS c FROM f GROUP BY 1),
p AS (SELECT a.s AS a, b.s AS b, count(*) AS c FROM f a JOIN f b ON a.m = b.m AND a.s < b.s GROUP BY 1, 2)
SELECT p.a AS service_a, p.b AS service_b, p.c AS shared_minutes, na.c AS minutes_a, nb.c AS minutes_b,
  p.c / (na.c + nb.c - p.c) AS overlap FROM p JOIN n na ON na.s = p.a JOIN n nb ON nb.s = p.b"""

INCIDENT_TIMELINE_SQL = f"""WITH i AS ({ALERT_INCIDENTS_SQL}),
a AS (SELECT h.service_name, incident_start, incident_end, timestamp AS ts, message, {TEMPLATE} AS template
  FROM hot_events h JOIN i ON h.service_name = i.service_name AND h.timestamp BETWEEN incident_start AND incident_end
  WHERE severity IN ('CRITICAL', 'ERROR')),
m AS (SELECT service_name, incident_start, arg_min(message, (ts, message)) AS first_message,
  arg_max(message, (ts, message)) AS last_message FROM a WHERE message IS NOT NULL GROUP BY 1, 2)
SELECT a.service_name AS service_name, a.incident_start AS incident_start, incident_end, first_message, last_message,
  template, count(*) AS alerts, min(ts) AS first_seen
FROM a LEFT JOIN m ON a.service_name = m.service_name AND a.incident_start = m.incident_start GROUP BY ALL"""
