"""Schemas, column orders and vocabularies of the log-event data model."""

from pyspark.sql import types as T

# The seven-field wire event producers put on the monitoring topic as JSON.
WIRE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("details", T.MapType(T.StringType(), T.StringType())),
])

WIRE_FIELDS = [f.name for f in WIRE_SCHEMA.fields]

# The enriched event: what both tiers store and every dashboard query reads.
ENRICHED_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("processing_time", T.TimestampType()),
    T.StructField("cpu_usage", T.DoubleType()),
    T.StructField("memory_usage_mb", T.IntegerType()),
    T.StructField("disk_io_rate", T.DoubleType()),
    T.StructField("network_latency_ms", T.IntegerType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ai_score", T.DoubleType()),
    T.StructField("ai_category", T.StringType()),
])

ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# Columns of a message as a topic source yields it.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Saved progress of each sink per topic partition.
SINK_OFFSETS_SCHEMA = T.StructType([
    T.StructField("sink", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Raw log lines as collected from hosts, one row per line of a file.
LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

DEFAULT_TOPIC = "monitoring_logs"
DEFAULT_HOT_INDEX = "monitoring_data"

# The cold archive's directory layout: service, then event type.
COLD_PARTITIONS = ("service_name", "event_type")

# The four metrics promoted from the details map that are numeric.
NUMERIC_METRICS = ("cpu_usage", "memory_usage_mb", "disk_io_rate", "network_latency_ms")
DOUBLE_METRICS = ("cpu_usage", "disk_io_rate")
INT_METRICS = ("memory_usage_mb", "network_latency_ms")

# Dashboard filter vocabularies (choices offered to users, not constraints on data).
SEVERITIES = ("INFO", "WARNING", "ERROR", "CRITICAL", "UNKNOWN")
SERVICES = ("CBS", "CSI", "auth-service", "data-ingestion", "analytics-engine",
            "frontend-api", "user-management", "unknown")
EVENT_TYPES = ("WINDOWS_LOG", "CPU_SPIKE", "MEMORY_LEAK", "DISK_OVERLOAD", "NETWORK_LATENCY",
               "APPLICATION_ERROR", "SERVICE_UNAVAILABLE", "UNPARSED_LOG")
AI_CATEGORIES = ("NORMAL", "ANOMALY", "CRITICAL_ANOMALY")

# The dashboard's default selections.
DEFAULT_SEVERITY_SELECTION = ("ERROR", "CRITICAL", "WARNING")
DEFAULT_EVENT_TYPE_SELECTION = ("WINDOWS_LOG",)
DASHBOARD_ROWS = 500
