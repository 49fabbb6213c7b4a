"""Jobs over the monitoring topic: decoding, validation, lateness, progress and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.timebuckets import seconds_between, utc_date
from logtide.operators import codec, enrich, profiling
from logtide.operators.scoring import fit_service_baseline
from logtide.plans.tables import archive_events, sink_offsets, stream_path, topic_messages, topic_stream, utc
from logtide.schema import ENRICHED_COLUMNS
from logtide.sources import topic as topic_io
from logtide.sources.sizing import run_dir
from logtide.streaming import dedupe, live_incidents, monitors
from logtide.streaming.dual_tier import resume_dual_tier, run_dual_tier
from logtide.streaming.runner import available_now
from logtide.sources.tiers import read_cold_tier

WIRE_TEXT = ["timestamp", "event_id", "event_type", "service_name", "severity", "message"]


def decoded(spark: SparkSession, tables_dir: str, keep=("partition", "offset")) -> DataFrame:
    return codec.decode_events(topic_messages(spark, tables_dir), keep=list(keep))


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the seven wire fields; malformed ones as NULLs."""
    return decoded(spark, tables_dir)


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with a typed UTC event time and the processing time."""
    typed = enrich.stamp_processing_time(enrich.normalize_events(decoded(spark, tables_dir)))
    return typed.select("partition", "offset", *WIRE_TEXT, "processing_time")


def extract_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five metric columns of every message."""
    out = enrich.extract_metrics(decoded(spark, tables_dir))
    return out.select("partition", "offset", *enrich.METRIC_KEYS)


def detail_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which keys producers put in details, how often, and from how many services."""
    return profiling.detail_key_inventory(decoded(spark, tables_dir))


def metric_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric key: present values and values that fail to parse."""
    return profiling.metric_cast_failures(decoded(spark, tables_dir))


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Messages that cannot become a usable event, with the first reason, written
    with their raw bytes to a quarantine folder and read back from it."""
    _, bad = codec.split_payloads(topic_messages(spark, tables_dir))
    target = quarantine_dir or run_dir(spark, "quarantine")
    bad.select("partition", "offset", "reason", "value").write.mode("append").parquet(target)
    return spark.read.parquet(target).select("partition", "offset", "reason", "value")


def late_arrival_report(spark: SparkSession, tables_dir: str, late_seconds: int = 600) -> DataFrame:
    """How late messages reach the broker after their event time, per service and day."""
    typed = enrich.normalize_events(codec.decode_events(
        topic_messages(spark, tables_dir).withColumnRenamed("timestamp", "_broker_ts"), keep=["_broker_ts"]))
    lagged = typed.where(F.col("timestamp").isNotNull()).withColumn(
        "_lag", seconds_between(F.col("_broker_ts"), F.col("timestamp")))
    return (lagged.groupBy("service_name", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("_lag") > late_seconds).alias("late_messages"),
                 F.max("_lag").alias("max_lag_seconds")))


def topic_partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: size, offsets, append-time range and each sink's lag."""
    parts = (topic_messages(spark, tables_dir).groupBy("partition")
             .agg(F.count(F.lit(1)).alias("messages"), F.max("offset").alias("last_offset"),
                  F.min("timestamp").alias("first_append"), F.max("timestamp").alias("last_append")))
    progress = (sink_offsets(spark, tables_dir).groupBy("partition")
                .agg(F.max(F.when(F.col("sink") == "hot_tier", F.col("next_offset"))).alias("_hot"),
                     F.max(F.when(F.col("sink") == "cold_tier", F.col("next_offset"))).alias("_cold")))
    joined = parts.join(progress, "partition", "left")
    return joined.select("partition", "messages", "last_offset", "first_append", "last_append",
                         (F.col("messages") - F.coalesce("_hot", F.lit(0))).alias("hot_lag"),
                         (F.col("messages") - F.coalesce("_cold", F.lit(0))).alias("cold_lag"))


def restart_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart both sinks from their saved progress; the messages each of them then processed."""
    root = run_dir(spark, "resume")
    return resume_dual_tier(spark, stream_path(tables_dir, "topic_messages"), sink_offsets(spark, tables_dir),
                            f"{root}/hot", f"{root}/cold", f"{root}/checkpoints", "parquet", available_now())


def publish_events(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the topic's payloads again to a (stand-in) topic and read back what arrived."""
    target = target or run_dir(spark, "topic")
    topic_io.publish_events(topic_messages(spark, tables_dir).select("value"), target, fmt="parquet")
    return spark.read.parquet(target).select("value")


# ------------------------------------------------------------ streams

def read_event_stream(spark: SparkSession, tables_dir: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to the topic (a stand-in folder) and collect partition, offset, value."""
    out, ckpt = run_dir(spark, "event-stream"), run_dir(spark, "event-stream-ckpt")
    stream = topic_io.read_event_stream(spark, stream_path(tables_dir, "topic_messages"), starting_offsets=starting_offsets,
                                        fmt="parquet", checkpoint=ckpt)
    q = monitors.start_append(stream.select("partition", "offset", "value"), out, ckpt, available_now())
    q.awaitTermination()
    return spark.read.schema("partition int, offset long, value binary").parquet(out)


def enrich_to_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the topic-to-tiers stream over the whole topic and return the cold tier."""
    root = run_dir(spark, "tiers")
    stream = topic_io.read_event_stream(spark, stream_path(tables_dir, "topic_messages"), starting_offsets="earliest",
                                        fmt="parquet")
    run_dual_tier(enrich.enrich_payloads(stream), f"{root}/hot", f"{root}/cold", f"{root}/checkpoints",
                  trigger=available_now())
    return read_cold_tier(spark, f"{root}/cold")


def stream_events_per_minute(spark: SparkSession, tables_dir: str, lateness_minutes: int = 10) -> DataFrame:
    """Running per-minute, per-type counts of on-time events; the final result."""
    root = run_dir(spark, "events-per-minute")
    keys = ["minute", "event_type"]
    q = monitors.start_count_log(topic_stream(spark, tables_dir), lambda m: monitors.events_per_minute(m, lateness_minutes),
                                 f"{root}/log", f"{root}/ckpt", keys, available_now())
    q.awaitTermination()
    return monitors.read_count_log(spark, f"{root}/log", keys, [*keys, "events"])


def stream_health_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running health counters per service over the topic stream; the final result."""
    root = run_dir(spark, "health-counters")
    q = monitors.start_count_log(topic_stream(spark, tables_dir), monitors.health_by_service, f"{root}/log", f"{root}/ckpt",
                                 ["service_name"], available_now())
    q.awaitTermination()
    cols = ["service_name", "total_events", "critical_events", "error_events", "anomaly_events"]
    return monitors.read_count_log(spark, f"{root}/log", ["service_name"], cols)


def stream_alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts appended as each batch of the topic stream is enriched."""
    root = run_dir(spark, "alert-feed")
    q = monitors.start_append(monitors.alert_feed(topic_stream(spark, tables_dir)), f"{root}/alerts",
                              f"{root}/ckpt", available_now())
    q.awaitTermination()
    return spark.read.parquet(f"{root}/alerts").select(*monitors.ALERT_COLUMNS)


def partition_streams(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """One stream for each partition of the topic."""
    partitions = topic_messages(spark, tables_dir).select("partition").distinct().orderBy("partition").collect()
    return [topic_stream(spark, tables_dir).where(F.col("partition") == r.partition) for r in partitions]


def stream_dedupe_events(spark: SparkSession, tables_dir: str, within_minutes: int = 60) -> DataFrame:
    """The topic stream without resent copies, by the final decision on each message."""
    root = run_dir(spark, "dedupe")
    streams = partition_streams(spark, tables_dir)
    if not streams:
        return spark.createDataFrame([], "partition int, offset long, event_id string")
    dedupe.start_dedupe(streams, f"{root}/decisions", f"{root}/ckpt", within_minutes, trigger=available_now()).awaitTermination()
    return dedupe.read_kept(spark, f"{root}/decisions", within_minutes)


def stream_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service's incidents on the topic stream, those still open at its end included."""
    root = run_dir(spark, "incidents")
    streams = partition_streams(spark, tables_dir)
    if not streams:
        return spark.createDataFrame([], "service_name string, incident_start timestamp, incident_end timestamp, alerts long, critical long")
    live_incidents.start_incidents(streams, f"{root}/reports", f"{root}/ckpt", trigger=available_now()).awaitTermination()
    return live_incidents.read_incidents(spark, f"{root}/reports").drop("over")


def baseline_stream_scores(spark: SparkSession, tables_dir: str, cutoff=utc(2026, 10, 15)) -> DataFrame:
    """The topic stream scored against archive baselines fixed for the run."""
    root = run_dir(spark, "baseline-stream")
    history = archive_events(spark, tables_dir).where(F.col("processing_time") < F.lit(cutoff))
    # The baseline is fixed for the run: written once, so batches do not refit it.
    fit_service_baseline(history).write.parquet(f"{root}/baseline")
    baseline = spark.read.parquet(f"{root}/baseline")
    scored = monitors.baseline_scores(topic_stream(spark, tables_dir), baseline)
    q = monitors.start_append(scored, f"{root}/scores", f"{root}/ckpt", available_now())
    q.awaitTermination()
    return spark.read.parquet(f"{root}/scores")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the tables registered as views under their names.

TOPIC_PARTITION_PROGRESS_SQL = """WITH m AS (
  SELECT "partition", count(*) AS messages, max("offset") AS last_offset, min("timestamp") AS first_append,
    max("timestamp") AS last_append FROM topic_messages GROUP BY 1),
s AS (SELECT "partition", max(next_offset) FILTER (WHERE sink = 'hot_tier') AS hot,
    max(next_offset) FILTER (WHERE sink = 'cold_tier') AS cold FROM sink_offsets GROUP BY 1)
SELECT m."partition" AS "partition", messages, last_offset, first_append, last_append,
  messages - coalesce(hot, 0) AS hot_lag, messages - coalesce(cold, 0) AS cold_lag
FROM m LEFT JOIN s USING ("partition")"""
