"""Ingest jobs over a folder of service log files: read, parse, publish, stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import codec, parse
from logtide.schema import DEFAULT_TOPIC
from logtide.sources.logs import follow_log_files, read_log_lines
from logtide.sources.topic import publish_events

STREAM_COLUMNS = ["file_path", "event_type", "timestamp_text", "severity", "service_name", "message", "raw_log"]
EVENT_COLUMNS = ["file_path", "event_id", "event_type", "service_name", "severity", "message", "value"]


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: file_path and the decoded line."""
    return read_log_lines(spark, folder).select("file_path", "line")


def log_folder_events(spark: SparkSession, folder: str, ingest_time) -> DataFrame:
    """Wire events with stable ids and JSON payloads, one per line of the folder."""
    parsed = parse.parse_log_lines(read_log_lines(spark, folder), ingest_time=ingest_time)
    return codec.encode_events(parse.to_wire_events(parse.assign_event_ids(parsed)))


def publish_log_events(spark: SparkSession, folder: str, target: str, ingest_time=None,
                       fmt: str = "kafka", topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Parse every line of the folder into a wire event and publish it to the topic.

    The ingest time of unparsed lines is fixed when the job starts (or given), so
    the published events and the returned rows agree.  Returns the published
    events: file_path, event_id, event_type, service_name, severity, message, value.
    """
    if ingest_time is None:
        ingest_time = dt.datetime.now(dt.timezone.utc)
    events = log_folder_events(spark, folder, ingest_time).select(*EVENT_COLUMNS)
    publish_events(events, target, topic=topic, fmt=fmt)
    return events


def stream_log_files(spark: SparkSession, folder: str, output: str, checkpoint: str, ingest_time,
                     trigger: dict | None = None, max_files_per_trigger: int = 1000):
    """Start a query parsing log files as they land in ``folder``, each file once.

    Parsed events go to Parquet at ``output``, one folder for each batch; the checkpoint
    records which files were processed.  A repeated batch replaces its folder, so no
    line is there twice.
    """
    def parse_lines(lines: DataFrame, batch_id: int) -> None:
        parsed = parse.parse_log_lines(lines, ingest_time=ingest_time).select(*STREAM_COLUMNS)
        parsed.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return follow_log_files(spark, folder, parse_lines, checkpoint, trigger, max_files_per_trigger)
