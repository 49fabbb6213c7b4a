"""Readers for the tables a deployment keeps in one folder, one Parquet dataset each.

hot_events (the hot tier's rows), archive_events (the cold archive), topic_messages
(the monitoring topic as a topic source yields it), log_lines (collected raw log
lines) and sink_offsets (progress each sink saved).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.schema import LOG_LINES_SCHEMA, SINK_OFFSETS_SCHEMA, TOPIC_SCHEMA
from logtide.sources.tiers import enriched

UTC = dt.timezone.utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A table's path for a streaming read, as a pattern that matches only it.

    The stream source lists a folder of part files and a single file alike when it
    gets a pattern; a plain path to a single file it refuses.
    """
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def hot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot tier's stored rows, fourteen enriched columns in order."""
    return enriched(spark.read.parquet(table_path(tables_dir, "hot_events")))


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cold archive's rows, fourteen enriched columns in order."""
    return enriched(spark.read.parquet(table_path(tables_dir, "archive_events")))


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitoring topic's messages as a batch table."""
    df = spark.read.parquet(table_path(tables_dir, "topic_messages"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA.fields])


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitoring topic's messages read as a stream from the earliest offset."""
    return spark.readStream.schema(TOPIC_SCHEMA).parquet(stream_path(tables_dir, "topic_messages"))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected raw log lines: file_path, line_no and the line's bytes."""
    df = spark.read.parquet(table_path(tables_dir, "log_lines"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LOG_LINES_SCHEMA.fields])


def sink_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved progress per sink and topic partition."""
    df = spark.read.parquet(table_path(tables_dir, "sink_offsets"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SINK_OFFSETS_SCHEMA.fields])


def utc(*args: int) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)
