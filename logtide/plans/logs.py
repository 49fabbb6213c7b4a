"""Jobs over collected raw log lines: parsing, ids, wire encoding and parse quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.casts import parse_log_time
from logtide.operators import codec, parse
from logtide.plans.tables import log_lines
from logtide.sources.logs import decode_log_table

INGEST_TIME = "2026-11-01T00:00:00"
PARSED_COLUMNS = ["file_path", "line_no", "event_type", "timestamp_text", "severity", "service_name",
                  "message", "raw_log"]


def parsed_lines(spark: SparkSession, tables_dir: str, ingest_time=INGEST_TIME) -> DataFrame:
    """Every collected line decoded and matched against the line format."""
    return parse.parse_log_lines(decode_log_table(log_lines(spark, tables_dir)), ingest_time=ingest_time)


def parse_log_lines(spark: SparkSession, tables_dir: str, ingest_time=INGEST_TIME) -> DataFrame:
    """Each line split into timestamp, severity, source and message, or an unparsed event."""
    return parsed_lines(spark, tables_dir, ingest_time).select(*PARSED_COLUMNS)


def unparsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not match the line format, stripped, for review."""
    return parse.unparsed_lines(parsed_lines(spark, tables_dir)).select("file_path", "line_no", "line")


def assign_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable, unique event id per line."""
    return parse.assign_event_ids(parsed_lines(spark, tables_dir)).select("file_path", "line_no", "event_id")


def wire_events(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ids, shaped as wire events."""
    return parse.to_wire_events(parse.assign_event_ids(parsed))


def encode_events(spark: SparkSession, tables_dir: str, ingest_time=INGEST_TIME) -> DataFrame:
    """Wire events made from the collected lines, encoded as UTF-8 JSON."""
    events = codec.encode_events(wire_events(parsed_lines(spark, tables_dir, ingest_time)))
    return events.select("event_id", "value")


def host_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, parse failures, errors and time span per host folder."""
    parsed = parsed_lines(spark, tables_dir)
    when_ok = F.when(F.col("matched"), parse_log_time(F.col("timestamp_text")))
    return (parsed.withColumn("host", F.regexp_extract("file_path", r"([^/]*)/[^/]*$", 1))
            .groupBy("host")
            .agg(F.countDistinct("file_path").alias("files"), F.count(F.lit(1)).alias("lines"),
                 F.count_if(~F.col("matched")).alias("unparsed"),
                 F.count_if(F.col("matched") & F.col("severity").isin("ERROR", "CRITICAL")).alias("errors"),
                 F.min(when_ok).alias("first_seen"), F.max(when_ok).alias("last_seen")))


def unparsed_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, unparsed lines and their share per log file."""
    per = (parsed_lines(spark, tables_dir).groupBy("file_path")
           .agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("matched")).alias("unparsed")))
    return per.withColumn("unparsed_share", F.col("unparsed") / F.col("lines"))
