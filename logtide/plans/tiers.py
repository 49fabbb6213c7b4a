"""Jobs that write the tiers and read them back: hot-tier merge, cold archive,
date-partitioned archive, and the live dashboard snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.plans.tables import archive_events, sink_offsets, stream_path, topic_messages, utc
from logtide.schema import DEFAULT_EVENT_TYPE_SELECTION, DEFAULT_SEVERITY_SELECTION, ENRICHED_SCHEMA
from logtide.sources import tiers
from logtide.sources.sizing import run_dir
from logtide.streaming import restore, word_index
from logtide.streaming.live import live_snapshot, read_snapshot
from logtide.streaming.runner import available_now


def hot_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot tier's stored rows read as a stream of files."""
    return spark.readStream.schema(ENRICHED_SCHEMA).parquet(stream_path(tables_dir, "hot_events"))


def write_hot_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored events into a fresh hot tier keyed by event id and read it back."""
    root = run_dir(spark, "hot-tier")
    q = tiers.write_hot_tier(hot_stream(spark, tables_dir), f"{root}/tier", checkpoint=f"{root}/ckpt",
                             trigger=available_now())
    q.awaitTermination()
    return tiers.read_hot_tier(spark, f"{root}/tier")


def write_cold_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored events into a fresh partitioned archive and read it back."""
    root = run_dir(spark, "cold-tier")
    q = tiers.write_cold_tier(hot_stream(spark, tables_dir), f"{root}/archive", checkpoint=f"{root}/ckpt",
                              trigger=available_now())
    q.awaitTermination()
    return tiers.read_cold_tier(spark, f"{root}/archive")


def archive_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the archive partitioned by event date, service and event type; read it back."""
    path = f"{run_dir(spark, 'archive-by-date')}/archive"
    tiers.archive_by_date(archive_events(spark, tables_dir), path)
    return tiers.read_cold_tier(spark, path, extra_fields=(("event_date", "date"),))


def stream_tier_write_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream stored events into an archive partitioned by event date; read it back."""
    root = run_dir(spark, "stream-by-date")
    q = tiers.write_cold_tier(hot_stream(spark, tables_dir), f"{root}/archive", checkpoint=f"{root}/ckpt",
                              partition_by=tiers.DATE_PARTITIONS, trigger=available_now())
    q.awaitTermination()
    return tiers.read_cold_tier(spark, f"{root}/archive", extra_fields=(("event_date", "date"),))


def live_latest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the dashboard's default view current while stored events stream in."""
    root = run_dir(spark, "live-view")
    q = live_snapshot(hot_stream(spark, tables_dir), f"{root}/snapshot", f"{root}/ckpt",
                      severities=DEFAULT_SEVERITY_SELECTION, event_types=DEFAULT_EVENT_TYPE_SELECTION,
                      trigger=available_now())
    q.awaitTermination()
    snap = read_snapshot(spark, f"{root}/snapshot")
    return snap if snap is not None else spark.createDataFrame([], ENRICHED_SCHEMA)


def restore_hot_tier(spark: SparkSession, tables_dir: str, since=utc(2026, 10, 15)) -> DataFrame:
    """The hot tier rebuilt from the archive and from the messages that the archive lacks."""
    root = run_dir(spark, "restore")
    restore.restore_hot_tier(archive_events(spark, tables_dir), topic_messages(spark, tables_dir), sink_offsets(spark, tables_dir),
                             f"{root}/hot", f"{root}/positions", since)
    return tiers.read_hot_tier(spark, f"{root}/hot")


def index_event_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word index after all stored events have streamed past."""
    root = run_dir(spark, "words")
    word_index.start_word_index(hot_stream(spark, tables_dir), f"{root}/index", f"{root}/ckpt", available_now()).awaitTermination()
    return word_index.read_word_index(spark, f"{root}/index")
