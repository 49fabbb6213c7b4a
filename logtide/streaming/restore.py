"""Rebuilding a lost hot tier from the archive and the part of the topic that the archive has not received."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.enrich import enrich_payloads
from logtide.schema import ENRICHED_COLUMNS
from logtide.sources.tiers import enriched, write_hot_tier
from logtide.sources.topic import read_event_stream


def unarchived_messages(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Messages from the cold sink's saved position on; all of a partition for which it saved none."""
    saved = progress.where(F.col("sink") == "cold_tier").select("partition", "next_offset")
    return (messages.join(saved, "partition", "left").where(F.col("offset") >= F.coalesce("next_offset", F.lit(0)))
            .select(*messages.columns))


def restored_events(archive: DataFrame, messages: DataFrame, since: dt.datetime, now=None) -> DataFrame:
    """The hot tier's rows: archived since ``since``, and enriched from the messages; one for each event id.

    A message comes before archived copies, the latest by broker time, partition and offset before other messages.  Of
    archived copies the last processed counts.  Every row without an id is kept.
    """
    events = enrich_payloads(messages.withColumnRenamed("timestamp", "_broker_ts"), now=now, keep=("_broker_ts", "partition", "offset"))
    order = F.struct(F.lit(1).alias("live"), F.col("_broker_ts").alias("at"), F.col("partition").cast("double").alias("then"), "offset")
    recent = enriched(archive).where(F.col("processing_time") >= F.lit(since))
    archived = F.struct(F.lit(0).alias("live"), F.col("processing_time").alias("at"), F.col("ai_score").alias("then"), F.lit(0).cast("long").alias("offset"))
    rows = events.select(*ENRICHED_COLUMNS, order.alias("_order")).unionByName(recent.select(*ENRICHED_COLUMNS, archived.alias("_order")))
    keyed = rows.where(F.col("event_id").isNotNull())
    latest = keyed.groupBy("event_id").agg(F.max_by(F.struct(*ENRICHED_COLUMNS), "_order").alias("_r")).select("_r.*")
    return latest.unionByName(rows.where(F.col("event_id").isNull()).select(*ENRICHED_COLUMNS))


def restore_hot_tier(archive: DataFrame, messages: DataFrame, progress: DataFrame, target: str, positions: str,
                     since: dt.datetime, now=None) -> None:
    """Write the rebuilt tier to ``target`` and the hot sink's next offset of each partition to ``positions``.

    The positions are fixed first, and no later message is restored, so that ``resume_hot_tier`` continues without gap
    or repeat although the topic grows meanwhile.  A rerun goes on from the same positions and leaves a finished tier as
    it is.
    """
    spark = archive.sparkSession
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    (ends.select(F.lit("hot_tier").alias("sink"), "topic", "partition", "next_offset", F.current_timestamp().alias("committed_at"))
     .write.mode("ignore").parquet(positions))
    fixed = spark.read.parquet(positions).select("partition", F.col("next_offset").alias("_end"))
    unarchived = unarchived_messages(messages, progress).join(fixed, "partition").where(F.col("offset") < F.col("_end")).drop("_end")
    write_hot_tier(restored_events(archive, unarchived, since, now), target, write_id="restored")


def resume_hot_tier(positions: DataFrame, topic_source: str, target: str, checkpoint: str, topic_format: str = "kafka", trigger: dict | None = None):
    """Start the hot sink behind the last restored message of each partition; later restarts go by its checkpoint."""
    # One row per topic partition.
    starts = {r.partition: r.next_offset for r in positions.select("partition", "next_offset").collect()}
    messages = read_event_stream(positions.sparkSession, topic_source, fmt=topic_format, starting_offsets=starts)
    return write_hot_tier(enrich_payloads(messages), target, checkpoint=checkpoint, trigger=trigger)
