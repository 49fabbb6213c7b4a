"""Dropping resent copies from the topic stream, in whatever order its partitions arrive.

Time is cut into slices shorter than the time within which a copy counts as resent.  Of the copies of an event in one slice
only the first can be kept, and it is if the last copy before the slice is far enough back.  So the stream keeps the
first and last copy for each event and slice, and reports them whenever they change.  An earlier copy from a slower
partition changes them too, so readers of the output see the final decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.timebuckets import seconds_between
from logtide.operators.codec import decode_events
from logtide.streaming.keyed import joined_partitions, start_keyed

_REPORT = "event_id string, slice timestamp, first struct<time:long,partition:int,offset:long>, last long"


def start_dedupe(partitions: Sequence[DataFrame], output: str, checkpoint: str, within_minutes: int = 60, trigger: dict | None = None):
    """Start a query that finds which messages are resent copies; see ``read_kept`` for its output.

    A message is dropped when an earlier one with the same event_id was appended at most ``within_minutes`` before it.
    Messages without an event_id are all kept.  Earlier means by broker time, then partition, then offset.

    ``partitions`` holds one stream for each topic partition, so that Spark knows how far each of them is.  An id's
    state is released once the slowest partition is ``within_minutes`` past its last copy; one that brings no
    messages at all therefore holds all state.  A topic that gains partitions needs a new query.
    """
    # A slice and the watermark's delay together make up ``within_minutes``.
    messages = joined_partitions(partitions, f"{within_minutes * 54} seconds")
    decoded = decode_events(messages, keep=["partition", "offset", "_broker_ts"])
    # A message without an id is a group of its own.
    alone = F.when(F.col("event_id").isNull(), F.struct("partition", "offset")).alias("alone")
    copy = F.struct(F.unix_micros("_broker_ts").alias("time"), "partition", "offset")
    reports = (decoded.groupBy("event_id", alone, F.window("_broker_ts", f"{within_minutes * 6} seconds"))
               .agg(F.min(copy).alias("first"), F.max(F.unix_micros("_broker_ts")).alias("last"))
               .select("event_id", F.col("window.start").alias("slice"), "first", "last"))
    return start_keyed(reports, output, checkpoint, trigger, updates=True)


def read_kept(spark: SparkSession, output: str, within_minutes: int = 60) -> DataFrame:
    """The messages kept so far, by all copies seen: partition, offset, event_id."""
    reports = spark.read.schema(_REPORT).parquet(output)
    slices = (reports.where(F.col("event_id").isNotNull()).repartition("event_id").groupBy("event_id", "slice")
              .agg(F.min("first").alias("first"), F.max("last").alias("last")))
    before = F.lag("last").over(Window.partitionBy("event_id").orderBy("slice"))
    kept = slices.withColumn("before", before).where(F.col("before").isNull() | (F.col("first.time") - F.col("before") > within_minutes * 60_000_000))
    without_id = reports.where(F.col("event_id").isNull()).select("first.partition", "first.offset", "event_id").distinct()
    return kept.select("first.partition", "first.offset", "event_id").unionByName(without_id)


def batch_dedupe(decoded: DataFrame, within_minutes: int = 60) -> DataFrame:
    """The same rule over a whole table with ``_broker_ts``, for checks and backfills."""
    before = F.lag("_broker_ts").over(Window.partitionBy("event_id").orderBy("_broker_ts", "partition", "offset"))
    keyed = decoded.where(F.col("event_id").isNotNull())
    dropped = before.isNotNull() & (seconds_between(F.col("_broker_ts"), before) <= within_minutes * 60)
    kept = keyed.withColumn("_drop", dropped).where(~F.col("_drop"))
    return kept.select("partition", "offset", "event_id").unionByName(
        decoded.where(F.col("event_id").isNull()).select("partition", "offset", "event_id"))
