"""Topic to both tiers: decode, type, enrich and score every message, then write
each event to the hot tier (one document per event id) and the partitioned cold
archive, as two independent queries with their own saved progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.enrich import enrich_payloads
from logtide.schema import DEFAULT_TOPIC
from logtide.sources.tiers import read_positions, write_cold_tier, write_hot_tier
from logtide.sources.topic import read_event_stream
from logtide.streaming.runner import await_all


def run_dual_tier(events: DataFrame, hot_target: str, cold_path: str, checkpoint_root: str,
                  trigger: dict | None = None, hot_format: str = "parquet",
                  hot_options: dict[str, str] | None = None, wait: bool = True):
    """Start the hot and cold sinks on an enriched stream; each keeps its own progress.

    With ``wait``, block until both end; a failure of either stops both and raises.
    """
    root = checkpoint_root.rstrip("/")
    hot = write_hot_tier(events, hot_target, checkpoint=f"{root}/hot_tier", fmt=hot_format,
                         options=hot_options, trigger=trigger)
    try:
        cold = write_cold_tier(events, cold_path, checkpoint=f"{root}/cold_tier", trigger=trigger)
    except Exception:
        hot.stop()
        raise
    if wait:
        await_all(events.sparkSession, [hot, cold])
    return hot, cold


def enrich_to_tiers(spark: SparkSession, topic_source: str, hot_target: str, cold_path: str,
                    checkpoint_root: str, topic_format: str = "kafka", starting_offsets="latest",
                    trigger: dict | None = None, hot_format: str = "parquet",
                    hot_options: dict[str, str] | None = None, glob: str | None = None, wait: bool = True,
                    topic: str = DEFAULT_TOPIC):
    """The streaming job: monitoring topic -> enriched, scored events -> hot and cold tiers."""
    messages = read_event_stream(spark, topic_source, topic, starting_offsets=starting_offsets,
                                 fmt=topic_format, glob=glob, checkpoint=checkpoint_root)
    return run_dual_tier(enrich_payloads(messages), hot_target, cold_path, checkpoint_root,
                         trigger=trigger, hot_format=hot_format, hot_options=hot_options, wait=wait)


def resume_dual_tier(spark: SparkSession, topic_source: str, progress: DataFrame, hot_target: str, cold_path: str,
                     checkpoint_root: str, topic_format: str = "kafka", trigger: dict | None = None) -> DataFrame:
    """Restart both sinks from progress saved outside their checkpoints and wait until they end.

    ``progress`` has one row per (sink, partition) with the next offset to read; a
    partition without a row is read from its start.  Returns one row per message
    that a sink processed.  After a crash, call it again with the same checkpoints:
    each sink then goes on from there, and no message reaches it twice.
    """
    root = checkpoint_root.rstrip("/")
    sinks = {"hot_tier": (write_hot_tier, hot_target), "cold_tier": (write_cold_tier, cold_path)}
    running = []
    try:
        for sink, (write, target) in sinks.items():
            # One row per topic partition.
            saved = progress.where(F.col("sink") == sink).select("partition", "next_offset").collect()
            messages = read_event_stream(spark, topic_source, fmt=topic_format,
                                         starting_offsets={r.partition: r.next_offset for r in saved})
            running.append(write(enrich_payloads(messages, keep=("partition", "offset")), target,
                                 checkpoint=f"{root}/{sink}", trigger=trigger, positions=f"{root}/{sink}_positions"))
    except Exception:
        for query in running:
            query.stop()
        raise
    await_all(spark, running)
    hot, cold = (read_positions(spark, f"{root}/{sink}_positions").select(F.lit(sink).alias("sink"), "*")
                 for sink in sinks)
    return hot.unionByName(cold)
