"""Following a folder of service logs: to the topic, and on into both tiers.

Submitted as a job:

    spark-submit --py-files logtide.zip logtide/streaming/shipping.py LOGS BROKERS CHECKPOINTS
    spark-submit --py-files logtide.zip logtide/streaming/shipping.py LOGS BROKERS CHECKPOINTS --hot HOST:PORT --cold PATH

The first form only ships log lines to the topic; the second also enriches them into the tiers.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import codec, parse
from logtide.schema import DEFAULT_TOPIC
from logtide.sources.logs import follow_log_files
from logtide.sources.tiers import es_options
from logtide.sources.topic import publish_events
from logtide.streaming.dual_tier import enrich_to_tiers
from logtide.streaming.runner import available_now, await_all


def ship_log_files(spark: SparkSession, folder: str, target: str, checkpoint: str, fmt: str = "kafka",
                   topic: str = DEFAULT_TOPIC, ingest_time=None, trigger: dict | None = None):
    """Start a query that publishes every line of each new file under ``folder`` as a wire event.

    The checkpoint records which files were shipped.  A batch cut off by a crash is
    sent again with the same event ids, by which the hot tier merges its copies.
    Unparsed lines get ``ingest_time``, or the time at which their batch started.
    """
    def publish(lines: DataFrame, batch_id: int) -> None:
        parsed = parse.parse_log_lines(lines, ingest_time=ingest_time or dt.datetime.now(dt.timezone.utc))
        events = codec.encode_events(parse.to_wire_events(parse.assign_event_ids(parsed)))
        publish_events(events, target, topic=topic, fmt=fmt)

    return follow_log_files(spark, folder, publish, checkpoint, trigger)


def run_log_monitoring(spark: SparkSession, folder: str, topic_target: str, hot_target: str, cold_path: str,
                       checkpoint_root: str, topic_format: str = "kafka", hot_format: str = "es",
                       hot_options: dict[str, str] | None = None, ingest_time=None, once: bool = False) -> None:
    """Ship log files to the topic and write what arrives there to the hot and cold tiers.

    Runs until one of the three queries fails, which stops the others and raises;
    with ``once``, until all files present have passed.
    """
    trigger = available_now() if once else None
    shipping = ship_log_files(spark, folder, topic_target, f"{checkpoint_root}/shipping", topic_format,
                              ingest_time=ingest_time, trigger=trigger)
    if once:
        await_all(spark, [shipping])
    try:
        tiers = enrich_to_tiers(spark, topic_target, hot_target, cold_path, f"{checkpoint_root}/tiers", topic_format,
                                "earliest", trigger, hot_format, hot_options, wait=False)
    except Exception:
        shipping.stop()
        raise
    await_all(spark, [*tiers] if once else [shipping, *tiers])


def main() -> None:
    args = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    args.add_argument("logs", help="folder of log files to follow")
    args.add_argument("brokers", help="Kafka bootstrap servers")
    args.add_argument("checkpoints", help="folder for saved progress")
    args.add_argument("--hot", help="search cluster as host or host:port")
    args.add_argument("--index", default="monitoring_data", help="search index")
    args.add_argument("--cold", help="folder of the Parquet archive")
    given = args.parse_args()
    if bool(given.hot) != bool(given.cold):
        args.error("--hot and --cold go together")
    spark = SparkSession.builder.appName("log monitoring").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    if given.hot:
        run_log_monitoring(spark, given.logs, given.brokers, given.index, given.cold, given.checkpoints,
                           hot_options=es_options(given.hot, given.index))
    else:
        await_all(spark, [ship_log_files(spark, given.logs, given.brokers, given.checkpoints)])


if __name__ == "__main__":
    main()
