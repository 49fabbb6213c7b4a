"""Following a topic that services publish to themselves into the hot and cold tiers.

Submitted as a job:

    spark-submit --py-files logtide.zip logtide/streaming/topic_monitoring.py BROKERS TOPIC HOST:PORT COLD CHECKPOINTS

At its first start the job skips what is already on the topic, unless --from-start is given.  Restarts go on from the
saved progress of each sink.  If either sink fails, the job stops and raises.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logtide.sources.tiers import es_options
from logtide.streaming.dual_tier import enrich_to_tiers


def arguments(given: Sequence[str] | None = None) -> argparse.Namespace:
    args = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    args.add_argument("brokers", help="Kafka bootstrap servers")
    args.add_argument("topic", help="name of the topic to follow")
    args.add_argument("hot", help="search cluster as host or host:port")
    args.add_argument("cold", help="folder of the Parquet archive")
    args.add_argument("checkpoints", help="folder for saved progress")
    args.add_argument("--index", default="monitoring_data", help="search index")
    args.add_argument("--from-start", action="store_true", help="begin with the oldest message instead of new ones")
    return args.parse_args(given)


def main() -> None:
    given = arguments()
    spark = SparkSession.builder.appName("topic monitoring").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    enrich_to_tiers(spark, given.brokers, given.index, given.cold, given.checkpoints, topic=given.topic, hot_format="es",
                    starting_offsets="earliest" if given.from_start else "latest", hot_options=es_options(given.hot, given.index))


if __name__ == "__main__":
    main()
