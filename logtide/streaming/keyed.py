"""Keyed state over a topic whose partitions run apart."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def joined_partitions(partitions: Sequence[DataFrame], delay: str) -> DataFrame:
    """One stream from one for each topic partition: partition, offset, _broker_ts and value.

    Of several watermarks in a query Spark goes by the lowest, so the query's watermark stays ``delay`` behind the broker
    time of the slowest partition.  One that has brought no messages since the query started holds it back, also
    after a restart; that only keeps state for longer.
    """
    return reduce(DataFrame.unionByName, [
        p.select("partition", "offset", F.col("timestamp").alias("_broker_ts"), "value").withWatermark("_broker_ts", delay) for p in partitions])


def start_keyed(rows: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, updates: bool = False):
    """Start a query that appends the rows of a stateful operator to Parquet, its state in RocksDB.

    With ``updates`` each batch appends the groups that it changed; a batch that is run again after a failure appends them twice.
    """
    spark = rows.sparkSession

    def append(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").parquet(output)

    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(append).outputMode("update") if updates else writer.format("parquet").option("path", output).outputMode("append")
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # the query keeps the settings it started with
    try:
        return (writer.trigger(**trigger) if trigger else writer).start()
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)
