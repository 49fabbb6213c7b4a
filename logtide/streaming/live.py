"""A live snapshot of the dashboard's newest matching events.

Spark cannot sort an append stream, but the top n of a union is the top n of
the parts' top n.  Each micro-batch therefore takes its own top n (a
distributed top-k), merges it with the snapshot left by the preceding batch,
and writes the result under its own batch id.  A retried batch reads the same
predecessor and rewrites the same folder, so it leaves the same snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from logtide.operators.selection import filter_events, latest_events
from logtide.schema import DASHBOARD_ROWS, ENRICHED_SCHEMA
from logtide.sources.writes import file_system


def _snapshot_ids(spark: SparkSession, root: str) -> list[int]:
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (optionally older than batch ``before``), or None."""
    ids = [i for i in _snapshot_ids(spark, root) if before is None or i < before]
    if not ids:
        return None
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{root}/batch={ids[-1]}")


def live_snapshot(events: DataFrame, snapshot_root: str, checkpoint: str,
                  severities: Iterable[str] = (), services: Iterable[str] = (),
                  event_types: Iterable[str] = (), n: int = DASHBOARD_ROWS,
                  refresh_seconds: int = 10, trigger: dict | None = None, keep: int = 2):
    """Start a query keeping the top ``n`` matching events current under ``snapshot_root``.

    The refresh interval (5 to 60 s) is the processing-time trigger; it does not
    change the final snapshot.  Of the snapshots written since this start, those
    beyond the newest ``keep`` are removed.
    """
    if not 5 <= refresh_seconds <= 60:
        raise ValueError("refresh_seconds must be between 5 and 60")
    severities, services, event_types = list(severities), list(services), list(event_types)

    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        top = latest_events(filter_events(batch, severities, services, event_types), n, rank_col=None)
        prev = read_snapshot(spark, snapshot_root, before=batch_id)
        merged = top if prev is None else latest_events(top.unionByName(prev), n, rank_col=None)
        merged.select(*ENRICHED_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            f"{snapshot_root}/batch={batch_id}")
        written.append(batch_id)
        while len(written) > keep:
            fs, p = file_system(spark, f"{snapshot_root}/batch={written.pop(0)}")
            fs.delete(p, True)

    writer = events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(processingTime=f"{refresh_seconds} seconds")
    return writer.start()
