"""The hot query tier and the cold Parquet archive.

Hot tier.  In production an Elasticsearch index written through the
elasticsearch-spark connector with ``es.mapping.id=event_id``, so a resent event
replaces its earlier document.  The file-based stand-in adds each batch as a write
of its own (see ``sources.writes``); readers take, per event id, the row with the
greatest processing_time, and a rewrite now and then folds the batches together.
Rows without an id are all kept.

Cold tier.  Append-only Parquet partitioned by service_name then event_type
(optionally event_date first), on any Hadoop path (``s3a://`` included).  Streams,
backfills and compaction can work on one archive at the same time.
"""

from __future__ import annotations

import json
import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.timebuckets import utc_date
from logtide.schema import COLD_PARTITIONS, ENRICHED_COLUMNS, ENRICHED_SCHEMA
from logtide.sources import writes


def enriched(df: DataFrame) -> DataFrame:
    """The fourteen enriched columns in order, with their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENRICHED_SCHEMA.fields])


def _extended(*fields: tuple[str, str]) -> T.StructType:
    """The enriched schema plus extra fields (a new object; the shared one is left alone)."""
    kinds = {"int": T.IntegerType(), "date": T.DateType(), "string": T.StringType()}
    return T.StructType(list(ENRICHED_SCHEMA.fields) + [T.StructField(n, kinds[k]) for n, k in fields])


def spread_by(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    Adaptive execution then gives each output folder about one file, coalescing
    small groups and splitting a skewed one (a busy service) over several tasks.
    """
    return df.hint("rebalance", *columns)


POSITIONS_SCHEMA = "partition int, offset long, event_id string"


def _start(df: DataFrame, checkpoint: str, write: Callable[[DataFrame, str], None], trigger: dict | None,
           positions: str | None):
    """Start a query that hands each micro-batch to ``write`` with an id that a retry repeats.

    ``positions`` names a folder that records which messages the sink has processed.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        # Batch numbers start anew in every query, so the query's own id, kept in its checkpoint, goes with them.
        query = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        write(batch, f"{query}-{batch_id}")
        if positions:
            writes.append(batch.select("partition", "offset", "event_id"), positions, write_id=f"{query}-{batch_id}")

    writer = df.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def es_options(nodes: str, index: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Connector options for an Elasticsearch target given as 'host' or 'host:port' (port 9200).

    A document is replaced as a whole, so no value of an earlier copy survives a NULL.
    """
    host, _, port = nodes.partition(":")
    opts = {"es.nodes": host, "es.port": port or "9200", "es.resource": index,
            "es.mapping.id": "event_id", "es.write.operation": "index"}
    opts.update(extra or {})
    return opts


# ---------------------------------------------------------------- hot tier

def read_hot_tier(spark: SparkSession, source: str, query: str | None = None, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Stored events as a typed table; ``query`` is an optional SQL predicate.

    A query matching nothing returns zero rows with the same schema.
    """
    if fmt == "parquet":
        out = writes.read(spark, source, ENRICHED_SCHEMA)
        if writes.has_appends(spark, source):
            out = merge_latest(None, out)
    else:
        out = spark.read.format(fmt).options(**(options or {})).load(source)
    out = enriched(out)
    return out.where(F.expr(query)) if query else out


def merge_latest(target: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Per non-NULL event_id the row with the greatest processing_time; on a tie the
    change-set row wins.  Rows with NULL event_id pass through from both sides."""
    parts = [enriched(changes).withColumn("_side", F.lit(1))]
    if target is not None:
        parts.append(enriched(target).withColumn("_side", F.lit(0)))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    keyed = both.where(F.col("event_id").isNotNull())
    latest = (keyed.groupBy("event_id")
              .agg(F.max_by(F.struct(*ENRICHED_COLUMNS), F.struct("processing_time", "_side")).alias("_r"))
              .select("_r.*"))
    return latest.unionByName(enriched(both.where(F.col("event_id").isNull())))


def upsert_hot_tier(spark: SparkSession, changes: DataFrame, target: str, change_id: str | None = None) -> None:
    """Merge a change set into the file-based hot tier at ``target``, keyed by event_id.

    The tier is rewritten in place and its readers switch over in one step.  With a
    ``change_id``, a rerun of the same change set changes nothing.
    """
    writes.rewrite(spark, target, ENRICHED_SCHEMA, lambda stored: merge_latest(stored, changes), write_id=change_id)


def compact_hot_tier(spark: SparkSession, target: str) -> None:
    """Fold the batches added so far into one row per event id, so that reads need no merge."""
    writes.rewrite(spark, target, ENRICHED_SCHEMA, lambda stored: merge_latest(None, stored))


def expire_hot_tier(spark: SparkSession, target: str, cutoff: dt.datetime) -> DataFrame:
    """Drop the rows processed before ``cutoff``, so that the tier stays bounded.

    Rows that a stream adds meanwhile stay.  Returns, per service, the rows dropped
    and kept and the earliest processing time left.
    """
    before = read_hot_tier(spark, target)
    merge = writes.has_appends(spark, target)
    kept = F.col("processing_time") >= F.lit(cutoff)
    writes.rewrite(spark, target, ENRICHED_SCHEMA,
                   lambda stored: (merge_latest(None, stored) if merge else stored).where(kept))
    return before.groupBy("service_name").agg(
        F.count_if(~kept).alias("dropped"), F.count_if(kept).alias("kept"),
        F.min(F.when(kept, F.col("processing_time"))).alias("oldest_kept"))


def write_hot_tier(df: DataFrame, target: str, checkpoint: str | None = None, fmt: str = "parquet",
                   options: dict[str, str] | None = None, trigger: dict | None = None, write_id: str | None = None,
                   positions: str | None = None):
    """Write enriched events to the hot tier, one document per event_id.

    A streaming ``df`` starts a query (returned) that adds every micro-batch once,
    retries included.  A batch ``df`` is added at once; give it a ``write_id`` to
    make a rerun a no-op.  With ``fmt='es'`` the connector replaces documents by
    ``es.mapping.id`` (see es_options); events without an id get one from the index.
    """
    def add(batch: DataFrame, batch_write: str | None) -> None:
        rows = enriched(batch)
        if fmt == "parquet":
            writes.append(rows, target, write_id=batch_write)
            return
        unkeyed = {k: v for k, v in (options or {}).items() if k != "es.mapping.id"}
        for part, part_options in ((rows.where("event_id IS NOT NULL"), options or {}),
                                   (rows.where("event_id IS NULL"), unkeyed)):
            part.write.format(fmt).options(**part_options).mode("append").save()

    if df.isStreaming:
        return _start(df, checkpoint, add, trigger, positions)
    add(df, write_id)
    return None


# ---------------------------------------------------------------- cold tier

def write_cold_tier(df: DataFrame, path: str, checkpoint: str | None = None,
                    partition_by: tuple[str, ...] = COLD_PARTITIONS, trigger: dict | None = None,
                    positions: str | None = None):
    """Append every enriched event to partitioned Parquet.

    Streaming input starts a query whose micro-batches are each added once, also
    after a retry or restart; batch input is appended at once.  Rows are clustered
    by the partition columns first (see ``spread_by``), so each partition folder
    receives few files.
    """
    def add(batch: DataFrame, write_id: str | None) -> None:
        out = with_event_date(enriched(batch)) if "event_date" in partition_by else enriched(batch)
        writes.append(spread_by(out, partition_by), path, partition_by, write_id)

    if df.isStreaming:
        return _start(df, checkpoint, add, trigger, positions)
    add(df, None)
    return None


def read_positions(spark: SparkSession, positions: str) -> DataFrame:
    """Partition, offset and event id of every message that a sink recorded under ``positions``."""
    return writes.read(spark, positions, T.StructType.fromDDL(POSITIONS_SCHEMA))


def read_cold_tier(spark: SparkSession, path: str, start: dt.datetime | None = None,
                   end: dt.datetime | None = None, extra_fields: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """The archive in enriched column order, optionally a half-open time range.

    The schema is given, so partition values are read as strings ('007' stays
    '007') and a range on timestamp prunes row groups by their statistics; on
    the date layout (``extra_fields`` with event_date) it prunes date folders
    too.  Rows with NULL timestamp are kept only when no bound is given.
    """
    schema = _extended(*extra_fields)
    df = writes.read(spark, path, schema)
    dated = "event_date" in schema.fieldNames()
    if start is not None:
        df = df.where(F.col("timestamp") >= F.lit(start))
        if dated:
            # On the date layout the range also prunes whole date folders.
            df = df.where(F.col("event_date") >= utc_date(F.lit(start).cast("timestamp")))
    if end is not None:
        df = df.where(F.col("timestamp") < F.lit(end))
        if dated:
            df = df.where(F.col("event_date") <= utc_date(F.lit(end).cast("timestamp")))
    return df.select(*[f.name for f in schema.fields])


def with_event_date(df: DataFrame) -> DataFrame:
    """Add event_date, the UTC calendar date of timestamp (NULL when it is NULL)."""
    return df.withColumn("event_date", utc_date(F.col("timestamp")))


DATE_PARTITIONS = ("event_date",) + COLD_PARTITIONS


def archive_by_date(df: DataFrame, path: str) -> None:
    """Write events partitioned by event_date, service_name, event_type."""
    write_cold_tier(df, path, partition_by=DATE_PARTITIONS)


def compact_cold_tier(spark: SparkSession, path: str, partition_by: tuple[str, ...] = COLD_PARTITIONS,
                      rows_per_file: int = 5_000_000, whole: bool = False) -> None:
    """Rewrite the archive's many small files into few large ones per partition; rows unchanged.

    Only what was added since the last compaction is rewritten, unless ``whole`` is
    set.  Readers see either the old files or the new ones, and rows that are
    appended meanwhile stay.
    """
    schema = _extended(("event_date", "date")) if "event_date" in partition_by else ENRICHED_SCHEMA
    writes.rewrite(spark, path, schema, lambda rows: spread_by(rows, partition_by), partition_by,
                   rows_per_file=rows_per_file, appended_only=not whole)


def backfill_cold_tier(spark: SparkSession, messages: DataFrame, archive_path: str,
                       start: dt.datetime, end: dt.datetime, now=None) -> DataFrame:
    """Append to the archive the events of a broker-time window that it lacks.

    ``messages`` is the topic as a batch table.  Window messages are enriched and
    scored by the default rule; among those sharing an event_id the smallest
    (partition, offset) is kept; ids already in the archive and NULL ids are
    skipped, so a rerun appends nothing.  The window's events are stored first and
    the appended rows after them, so each is computed once.  Returns the appended rows.
    """
    from logtide.operators.enrich import enrich_payloads

    window = messages.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    events = enrich_payloads(window, now=now, keep=("partition", "offset")).where(F.col("event_id").isNotNull())
    first = (events.groupBy("event_id")
             .agg(F.min_by(F.struct(*ENRICHED_COLUMNS), F.struct("partition", "offset")).alias("_r"))
             .select("_r.*"))
    staged = f"{archive_path.rstrip('/')}/_backfill/{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        enriched(df).write.parquet(f"{staged}/{name}")
        return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{staged}/{name}")

    archived = writes.exists(spark, archive_path)
    missing = stored(first, "window")
    if archived:
        present = read_cold_tier(spark, archive_path).join(missing.select("event_id"), "event_id", "left_semi")
        missing = stored(missing.join(present.select("event_id"), "event_id", "left_anti"), "missing")
    write_cold_tier(missing, archive_path)
    return missing
