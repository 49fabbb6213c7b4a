"""Copies of one event: keep the latest, find conflicts, reconcile tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTENT_COLUMNS = ("timestamp", "event_type", "service_name", "severity", "message", "cpu_usage",
                   "memory_usage_mb", "disk_io_rate", "network_latency_ms", "user_id")


def keep_latest(df: DataFrame, key: str = "event_id", order: str = "processing_time",
                keep_null_keys: bool = False) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` value.

    ``max_by`` over a struct of the row is an ordinary aggregate, so each task
    keeps one candidate per key before the shuffle; an id resent many times is
    no hot spot.  Rows with a NULL key are dropped, or passed through unchanged
    when ``keep_null_keys``.
    """
    cols = df.columns
    keyed = df.where(F.col(key).isNotNull())
    latest = (keyed.groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row"))
              .select("_row.*"))
    if keep_null_keys:
        latest = latest.unionByName(df.where(F.col(key).isNull()))
    return latest


def event_id_conflicts(df: DataFrame, content=CONTENT_COLUMNS) -> DataFrame:
    """Event ids whose copies show two or more distinct contents.

    Two grouped passes: first per (id, content), where NULL equals NULL and NaN
    equals NaN as grouping keys, then per id.
    """
    rows = df.where(F.col("event_id").isNotNull())
    versions = rows.groupBy("event_id", *content).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("event_id").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("versions") >= 2)


def id_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows per non-NULL event_id."""
    return df.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.count(F.lit(1)).alias(name))


def tier_reconciliation(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Event ids whose row counts differ between the two tiers, with a status.

    Both sides are reduced to one row per id before the full outer join, so the
    join sees unique keys only.
    """
    joined = id_counts(hot, "hot_rows").join(id_counts(cold, "cold_rows"), "event_id", "full_outer")
    filled = joined.select("event_id", F.coalesce("hot_rows", F.lit(0)).alias("hot_rows"),
                           F.coalesce("cold_rows", F.lit(0)).alias("cold_rows"))
    status = (F.when(F.col("cold_rows") == 0, F.lit("hot_only"))
              .when(F.col("hot_rows") == 0, F.lit("cold_only"))
              .otherwise(F.lit("count_mismatch")))
    return filled.where(F.col("hot_rows") != F.col("cold_rows")).withColumn("status", status)


def replay_duplicates(df: DataFrame) -> DataFrame:
    """Per service: ids stored more than once and the extra rows they add.

    An id counts under every service its rows carry (NULL is a group of its own);
    extra rows are the id's total rows minus one.
    """
    rows = df.where(F.col("event_id").isNotNull())
    dup = id_counts(rows, "_rows").where(F.col("_rows") >= 2)
    services = rows.select("event_id", "service_name").distinct()
    return (services.join(dup, "event_id")
            .groupBy("service_name")
            .agg(F.count(F.lit(1)).alias("duplicated_ids"), F.sum(F.col("_rows") - 1).alias("extra_rows")))
