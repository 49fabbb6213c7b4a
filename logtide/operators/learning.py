"""Baselines that keep learning: what is normal for a service at an hour of the week, from all days before.

Each day leaves one small part per service and hour of the week: count, mean and squared deviation of each metric.
Parts of several days merge into exactly what one fit over their rows gives, so old rows are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.timebuckets import bucket_index, utc_date
from logtide.schema import ENRICHED_COLUMNS, NUMERIC_METRICS

KEYS = ["service_name", "week_hour"]
_STATE = "struct<n:bigint,mean:double,deviation:double,low:double,high:double>"
PARTS = "service_name string, week_hour int, " + ", ".join(f"{m} {_STATE}" for m in NUMERIC_METRICS) + ", day date"


def _placed(events: DataFrame) -> DataFrame:
    """Events with the UTC day they were processed on and the hour of the UTC week they happened in."""
    return events.withColumn("week_hour", F.pmod(bucket_index(F.col("timestamp"), "hour"), F.lit(168)).cast("int")).withColumn("day", utc_date(F.col("processing_time")))


def _value(metric: str) -> Column:
    value = F.col(metric).cast("double")
    return F.when(~F.isnan(value), value)


def daily_parts(events: DataFrame) -> DataFrame:
    """Per day, service and hour of the week: the state of each metric (see PARTS)."""
    placed = _placed(events).where(F.col("timestamp").isNotNull() & F.col("service_name").isNotNull())
    values = placed.select("day", *KEYS, *[_value(m).alias(m) for m in NUMERIC_METRICS])
    return values.groupBy("day", *KEYS).agg(*[
        F.struct(F.count(m).alias("n"), F.avg(m).alias("mean"), (F.var_pop(m) * F.count(m)).alias("deviation"),
                 F.min(m).alias("low"), F.max(m).alias("high")).alias(m) for m in NUMERIC_METRICS])


def learn_days(events: DataFrame, path: str) -> None:
    """Save the parts of whole days of events under ``path``; a day that is there already is replaced by the same part."""
    (daily_parts(events).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def _merged(parts: Column) -> Column:
    """One state from an array of them."""
    def add(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        both = F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
                        (a["deviation"] + b["deviation"] + apart * apart * a["n"] * b["n"] / n).alias("deviation"),
                        F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high"))
        return F.when(b["n"] == 0, a).when(a["n"] == 0, b).otherwise(both).cast(_STATE)

    return F.aggregate(parts, F.struct(F.lit(0), *[F.lit(None)] * 4).cast(_STATE), add)


def learned_before(parts: DataFrame) -> DataFrame:
    """For each part, the merged states of all earlier days of its service and hour of the week."""
    earlier = Window.partitionBy(*KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("day", *KEYS, *[F.collect_list(m).over(earlier).alias(m) for m in NUMERIC_METRICS]).select(
        "day", *KEYS, *[_merged(F.col(m)).alias(f"_{m}") for m in NUMERIC_METRICS])


def score_days(events: DataFrame, parts: DataFrame, least: int = 5) -> DataFrame:
    """Replace score and label of events whose days are among the ``parts``, by how far they stray from earlier days.

    The largest distance of a metric from its mean counts, in standard deviations and up to 4.  A metric with fewer
    than ``least`` earlier values, or with equal ones only, is no ground for suspicion; nor is a missing value.
    """
    rows = _placed(events).join(learned_before(parts), ["day", *KEYS], "left")
    distances = []
    for m in NUMERIC_METRICS:
        state = F.col(f"_{m}")
        known = (state["n"] >= least) & (state["low"] < state["high"])
        distances.append(F.when(known, F.abs(_value(m) - state["mean"]) / F.sqrt(state["deviation"] / state["n"])))
    rows = rows.withColumn("_m", F.round(F.least(F.coalesce(F.greatest(*distances), F.lit(0.0)), F.lit(4.0)), 6))
    label = F.when(F.col("_m") >= 3, "CRITICAL_ANOMALY").when(F.col("_m") >= 2, "ANOMALY").otherwise("NORMAL")
    return rows.withColumn("ai_score", 0.1 + 0.2 * F.col("_m")).withColumn("ai_category", label).select(*ENRICHED_COLUMNS)
