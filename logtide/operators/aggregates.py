"""Health counters, distributions, time series and service reports.

Every aggregate is a ``groupBy().agg()`` that Spark computes in two phases
(partial per task, final after the shuffle), so a key holding a large share of
the rows costs no more than a small one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.timebuckets import bucket_index, bucket_start, floor_to, utc_date
from logtide.operators.scoring import metrics_long

ANOMALY_LABELS = ("ANOMALY", "CRITICAL_ANOMALY")
ALERT_SEVERITIES = ("CRITICAL", "ERROR")


def health_counts() -> list[Column]:
    """total, critical, error and anomaly counts; 0 rather than NULL on empty input."""
    return [
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_events"),
        F.count_if(F.col("severity") == "ERROR").alias("error_events"),
        F.count_if(F.col("ai_category").isin(*ANOMALY_LABELS)).alias("anomaly_events"),
    ]


def health_metrics(df: DataFrame) -> DataFrame:
    """One row of health counters, computed in a single pass."""
    return df.agg(*health_counts())


def distribution(df: DataFrame, column: str, count_col: str = "events", rank_col: str = "rank") -> DataFrame:
    """Rows per non-NULL value, largest first; rank 1 is the largest, ties by value.

    The rank window sees one row per distinct value, after aggregation.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    w = Window.orderBy(F.col(count_col).desc(), F.col(column).asc())
    return counts.withColumn(rank_col, F.row_number().over(w))


def _grid(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Every bucket index from lo to hi as a distributed range (no driver-side list)."""
    return spark.range(lo, hi + 1).select(F.col("id").alias("_bucket"))


def events_over_time(df: DataFrame, unit: str = "minute", fill: bool = True,
                     start: dt.datetime | None = None, end: dt.datetime | None = None,
                     label: str = "minute", count_col: str = "event_count") -> DataFrame:
    """Non-NULL event_ids per UTC bucket; with ``fill`` every bucket in range appears.

    Buckets are [start, start + length) labelled by their start.  The range runs
    from the first to the last event's bucket unless ``start``/``end`` bound it.
    The filled grid comes from ``spark.range`` over bucket indexes, so it is
    spread over tasks however long the span, and joined to the (already
    aggregated) counts.  The counts are checkpointed to the session's checkpoint
    folder, so finding the bounds does not scan the events a second time.
    """
    timed = df.where(F.col("timestamp").isNotNull())
    if start is not None:
        timed = timed.where(F.col("timestamp") >= F.lit(start))
    if end is not None:
        timed = timed.where(F.col("timestamp") < F.lit(end))
    counts = (timed.groupBy(bucket_index(F.col("timestamp"), unit).alias("_bucket"))
              .agg(F.count("event_id").alias(count_col)))
    if not fill:
        return counts.select(bucket_start(F.col("_bucket"), unit).alias(label), count_col)
    spark = df.sparkSession
    # One row per bucket: checkpointed so that the bounds and the join share one
    # scan; without a checkpoint folder the counts are simply computed twice.
    if spark.sparkContext.getCheckpointDir():
        counts = counts.checkpoint()
    bounds = counts.agg(F.min("_bucket").alias("lo"), F.max("_bucket").alias("hi")).first()
    lo = bounds["lo"] if start is None else _index_of(spark, start, unit)
    hi = bounds["hi"] if end is None else _index_of(spark, end, unit, exclusive=True)
    if lo is None or hi is None:
        return counts.select(bucket_start(F.col("_bucket"), unit).alias(label), count_col).limit(0)
    grid = _grid(spark, lo, hi)
    filled = grid.join(counts, "_bucket", "left")
    return filled.select(bucket_start(F.col("_bucket"), unit).alias(label),
                         F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col))


_UNIT_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000}


def _index_of(spark: SparkSession, moment: dt.datetime, unit: str, exclusive: bool = False) -> int:
    """Bucket index of an instant (naive datetimes are UTC); ``exclusive`` for an end bound."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    if exclusive:
        micros -= 1
    return micros // _UNIT_MICROS[unit]


def per_service_minute(df: DataFrame) -> DataFrame:
    """Rows and critical-or-error rows per (service, UTC minute) present."""
    timed = df.where(F.col("timestamp").isNotNull() & F.col("service_name").isNotNull())
    return (timed.groupBy("service_name", floor_to(F.col("timestamp"), "minute").alias("minute"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("severity").isin(*ALERT_SEVERITIES)).alias("critical_or_error")))


def cross_tab(df: DataFrame, *columns: str, count_col: str = "events") -> DataFrame:
    """Rows per combination of values present; NULL forms its own group."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))


def hourly_error_rate(df: DataFrame) -> DataFrame:
    """Per (service, UTC hour): events, errors (ERROR or CRITICAL) and their ratio."""
    timed = df.where(F.col("timestamp").isNotNull() & F.col("service_name").isNotNull())
    agg = (timed.groupBy("service_name", floor_to(F.col("timestamp"), "hour").alias("hour"))
           .agg(F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("severity").isin(*ALERT_SEVERITIES)).alias("errors")))
    return agg.withColumn("error_rate", F.col("errors") / F.col("events"))


def error_rate_spikes(hourly: DataFrame, sigmas: float = 3.0, min_hours: int = 24) -> DataFrame:
    """Hours whose error rate is more than ``sigmas`` standard deviations above the
    service's mean hourly rate, for services with at least ``min_hours`` hours.

    Works on the output of ``hourly_error_rate``: one row per (service, hour), so
    the per-service statistics are a window over that aggregate, not over events.
    """
    w = Window.partitionBy("service_name")
    stats = (hourly.withColumn("mean_rate", F.avg("error_rate").over(w))
             .withColumn("stddev_rate", F.stddev_pop("error_rate").over(w))
             .withColumn("_hours", F.count(F.lit(1)).over(w)))
    spikes = stats.where((F.col("_hours") >= min_hours) & (F.col("stddev_rate") > 0)
                         & (F.col("error_rate") > F.col("mean_rate") + F.lit(sigmas) * F.col("stddev_rate")))
    return spikes.select("service_name", "hour", "events", "errors", "error_rate", "mean_rate", "stddev_rate",
                         ((F.col("error_rate") - F.col("mean_rate")) / F.col("stddev_rate")).alias("z"))


def top_services_by_alerts(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` services with the most CRITICAL or ERROR rows, ranked, ties by name."""
    alerts = df.where(F.col("service_name").isNotNull() & F.col("severity").isin(*ALERT_SEVERITIES))
    per = alerts.groupBy("service_name").agg(F.count(F.lit(1)).alias("alerts"),
                                             F.count_if(F.col("severity") == "CRITICAL").alias("critical"))
    order = [F.col("alerts").desc(), F.col("service_name").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "service_name", "alerts", "critical")


def busiest_minutes(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` UTC minutes with the most rows, ties by the earlier minute.

    Distinct services are counted only for the ``n`` winning minutes, through a
    broadcast semi-join of those ``n`` keys, instead of a distinct aggregate over
    every minute.
    """
    timed = df.where(F.col("timestamp").isNotNull()).withColumn("_bucket", bucket_index(F.col("timestamp")))
    per = timed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("_bucket").asc()]
    top = per.orderBy(*order).limit(n)
    services = (timed.join(F.broadcast(top.select("_bucket")), "_bucket", "left_semi")
                .where(F.col("service_name").isNotNull())
                .groupBy("_bucket").agg(F.countDistinct("service_name").alias("services")))
    ranked = top.join(services, "_bucket", "left")
    return ranked.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                         bucket_start(F.col("_bucket")).alias("minute"), "events",
                         F.coalesce(F.col("services"), F.lit(0)).cast("long").alias("services"))


def daily_health(df: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Health counters per UTC day of event time within [start, end)."""
    timed = df.where(F.col("timestamp").isNotNull())
    if start is not None:
        timed = timed.where(F.col("timestamp") >= F.lit(start))
    if end is not None:
        timed = timed.where(F.col("timestamp") < F.lit(end))
    return timed.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(*health_counts())


def latency_percentiles(df: DataFrame, metric: str = "network_latency_ms",
                        quantiles=(0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact n and approximate quantiles of a metric per service.

    ``percentile_approx`` keeps a mergeable sketch per task; with ``accuracy`` A
    the rank error is at most n / A.
    """
    rows = df.where(F.col("service_name").isNotNull() & F.col(metric).isNotNull())
    q = F.percentile_approx(F.col(metric).cast("double"), list(quantiles), accuracy)
    agg = rows.groupBy("service_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select("service_name", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_distinct_users(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct user_id strings per service (HyperLogLog++)."""
    rows = df.where(F.col("service_name").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("service_name").agg(F.approx_count_distinct("user_id", rsd).alias("users"))


DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def score_quantiles(df: DataFrame, quantiles=DECILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the stored ai_score, one row per quantile."""
    rows = df.where(F.col("ai_score").isNotNull() & ~F.isnan("ai_score"))
    q = rows.agg(F.percentile_approx("ai_score", list(quantiles), accuracy).alias("_q"))
    qs = F.array(*[F.lit(float(x)) for x in quantiles])
    return q.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_q").alias("ai_score"))).alias("z")) \
        .select(F.col("z.quantile").alias("quantile"), F.col("z.ai_score").alias("ai_score"))


def daily_scorecard(df: DataFrame) -> DataFrame:
    """Per (service, UTC day): events, errors, anomalies, mean latency, distinct users."""
    rows = df.where(F.col("timestamp").isNotNull() & F.col("service_name").isNotNull())
    return (rows.groupBy("service_name", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("severity").isin(*ALERT_SEVERITIES)).alias("errors"),
                 F.count_if(F.col("ai_category").isin(*ANOMALY_LABELS)).alias("anomalies"),
                 F.avg("network_latency_ms").alias("mean_latency_ms"),
                 F.countDistinct("user_id").alias("users")))


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows and event-time range per (service, event type); NULL forms its own group."""
    return (df.groupBy("service_name", "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_event"),
                 F.max("timestamp").alias("last_event")))


def metric_summary(df: DataFrame) -> DataFrame:
    """Exact n, min, max and mean of each metric per service, NULL and NaN left out."""
    long = metrics_long(df.where(F.col("service_name").isNotNull()))
    return (long.groupBy("service_name", "metric")
            .agg(F.count("value").alias("n"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("mean")))
