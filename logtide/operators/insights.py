"""Service health over the archive: daily scores, silences, new kinds of error, shared failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.text import mask_numeric_tokens
from logtide.functions.timebuckets import bucket_index, utc_date

FAILURES = ("ERROR", "CRITICAL")


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("timestamp").isNotNull() & F.col("service_name").isNotNull())


def service_health_score(df: DataFrame) -> DataFrame:
    """One score per service and UTC day, 100 being best, and its rank within the day.

    The score weighs three shares alike: errors, anomalies, and the services of that
    day whose 95th latency percentile is lower.  Percentiles are exact.
    """
    def share(hit):
        return F.count_if(hit) / F.count(F.lit(1))

    daily = _timed(df).groupBy("service_name", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), share(F.col("severity").isin(*FAILURES)).alias("error_rate"),
        share(F.col("ai_category").isin("ANOMALY", "CRITICAL_ANOMALY")).alias("anomaly_rate"),
        *[F.expr(f"CAST(percentile_disc({p / 100}) WITHIN GROUP (ORDER BY network_latency_ms) AS int)")
          .alias(f"latency_p{p}") for p in (50, 95)])
    faster = F.rank().over(Window.partitionBy("day").orderBy(F.col("latency_p95").asc_nulls_last())) - 1
    slowness = F.when(F.col("latency_p95").isNotNull(),
                      faster / F.count("latency_p95").over(Window.partitionBy("day"))).otherwise(0.0)
    scored = daily.withColumn("health_score", 100 * (1 - (F.col("error_rate") + F.col("anomaly_rate") + slowness) / 3))
    best_first = Window.partitionBy("day").orderBy(F.round("health_score", 6).desc(), "service_name")
    return scored.withColumn("rank", F.row_number().over(best_first))


def silent_services(df: DataFrame, factor: int = 5) -> DataFrame:
    """Periods without events longer than ``factor`` times the service's usual gap.

    A silence that lasts to the newest event of all services has no end.  Gaps are
    taken within each hour first and then between the hours, so that a busy service
    is not put in order by one task.
    """
    times = _timed(df).select("service_name", "timestamp", bucket_index(F.col("timestamp"), "hour").alias("_hour")).distinct()
    in_hour = Window.partitionBy("service_name", "_hour").orderBy("timestamp")
    within = times.select("service_name", F.col("timestamp").alias("silent_from"),
                          F.lead("timestamp").over(in_hour).alias("silent_until")).where("silent_until IS NOT NULL")
    hours = times.groupBy("service_name", "_hour").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_n"))
    between = hours.select("service_name", F.col("_last").alias("silent_from"), F.lead("_first").over(
        Window.partitionBy("service_name").orderBy("_hour")).alias("silent_until"))
    pace = hours.groupBy("service_name").agg(
        (F.unix_micros(F.max("_last")) - F.unix_micros(F.min("_first"))).alias("_span"),
        (F.sum("_n") - 1).alias("_gaps")).where("_gaps > 0")
    newest = df.agg(F.max(F.when(F.col("service_name").isNotNull(), F.col("timestamp")))).first()[0]
    length = F.unix_micros(F.coalesce("silent_until", F.lit(newest).cast("timestamp"))) - F.unix_micros("silent_from")
    return (within.unionByName(between).join(pace, "service_name").withColumn("_length", length)
            # As decimals: microseconds times a count of events can pass 64 bits.
            .where(F.col("_length").cast("decimal(19,0)") * F.col("_gaps").cast("decimal(18,0)") > F.col("_span").cast("decimal(19,0)") * F.lit(factor))
            .select("service_name", "silent_from", "silent_until", (F.col("_length") / 1e6).alias("silence_seconds"),
                    (F.col("_span") / F.col("_gaps") / 1e6).alias("usual_gap_seconds")))


def new_error_messages(df: DataFrame, since: dt.datetime) -> DataFrame:
    """Error templates that a service first logged at or after ``since``, with an example."""
    errors = _timed(df).where(F.col("severity").isin(*FAILURES) & F.col("message").isNotNull())
    return (errors.groupBy("service_name", mask_numeric_tokens(F.col("message")).alias("template"))
            .agg(F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("events"),
                 F.min(F.struct("timestamp", "message"))["message"].alias("example"))
            .where(F.col("first_seen") >= F.lit(since)))


def co_failing_services(df: DataFrame) -> DataFrame:
    """Pairs of services with errors in the same minutes, and how far those minutes overlap."""
    failing = (_timed(df).where(F.col("severity").isin(*FAILURES))
               .select("service_name", bucket_index(F.col("timestamp"), "minute").alias("_minute")).distinct())
    totals = failing.groupBy("service_name").agg(F.count(F.lit(1)).alias("_minutes"))
    a, b = (failing.select(F.col("service_name").alias(f"service_{x}"), "_minute") for x in "ab")
    shared = (a.join(b, "_minute").where("service_a < service_b").groupBy("service_a", "service_b")
              .agg(F.count(F.lit(1)).alias("shared_minutes")))
    for x in "ab":
        shared = shared.join(totals.select(F.col("service_name").alias(f"service_{x}"),
                                           F.col("_minutes").alias(f"minutes_{x}")), f"service_{x}")
    either = F.col("minutes_a") + F.col("minutes_b") - F.col("shared_minutes")
    return shared.select("service_a", "service_b", "shared_minutes", "minutes_a", "minutes_b",
                         (F.col("shared_minutes") / either).alias("overlap"))
