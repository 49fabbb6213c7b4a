"""Classification, alert routing and per-service baselines for anomaly scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.scoring import HIGH_BAND, LOW_BAND, alert_route, band_label, default_score
from logtide.schema import NUMERIC_METRICS


def classify_events(df: DataFrame, low: float = LOW_BAND, high: float = HIGH_BAND) -> DataFrame:
    """Replace ai_category with the band of the stored ai_score."""
    return df.withColumn("ai_category", band_label(F.col("ai_score"), low, high))


def rule_label(df: DataFrame, column: str = "rule") -> DataFrame:
    """Add the label the default rule gives each row, leaving stored values alone."""
    return df.withColumn(column, band_label(default_score(F.col("severity"), F.col("cpu_usage"))))


def route_alerts(df: DataFrame, keep_none: bool = False) -> DataFrame:
    """Add ``route`` ('critical', 'anomaly' or 'none'); by default drop 'none' rows."""
    routed = df.withColumn("route", alert_route(F.col("severity"), F.col("ai_category")))
    return routed if keep_none else routed.where(F.col("route") != F.lit("none"))


def write_routed_alerts(df: DataFrame, path: str) -> None:
    """Append routed alerts to ``path``, one output folder per route (route=critical, route=anomaly)."""
    routed = route_alerts(df)
    routed.hint("rebalance", "route").write.mode("append").partitionBy("route").parquet(path)


def metrics_long(df: DataFrame, keys: tuple[str, ...] = ("service_name",),
                 metrics: tuple[str, ...] = NUMERIC_METRICS) -> DataFrame:
    """Unpivot metric columns to (keys..., metric, value), dropping NULL and NaN values."""
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    long = df.select(*keys, F.expr(f"stack({len(metrics)}, {pairs}) AS (metric, value)"))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def fit_service_baseline(history: DataFrame, metrics: tuple[str, ...] = NUMERIC_METRICS) -> DataFrame:
    """Per service and metric: n, mean and population standard deviation.

    NULL and NaN values are left out; rows with NULL service_name are not fitted.
    One partial-aggregated pass, so a service holding much of the data is no hot spot.
    """
    long = metrics_long(history.where(F.col("service_name").isNotNull()), metrics=metrics)
    return (long.groupBy("service_name", "metric")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                 F.stddev_pop("value").alias("stddev")))


def baseline_scorer(df: DataFrame, baseline: DataFrame, metrics: tuple[str, ...] = NUMERIC_METRICS,
                    cap: float = 4.0) -> DataFrame:
    """Replace ai_score/ai_category by how far metrics stray from the service baseline.

    z = (value - mean) / stddev per metric, NULL for NULL or NaN values, missing
    baselines or stddev 0; m = largest |z| capped at ``cap`` (0 if none);
    ai_score = 0.1 + 0.2 m; labels by the 0.5/0.7 bands.  The baseline is pivoted
    to one row per service and joined on service_name.
    """
    wide = (baseline.groupBy("service_name")
            .pivot("metric", list(metrics))
            .agg(F.first("mean").alias("mean"), F.first("stddev").alias("sd")))
    renamed = wide.select(
        F.col("service_name").alias("_bl_service"),
        *[F.col(f"{m}_mean").alias(f"_bl_{m}_mean") for m in metrics],
        *[F.col(f"{m}_sd").alias(f"_bl_{m}_sd") for m in metrics])
    joined = df.join(renamed, df["service_name"] == renamed["_bl_service"], "left")
    zs = []
    for m in metrics:
        v = F.col(m).cast("double")
        mean, sd = F.col(f"_bl_{m}_mean"), F.col(f"_bl_{m}_sd")
        ok = v.isNotNull() & ~F.isnan(v) & mean.isNotNull() & sd.isNotNull() & (sd != 0)
        zs.append(F.when(ok, F.abs((v - mean) / sd)))
    top = F.greatest(*zs) if len(zs) > 1 else zs[0]
    # least() skips NULLs, so the all-NULL case is handled before capping.
    m_val = F.when(top.isNull(), F.lit(0.0)).otherwise(F.least(top, F.lit(cap)))
    scored = joined.withColumn("ai_score", F.lit(0.1) + F.lit(0.2) * m_val)
    scored = scored.withColumn("ai_category", band_label(F.col("ai_score")))
    return scored.select(*df.columns)
