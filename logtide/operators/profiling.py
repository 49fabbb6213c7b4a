"""Data-quality profiles: missing values, vocabulary drift, payload keys, cast failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import mask_numeric_tokens
from logtide.operators.enrich import metric_value
from logtide.schema import EVENT_TYPES, NUMERIC_METRICS, SERVICES, SEVERITIES


def null_field_profile(df: DataFrame) -> DataFrame:
    """NULL count per column, one row per column, in one scan.  NaN and '' are not NULL."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
    return counts.select(F.expr(f"stack({len(df.columns)}, {pairs}) AS (field, nulls)"),
                         F.col("_rows").alias("rows"))


DEFAULT_VOCABULARIES = {"severity": SEVERITIES, "service_name": SERVICES, "event_type": EVENT_TYPES}


def vocabulary_drift(df: DataFrame, vocabularies: dict[str, tuple[str, ...]] = DEFAULT_VOCABULARIES) -> DataFrame:
    """Non-NULL values outside each column's vocabulary, with their row counts."""
    fields = list(vocabularies)
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    long = df.select(F.expr(f"stack({len(fields)}, {pairs}) AS (field, value)"))
    outside = None
    for f, vocab in vocabularies.items():
        c = (F.col("field") == f) & ~F.col("value").isin(list(vocab))
        outside = c if outside is None else outside | c
    return (long.where(F.col("value").isNotNull() & outside)
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows")))


def detail_key_inventory(decoded: DataFrame) -> DataFrame:
    """Per details key: messages carrying it, how many non-null, distinct services."""
    keys = decoded.where(F.col("details").isNotNull()).select(
        "service_name", F.explode("details").alias("detail_key", "_v"))
    return (keys.groupBy("detail_key")
            .agg(F.count(F.lit(1)).alias("messages"), F.count("_v").alias("non_null"),
                 F.countDistinct("service_name").alias("services")))


def metric_cast_failures(decoded: DataFrame, metrics: tuple[str, ...] = NUMERIC_METRICS) -> DataFrame:
    """Per numeric metric key: messages with a non-null value, and those that fail to parse."""
    aggs = []
    for m in metrics:
        raw = F.try_element_at(F.col("details"), F.lit(m))
        aggs.append(F.count_if(raw.isNotNull()).alias(f"{m}__present"))
        aggs.append(F.count_if(raw.isNotNull() & metric_value(F.col("details"), m).isNull()).alias(f"{m}__failed"))
    agg = decoded.agg(*aggs)
    pairs = ", ".join(f"'{m}', `{m}__present`, `{m}__failed`" for m in metrics)
    return agg.select(F.expr(f"stack({len(metrics)}, {pairs}) AS (metric, present, failed)"))


def message_templates(df: DataFrame) -> DataFrame:
    """Group messages by template (tokens holding a digit masked as <*>)."""
    rows = df.where(F.col("message").isNotNull()).select(
        mask_numeric_tokens(F.col("message")).alias("template"), "service_name")
    return (rows.groupBy("template")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("service_name").alias("services")))
