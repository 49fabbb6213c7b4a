"""Decoded wire events to typed, enriched events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.casts import parse_double, parse_event_time, parse_int
from logtide.functions.scoring import band_label, default_score
from logtide.operators.codec import decode_events
from logtide.schema import DOUBLE_METRICS, ENRICHED_COLUMNS, INT_METRICS

TEXT_FIELDS = ("event_id", "event_type", "service_name", "severity", "message")


def normalize_events(df: DataFrame) -> DataFrame:
    """Type the event time as a UTC instant; invalid or missing text gives NULL."""
    return df.withColumn("timestamp", parse_event_time(F.col("timestamp")))


def stamp_processing_time(df: DataFrame, now: dt.datetime | str | None = None,
                          column: str = "processing_time") -> DataFrame:
    """Add the processing time: ``now`` when given, else the batch's clock.

    ``current_timestamp()`` is fixed once per query (per micro-batch on a stream),
    so every row of one batch gets the same instant.
    """
    if now is None:
        value = F.current_timestamp()
    elif isinstance(now, dt.datetime):
        value = F.lit(now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    else:
        value = parse_event_time(F.lit(str(now)))
    return df.withColumn(column, value)


METRIC_KEYS = ("cpu_usage", "memory_usage_mb", "disk_io_rate", "network_latency_ms", "user_id")


def metric_value(details: Column, name: str) -> Column:
    """One metric read from a details map: typed, NULL when missing or malformed."""
    return parse_metric(F.try_element_at(details, F.lit(name)), name)


def parse_metric(raw: Column, name: str) -> Column:
    """A metric's text typed as that metric: double, 32-bit integer or text."""
    if name in DOUBLE_METRICS:
        return parse_double(raw)
    if name in INT_METRICS:
        return parse_int(raw)
    return raw


def metric_columns(details: Column) -> list[Column]:
    """The five metric columns read from a details map."""
    return [metric_value(details, name).alias(name) for name in METRIC_KEYS]


def extract_metrics(df: DataFrame, details_col: str = "details", keep_details: bool = False) -> DataFrame:
    """Promote cpu_usage, memory_usage_mb, disk_io_rate, network_latency_ms and user_id.

    Doubles accept decimal text and 'NaN'; integers take the integer part of
    ``[+-]digits[.digits]`` within the 32-bit range; user_id is kept as text,
    leading zeros and spaces included.  No value raises.
    """
    # Map lookups first, in their own projection; parsing reads those columns.
    raw = df.select("*", *[F.try_element_at(F.col(details_col), F.lit(k)).alias(f"_raw_{k}") for k in METRIC_KEYS])
    parsed = [parse_metric(F.col(f"_raw_{k}"), k).alias(k) for k in METRIC_KEYS]
    out = raw.select(*df.columns, *parsed)
    return out if keep_details else out.drop(details_col)


def score_events(df: DataFrame, scorer: Column | None = None, low: float = 0.5, high: float = 0.7) -> DataFrame:
    """Replace ai_score and ai_category; the default scorer is the hand-set rule."""
    score = default_score(F.col("severity"), F.col("cpu_usage")) if scorer is None else scorer
    return df.withColumn("ai_score", score).withColumn("ai_category", band_label(F.col("ai_score"), low, high))


def enrich_payloads(messages: DataFrame, now=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic messages to scored enriched events: decode, type, stamp, extract, score.

    Every message yields one row; NULL or malformed payloads give NULL payload and
    metric columns and are still scored (0.1, NORMAL).  ``keep`` names message
    columns (such as partition and offset) to carry in front.
    """
    decoded = decode_events(messages, keep=list(keep))
    typed = stamp_processing_time(normalize_events(decoded), now)
    enriched = score_events(extract_metrics(typed))
    return enriched.select(*keep, *ENRICHED_COLUMNS)
