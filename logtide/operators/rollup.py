"""An hourly rollup of the archive that adds up: counts, and sketches of users and latencies.

A range of hours is answered from the rollup alone.  Counts are exact.  The estimated number of users is within 5%
almost always; the rank of a latency percentile is within 0.5% of the rows, and exact for up to a few hundred of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.timebuckets import floor_to

KEYS = ["service_name", "hour"]
#: Sizes of the sketches; they grow with what they hold up to these.
HLL_BITS = 12
KLL_K = 1000
#: How each sketch column adds up; the other columns are sums.
MERGES = {"users": F.hll_union_agg, "latency": lambda c: F.expr(f"kll_merge_agg_bigint({c})")}
PERCENTILES = {"latency_p50": 0.5, "latency_p95": 0.95, "latency_p99": 0.99}


def hourly_rollup(events: DataFrame) -> DataFrame:
    """Per service and UTC hour: events, errors (ERROR and CRITICAL), sketches of users and of network latencies.

    Events without a timestamp or service are left out.
    """
    placed = events.where(F.col("timestamp").isNotNull() & F.col("service_name").isNotNull())
    return placed.groupBy("service_name", floor_to(F.col("timestamp"), "hour").alias("hour")).agg(
        F.count("*").alias("events"), F.count_if(F.col("severity").isin("ERROR", "CRITICAL")).alias("errors"),
        F.hll_sketch_agg("user_id", F.lit(HLL_BITS)).alias("users"),
        F.expr(f"kll_sketch_agg_bigint(CAST(network_latency_ms AS BIGINT), {KLL_K})").alias("latency"))


def range_report(rollup: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per service, over the hours from ``start`` to before ``end``: events, errors, users and latency percentiles.

    The bounds are full hours.  Percentiles are NULL for a service without latencies.
    """
    for bound in (start, end):
        if (bound.minute, bound.second, bound.microsecond) != (0, 0, 0):
            raise ValueError("the range has to begin and end at a full hour")
    hours = rollup.where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    total = hours.groupBy("service_name").agg(F.sum("events").alias("events"), F.sum("errors").alias("errors"),
                                              *[merge(c).alias(c) for c, merge in MERGES.items()])
    latency = {name: F.expr(f"CASE WHEN kll_sketch_get_n_bigint(latency) > 0 THEN CAST(kll_sketch_get_quantile_bigint(latency, {q}D) AS INT) END").alias(name)
               for name, q in PERCENTILES.items()}
    return total.select("service_name", "events", "errors", F.hll_sketch_estimate("users").alias("users"), *latency.values())
