"""UTC time buckets computed from epoch microseconds, independent of the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}


def bucket_index(ts: Column, unit: str = "minute") -> Column:
    """Integer index of the UTC bucket holding ``ts``: floor(epoch / bucket length)."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS[unit])).cast("long")


def bucket_start(index: Column, unit: str = "minute") -> Column:
    """Start instant of the bucket with the given index."""
    return F.timestamp_micros(index * F.lit(_MICROS[unit]))


def floor_to(ts: Column, unit: str = "minute") -> Column:
    """Start of the UTC minute or hour holding ``ts``: a bucket is [start, start + length)."""
    return bucket_start(bucket_index(ts, unit), unit)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)
