"""Filters, full-text search, top-k and display order over enriched events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.text import lower_words


def _in(column: str, values: Iterable[str]) -> Column | None:
    values = list(values or ())
    return F.col(column).isin(values) if values else None


def filter_events(df: DataFrame, severities: Iterable[str] = (), services: Iterable[str] = (),
                  event_types: Iterable[str] = ()) -> DataFrame:
    """Keep rows passing every non-empty selection; an empty selection restricts nothing.

    Matching is exact and case-sensitive and NULL never passes.  Each selection
    becomes an ``IN`` predicate that reaches the Parquet scan.
    """
    out = df
    for column, values in (("severity", severities), ("service_name", services), ("event_type", event_types)):
        cond = _in(column, values)
        if cond is not None:
            out = out.where(cond)
    return out


def search_events(df: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Keep rows whose message holds every term as a whole word, ignoring case.

    Words are maximal runs of Unicode letters and digits; a NULL message never
    matches and an empty term list matches every row.
    """
    terms = [t.lower() for t in terms]
    if not terms:
        return df
    words = lower_words(F.col("message"))
    cond = None
    for t in terms:
        c = F.coalesce(F.array_contains(words, F.lit(t)), F.lit(False))
        cond = c if cond is None else cond & c
    return df.where(cond)


def newest_first() -> list[Column]:
    """Newest first: timestamp, then event_id (NULLs last), then processing_time."""
    return [F.col("timestamp").desc_nulls_last(), F.col("event_id").desc_nulls_last(),
            F.col("processing_time").desc_nulls_last()]


def oldest_first() -> list[Column]:
    """Oldest first, for display: timestamp, event_id (NULLs last), processing_time."""
    return [F.col("timestamp").asc_nulls_last(), F.col("event_id").asc_nulls_last(),
            F.col("processing_time").asc_nulls_last()]


def latest_events(df: DataFrame, n: int = 1000, rank_col: str | None = "rank") -> DataFrame:
    """The ``n`` newest rows with their 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject):
    each task keeps its own ``n`` best rows and only those reach the final merge.
    Ranking the at most ``n`` survivors needs no further shuffle of the input.
    """
    top = df.orderBy(*newest_first()).limit(n)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*newest_first())))


def latest_per_group(df: DataFrame, group: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` newest rows of every non-NULL ``group`` value, ranked 1..n.

    A ``row_number() <= n`` filter lets Spark insert a partial per-group limit
    before the shuffle, so even a service with most of the rows ships only ``n``
    rows per task.
    """
    w = Window.partitionBy(group).orderBy(*newest_first())
    return (df.where(F.col(group).isNotNull())
            .withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def event_timeline(df: DataFrame, position_col: str = "position") -> DataFrame:
    """Reorder a (bounded) result set oldest first and number the rows."""
    return df.withColumn(position_col, F.row_number().over(Window.orderBy(*oldest_first())))
