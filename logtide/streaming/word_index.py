"""A word index of the hot tier, extended as events stream in, and full-text search through it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.text import lower_words
from logtide.operators.selection import search_events
from logtide.streaming import monitors

KEYS = ["word", "event_id"]


def event_words(events: DataFrame) -> DataFrame:
    """One row per word and event_id; events without a message or an id have none."""
    words = F.explode(F.array_distinct(lower_words(F.col("message")))).alias("word")
    return events.where("event_id IS NOT NULL").select(words, "event_id").distinct()


def start_word_index(events: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, consolidate_every: int = 50):
    """Start a query that adds the words of each batch of events to the index under ``root``.

    A repeated batch replaces its part.  Now and then the parts are folded into one.
    """
    return monitors.start_count_log(events, event_words, root, checkpoint, KEYS, trigger, consolidate_every, sort_by=KEYS)


def read_word_index(spark: SparkSession, root: str) -> DataFrame:
    return monitors.read_count_log(spark, root, KEYS)


def search_index(events: DataFrame, index: DataFrame, terms: Iterable[str]) -> DataFrame:
    """The rows that ``search_events`` finds, reading only the messages of events that the index names.

    The messages found are checked again, as an id may stand for several, each with some of the terms.  Events without
    an id are not in the index, so their messages are searched themselves.
    """
    terms = sorted({t.lower() for t in terms})
    if not terms:
        return events
    named = (index.where(F.col("word").isin(terms)).groupBy("event_id").agg(F.count("*").alias("n")).where(F.col("n") == len(terms)))
    found = events.join(named.select("event_id"), "event_id", "left_semi").select(*events.columns)
    return search_events(found.unionByName(events.where("event_id IS NULL")), terms)
