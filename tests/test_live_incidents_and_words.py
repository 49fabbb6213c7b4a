"""Live incidents and the word index against the stated rules in plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import os
import re

import pandas as pd
import pytest

from logtide.operators.codec import decode_events
from logtide.operators.enrich import normalize_events
from logtide.operators.selection import search_events
from logtide.plans import tiers, topic
from logtide.plans.tables import hot_events, topic_messages
from logtide.schema import ENRICHED_SCHEMA
from logtide.streaming import word_index
from tests.helpers import assert_same_rows

QUIET, LATE = dt.timedelta(minutes=5), dt.timedelta(minutes=10)


def incidents(messages) -> set[tuple]:
    """(service, start, end, alerts, critical) of a batch table of messages."""
    rows = normalize_events(decode_events(messages.withColumnRenamed("timestamp", "at"), keep=["at"])).collect()
    alerts = collections.defaultdict(list)
    for r in rows:
        if r.severity in ("CRITICAL", "ERROR") and r.timestamp is not None and r.service_name is not None and r["at"] - r.timestamp <= LATE:
            alerts[r.service_name].append((r.timestamp, r.severity == "CRITICAL"))
    out = []
    for service, own in alerts.items():
        last = None
        for at, critical in sorted(own):
            if last is None or at - last > QUIET:
                out.append([service, at, at, 0, 0])
            out[-1][2:] = [at, out[-1][3] + 1, out[-1][4] + critical]
            last = at
    return {tuple(i) for i in out}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_incidents(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = topic.stream_incidents(spark, tables).collect()
    assert {tuple(r) for r in got} == incidents(topic_messages(spark, tables)) and len(got) == len({tuple(r) for r in got}) > 50


def words(message: str) -> set[str]:
    return {w for w in re.split(r"[^\w]|_", message.lower()) if w}


def test_word_index_over_batches(spark, data_root, tmp_path):
    for folder in ("sf0.01", "odd"):
        events = hot_events(spark, os.path.join(data_root, folder))
        got = tiers.index_event_words(spark, os.path.join(data_root, folder)).collect()
        want = {(w, r.event_id) for r in events.select("event_id", "message").collect() if r.event_id is not None and r.message for w in words(r.message)}
        assert {tuple(r) for r in got} == want and len(got) == len(want)
    for i in range(5):  # several batches, folded on the way, with a restart
        events.where(f"pmod(xxhash64(event_id, processing_time), 5) = {i}").coalesce(1).write.parquet(str(tmp_path / f"hot/{i}"))
        stream = (spark.readStream.schema(ENRICHED_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(tmp_path / "hot")))
        if i in (2, 4):
            word_index.start_word_index(stream, str(tmp_path / "index"), str(tmp_path / "ckpt"), {"availableNow": True}, consolidate_every=2).awaitTermination()
    index = word_index.read_word_index(spark, str(tmp_path / "index"))
    assert {tuple(r) for r in index.collect()} == want
    for terms in (["failed", "TimeoutError"], ["service"], ["nosuchword"], []):
        assert_same_rows(word_index.search_index(events, index, terms).collect(), search_events(events, terms).collect(), str(terms))
