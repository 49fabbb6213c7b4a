"""Restoring a lost hot tier, checked against the stated rule in plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logtide.operators.enrich import enrich_payloads
from logtide.plans import tiers
from logtide.plans.tables import archive_events, sink_offsets, topic_messages, utc
from logtide.schema import ENRICHED_COLUMNS, TOPIC_SCHEMA
from logtide.sources.tiers import read_hot_tier
from logtide.streaming import restore

NO_CLOCK = [c for c in ENRICHED_COLUMNS if c != "processing_time"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restored_tier(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    since = dt.datetime(2026, 10, 15)
    saved = {r.partition: r.next_offset for r in sink_offsets(spark, tables).collect() if r.sink == "cold_tier"}
    messages = enrich_payloads(topic_messages(spark, tables).withColumnRenamed("timestamp", "at"), keep=("at", "partition", "offset")).collect()
    rows = [((1, m["at"], m.partition, m.offset), m) for m in messages if m.offset >= saved.get(m.partition, 0)]
    rows += [((0, a.processing_time, -1 if a.ai_score is None else a.ai_score, 0), a) for a in archive_events(spark, tables).collect() if a.processing_time >= since]
    latest, want, ties = {}, collections.Counter(), set()
    for order, row in rows:
        content = repr([row[c] for c in NO_CLOCK])
        if row.event_id is None:
            want[content] += 1
        elif row.event_id not in latest or latest[row.event_id][0] < order:
            latest[row.event_id] = (order, content)
        elif latest[row.event_id][0] == order and latest[row.event_id][1] != content:
            ties.add(row.event_id)
    want.update(content for _, content in latest.values())
    restored = tiers.restore_hot_tier(spark, tables)
    assert restored.columns == ENRICHED_COLUMNS
    got = collections.Counter(repr([r[c] for c in NO_CLOCK]) for r in restored.collect())
    assert sum(got.values()) == sum(want.values())
    assert sum((got - want).values()) <= len(ties)


def test_stream_goes_on_behind_the_restored_messages(spark, sf001, tmp_path):
    """The topic grows after the restore; afterwards each message is in the tier once."""
    messages, target = topic_messages(spark, sf001), str(tmp_path / "hot")
    early = messages.where("offset < 300")
    early.write.parquet(str(tmp_path / "topic/early"))
    args = (archive_events(spark, sf001), early, sink_offsets(spark, sf001), target, str(tmp_path / "positions"), utc(2026, 10, 15))
    restore.restore_hot_tier(*args)
    restore.restore_hot_tier(args[0], messages, *args[2:])  # a rerun changes nothing, though more messages are there
    before = read_hot_tier(spark, target).count()
    late = messages.where("offset >= 300")
    late.write.parquet(str(tmp_path / "topic/late"))
    positions = spark.read.parquet(str(tmp_path / "positions"))
    assert {r.next_offset for r in positions.collect()} == {300}
    spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(str(tmp_path / "topic")).write.parquet(str(tmp_path / "whole"))
    for _ in range(2):
        restore.resume_hot_tier(positions, str(tmp_path / "whole"), target, str(tmp_path / "ckpt"), "parquet", {"availableNow": True}).awaitTermination()
    unkeyed = enrich_payloads(late).where(F.col("event_id").isNull()).count()
    keyed = (read_hot_tier(spark, target).where("event_id IS NOT NULL").count())
    ids = restore.restored_events(args[0], restore.unarchived_messages(early, args[2]).unionByName(late), utc(2026, 10, 15)).where("event_id IS NOT NULL")
    assert keyed == ids.count()
    assert read_hot_tier(spark, target).count() - keyed == before - _keyed(spark, args) + unkeyed


def _keyed(spark, args) -> int:
    events = restore.restored_events(args[0], restore.unarchived_messages(args[1], args[2]), utc(2026, 10, 15))
    return events.where("event_id IS NOT NULL").count()
