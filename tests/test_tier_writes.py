"""Tiers that several streams and maintenance jobs share: nothing lost, nothing twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logtide.plans.tables import archive_events, hot_events, sink_offsets, topic_messages
from logtide.plans.tiers import hot_stream
from logtide.schema import ENRICHED_SCHEMA
from logtide.sources import tiers, writes
from logtide.streaming.dual_tier import resume_dual_tier
from logtide.streaming.runner import available_now
from tests.helpers import assert_same_rows

START, END = (dt.datetime(2026, 10, day, tzinfo=dt.timezone.utc) for day in (15, 25))


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def streamed_archive(spark, small, tmp_path):
    path = str(tmp_path / "archive")
    tiers.write_cold_tier(hot_stream(spark, small), path, checkpoint=str(tmp_path / "ckpt"),
                          trigger=available_now()).awaitTermination()
    return path


def test_backfill_of_a_streamed_archive_is_visible_and_runs_once(spark, small, streamed_archive):
    before = tiers.read_cold_tier(spark, streamed_archive).count()
    # Made up for the test: events that the archive lacks.
    messages = topic_messages(spark, small).withColumn(
        "value", F.encode(F.regexp_replace(F.decode("value", "UTF-8"), '"event_id": ?"', '"event_id":"new-'), "UTF-8"))
    added = tiers.backfill_cold_tier(spark, messages, streamed_archive, START, END)
    assert added.count() > 0
    assert tiers.read_cold_tier(spark, streamed_archive).count() == before + added.count()
    assert tiers.backfill_cold_tier(spark, messages, streamed_archive, START, END).count() == 0


def test_compaction_of_a_streamed_archive_keeps_rows_and_later_appends(spark, small, streamed_archive):
    rows = tiers.read_cold_tier(spark, streamed_archive).collect()
    extra = tiers.enriched(hot_events(spark, small).limit(5)).cache()

    def compact_while_rows_arrive(stored):
        writes.append(extra, streamed_archive, tiers.COLD_PARTITIONS)
        return stored

    writes.rewrite(spark, streamed_archive, ENRICHED_SCHEMA, compact_while_rows_arrive, tiers.COLD_PARTITIONS)
    assert tiers.read_cold_tier(spark, streamed_archive).count() == len(rows) + 5
    tiers.compact_cold_tier(spark, streamed_archive)
    tiers.compact_cold_tier(spark, streamed_archive, whole=True)
    back = tiers.read_cold_tier(spark, streamed_archive)
    assert back.count() == len(rows) + 5
    assert back.exceptAll(spark.createDataFrame(rows, ENRICHED_SCHEMA)).count() == 5
    assert len(writes.replaced_folders(spark, streamed_archive)) == 4


def test_the_slower_of_two_rewrites_fails_and_changes_nothing(spark, small, streamed_archive):
    count = tiers.read_cold_tier(spark, streamed_archive).count()

    def interrupted(stored):
        tiers.compact_cold_tier(spark, streamed_archive)
        return stored

    with pytest.raises(RuntimeError, match="another job"):
        writes.rewrite(spark, streamed_archive, ENRICHED_SCHEMA, interrupted, tiers.COLD_PARTITIONS)
    assert tiers.read_cold_tier(spark, streamed_archive).count() == count


def test_hot_tier_takes_two_streams_and_folds_them(spark, small, tmp_path):
    path = str(tmp_path / "hot")
    stored = hot_events(spark, small)
    for half in range(2):
        folder = str(tmp_path / f"half{half}")
        stored.where(F.pmod(F.hash("message"), F.lit(2)) == half).write.parquet(folder)
        tiers.write_hot_tier(spark.readStream.schema(ENRICHED_SCHEMA).parquet(folder), path,
                             checkpoint=str(tmp_path / f"ckpt{half}"), trigger=available_now()).awaitTermination()
    merged = tiers.read_hot_tier(spark, path)
    latest = stored.groupBy("event_id").agg(F.max("processing_time")).where("event_id IS NOT NULL")
    assert_same_rows(merged.where("event_id IS NOT NULL").select("event_id", "processing_time").collect(),
                     latest.collect(), "latest copies")
    assert merged.exceptAll(stored).count() == 0
    ids = merged.select("event_id").collect()
    tiers.compact_hot_tier(spark, path)
    assert_same_rows(tiers.read_hot_tier(spark, path).select("event_id").collect(), ids, "folded")


def test_a_repeated_write_or_change_set_adds_nothing(spark, small, tmp_path):
    path = str(tmp_path / "hot")
    unkeyed = hot_events(spark, small).limit(7).withColumn("event_id", F.lit(None).cast("string"))
    for _ in range(2):
        tiers.write_hot_tier(unkeyed, path, write_id="load")
        tiers.upsert_hot_tier(spark, unkeyed, path, change_id="changes")
    assert tiers.read_hot_tier(spark, path).count() == 14


def test_files_of_another_layout_are_read_but_not_added_to(spark, small, tmp_path):
    path = str(tmp_path / "plain")
    rows = archive_events(spark, small).limit(20)
    rows.write.partitionBy("service_name").parquet(path)
    assert tiers.read_cold_tier(spark, path).count() == 20
    with pytest.raises(ValueError, match="another layout"):
        tiers.write_cold_tier(rows, path)


def test_each_message_reaches_each_sink_once_across_a_stop(spark, small, tmp_path):
    topic_dir, root = str(tmp_path / "topic"), str(tmp_path)
    messages = topic_messages(spark, small)
    progress = sink_offsets(spark, small)
    early = F.col("timestamp") < F.lit(START)
    for part in (messages.where(early), messages.where(~early)):
        part.write.mode("append").parquet(topic_dir)
        done = resume_dual_tier(spark, topic_dir, progress, f"{root}/hot", f"{root}/cold", f"{root}/ckpt", "parquet",
                                available_now())
    saved = progress.select("sink", "partition", "next_offset")
    expected = (messages.crossJoin(spark.createDataFrame([("hot_tier",), ("cold_tier",)], "sink string"))
                .join(saved, ["sink", "partition"], "left").where("offset >= coalesce(next_offset, 0)"))
    keys = ["sink", "partition", "offset"]
    assert_same_rows(done.select(*keys).collect(), expected.select(*keys).collect(), "resumed messages")
    assert tiers.read_cold_tier(spark, f"{root}/cold").count() == expected.where("sink = 'cold_tier'").count()


def test_expiry_drops_old_rows_once_and_reports_them(spark, small, tmp_path):
    path = str(tmp_path / "hot")
    tiers.write_hot_tier(hot_events(spark, small), path)
    before = tiers.read_hot_tier(spark, path)
    cutoff = before.selectExpr("percentile_approx(processing_time, 0.5)").first()[0].replace(tzinfo=dt.timezone.utc)
    old = before.where(F.col("processing_time") < F.lit(cutoff)).count()
    report = tiers.expire_hot_tier(spark, path, cutoff).agg(F.sum("dropped"), F.sum("kept")).first()
    assert tuple(report) == (old, before.count() - old) and old > 0
    assert tiers.read_hot_tier(spark, path).count() == before.count() - old
    assert tiers.expire_hot_tier(spark, path, cutoff).agg(F.sum("dropped")).first()[0] == 0
