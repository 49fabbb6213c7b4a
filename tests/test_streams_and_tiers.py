"""Streams equal their batch counterparts; written tiers read back as specified."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logtide.operators import aggregates, codec, dedupe, enrich, scoring
from logtide.plans import dashboard, tiers, topic
from logtide.plans.tables import archive_events, hot_events, topic_messages
from logtide.schema import ENRICHED_COLUMNS
from logtide.streaming import dedupe as stream_dedupe
from tests.helpers import assert_same_rows

NO_CLOCK = [c for c in ENRICHED_COLUMNS if c != "processing_time"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_read_event_stream_returns_every_message(spark, sf001):
    expected = topic_messages(spark, sf001).select("partition", "offset", "value").collect()
    assert_same_rows(topic.read_event_stream(spark, sf001).collect(), expected, "read_event_stream")


def test_latest_offsets_skip_existing_messages(spark, sf001):
    assert topic.read_event_stream(spark, sf001, starting_offsets="latest").count() == 0


def test_enrich_to_tiers_equals_batch_enrichment(spark, small):
    streamed = topic.enrich_to_tiers(spark, small).select(*NO_CLOCK)
    batch = enrich.enrich_payloads(topic_messages(spark, small)).select(*NO_CLOCK)
    # The archive reads an empty service_name back as NULL.
    batch = batch.withColumn("service_name", F.when(F.col("service_name") != "", F.col("service_name")))
    assert_same_rows(streamed.collect(), batch.collect(), "enrich_to_tiers")


def test_stream_health_counters_equal_batch(spark, sf001):
    batch = enrich.enrich_payloads(topic_messages(spark, sf001)).groupBy("service_name").agg(
        *aggregates.health_counts())
    assert_same_rows(topic.stream_health_counters(spark, sf001).collect(), batch.collect(), "health")


def test_stream_events_per_minute_equals_batch(spark, sf001):
    msgs = topic_messages(spark, sf001).withColumnRenamed("timestamp", "_broker_ts")
    typed = enrich.normalize_events(codec.decode_events(msgs, keep=["_broker_ts"]))
    on_time = typed.where(F.col("timestamp").isNotNull()
                          & (F.unix_micros("_broker_ts") - F.unix_micros("timestamp") <= 600_000_000))
    batch = (on_time.groupBy(F.date_trunc("minute", "timestamp").alias("minute"), "event_type")
             .agg(F.count(F.lit(1)).alias("events")))
    assert_same_rows(topic.stream_events_per_minute(spark, sf001).collect(), batch.collect(), "per minute")


def test_stream_dedupe_equals_batch_rule(spark, sf001):
    msgs = topic_messages(spark, sf001).select("partition", "offset", F.col("timestamp").alias("_broker_ts"), "value")
    decoded = codec.decode_events(msgs, keep=["partition", "offset", "_broker_ts"])
    batch = stream_dedupe.batch_dedupe(decoded)
    assert_same_rows(topic.stream_dedupe_events(spark, sf001).collect(), batch.collect(), "dedupe")


def test_baseline_stream_scores_equal_batch(spark, sf001):
    from logtide.plans.archive import fit_service_baseline
    events = enrich.enrich_payloads(topic_messages(spark, sf001), keep=("partition", "offset"))
    batch = scoring.baseline_scorer(events, fit_service_baseline(spark, sf001))
    cols = ["partition", "offset", "event_id", "service_name", "ai_score", "ai_category"]
    assert_same_rows(topic.baseline_stream_scores(spark, sf001).select(*cols).collect(),
                     batch.select(*cols).collect(), "baseline stream")


def test_live_snapshot_equals_dashboard_view(spark, sf001):
    assert_same_rows(tiers.live_latest_events(spark, sf001).collect(),
                     dashboard.dashboard_view(spark, sf001).collect(), "live view")


def test_hot_tier_keeps_latest_copy_per_id(spark, sf001):
    back = tiers.write_hot_tier(spark, sf001)
    stored = hot_events(spark, sf001)
    latest = dedupe.keep_latest(stored, keep_null_keys=True)
    key = ["event_id", "processing_time"]
    assert_same_rows(back.select(*key).collect(), latest.select(*key).collect(), "hot tier")
    assert back.where(F.col("event_id").isNull()).count() == stored.where(F.col("event_id").isNull()).count()


def test_cold_tier_round_trip(spark, small):
    back = tiers.write_cold_tier(spark, small)
    stored = hot_events(spark, small).withColumn(
        "service_name", F.when(F.col("service_name") != "", F.col("service_name")))
    assert back.columns == ENRICHED_COLUMNS
    assert_same_rows(back.collect(), stored.collect(), "cold tier")


def test_archive_by_date_round_trip(spark, small):
    back = tiers.archive_by_date(spark, small)
    src = archive_events(spark, small).withColumn("event_date", F.to_date("timestamp"))
    assert_same_rows(back.collect(), src.collect(), "archive by date")


def test_stream_tier_write_by_date_round_trip(spark, small):
    back = tiers.stream_tier_write_by_date(spark, small)
    src = hot_events(spark, small).withColumn(
        "service_name", F.when(F.col("service_name") != "", F.col("service_name"))).withColumn(
        "event_date", F.to_date("timestamp"))
    assert_same_rows(back.collect(), src.collect(), "stream by date")


def test_publish_events_round_trip(spark, sf001):
    sent = topic_messages(spark, sf001).where(F.col("value").isNotNull()).select("value")
    assert_same_rows(topic.publish_events(spark, sf001).collect(), sent.collect(), "publish")


def _split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files, cut along ``order_col`` so later files hold later rows."""
    from pyspark.sql import Window
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")


def _dedupe_waves(spark, folder, waves, schema):
    """Land each wave of messages as a file and run the query to its end after it; the checkpoint carries over."""
    partitions = sorted({r.partition for wave in waves for r in wave.select("partition").distinct().collect()})
    states = []
    for i, wave in enumerate(waves):
        wave.coalesce(1).write.parquet(f"{folder}/topic/wave{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/topic")
        query = stream_dedupe.start_dedupe([stream.where(F.col("partition") == p) for p in partitions], f"{folder}/out", f"{folder}/ckpt",
                                           trigger={"availableNow": True})
        query.awaitTermination()
        states.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    return stream_dedupe.read_kept(spark, f"{folder}/out"), states


def test_dedupe_over_waves_and_restarts(spark, sf001, tmp_path):
    from logtide.schema import TOPIC_SCHEMA
    messages = topic_messages(spark, sf001)
    # Partitions run apart: half of them bring all their messages first.
    waves = [messages.where("partition % 2 = 0"), messages.where("partition % 2 = 1")]
    got, _ = _dedupe_waves(spark, str(tmp_path), waves, TOPIC_SCHEMA)
    renamed = messages.select("partition", "offset", F.col("timestamp").alias("_broker_ts"), "value")
    batch = stream_dedupe.batch_dedupe(codec.decode_events(renamed, keep=["partition", "offset", "_broker_ts"]))
    assert_same_rows(got.collect(), batch.collect(), "dedupe over two waves")


def test_an_earlier_copy_from_a_slow_partition_takes_back_the_later_one(spark, tmp_path):
    from logtide.schema import TOPIC_SCHEMA

    def wave(*rows):
        """Made-up messages: partition, offset, broker time, event id."""
        made = [(None, None if e is None else bytearray(f'{{"event_id":"{e}"}}'.encode()), "monitoring_logs", p, o, dt.datetime.fromisoformat(f"2026-10-01 {t}+00:00"), 1)
                for p, o, t, e in rows]
        return spark.createDataFrame(made, TOPIC_SCHEMA)

    waves = [wave((0, 0, "12:30:00", "a"), (0, 1, "12:31:00", None), (0, 2, "15:00:00", "b")),
             wave((1, 0, "12:00:00", "a"), (1, 1, "12:05:00", "c"), (1, 2, "13:05:00", "c"), (1, 3, "14:05:01", "c")),
             wave((0, 3, "20:00:00", "d"), (1, 4, "20:00:00", "e")),
             wave((0, 4, "20:00:00", "d"), (1, 5, "20:30:00", "a"))]
    got, states = _dedupe_waves(spark, str(tmp_path), waves, TOPIC_SCHEMA)
    assert {(r.partition, r.offset) for r in got.collect()} == {(1, 0), (0, 1), (0, 2), (1, 1), (1, 3), (0, 3), (1, 4), (1, 5)}
    assert states[0] >= 2 and states[2] <= 2  # a, b and c are released once both partitions are an hour past them


def test_copies_close_together_share_one_row_of_state(spark, tmp_path):
    from logtide.schema import TOPIC_SCHEMA
    noon = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)
    made = [(None, bytearray(b'{"event_id":"a"}'), "monitoring_logs", 0, i, noon + dt.timedelta(seconds=i), 1) for i in range(300)]  # made-up messages
    got, states = _dedupe_waves(spark, str(tmp_path), [spark.createDataFrame(made, TOPIC_SCHEMA)], TOPIC_SCHEMA)
    assert [tuple(r) for r in got.collect()] == [(0, 0, "a")] and states == [1]


def test_live_snapshot_over_out_of_order_batches(spark, sf001, tmp_path):
    from logtide.schema import DEFAULT_EVENT_TYPE_SELECTION, DEFAULT_SEVERITY_SELECTION, ENRICHED_SCHEMA
    from logtide.streaming.live import live_snapshot, read_snapshot
    folder = str(tmp_path / "hot")
    # Newest rows first, so later batches bring older events that must not displace newer ones.
    _split_into_files(hot_events(spark, sf001), folder, 5, F.col("processing_time").desc())
    stream = (spark.readStream.schema(ENRICHED_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(folder))
    q = live_snapshot(stream, str(tmp_path / "snap"), str(tmp_path / "ckpt"), DEFAULT_SEVERITY_SELECTION, (),
                      DEFAULT_EVENT_TYPE_SELECTION, trigger={"availableNow": True})
    q.awaitTermination()
    assert_same_rows(read_snapshot(spark, str(tmp_path / "snap")).collect(),
                     dashboard.dashboard_view(spark, sf001).collect(), "live snapshot over 5 batches")


def test_cold_tier_rerun_with_saved_progress_adds_nothing(spark, small, tmp_path):
    from logtide.plans.tiers import hot_stream
    from logtide.sources import tiers as tier_io
    archive, ckpt = str(tmp_path / "archive"), str(tmp_path / "ckpt")
    for _ in range(2):
        q = tier_io.write_cold_tier(hot_stream(spark, small), archive, checkpoint=ckpt,
                                    trigger={"availableNow": True})
        q.awaitTermination()
    assert tier_io.read_cold_tier(spark, archive).count() == hot_events(spark, small).count()


def test_failing_sink_stops_both_and_raises(spark, small, tmp_path):
    from logtide.streaming.dual_tier import enrich_to_tiers
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("a file where the archive folder should be")
    with pytest.raises(Exception):
        enrich_to_tiers(spark, small, str(tmp_path / "hot"), str(blocker / "archive"), str(tmp_path / "ckpt"),
                        topic_format="parquet", starting_offsets="earliest", glob="topic_messages.parquet",
                        trigger={"availableNow": True})
    assert not any(q.isActive for q in spark.streams.active)


def test_route_alerts_written_per_route(spark, sf001):
    out = dashboard.route_alerts(spark, sf001)
    assert set(r.route for r in out.select("route").distinct().collect()) <= {"critical", "anomaly"}
    assert out.count() == scoring.route_alerts(hot_events(spark, sf001)).count()


def test_quarantine_and_good_messages_cover_the_topic(spark, sf001):
    good, bad = codec.split_payloads(topic_messages(spark, sf001))
    assert good.count() + bad.count() == topic_messages(spark, sf001).count()
    assert topic.quarantine_bad_payloads(spark, sf001).count() == bad.count()


def test_sink_failing_while_running_stops_the_other(spark, small, tmp_path):
    from logtide.streaming.dual_tier import enrich_to_tiers
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("a file where the hot tier folder should be")
    with pytest.raises(Exception):
        enrich_to_tiers(spark, small, str(blocker / "hot"), str(tmp_path / "cold"), str(tmp_path / "ckpt"),
                        topic_format="parquet", starting_offsets="earliest", glob="topic_messages.parquet",
                        trigger={"processingTime": "1 second"})
    assert not any(q.isActive for q in spark.streams.active)


@pytest.fixture(scope="module")
def foldered(spark, sf001, tmp_path_factory):
    """The stream jobs' tables stored as folders of several part files, the topic one partition after another."""
    root = tmp_path_factory.mktemp("tables")
    topic_messages(spark, sf001).repartitionByRange(5, "partition").write.parquet(str(root / "topic_messages.parquet"))
    for name in ("hot_events", "archive_events"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job", [
    topic.read_event_stream, topic.stream_events_per_minute, topic.stream_health_counters, topic.stream_alert_feed,
    topic.stream_dedupe_events, topic.baseline_stream_scores, tiers.write_hot_tier, tiers.write_cold_tier, tiers.live_latest_events])
def test_streams_read_tables_stored_as_folders(spark, sf001, foldered, job):
    whole, parts = job(spark, sf001).count(), job(spark, foldered).count()
    assert whole == parts > 0


def test_two_streams_into_one_hot_tier_both_arrive(spark, sf001, tmp_path):
    from logtide.schema import ENRICHED_SCHEMA
    from logtide.sources import tiers as tier_io
    stored = spark.read.parquet(f"{sf001}/hot_events.parquet").where("event_id IS NOT NULL")
    for half in (0, 1):
        stored.where(F.pmod(F.xxhash64("event_id"), F.lit(2)) == half).write.parquet(str(tmp_path / f"in{half}"))
        stream = spark.readStream.schema(ENRICHED_SCHEMA).parquet(str(tmp_path / f"in{half}"))
        tier_io.write_hot_tier(stream, str(tmp_path / "tier"), checkpoint=str(tmp_path / f"ckpt{half}"),
                               trigger={"availableNow": True}).awaitTermination()
    assert tier_io.read_hot_tier(spark, str(tmp_path / "tier")).count() == stored.select("event_id").distinct().count()


def test_dashboard_panels_match_the_single_panel_jobs(spark, sf001):
    panels = dashboard.dashboard_panels(spark, sf001)
    assert_same_rows(panels["kpis"].collect(), dashboard.dashboard_kpis(spark, sf001).collect(), "kpis")
    assert_same_rows(panels["minutes"].collect(), dashboard.dashboard_minutes(spark, sf001).collect(), "minutes")
    assert_same_rows(panels["timeline"].select("position").collect(),
                     dashboard.event_timeline(spark, sf001).select("position").collect(), "timeline")


def test_date_layout_range_read_prunes_partitions(spark, small, tmp_path):
    import datetime as dt
    from logtide.sources import tiers as tier_io
    path = str(tmp_path / "by_date")
    tier_io.archive_by_date(archive_events(spark, small), path)
    utc = dt.timezone.utc
    start, end = dt.datetime(2026, 10, 10, tzinfo=utc), dt.datetime(2026, 10, 17, tzinfo=utc)
    ranged = tier_io.read_cold_tier(spark, path, start, end, extra_fields=(("event_date", "date"),))
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan.split("PartitionFilters: ")[1].split("]")[0]
    expected = archive_events(spark, small).where(
        (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    assert_same_rows(ranged.drop("event_date").collect(), expected.collect(), "date range")
