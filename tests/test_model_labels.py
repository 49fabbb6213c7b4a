"""Labels from a saved model on the stream."""

from __future__ import annotations

from pyspark.sql import functions as F

from logtide.operators.models import balanced_inputs, fit_balanced_classifier
from logtide.plans import models
from logtide.plans.tables import archive_events, topic_messages, utc
from logtide.schema import AI_CATEGORIES
from logtide.streaming import labelling


def test_every_message_is_labelled_and_equal_payloads_alike(spark, sf001):
    labels = models.stream_model_labels(spark, sf001)
    messages = topic_messages(spark, sf001).select("partition", "offset", "value")
    assert labels.count() == messages.count() == labels.join(messages, ["partition", "offset"]).count()
    assert {r.ai_category for r in labels.select("ai_category").distinct().collect()} <= set(AI_CATEGORIES)
    per_payload = labels.join(messages, ["partition", "offset"]).groupBy("value").agg(F.count_distinct("ai_category").alias("n"))
    assert per_payload.where("n <> 1").isEmpty()


def test_model_beats_a_constant_answer_on_later_rows(spark, sf001, tmp_path):
    history = archive_events(spark, sf001)
    split = F.lit(utc(2026, 10, 25))
    fit_balanced_classifier(history.where((F.col("processing_time") >= F.lit(utc(2026, 10, 10))) & (F.col("processing_time") < split))).write().save(str(tmp_path / "m"))
    quality = labelling.label_quality(history.where(F.col("processing_time") >= split), str(tmp_path / "m")).where("test_rows > 0").collect()
    assert sum(r.recall for r in quality) / len(quality) > 1 / len(quality) + 0.1


def test_training_rows_are_not_dealt_by_label(spark, sf001):
    events = archive_events(spark, sf001).where(F.col("ai_category").isNotNull()).repartition(8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        rows = balanced_inputs(events)
        per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(per_task) == 8 and max(per_task) < sum(per_task) / 4
