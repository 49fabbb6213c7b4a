"""Labels from a saved model for the events of the topic stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.enrich import enrich_payloads
from logtide.operators.models import classification_report, label_with_classifier

LABELS = "partition int, offset long, event_id string, ai_category string"


def start_labels(messages: DataFrame, model: str, output: str, checkpoint: str, trigger: dict | None = None):
    """Start a query that writes the saved model's label of every message, malformed ones included.

    A label follows from the payload alone, so it does not depend on the batch.  A restart may name a newer model.
    """
    events = enrich_payloads(messages, keep=("partition", "offset"))
    labels = label_with_classifier(events, PipelineModel.load(model)).select("partition", "offset", "event_id", "ai_category")
    writer = labels.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(**trigger) if trigger else writer).start(output)


def label_quality(events: DataFrame, model: str) -> DataFrame:
    """How the saved model does on events with stored labels: precision, recall and F1 of each label, and accuracy."""
    stored = events.where(F.col("ai_category").isNotNull()).withColumn("stored_label", F.col("ai_category"))
    return classification_report(label_with_classifier(stored, PipelineModel.load(model)), "stored_label", "ai_category")
