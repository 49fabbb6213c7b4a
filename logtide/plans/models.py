"""Model jobs over the cold archive: metric-profile clusters and an event classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import models
from logtide.plans.tables import archive_events, topic_stream, utc
from logtide.sources.sizing import run_dir
from logtide.streaming import labelling
from logtide.streaming.runner import available_now

# Stored labels before this processing time came from a random placeholder.
MODEL_LABELS_SINCE = utc(2026, 10, 10)


def metric_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Typical and outlying metric profiles per service in the archive."""
    return models.metric_profile_clusters(archive_events(spark, tables_dir), k=k)


def train_event_classifier(spark: SparkSession, tables_dir: str, since=MODEL_LABELS_SINCE,
                           model_path: str | None = None) -> DataFrame:
    """Train the event classifier on archive rows labelled by the model in service,
    save the fitted pipeline (under the shared folder unless ``model_path`` is given)
    and return the held-out evaluation report."""
    rows = archive_events(spark, tables_dir).where(F.col("processing_time") >= F.lit(since))
    model, report = models.train_event_classifier(rows)
    model.write().overwrite().save(model_path or f"{run_dir(spark, 'event-classifier')}/model")
    return report


def stream_model_labels(spark: SparkSession, tables_dir: str, start=utc(2026, 10, 10), end=utc(2026, 10, 25)) -> DataFrame:
    """The topic stream, labelled by a model trained on the archive rows processed from ``start`` to before ``end``.

    The model, and a report of its quality on later archive rows, are saved in the run's folder.
    """
    root = run_dir(spark, "model-labels")
    history = archive_events(spark, tables_dir)
    trained = (F.col("processing_time") >= F.lit(start)) & (F.col("processing_time") < F.lit(end))
    models.fit_balanced_classifier(history.where(trained)).write().save(f"{root}/model")
    labelling.label_quality(history.where(F.col("processing_time") >= F.lit(end)), f"{root}/model").write.parquet(f"{root}/quality")
    labelling.start_labels(topic_stream(spark, tables_dir), f"{root}/model", f"{root}/labels", f"{root}/ckpt", available_now()).awaitTermination()
    return spark.read.schema(labelling.LABELS).parquet(f"{root}/labels")
