"""Learned models over enriched events, with Spark ML.

Both models train on the cluster (Spark ML estimators run distributed) and
report their results as DataFrames; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.schema import AI_CATEGORIES, NUMERIC_METRICS


def _metric_inputs(df: DataFrame) -> DataFrame:
    """Metrics as doubles, NaN turned into NULL so the imputer fills both."""
    cols = [F.when(~F.isnan(F.col(m).cast("double")), F.col(m).cast("double")).alias(f"_{m}")
            for m in NUMERIC_METRICS]
    return df.select("*", *cols)


def metric_profile_clusters(df: DataFrame, k: int = 4, seed: int = 42, outlier_share: float = 0.05) -> DataFrame:
    """Cluster events by their metric profile (k-means on standardised metrics).

    Events with at least one usable metric take part; a missing metric is filled
    with its median.  One row per (service_name, cluster): events, mean of each
    metric, the cluster's share of the service's events and of all events, and
    ``outlying`` when the cluster holds less than ``outlier_share`` of all events.
    """
    inputs = _metric_inputs(df)
    present = None
    for m in NUMERIC_METRICS:
        c = F.col(f"_{m}").isNotNull()
        present = c if present is None else present | c
    rows = inputs.where(present)
    raw = [f"_{m}" for m in NUMERIC_METRICS]
    filled = [f"{c}_f" for c in raw]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=raw, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="_vec"),
        StandardScaler(inputCol="_vec", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster"),
    ])
    assigned = pipeline.fit(rows).transform(rows)
    per = (assigned.groupBy("service_name", "cluster")
           .agg(F.count(F.lit(1)).alias("events"),
                *[F.avg(f"_{m}").alias(f"mean_{m}") for m in NUMERIC_METRICS]))
    service_total = F.sum("events").over(Window.partitionBy("service_name"))
    cluster_total = F.sum("events").over(Window.partitionBy("cluster"))
    grand_total = F.sum("events").over(Window.partitionBy())
    return (per.withColumn("share_of_service", F.col("events") / service_total)
            .withColumn("cluster_share", cluster_total / grand_total)
            .withColumn("outlying", F.col("cluster_share") < F.lit(outlier_share)))


def _classifier_pipeline(seed: int, **forest: str) -> Pipeline:
    raw = [f"_{m}" for m in NUMERIC_METRICS]
    filled = [f"{c}_f" for c in raw]
    return Pipeline(stages=[
        StringIndexer(inputCols=["_severity", "_event_type"], outputCols=["_sev_i", "_type_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_sev_i", "_type_i"], outputCols=["_sev_v", "_type_v"], handleInvalid="keep"),
        Imputer(inputCols=raw, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=["_sev_v", "_type_v", "_msg_len", *filled], outputCol="_features"),
        StringIndexer(inputCol="ai_category", outputCol="_label", stringOrderType="alphabetAsc"),
        RandomForestClassifier(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                               numTrees=40, maxDepth=8, seed=seed, **forest),
    ])


def _classifier_inputs(df: DataFrame) -> DataFrame:
    return (_metric_inputs(df)
            .withColumn("_severity", F.coalesce(F.col("severity"), F.lit("<null>")))
            .withColumn("_event_type", F.coalesce(F.col("event_type"), F.lit("<null>")))
            .withColumn("_msg_len", F.coalesce(F.length("message"), F.lit(0)).cast("double")))


def train_event_classifier(df: DataFrame, seed: int = 7, test_share: float = 0.2):
    """Train a random forest that labels events NORMAL, ANOMALY or CRITICAL_ANOMALY.

    Features: severity and event type (one-hot), message length and the four
    metrics (median-filled).  Targets are the labels stored by the model in
    service.  Returns ``(model, report)``: the fitted pipeline, and per label the
    held-out rows, precision, recall and F1 plus the overall held-out accuracy.
    All copies of an event are on the same side of the split.
    """
    labelled = _classifier_inputs(df.where(F.col("ai_category").isin(*AI_CATEGORIES)))
    event = F.coalesce(F.col("event_id"), F.col("message"), F.lit(""))
    held_out = F.pmod(F.xxhash64(event, F.lit(seed)), F.lit(1000)) < round(1000 * test_share)
    train, test = labelled.where(~held_out), labelled.where(held_out)
    model = _classifier_pipeline(seed).fit(train)
    labels = model.stages[4].labels
    predicted = model.transform(test).withColumn(
        "predicted", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("_pred").cast("int") + 1))
    return model, classification_report(predicted, "ai_category", "predicted")


def balanced_inputs(df: DataFrame) -> DataFrame:
    """All labelled rows as classifier inputs, with a _weight that gives each label the same total."""
    labelled = _classifier_inputs(df.where(F.col("ai_category").isin(*AI_CATEGORIES)))
    sizes = labelled.groupBy("ai_category").agg((1 / F.count("*")).alias("_share"))
    largest = F.max("_share").over(Window.partitionBy())  # over one row for each label
    weights = sizes.select("ai_category", (F.col("_share") / largest).alias("_weight"))
    # Rows stay where they are: dealt by label, one task would get all rows of the commonest.
    return labelled.join(F.broadcast(weights), "ai_category")


def fit_balanced_classifier(df: DataFrame, seed: int = 7) -> PipelineModel:
    """The same forest fitted on all labelled rows, each label with the same total weight, so that rare labels count too."""
    return _classifier_pipeline(seed, weightCol="_weight").fit(balanced_inputs(df))


def label_with_classifier(df: DataFrame, model) -> DataFrame:
    """Replace ai_category with the label a trained classifier predicts; other columns unchanged."""
    labels = model.stages[4].labels
    predicted = model.transform(_classifier_inputs(df))
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("_pred").cast("int") + 1)
    return predicted.withColumn("ai_category", label).select(*df.columns)


def classification_report(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Per label: held-out rows, precision, recall and F1, and overall accuracy."""
    pairs = df.groupBy(truth, predicted).agg(F.count(F.lit(1)).alias("_n"))
    hits = pairs.where(F.col(truth) == F.col(predicted)).select(F.col(truth).alias("label"), F.col("_n").alias("_tp"))
    actual = pairs.groupBy(F.col(truth).alias("label")).agg(F.sum("_n").alias("test_rows"))
    guessed = pairs.groupBy(F.col(predicted).alias("label")).agg(F.sum("_n").alias("_guessed"))
    per = actual.join(guessed, "label", "full_outer").join(hits, "label", "left").fillna(0, ["_tp", "_guessed",
                                                                                              "test_rows"])
    precision = F.when(F.col("_guessed") > 0, F.col("_tp") / F.col("_guessed"))
    recall = F.when(F.col("test_rows") > 0, F.col("_tp") / F.col("test_rows"))
    out = per.select("label", F.col("test_rows").cast("long"), precision.alias("precision"), recall.alias("recall"))
    out = out.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    accuracy = F.sum("_tp").over(Window.partitionBy()) / F.sum("test_rows").over(Window.partitionBy())
    return out.join(per.select("label", "_tp"), "label").withColumn("accuracy", accuracy).drop("_tp")
