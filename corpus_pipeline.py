"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import jaccard_join, jobs, packing, run_length_dedup, token_counts, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that the toxicity classifier rejects."""
    scored = toxicity.with_toxicity(docs, jobs.toxicity_model(spark, tables_dir), into="toxicity_score")
    return scored.where(F.col("toxicity_score") < jobs.TOXIC_FROM).drop("toxicity_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of equal or near-equal texts: the one with the smallest doc_id."""
    return jaccard_join.one_per_class(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts out every byte of a 100-byte string that occurred earlier; a document with nothing left goes."""
    return run_length_dedup.without_earlier_strings(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs what is left into sequences of several lengths."""
    return packing.pack_documents(token_counts.with_token_counts(docs.select("doc_id", "text"), jobs.word_vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's output is written to the shared folder first."""
    docs = jobs.table(spark, tables_dir, "documents")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
