"""Corpus jobs of (spark, tables_dir): each reads whole tables of the folder and returns one operator's result."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import (bpe_codec, collocations, fingerprints, jaccard_join, main_text, manifest, neighbours, packing, run_length_dedup,
                         substring_dedup, token_counts, toxicity)

#: Rows per Arrow batch.  Texts are long, and a Python worker holds a whole batch of them.
BATCH_ROWS = 2000
#: Texts scored at least this high are called toxic.
TOXIC_FROM = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder; also sets the session's Arrow batches to a size that suits long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out():
    """One labelled row in four, by a checksum of its id, never trains a model."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    labels = table(spark, tables_dir, "labels").where(~held_out())
    return toxicity.train_toxicity(table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document's toxicity and says which rows the classifier never saw."""
    documents = table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    scored = toxicity.with_toxicity(documents, toxicity_model(spark, tables_dir), into="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document with the word vocabulary, decodes it again and returns digests of both."""
    return bpe_codec.token_digests(table(spark, tables_dir, "documents"), word_vocabulary_path())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts every document's tokens and marks those over a context of 2,048."""
    return token_counts.token_budget(table(spark, tables_dir, "documents"), word_vocabulary_path())


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints every document and compares it with an edited copy and with the next document."""
    return fingerprints.compare_with_edits(table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, out of all embeddings."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents whose texts are linked by a five-word-shingle similarity of 0.8 or more."""
    return jaccard_join.similarity_classes(table(spark, tables_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes every word of a passage of 35 words that occurs more than once in the corpus."""
    cut = substring_dedup.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return cut.drop("kept_text")


def earlier_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes every byte of a 100-byte string that already occurred earlier in the corpus."""
    return run_length_dedup.remove_earlier_strings(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into training sequences of 1,024 to 8,192 tokens."""
    counted = token_counts.with_token_counts(table(spark, tables_dir, "documents").select("doc_id", "text"), word_vocabulary_path())
    return packing.pack_documents(counted)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def proved_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds a manifest of all documents, one tree per source, and proves every row against it.

    One row in five, by a checksum of its id, is checked with its text in lower case, which the proof must reject
    unless the text had no capitals.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", "source", manifest.row_digest(columns).alias("digest"), F.when(changed, manifest.row_digest(columns, text=lowered)).alias("claimed"))
    built = manifest.build_manifest(rows, shared_folder(spark), "source", ["doc_id"], "digest")
    return manifest.prove_rows(built, "claimed").drop("source", "digest", "claimed")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracts the article of every web page, without menus, adverts and other parts around it."""
    pages = main_text.with_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"), into="text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases, with exact counts over all documents."""
    return collocations.mine_phrases(table(spark, tables_dir, "documents"), shared_folder(spark))
