"""Document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once.  The top bits of the hash choose a bin and each
bin keeps its smallest hash.  An empty bin copies a full one, found by probing the bins in
an order of its own, so that the bins stay independent (optimal densification).  Only the
low bits of each bin are stored; comparing two fingerprints corrects for chance matches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import text_slices
from logtide.llm.word_hashes import mix, shingles, text_words

BINS = 512
LOW_BITS = 4
_EMPTY = np.uint64(2**64 - 1)


@lru_cache(maxsize=1)
def _probes() -> np.ndarray:
    """For each attempt and bin, the bin to copy from: one fixed random order of all bins per bin."""
    keys = mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS)
    return np.argsort(keys, axis=1).T.copy()


def sketch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(low bits of every bin per text, whether the text has any word)."""
    hashes, owner = shingles(text_words(texts))
    n = len(texts)
    bins = np.full(n * BINS, _EMPTY, np.uint64)
    shift = np.uint64(64 - BINS.bit_length() + 1)
    np.minimum.at(bins, owner * BINS + (hashes >> shift).astype(np.int64), mix(hashes) >> np.uint64(1))
    bins = bins.reshape(n, BINS)
    full = bins != _EMPTY
    filled = full.any(axis=1)
    row, column = np.nonzero(~full & filled[:, None])
    for sources in _probes():
        if not len(row):
            break
        source = sources[column]
        found = full[row, source]
        bins[row[found], column[found]] = bins[row[found], source[found]]
        row, column = row[~found], column[~found]
    return (bins & np.uint64(2**LOW_BITS - 1)).astype(np.uint8), filled


def likeness(a: np.ndarray, b: np.ndarray, a_filled: np.ndarray, b_filled: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity per row.  Two texts without words are alike; one such text is like no other."""
    chance = 2.0**-LOW_BITS
    estimate = np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return np.where(a_filled & b_filled, estimate, (a_filled == b_filled).astype(float))


def packed(bins: np.ndarray, filled: np.ndarray) -> pa.Array:
    """Fingerprints as hexadecimal text, two bins a byte; empty for a text without words."""
    pairs = bins[:, 0::2] << LOW_BITS | bins[:, 1::2]
    return pa.array([row.tobytes().hex() if ok else "" for row, ok in zip(pairs, filled)], pa.string())


def with_fingerprints(documents: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Adds each whole text's fingerprint; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, 1 << 20):
                prints = packed(*sketch(part.column(text)))
                yield pa.RecordBatch.from_arrays([*part.columns, prints], [*part.schema.names, into])

    kept = documents.drop(into)
    return kept.mapInArrow(run, kept.withColumn(into, F.lit(None).cast("string")).schema)


def _order() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("at")


def with_next_text(documents: DataFrame) -> DataFrame:
    """Rows (at, doc_id, text, follows, part) sorted within each part so that the next row holds the next document.

    The ids are cut into ranges.  Each range also gets a copy, marked `follows`, of the document
    after its last one; the last range gets the first document of all.
    """
    ids = documents.select(_order())
    # A fixed number of ranges: the ids alone are so small that Spark would merge them into one.
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heads = (ids.repartitionByRange(ranges, "at").groupBy(F.spark_partition_id()).agg(F.min("at").alias("at")))
    starts = np.sort(np.array([r["at"] for r in heads.select("at").distinct().collect()], np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at").to_numpy(zero_copy_only=False)
            part = np.searchsorted(starts, at, side="right") - 1
            own = [*batch.columns, pa.array(np.zeros(len(at), bool)), pa.array(part)]
            names = [*batch.schema.names, "follows", "part"]
            yield pa.RecordBatch.from_arrays(own, names)
            heads = np.flatnonzero(starts[np.maximum(part, 0)] == at)
            if len(heads):
                copies = batch.take(pa.array(heads))
                before = (part[heads] - 1) % len(starts)
                yield pa.RecordBatch.from_arrays([*copies.columns, pa.array(np.ones(len(heads), bool)), pa.array(before)], names)

    rows = documents.select(_order(), F.col("doc_id").cast("long"), "text")
    return (rows.mapInArrow(run, "at long, doc_id long, text string, follows boolean, part long")
            .repartition("part").sortWithinPartitions("part", "follows", "at", "text"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints each text and an edited copy whose second half is the beginning of the next document.

    Documents follow one another by ascending doc_id, null first, then by text; after the last
    comes the first.  Null texts count as empty.  One row per input row.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Runs of consecutive rows; each begins with the last row of the one before it."""
        last: list[tuple] = []
        for batch in batches:
            for cut in text_slices(batch, "text", 1 << 20):
                rows = last + list(zip(*(cut.column(c).to_pylist() for c in ("doc_id", "text", "follows", "part"))))
                yield rows
                last = rows[-1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in windows(batches):
            at = np.array([i for i, (a, b) in enumerate(zip(rows, rows[1:])) if not a[2] and a[3] == b[3]], np.int64)
            if not len(at):
                continue
            texts = [r[1] or "" for r in rows]
            halves = [len(texts[i]) // 2 for i in at]
            edited = [texts[i][: len(texts[i]) - h] + texts[i + 1][:h] for i, h in zip(at, halves)]
            bins, filled = sketch(pa.array(texts, pa.string()))
            new, new_filled = sketch(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows[i][0] for i in at], pa.int64()), pa.array([len(texts[i]) for i in at], pa.int64()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                 packed(bins[at], filled[at]), packed(new, new_filled),
                 pa.array(likeness(bins[at], new, filled[at], new_filled)),
                 pa.array(likeness(bins[at], bins[at + 1], filled[at], filled[at + 1]))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next_text(documents).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
