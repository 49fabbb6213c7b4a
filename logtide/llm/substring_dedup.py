"""Removing word passages that repeat anywhere, by compaction of a de Bruijn graph.

Edges of the graph are windows of `size` consecutive words; a window's neighbours in the text are its
neighbours in the graph.  Runs of edges with one anchor are compacted to a path before anything is
shuffled.  A path that occurs twice is repeated as a whole, without a look at its edges.  Only where
different paths share an anchor, so that the graph may branch, are single edges counted and joined
back.  Each repeated edge then marks the words it covers at every place in the source texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import text_slices
from logtide.llm.paths import find_paths, in_blocks, running_hash, span_hash
from logtide.llm.word_hashes import text_words

SEED = 12


def _slices(table: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in table.combine_chunks().to_batches():
        yield from text_slices(batch, "text", 2 << 20)


def repeated_paths(blocks: DataFrame, size: int) -> DataFrame:
    """(block, path, edges): for each block the paths with repeated edges, a bit for each such edge."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                words = text_words(part.column("text"))
                paths = find_paths(running_hash(words.hashes), words.per_text, size, SEED)
                owner = np.searchsorted(np.cumsum(words.per_text), paths.starts, side="right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths.anchors.view(np.int64)), pa.array(paths.keys.view(np.int64)),
                     part.column("block").take(pa.array(owner))], ["anchor", "path", "block"])

    paths = (blocks.select("text", "block").mapInArrow(find, "anchor long, path long, block long")
             .groupBy("anchor", "path", "block").agg(F.count("*").alias("times")))
    anchors = (paths.groupBy("anchor").agg(F.sum("times").alias("total"), F.min("path").alias("low"), F.max("path").alias("high"))
               .where("total > 1").select("anchor", (F.col("low") != F.col("high")).alias("branches")))
    paths = paths.join(anchors, "anchor").drop("anchor").checkpoint()
    straight = paths.where("NOT branches").select("block", "path", F.lit(-1).cast("long").alias("edges"))

    # Of each path at a branching anchor, one block lists the edges.
    branching = paths.where("branches")
    listed = branching.groupBy("path").agg(F.min("block").alias("block"), F.sum("times").alias("times"))

    def list_edges(table: pa.Table, wanted: pa.Table) -> pa.Table:
        wanted_keys = np.sort(wanted.column("path").to_numpy().view(np.uint64))
        found = []
        for part in _slices(table) if len(wanted_keys) else []:
            words = text_words(part.column("text"))
            prefix = running_hash(words.hashes)
            paths = find_paths(prefix, words.per_text, size, SEED)
            at = np.flatnonzero(np.isin(paths.keys, wanted_keys))
            offset = np.arange(paths.windows[at].sum()) - np.repeat(np.cumsum(paths.windows[at]) - paths.windows[at], paths.windows[at])
            start = np.repeat(paths.starts[at], paths.windows[at]) + offset
            found.append(np.column_stack([np.repeat(paths.keys[at], paths.windows[at]), offset.astype(np.uint64),
                                          span_hash(prefix, start, start + size)]))
        rows = np.concatenate(found) if found else np.empty((0, 3), np.uint64)
        _, first = np.unique(rows[:, 0] + rows[:, 1] * np.uint64(0x9E3779B97F4A7C15), return_index=True)
        rows = rows[first].view(np.int64)
        return pa.table({"path": rows[:, 0], "place": rows[:, 1], "edge": rows[:, 2]})

    edges = (blocks.groupBy("block").cogroup(listed.groupBy("block"))
             .applyInArrow(list_edges, "path long, place long, edge long"))
    shared = edges.groupBy("edge").agg(F.count("*").alias("paths")).where("paths > 1").select("edge")
    bits = (edges.join(shared, "edge").groupBy("path")
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place AS INT))")).alias("edges")))
    marks = (listed.select("path", "times").join(bits, "path", "left")
             .select("path", F.when(F.col("times") > 1, F.lit(-1).cast("long")).otherwise(F.col("edges")).alias("edges"))
             .where("edges IS NOT NULL"))
    return straight.union(branching.select("block", "path").join(marks, "path").select("block", "path", "edges"))


def remove_repeated_passages(documents: DataFrame, size: int = 35) -> DataFrame:
    """Per document: words, words removed, digest of the kept words joined by one space, and the kept text.

    Words are runs of anything but ASCII white space.  Each word covered by a window of `size` words that
    also starts anywhere else, in any document or the same one, is removed.  One row per input row; rows
    that repeat an id and text repeat all their windows.  A null text has no words.  `size` is at most 75.
    """
    if not SEED <= size <= SEED + 63:
        raise ValueError(f"size must be from {SEED} to {SEED + 63}")
    blocks = (in_blocks(documents.select(F.col("doc_id").cast("long"), "text")).withColumnRenamed("_block", "block"))

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        order = np.argsort(marks.column("path").to_numpy().view(np.uint64))
        keys = marks.column("path").to_numpy().view(np.uint64)[order]
        edges = marks.column("edges").to_numpy().view(np.uint64)[order]
        out = []
        for part in _slices(table) if table.num_rows else []:
            words = text_words(part.column("text"))
            n = len(words.hashes)
            covered = np.zeros(n + 1, np.int64)
            if len(keys):
                paths = find_paths(running_hash(words.hashes), words.per_text, size, SEED)
                at = np.minimum(np.searchsorted(keys, paths.keys), len(keys) - 1)
                for bit in range(size - SEED + 1):
                    hit = (keys[at] == paths.keys) & (paths.windows > bit) & (edges[at] >> np.uint64(bit) & np.uint64(1) == 1)
                    start = paths.starts[hit] + bit
                    covered += np.bincount(start, minlength=n + 1) - np.bincount(start + size, minlength=n + 1)
            keep = np.cumsum(covered)[:n] == 0
            data, kept = words.data.tobytes(), []
            last = 0
            for count in words.per_text:
                at = last + np.flatnonzero(keep[last: last + count])
                kept.append(b" ".join([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]))
                last += count
            ends = np.cumsum(words.per_text)
            gone = np.concatenate([[0], np.cumsum(~keep)])
            out.append(pa.table({
                "doc_id": part.column("doc_id"), "n_words": words.per_text, "n_removed": gone[ends] - gone[ends - words.per_text],
                "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept], "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}))
        return pa.concat_tables(out) if out else schema.empty_table()

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_sha256", pa.string()), ("kept_text", pa.string())])
    return blocks.groupBy("block").cogroup(repeated_paths(blocks, size).groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
