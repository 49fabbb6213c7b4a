"""Removing byte strings that occurred earlier in the corpus, with run-length compressed indexes.

Windows of `size` bytes are gathered in paths by anchor (see `paths`).  A path that occurs again is
repeated as a whole.  Different paths with one anchor are indexed together in a run-length compressed
Burrows-Wheeler transform, and streaming them through it finds every window that an earlier one holds.
Each task indexes a few megabytes at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtide.llm.batches import text_slices, whole_groups
from logtide.llm.paths import Paths, find_paths, in_blocks, running_hash, span_hash
from logtide.llm.run_length_index import repeats_of_earlier
from logtide.llm.word_hashes import byte_codes, mix, text_bytes

SEED = 40
#: More different paths than this at one anchor are taken apart into single windows.
CROWD = 100
INDEX_BYTES = 2 << 20
_WHOLE = 2**31 - 1
_LAST = 2**63 - 1


class Cut(NamedTuple):
    """A slice of documents with what was cut out of each text."""
    rows: pa.RecordBatch
    sizes: np.ndarray
    removed: np.ndarray
    spans: np.ndarray
    kept: list[bytes]


def _in_order(table: pa.Table) -> list[pa.RecordBatch]:
    """The texts of a block by doc_id, then text, in slices."""
    ordered = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    return [part for batch in ordered.to_batches() for part in text_slices(batch, "text", 1 << 20)]


def _paths(part: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, Paths]:
    data, offsets = text_bytes(part.column("text"))
    prefix = running_hash(byte_codes()[data])
    return data, offsets, prefix, find_paths(prefix, np.diff(offsets), size, SEED)


def _ranges(path: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(path row, first, last) of each run of consecutive places."""
    order = np.lexsort((place, path))
    path, place = path[order], place[order]
    new = (np.diff(path, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1)
    last = np.append(np.flatnonzero(new)[1:], len(path)) - 1
    return path[new], place[new], place[last] if len(path) else place


def _may_repeat(texts: list[bytes], groups: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """Strings worth indexing: a window reaches half its other bytes past the anchor on one side, so a repeat shares that side."""
    side = (size - SEED + 1) // 2
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    prefix = running_hash(byte_codes()[np.frombuffer(b"".join(texts), np.uint8)])
    first = np.cumsum(lengths) - lengths
    keep = np.zeros(len(texts), bool)
    for low, high in ((seeds - side, seeds + SEED), (seeds, seeds + SEED + side)):
        some = np.flatnonzero((low >= 0) & (high <= lengths))
        key = span_hash(prefix, first[some] + low[some], first[some] + high[some]) + mix(groups[some].astype(np.uint64))
        _, which, count = np.unique(key, return_inverse=True, return_counts=True)
        keep[some[count[which] > 1]] = True
    return np.flatnonzero(keep)


def repeated_ranges(blocks: DataFrame, size: int) -> DataFrame:
    """(block, path, low, high): windows low..high of the path's first place in the block occurred earlier."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                _, offsets, _, paths = _paths(part, size)
                owner = np.searchsorted(offsets, paths.starts, side="right") - 1
                docs, homes = (part.column(c).to_numpy()[owner] for c in ("doc_id", "block"))
                # A path counts once for each block, however often a passage or line is there.
                order = np.lexsort([docs, homes, paths.keys])
                keys, homes = paths.keys[order], homes[order]
                first = np.flatnonzero((np.diff(keys, prepend=keys[:1] ^ np.uint64(1)) != 0) | (np.diff(homes, prepend=-1) != 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths.anchors[order[first]].view(np.int64)), pa.array(keys[first].view(np.int64)), pa.array(docs[order[first]]),
                     pa.array(homes[first]), pa.array(np.diff(np.append(first, len(order))))], ["anchor", "path", "doc_id", "block", "times"])

    found = (blocks.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"), "text", F.col("_block").alias("block"))
             .mapInArrow(find, "anchor long, path long, doc_id long, block long, times long"))
    place = F.struct("doc_id", "block")
    # All that concerns an anchor is told from one shuffle by anchor.
    alike = Window.partitionBy("anchor")
    paths = (found.select("anchor", "path", "doc_id", "block", F.sum("times").over(alike).alias("total"),
                          (F.min("path").over(alike) != F.max("path").over(alike)).alias("branches"))
             .where("total > 1").groupBy("anchor", "path", "block", "branches").agg(F.min("doc_id").alias("doc_id")).checkpoint())
    firsts = paths.groupBy("anchor", "path", "branches").agg(F.min(place).alias("first"))
    later = (paths.join(firsts.select("path", "first"), "path").where(F.col("block") != F.col("first.block"))
             .select("block", "path", F.lit(0).alias("low"), F.lit(_WHOLE).alias("high")))

    # The first place of each path at a branching anchor supplies its text.
    branching = firsts.where("branches")
    crowds = branching.groupBy("anchor").agg((F.count("*") > CROWD).alias("crowded"))
    wanted = branching.join(crowds, "anchor").select(F.col("first.block").alias("block"), "anchor", "path", "crowded")

    def supply(table: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        keys = wanted.column("path").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, crowded = keys[order], wanted.column("crowded").to_numpy()[order]
        seen, seen_windows, at_text = np.zeros(len(keys), bool), [], 0
        for part in _in_order(table) if len(keys) else []:
            data, _, prefix, paths = _paths(part, size)
            row = np.minimum(np.searchsorted(keys, paths.keys), len(keys) - 1)
            hit = np.flatnonzero(keys[row] == paths.keys)
            hit = hit[np.unique(row[hit], return_index=True)[1]]
            hit = np.sort(hit[~seen[row[hit]]])
            seen[row[hit]] = True
            offsets = np.searchsorted(np.cumsum(np.diff(text_bytes(part.column("text"))[1])), paths.starts[hit], side="right")
            ids = part.column("doc_id").take(pa.array(offsets)).fill_null(_LAST).to_numpy(zero_copy_only=False)
            whole = ~crowded[row[hit]]
            raw = data.tobytes()
            texts = [raw[a: a + n + size - 1] for a, n in zip(paths.starts[hit[whole]].tolist(), paths.windows[hit[whole]].tolist())]
            out.append((paths.anchors[hit[whole]], paths.keys[hit[whole]], ids[whole], at_text + paths.starts[hit[whole]],
                        np.full(len(texts), -1), paths.seeds[hit[whole]] - paths.starts[hit[whole]], texts))
            each, ids = hit[~whole], ids[~whole]
            counts = paths.windows[each]
            offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            start = np.repeat(paths.starts[each], counts) + offset
            seen_windows.append((span_hash(prefix, start, start + size), np.repeat(paths.keys[each], counts), np.repeat(ids, counts),
                                 at_text + start, offset))
            at_text += len(data)
        if seen_windows:
            window, path, ids, at, offset = (np.concatenate(x) for x in zip(*seen_windows))
            # Within the block only a window's first place is still open; the others have a key of their own and place -2 - offset.
            first = np.zeros(len(window), bool)
            first[np.unique(window, return_index=True)[1]] = True
            out.append((np.where(first, window, mix(path + offset.astype(np.uint64))), path, ids, at,
                        np.where(first, offset, -2 - offset), np.zeros(len(window), np.int64), [None] * len(window)))
        if not out:
            return pieces.empty_table()
        anchor, path, ids, at, offset, seed = (np.concatenate(x) for x in list(zip(*out))[:6])
        return pa.table([anchor.view(np.int64), path.view(np.int64), ids, np.full(len(ids), wanted.column("block")[0].as_py()), at,
                         offset, seed, pa.array([t for x in out for t in x[6]], pa.binary())], schema=pieces)

    pieces = pa.schema([("anchor", pa.int64()), ("path", pa.int64()), ("doc_id", pa.int64()), ("block", pa.int64()),
                        ("at", pa.int64()), ("place", pa.int64()), ("seed", pa.int64()), ("text", pa.binary())])
    supplied = (blocks.groupBy("_block").cogroup(wanted.groupBy("block"))
                .applyInArrow(supply, "anchor long, path long, doc_id long, block long, at long, place long, seed long, text binary"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            anchor, place = table.column("anchor").to_numpy(), table.column("place").to_numpy()
            earlier = np.flatnonzero((place < -1) | (place >= 0) & (np.diff(anchor, prepend=anchor[:1] ^ 1) == 0))
            single = np.where(place[earlier] < -1, -2 - place[earlier], place[earlier])
            rows, low, high = [earlier], [single], [single]
            strings = np.flatnonzero(place == -1)
            if len(strings):
                texts = table.column("text").take(pa.array(strings)).to_pylist()
                groups = np.cumsum(np.diff(anchor[strings], prepend=anchor[strings[:1]]) != 0)
                volume = np.cumsum([len(t) for t in texts]) // INDEX_BYTES
                part = volume[np.searchsorted(groups, groups)]  # a group goes where its first string goes
                seeds = table.column("seed").to_numpy()[strings]
                for own in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
                    own = own[_may_repeat([texts[i] for i in own], groups[own], seeds[own], size)]
                    if not len(own):
                        continue
                    string, at = repeats_of_earlier([texts[i] for i in own], groups[own], size)
                    row, first, last = _ranges(string, at)
                    rows.append(strings[own[row]])
                    low.append(first)
                    high.append(last)
            rows = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [table.column("block").take(rows).combine_chunks(), table.column("path").take(rows).combine_chunks(),
                 pa.array(np.concatenate(low), pa.int32()), pa.array(np.concatenate(high), pa.int32())], ["block", "path", "low", "high"])

    within = (supplied.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "block", "at")
              .mapInArrow(mark, "block long, path long, low int, high int"))
    return later.union(within)


def _cut(documents: DataFrame, size: int, result: Callable[[Cut], pa.Table], schema: str | StructType) -> DataFrame:
    """Cuts earlier strings out of all texts; `result` shapes the rows from each slice of documents."""
    if size < SEED:
        raise ValueError(f"size must be at least {SEED}")
    blocks = in_blocks(documents.withColumn("doc_id", F.col("doc_id").cast("long")))

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        parts = _in_order(table) if table.num_rows else []
        found = []
        for part in parts:
            data, offsets, _, paths = _paths(part, size)
            found.append((data, offsets, paths))
        keys = np.concatenate([paths.keys for _, _, paths in found]) if found else np.empty(0, np.uint64)
        distinct, first = np.unique(keys, return_index=True)
        again = np.ones(len(keys), bool)
        again[first] = False
        marked = marks.column("path").to_numpy().view(np.uint64)
        target = first[np.searchsorted(distinct, marked)] if len(marked) else np.empty(0, np.int64)
        order = np.argsort(target)
        target, low, high = target[order], marks.column("low").to_numpy()[order], marks.column("high").to_numpy()[order]
        out, seen = [], 0
        for part, (data, offsets, paths) in zip(parts, found):
            n, count = len(data), len(paths.keys)
            repeated = np.flatnonzero(again[seen: seen + count])
            a, b = np.searchsorted(target, [seen, seen + count])
            own = target[a:b] - seen
            starts = np.concatenate([paths.starts[repeated], paths.starts[own] + low[a:b]])
            stops = np.concatenate([paths.starts[repeated] + paths.windows[repeated],
                                    paths.starts[own] + np.minimum(high[a:b].astype(np.int64) + 1, paths.windows[own])]) + size - 1
            seen += count
            gone = np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1))[:n] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = offsets[:-1][offsets[:-1] < n]
            opens[edges] = gone[edges]
            removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, opens))
            kept_ends = offsets - removed[offsets]
            raw = data[~gone].tobytes()
            kept = [raw[x:y] for x, y in zip(kept_ends[:-1].tolist(), kept_ends[1:].tolist())]
            out.append(result(Cut(part, np.diff(offsets), np.diff(removed[offsets]), np.diff(spans[offsets]), kept)))
        return pa.concat_tables(out) if out else empty

    empty = to_arrow_schema(documents.sparkSession.createDataFrame([], schema).schema).empty_table()
    return (blocks.groupBy("_block").cogroup(repeated_ranges(blocks, size).groupBy("block")).applyInArrow(cut, schema))


def remove_earlier_strings(documents: DataFrame, size: int = 100) -> DataFrame:
    """Per document: UTF-8 bytes, bytes removed, number of removed runs, and digest of the kept bytes.

    Each byte covered by a `size`-byte string that also starts earlier is removed: in a document with a smaller
    doc_id, or earlier in the same one.  Null ids come last.  Rows that share an id are ordered in a fixed but
    arbitrary way, so of identical rows one stays whole.  A null text is empty.  One row per input row.
    """
    def digests(cut: Cut) -> pa.Table:
        return pa.table({"doc_id": cut.rows.column("doc_id"), "n_bytes": cut.sizes, "n_removed": cut.removed, "n_spans": cut.spans,
                         "kept_sha256": [hashlib.sha256(k).hexdigest() for k in cut.kept]})

    return _cut(documents.select("doc_id", "text"), size, digests,
                "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_earlier_strings(documents: DataFrame, size: int = 100) -> DataFrame:
    """`documents` with the strings that `remove_earlier_strings` finds cut out of their texts.

    A letter cut through goes whole.  Documents of which nothing is left are dropped; ones that were empty before
    stay.  An n_chars column is brought up to date, others are unchanged.
    """
    def texts(cut: Cut) -> pa.Table:
        stay = pa.array([bool(k) or not size for k, size in zip(cut.kept, cut.sizes)])
        kept = pa.array([k.decode("utf-8", "ignore") for k in cut.kept], pa.string())
        columns = [kept if name == "text" else cut.rows.column(name) for name in names]
        return pa.table(columns, names=names).filter(stay)

    names = documents.columns
    kept = _cut(documents, size, texts, documents.withColumn("doc_id", F.col("doc_id").cast("long")).schema)
    if "n_chars" in names:
        kept = kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return kept
