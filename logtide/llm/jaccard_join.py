"""Set-similarity self-join on word n-grams by chosen paths.

A text is the set of its five-word shingles.  The join repeats independent runs.  In each, all
texts split on a sampled minimum of their shingles: texts that share it go the same way, which
happens with the probability of their similarity.  Buckets that are still large split again on
another sample.  Small buckets are compared in full by sketch.  The number of runs follows from
the target recall at the deepest level.

What the runs connect is then compared exactly, each group in blocks of bounded size, so that
every link is found and counted without listing all pairs of a large group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import text_slices, whole_groups
from logtide.llm.components import connected_components
from logtide.llm.word_hashes import Words, mix, powers, shingles, text_words

LEVELS = 3
RECALL = 0.9995
#: A bucket of up to this many texts is compared in full.
SMALL_BUCKET = 64
#: Coordinates of a sketch, and texts per block of the exact comparison.
COORDINATES = 256
BLOCK = 512


def runs_for(similarity: float, recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has met with probability `recall`."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**LEVELS)) if similarity < 1 else 1


def text_keys(words: Words) -> np.ndarray:
    """One 64-bit key per text; texts with the same words in the same order share it."""
    n = len(words.hashes)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers(0x9E3779B97F4A7C15, n), out=prefix[1:])
    ends = np.cumsum(words.per_text)
    starts = ends - words.per_text
    inverse = powers(pow(0x9E3779B97F4A7C15, -1, 1 << 64), n + 1)[starts]
    return mix((prefix[ends] - prefix[starts]) * inverse + words.per_text.astype(np.uint64)).view(np.int64)


def _minima(words: Words) -> np.ndarray:
    """COORDINATES independent minimum hashes per text, from one hash of each shingle and a remix per coordinate."""
    hashes, owner = shingles(words)
    order = np.argsort(owner, kind="stable")
    hashes, owner = hashes[order], owner[order]
    texts, first = np.unique(owner, return_index=True)
    out = np.zeros((len(words.per_text), COORDINATES), np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    if len(first):
        for c in range(COORDINATES):
            a = np.uint32((2 * c + 1) * 0x9E3779B1 & 0xFFFFFFFF)
            h = (low ^ a) * np.uint32(0x85EBCA6B)
            out[texts, c] = np.minimum.reduceat((h ^ (h >> np.uint32(15))) * a, first)
    return out


def with_text_keys(documents: DataFrame, text: str = "text", into: str = "text_key") -> DataFrame:
    """Adds the key under which `near_duplicate_texts` lists each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, 1 << 20):
                keys = pa.array(text_keys(text_words(part.column(text))))
                yield pa.RecordBatch.from_arrays([*part.columns, keys], [*part.schema.names, into])

    kept = documents.drop(into)
    return kept.mapInArrow(run, kept.withColumn(into, F.lit(None).cast("long")).schema)


def _sketches(texts: DataFrame, runs: int) -> DataFrame:
    """(text_key, sketch, paths): one byte per coordinate, and for each run the bucket at every level."""
    chosen = np.random.default_rng(11).permuted(np.tile(np.arange(COORDINATES), (runs, 1)), axis=1)[:, :LEVELS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                words = text_words(part.column("text"))
                some = np.flatnonzero(words.per_text)
                minima = _minima(words)[some]
                steps = minima[:, chosen].astype(np.uint64)  # text, run, level
                path = np.broadcast_to(np.arange(1, runs + 1, dtype=np.uint64), steps.shape[:2])
                paths = np.empty(steps.shape, np.int64)
                for level in range(LEVELS):
                    path = mix(path * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, level])
                    paths[:, :, level] = path.view(np.int64)
                size = runs * LEVELS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(text_keys(words)[some]), pa.array([r.tobytes() for r in minima.astype(np.uint8)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, len(some) * size + 1, size), pa.int32()), pa.array(paths.ravel()))],
                    ["text_key", "sketch", "paths"])

    return texts.select("text").mapInArrow(run, "text_key long, sketch binary, paths array<long>")


def _candidate_links(sketched: DataFrame, runs: int, similarity: float) -> DataFrame:
    """(a, b): links that tie together at least all texts of the given similarity."""
    nodes = sketched.select("text_key", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * LEVELS + 1, LEVELS))).alias("run", "path"))
    small, links = [], []
    for level in range(1, LEVELS + 1):
        here = nodes.withColumn("node", F.element_at("path", level))
        sizes = here.groupBy("node").agg(F.count("*").alias("size"), F.min("text_key").alias("least")).where("size > 1")
        here = here.join(sizes, "node")
        small.append(here.where(F.col("size") <= SMALL_BUCKET).select("node", "text_key"))
        nodes = here.where(F.col("size") > SMALL_BUCKET).select("text_key", "run", "path", "least")
        if level < LEVELS:
            nodes = nodes.drop("least")
    # Texts that still crowd one bucket after the last split are alike; the exact comparison sorts them out.
    links.append(nodes.select(F.col("text_key").alias("a"), F.col("least").alias("b")))
    # Four standard errors below the threshold, no pair at the threshold is lost to chance.
    near = similarity - 4 * math.sqrt(similarity * (1 - similarity) / COORDINATES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "node"):
            node = group.column("node").to_numpy()
            key = group.column("text_key").to_numpy()
            sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            for step in range(1, SMALL_BUCKET):
                at = np.flatnonzero(node[step:] == node[:-step])
                if not len(at):
                    break
                for some in np.array_split(at, len(at) // 20_000 + 1):
                    same = (sketch[some] == sketch[some + step]).mean(axis=1)
                    some = some[same >= near]
                    yield pa.RecordBatch.from_arrays([pa.array(key[some]), pa.array(key[some + step])], ["a", "b"])

    buckets = small[0]
    for more in small[1:]:
        buckets = buckets.union(more)
    sketches = sketched.select("text_key", "sketch")
    links.append(buckets.join(sketches, "text_key").repartition("node").sortWithinPartitions("node")
                 .select("node", "text_key", "sketch").mapInArrow(compare, "a long, b long"))
    return links[0].union(links[1])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shared elements of every two sets."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.diff(flat, prepend=flat[0] ^ np.uint32(1)) != 0
    element = np.cumsum(new) - 1
    shared = np.bincount(element) > 1
    column = (np.cumsum(shared) - 1)[element]
    keep = shared[element]
    owner, column = owner[keep], column[keep]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        lo, hi = np.searchsorted(column, [start, start + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[lo:hi], column[lo:hi] - start] = 1
        out += present @ present.T
    return out


def _exact_links(grouped: DataFrame, similarity: float) -> DataFrame:
    """(a, b, links) from blocks of (block, half, text_key, copies, shingles): ties between linked texts, and link counts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            blocks = table.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
            keys, copies = table.column("text_key").to_numpy(), table.column("copies").to_numpy()
            group, half = table.column("root").to_numpy(), table.column("half").to_numpy()
            data = table.column("shingles").to_pylist()
            a, b, links = [], [], []
            for start, end in zip(cuts, cuts[1:]):
                if end - start < 2:
                    continue
                sets = [np.frombuffer(d, np.uint32) for d in data[start:end]]
                sizes = np.array([len(s) for s in sets], np.float32)
                shared = _overlaps(sets)
                linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-4
                own_group, own_half = group[start:end], half[start:end]
                linked &= own_group[:, None] == own_group
                np.fill_diagonal(linked, False)
                if own_half.max() > 0:  # two blocks of one group: only what runs between them
                    linked &= own_half[:, None] != own_half
                first = np.argmax(linked, axis=1)
                label = np.arange(end - start)
                while True:
                    lower = np.minimum(label, np.where(linked, label, end).min(axis=1))
                    if (lower == label).all():
                        break
                    label = lower
                some = linked[np.arange(end - start), first]
                a.append(keys[start:end][some])
                b.append(keys[start:end][label[some]])
                links.append(linked[some] @ copies[start:end])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b, links)], ["a", "b", "links"])

    return (grouped.repartition("block").sortWithinPartitions("block")
            .mapInArrow(compare, "a long, b long, links long"))


def _shingle_sets(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                words = text_words(part.column("text"))
                hashes, owner = shingles(words)
                both = np.sort((owner.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
                both = both[np.diff(both, prepend=both[:1] ^ np.uint64(1)) != 0]
                ends = np.searchsorted(both, np.arange(1, part.num_rows + 1, dtype=np.uint64) << np.uint64(32))
                sets = np.split(both.astype(np.uint32), ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(text_keys(words)), pa.array([s.tobytes() for s in sets], pa.binary())], ["text_key", "shingles"])

    return texts.select("text").mapInArrow(run, "text_key long, shingles binary")


def near_duplicate_texts(documents: DataFrame, similarity: float = 0.8, text: str = "text") -> DataFrame:
    """(text_key, copies, root, links) for each different text.

    `root` is the smallest key among all texts connected by links of at least `similarity`; `links` counts
    the documents with another text that this one is linked to.  `copies` counts the documents with this text.
    Null texts and texts without words count as copies of one another and are linked to nothing else.
    """
    texts = documents.select(F.col(text).alias("text"))
    runs = runs_for(similarity)
    copies = with_text_keys(texts).groupBy("text_key").agg(F.count("*").alias("copies")).checkpoint()
    sketched = _sketches(texts, runs).dropDuplicates(["text_key"]).checkpoint()
    groups = connected_components(_candidate_links(sketched, runs, similarity))
    groups = groups.withColumnRenamed("node", "text_key")
    # Groups that fit one block share blocks with others; larger ones compare every two of their blocks.
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    members = (groups.join(sizes, "root").join(copies, "text_key")
               .withColumn("part", F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int")))
    sets = _shingle_sets(texts).join(members, "text_key").dropDuplicates(["text_key"])
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = pairs.select(
        F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2).alias("half"), "root", "text_key", "copies", "shingles")
    links = _exact_links(blocks, similarity).checkpoint()
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "text_key")
    counts = links.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("links"))
    return (copies.join(roots, "text_key", "left").join(counts, "text_key", "left")
            .select("text_key", "copies", F.coalesce("root", "text_key").alias("root"), F.coalesce("links", F.lit(0)).alias("links")))


def similarity_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Per document: doc_id, class_id (the smallest doc_id of its class), and its number of links.

    Documents are linked if their texts are equal or at least `similarity` alike; a class is all that links
    connect.  One row per input row.  A class whose ids are all null has a null class_id.
    """
    texts = near_duplicate_texts(documents, similarity)
    keyed = with_text_keys(documents.select(F.col("doc_id").cast("long"), "text")).drop("text")
    rows = keyed.join(texts, "text_key").select("doc_id", "root", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    names = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "root").select("doc_id", "class_id", "n_links")


def one_per_class(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of `documents` with the smallest doc_id of each class of `similarity_classes`; null ids come last.

    Columns are unchanged.  Of rows that share id and text one is kept.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    keyed = with_text_keys(documents, into="_text_key").withColumn("_rank", rank)
    texts = near_duplicate_texts(documents, similarity).select(F.col("text_key").alias("_text_key"), "root")
    # Ids and keys alone decide who stays; the texts move once.
    light = with_text_keys(documents.select("doc_id", "text"), into="_text_key").select("_text_key", rank.alias("_rank"))
    kept = light.join(texts, "_text_key").groupBy("root").agg(F.min(F.struct("_rank", "_text_key")).alias("kept")).select("kept.*")
    return keyed.join(kept, ["_text_key", "_rank"]).dropDuplicates(["_text_key", "_rank"]).select(documents.columns)
