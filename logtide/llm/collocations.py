"""Phrases whose words occur together more often than apart, per language.

Each shard counts its word sequences in a weighted automaton, built from their sorted list and cut into ranges by
their first two words.  The automata of a range are united, which sums their counts.  Only phrases of
`min_count` occurrences matter, so a first pass adds up pairs of neighbouring words in hash buckets; sequences
stop at a pair whose bucket stays below `min_count`.  That drops no phrase: no phrase is more frequent than its pairs.
The parts of each phrase are looked up by composing them with the automata of their ranges.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm import count_transducer as automata
from logtide.llm.batches import text_slices
from logtide.llm.word_hashes import _BASE, byte_codes, mix, powers, text_bytes

#: Words of a phrase.
MAX_WORDS = 5
#: Words that a task counts at a time, and words whose pairs or sequences share a range.
SHARD_WORDS = 2_000_000
RANGE_WORDS = 4_000_000
#: The filter of frequent pairs has 2**FILTER_BITS bits at any size of the corpus.
FILTER_BITS = 26

# 0: part of a word, 1: between words, 2: between pieces
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Shard(NamedTuple):
    codes: np.ndarray   #: code of each word, which stands for its language and letters
    joined: np.ndarray  #: whether the next word follows in the same piece
    langs: np.ndarray   #: index of each word's language
    names: list[str]    #: the languages
    words: pa.Array     #: each word


def _read(batch: pa.RecordBatch, seed: int) -> Shard:
    data, offsets = text_bytes(batch.column("text"))
    data = _LOWER[data]
    kind = _KIND[data]
    inside = kind == 0
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[bounds] = inside[bounds]
    ends[:-1] &= ~inside[1:]
    ends[bounds - 1] = inside[bounds - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    owner = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(kind == 2)[starts]
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])

    lang = batch.column("lang").dictionary_encode()
    names = lang.dictionary.to_pylist()
    langs = lang.indices.to_numpy(zero_copy_only=False)[owner] if len(owner) else np.zeros(0, np.int64)
    salt = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in names], np.uint64)
    letters = mix(byte_codes() + np.uint64(seed))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * powers(_BASE, len(data)), out=prefix[1:])
    codes = (prefix[ends] - prefix[starts]) * powers(pow(_BASE, -1, 1 << 64), len(data) + 1)[starts] + (ends - starts).astype(np.uint64)
    codes = np.maximum(mix(mix(codes) + salt[langs]) if len(codes) else codes, 1)  # 0 is no word

    spans = np.column_stack([starts, ends]).ravel().astype(np.int64)
    words = pa.array([], pa.large_string())
    if len(spans):  # every other span is a word
        words = pa.LargeStringArray.from_buffers(len(spans) - 1, pa.py_buffer(spans), pa.py_buffer(data)).take(pa.array(np.arange(0, len(spans), 2)))
    return Shard(codes, joined, langs, names, words)


def _word_counts(texts: DataFrame, seed: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                shard = _read(part, seed)
                codes, first, n = np.unique(shard.codes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.names, pa.string()).take(pa.array(shard.langs[first])), shard.words.take(pa.array(first)).cast(pa.string()),
                     pa.array(codes.view(np.int64)), pa.array(n)], ["lang", "word", "code", "n"])

    return (texts.mapInArrow(count, "lang string, word string, code long, n long")
            .groupBy("lang", "word", "code").agg(F.sum("n").alias("n")))


def _codes(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and joins of about SHARD_WORDS words at a time."""
    codes, joined, held = [], [], 0
    for batch in batches:
        for part in text_slices(batch):
            shard = _read(part, seed)
            codes.append(shard.codes)
            joined.append(shard.joined)
            held += len(shard.codes)
            if held >= SHARD_WORDS:
                yield np.concatenate(codes), np.concatenate(joined)
                codes, joined, held = [], [], 0
    if held:
        yield np.concatenate(codes), np.concatenate(joined)


def _pair_buckets(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 32-bit bucket for two neighbouring words; its upper bits name their range."""
    return (mix(first * np.uint64(3) + second) >> np.uint64(32)).astype(np.uint32)


def _ranges(buckets: np.ndarray, range_bits: int) -> np.ndarray:
    return buckets.astype(np.int64) >> (32 - range_bits)


def _frequent_pairs(texts: DataFrame, seed: int, range_bits: int, min_count: int) -> np.ndarray:
    """A bitmap over the upper FILTER_BITS bits of the pair buckets: those that may hold a frequent pair."""
    def shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, joined in _codes(batches, seed):
            at = np.flatnonzero(joined)
            buckets, counts = np.unique(_pair_buckets(codes[at], codes[at + 1]), return_counts=True)
            ranges, starts = np.unique(_ranges(buckets, range_bits), return_index=True)
            ends = [*starts[1:].tolist(), len(buckets)]
            counts = counts.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges), pa.array([buckets[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary()),
                 pa.array([counts[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary())], ["range", "buckets", "counts"])

    def mark(table: pa.Table) -> pa.Table:
        number = table.column("range")[0].as_py()
        buckets, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32) for c in ("buckets", "counts"))
        buckets, which = np.unique(buckets, return_inverse=True)
        full = buckets[np.bincount(which, counts) >= min_count].astype(np.int64) >> (32 - FILTER_BITS)
        bits = np.zeros(1 << (FILTER_BITS - range_bits), bool)
        bits[full - (number << (FILTER_BITS - range_bits))] = True
        return pa.table({"range": pa.array([number], pa.int64()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    rows = (texts.mapInArrow(shard_counts, "range long, buckets binary, counts binary")
            .groupBy("range").applyInArrow(mark, "range long, bits binary").collect())  # 2**FILTER_BITS bits in all
    bitmap = np.zeros((1 << range_bits, 1 << (FILTER_BITS - range_bits - 3)), np.uint8)
    for row in rows:
        bitmap[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def _phrase_counts(spark: SparkSession, texts: DataFrame, seed: int, range_bits: int, min_count: int) -> DataFrame:
    """(range, gram, n): every sequence of 2 to MAX_WORDS words with at least `min_count` occurrences."""
    bitmap = spark.sparkContext.broadcast(_frequent_pairs(texts, seed, range_bits, min_count))

    def shard_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, joined in _codes(batches, seed):
            at = np.flatnonzero(joined)
            buckets = _pair_buckets(codes[at], codes[at + 1])
            bit = buckets >> np.uint32(32 - FILTER_BITS)
            kept = (bitmap.value[bit >> np.uint32(3)] >> (7 - (bit & np.uint32(7))).astype(np.uint8)) & 1 == 1
            at, buckets = at[kept], buckets[kept]
            goes_on = np.zeros(len(codes) + MAX_WORDS, bool)
            goes_on[at] = True
            grams = np.zeros((len(at), MAX_WORDS), np.uint64)
            grams[:, 0], grams[:, 1], alive = codes[at], codes[at + 1], np.arange(len(at))
            for depth in range(2, MAX_WORDS):
                alive = alive[goes_on[at[alive] + depth - 1]]
                grams[alive, depth] = codes[at[alive] + depth]
            ranges = _ranges(buckets, range_bits)
            order = np.argsort(ranges, kind="stable")
            numbers, starts = np.unique(ranges[order], return_index=True)
            built = [automata.to_bytes(automata.build(grams[rows], np.ones(len(rows), np.int64))) for rows in np.split(order, starts[1:])] if len(order) else []
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(built, pa.binary())], ["range", "automaton"])

    def unite(table: pa.Table) -> pa.Table:
        whole = automata.union([automata.from_bytes(b) for b in table.column("automaton").to_pylist()], MAX_WORDS)
        grams, counts, lengths = automata.sequences(whole)
        kept = np.flatnonzero((counts >= min_count) & (lengths > 1))
        return pa.table({"gram": _gram_lists(grams[kept], lengths[kept]), "n": pa.array(counts[kept], pa.int64())})

    return (texts.mapInArrow(shard_automata, "range long, automaton binary")
            .groupBy("range").applyInArrow(unite, "gram array<long>, n long"))


def _gram_lists(grams: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[np.arange(grams.shape[1]) < lengths[:, None]].view(np.int64)))


def _gram_rows(lists: pa.ChunkedArray) -> np.ndarray:
    rows = np.zeros((len(lists), MAX_WORDS), np.uint64)
    for i, gram in enumerate(lists.to_pylist()):
        rows[i, : len(gram)] = np.array(gram, np.int64).view(np.uint64)
    return rows


def _part_counts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """For each phrase and cut: both parts and their counts."""
    cuts = phrases.select("gram", F.col("n").alias("whole"), F.explode(F.sequence(F.lit(1), F.size("gram") - 1)).alias("cut"))
    left, right = F.slice("gram", F.lit(1), F.col("cut")), F.slice("gram", F.col("cut") + 1, F.size("gram"))
    asked = cuts.select("gram", "whole", "cut", F.posexplode(F.array(left, right)).alias("side", "part"))

    def look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = _gram_rows(held.column("held"))
        # One automaton for each length, as the counts of longer sequences are already part of those of their prefixes.
        found = np.zeros(asked.num_rows, np.int64)
        wanted = _gram_rows(asked.column("part"))
        sizes, wanted_sizes = (rows != 0).sum(1), (wanted != 0).sum(1)
        for size in np.unique(sizes):
            own, mine = sizes == size, np.flatnonzero(wanted_sizes == size)
            found[mine] = automata.compose(wanted[mine], automata.build(rows[own], held.column("n").to_numpy()[own]))
        return pa.table([*[asked.column(c) for c in ("gram", "whole", "cut", "side", "part")], pa.array(found)],
                        names=["gram", "whole", "cut", "side", "part", "n"])

    groups = F.lit(1 << 10)  # of parts by their first two words; only frequent phrases and words are left here
    by_start = [F.pmod(F.xxhash64(F.slice(c, 1, 2)), groups).alias("start") for c in ("part", "held")]
    return (asked.withColumn("start", by_start[0]).groupBy("start")
            .cogroup(counts.select(F.col("gram").alias("held"), "n").withColumn("start", by_start[1]).groupBy("start"))
            .applyInArrow(look_up, "gram array<long>, whole long, cut int, side int, part array<long>, n long"))


def mine_phrases(documents: DataFrame, shared: str, min_count: int = 100, top: int = 2000) -> DataFrame:
    """Each language's `top` phrases of 2 to 5 words: lang, rank, phrase, a, l, r, n, score.

    A to Z are lower-cased.  Words end at spaces and tabs, phrases at line ends and . , ; : ! ?  A phrase occurs `a` times,
    overlaps included; it is cut in two parts that occur `l` and `r` times among `n` words.  Its score is
    floor(1000 a n / (l r)) at the cut where that is lowest, the first such cut on ties.  Phrases with fewer than
    `min_count` occurrences do not count; those that only occur within a longer phrase are left out.
    Ranks follow score, then `a`, both descending, then the phrase in byte order.

    A null text has no words; a null language is `und`.  Repeated rows count each time.  No documents, no phrases.
    Working tables go to a new folder under `shared`.
    """
    spark, folder = documents.sparkSession, f"{shared}/phrases-{uuid.uuid4().hex}"
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    for seed in range(100):
        _word_counts(texts, seed).write.parquet(f"{folder}/words-{seed}")
        words = spark.read.parquet(f"{folder}/words-{seed}")
        if words.groupBy("code").count().where("count > 1").isEmpty():  # each code stands for one word, so counts of codes are exact
            break
    total = words.agg(F.sum("n")).first()[0]
    range_bits = min(max((total or 0) // RANGE_WORDS, 15).bit_length(), FILTER_BITS - 3)
    _phrase_counts(spark, texts, seed, range_bits, min_count).write.parquet(f"{folder}/counts")
    phrases = spark.read.parquet(f"{folder}/counts")
    frequent = words.where(F.col("n") >= min_count)
    _part_counts(phrases, phrases.unionByName(frequent.select(F.array("code").alias("gram"), "n"))).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")

    covered = parts.where("n = whole AND size(part) > 1 AND size(part) = size(gram) - 1").select(F.col("part").alias("gram")).distinct()
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words"))
    named = (phrases.join(covered, "gram", "left_anti").select("gram", F.posexplode("gram").alias("at", "code"))
             .join(frequent.select("code", "lang", "word"), "code").groupBy("gram")
             .agg(F.first("lang").alias("lang"),
                                  F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    cuts = (parts.groupBy("gram", "cut").agg(F.first("whole").alias("a"), F.max(F.when(F.col("side") == 0, F.col("n"))).alias("l"),
                                             F.max(F.when(F.col("side") == 1, F.col("n"))).alias("r"))
            .join(named, "gram").join(sizes, "lang")
            .withColumn("score", F.expr(f"CAST(CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(15,0)) * CAST(words AS DECIMAL(18,0)) "
                                        f"div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0))) AS LONG)")))
    best = cuts.groupBy("gram").agg(F.min(F.struct("score", "cut", "lang", "phrase", "a", "l", "r", "words")).alias("b")).select("b.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))
