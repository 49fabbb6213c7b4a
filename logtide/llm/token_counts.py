"""Token counts without token lists: merging many pre-tokens at once in ragged arrays.

All pre-tokens of a batch lie end to end in one array of symbols.  Each round finds
every sequence's lowest-rank pair and joins it in all sequences together; sequences
without a pair left are done, and the symbols that survive are their tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import text_slices
from logtide.llm.word_bpe import WORD_END, RecentCache, distinct_chunks, vocabulary

_NONE = np.int32(2**31 - 1)
_CACHED_CHUNKS = 300_000


class TokenCounter:
    def __init__(self, path: str):
        self.vocabulary = vocab = vocabulary(path)
        ids = vocab.ids
        letters = [vocab.letters[b] for b in range(256)]
        #: First symbol of each letter, plain and at a word's end, by code point.
        self._plain = np.zeros(512, np.int64)
        self._final = np.zeros(512, np.int64)
        for letter in letters:
            self._plain[ord(letter)] = ids[letter]
            self._final[ord(letter)] = ids[letter + WORD_END]
        self._width = max(ids.values()) + 1
        pairs = np.array([ids[a] * self._width + ids[b] for a, b in vocab.merges], np.int64)
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], order.astype(np.int32)
        self._joined = np.array([ids[a + b] for a, b in vocab.merges], np.int64)
        self._cached = RecentCache(_CACHED_CHUNKS)

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token, given in byte letters."""
        counts = np.ones(len(words), np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.flatnonzero(sizes > 1)
        symbols = np.frombuffer("".join(w for w in words if len(w) > 1).encode("utf-16-le"), np.uint16)
        ends = np.cumsum(sizes[owner])
        final = np.zeros(len(symbols), bool)
        final[ends - 1] = True
        symbols = np.where(final, self._final[symbols], self._plain[symbols])
        while len(owner):
            starts = np.concatenate([[0], ends[:-1]])
            pairs = symbols[:-1] * self._width + symbols[1:]
            at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
            ranks = np.append(np.where(self._pairs[at] == pairs, self._ranks[at], _NONE), _NONE)
            ranks[ends - 1] = _NONE
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = ends - starts
            join = (ranks == np.repeat(lowest, sizes)) & (ranks != _NONE)
            # In a run such as "aaaa" every second pair joins, from the left.
            places = np.flatnonzero(join)
            new_run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            within = np.arange(len(places)) - np.repeat(new_run, np.diff(np.append(new_run, len(places))))
            places = places[within % 2 == 0]
            symbols = symbols.copy()
            symbols[places] = self._joined[ranks[places]]
            keep = np.ones(len(symbols), bool)
            keep[places + 1] = False
            sizes = np.add.reduceat(keep, starts, dtype=np.int64)
            done = (lowest == _NONE) | (sizes == 1)
            counts[owner[done]] = sizes[done]
            keep &= np.repeat(~done, ends - starts)
            symbols, owner, ends = symbols[keep], owner[~done], np.cumsum(sizes[~done])
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        chunks, index, per_text = distinct_chunks(texts)
        chunks = chunks.to_pylist()
        known = [self._cached.get(c) for c in chunks]
        new = [i for i, n in enumerate(known) if n is None]
        words: list[str] = []
        sources: list[int] = []
        totals = np.array([n or 0 for n in known], np.int64)
        for i in new:
            for word, special in self.vocabulary.pieces(chunks[i]):
                if special is None:
                    words.append(word)
                    sources.append(i)
                else:
                    totals[i] += 1
        np.add.at(totals, np.array(sources, np.int64), self.count_words(words))
        for i in new:
            if len(chunks[i]) < 64:
                self._cached.put(chunks[i], int(totals[i]))
        running = np.concatenate([[0], np.cumsum(totals[index.to_numpy(zero_copy_only=False)])])
        ends = np.cumsum(per_text)
        return running[ends] - running[ends - per_text]


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def with_token_counts(documents: DataFrame, vocabulary_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each whole text; an existing column of that name is replaced.

    A null or empty text has 0 tokens.  `vocabulary_path` must be readable on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, 6 << 20):
                counts = counter(vocabulary_path).count(part.column(text))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts, pa.int64())], [*part.schema.names, into])

    kept = documents.drop(into)
    return kept.mapInArrow(run, kept.withColumn(into, F.lit(None).cast("long")).schema)


def token_budget(documents: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it exceeds `limit` tokens.

    One row per input row.  A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 6 << 20):
                texts = part.column("text")
                counts = counter(vocabulary_path).count(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(counts > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
