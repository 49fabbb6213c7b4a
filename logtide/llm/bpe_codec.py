"""BPE encoding by backtracking over Aho-Corasick matches, and decoding through an offset table.

The encoder takes the longest vocabulary token at each position and keeps it only if
the pair with the token before it is one that merging in rank order would also leave
side by side.  Where no token fits, it steps back.  A sequence whose neighbours are all
compatible is exactly the one that merging gives, so the result equals merge-by-merge
BPE in time linear in the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import text_slices
from logtide.llm.word_bpe import WORD_END, RecentCache, distinct_chunks, vocabulary

_NEVER = 1 << 60
#: Letters with a word-end mark are written this far above the plain ones.
_END_SHIFT = 0x400
_CACHED_CHUNKS = 300_000


def _symbols(token: str) -> str:
    """A token as one letter per byte; the last letter carries the word end."""
    if token.endswith(WORD_END) and len(token) > len(WORD_END):
        token = token[: -len(WORD_END)]
        return token[:-1] + chr(ord(token[-1]) + _END_SHIFT)
    return token


class BacktrackingEncoder:
    """Encodes pre-tokens of one vocabulary; decodes ids through an array of token strings."""

    def __init__(self, path: str):
        self.vocabulary = vocab = vocabulary(path)
        ids = vocab.ids
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(vocab.merges)}
        #: Of each token, the symbols that stood at its right and left edge while it grew,
        #: each with the rank of the merge that swallowed it.
        self.right_edges: dict[int, list[tuple[int, int]]] = {}
        self.left_edges: dict[int, list[tuple[int, int]]] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        automaton = ahocorasick.Automaton()
        merged = {ids[a + b] for a, b in vocab.merges}
        for token, i in ids.items():
            if i not in merged:
                self.right_edges[i] = self.left_edges[i] = [(i, _NEVER)]
                automaton.add_word(_symbols(token), (len(_symbols(token)), i))
        for rank, (a, b) in enumerate(vocab.merges):
            left, right, whole = ids[a], ids[b], ids[a + b]
            if left in self.right_edges and right in self.left_edges and self._side_by_side(left, right, rank):
                self.right_edges[whole] = [*self.right_edges[right][:-1], (right, rank), (whole, _NEVER)]
                self.left_edges[whole] = [*self.left_edges[left][:-1], (left, rank), (whole, _NEVER)]
                automaton.add_word(_symbols(a + b), (len(_symbols(a + b)), whole))
        automaton.make_automaton()
        self.matches, self.longest = automaton.iter, automaton.iter_long
        size = max(vocab.tokens) + 1
        #: Token strings as one buffer with offsets: decoding is a gather.
        self.token_texts = pa.array([vocab.tokens.get(i) for i in range(size)], pa.string())
        self.decimals = pa.array([str(i) for i in range(size)], pa.string())
        self.cached = RecentCache(_CACHED_CHUNKS)

    def _side_by_side(self, a: int, b: int, before: int = _NEVER) -> bool:
        """Whether merging leaves a | b unjoined until the merge of rank `before`."""
        xs, ys = self.right_edges[a], self.left_edges[b]
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = xs[i], ys[j]
            rank = self.ranks.get((x, y), _NEVER)
            # Of equal ranks the leftmost pair merges first.
            if rank < before and rank < x_until and rank <= y_until:
                return False
            if x_until == y_until == _NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _fits(self, a: int, b: int) -> bool:
        known = self.compatible.get((a, b))
        if known is None:
            if len(self.compatible) > 2_000_000:
                self.compatible.clear()
            known = self.compatible[a, b] = self._side_by_side(a, b)
        return known

    def encode_word(self, letters: str) -> list[int]:
        """Ids of one pre-token, given in byte letters."""
        size = len(letters)
        word = letters[:-1] + chr(ord(letters[-1]) + _END_SHIFT)
        # Most often the longest matches from the left already fit together.
        greedy = [token for _, (_, token) in self.longest(word)]
        known = self.compatible.get
        if all([known(pair) or self._fits(*pair) for pair in zip(greedy, greedy[1:])]):
            return greedy
        starts: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for end, found in self.matches(word):
            starts[end + 1 - found[0]].append(found)  # matches come in order of their end: shortest first
        out: list[int] = []
        at = 0
        path = []
        while at < size:
            options = starts[at]
            while options:
                length, token = options.pop()
                if not out or self._fits(out[-1], token):
                    out.append(token)
                    path.append(at)
                    at += length
                    break
            else:
                # A valid sequence up to `at` is unique, so a dead end stays one: never try it again.
                if not out:
                    raise ValueError("the vocabulary lacks a byte of the text")
                out.pop()
                at = path.pop()
        return out

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        known = self.cached.get(chunk)
        if known is None:
            ids: list[int] = []
            for word, special in self.vocabulary.pieces(chunk):
                ids += self.encode_word(word) if special is None else [special]
            known = tuple(ids)
            if len(chunk) < 64:
                self.cached.put(chunk, known)
        return known

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Ids of each text; a null text counts as empty."""
        chunks, index, per_text = distinct_chunks(texts)
        coded = [self.encode_chunk(c) for c in chunks.to_pylist()]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        flat = np.fromiter((i for ids in coded for i in ids), np.int32, int(sizes.sum()))
        ragged = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), flat)
        index = index.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes[index])])[np.concatenate([[0], np.cumsum(per_text)])]
        return pa.LargeListArray.from_arrays(ends, ragged.take(pa.array(index)).flatten())

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """Token strings joined by one space, as a vocabulary without a decoder gives them."""
        return self._joined(ids, self.token_texts)

    def decimal(self, ids: pa.LargeListArray) -> pa.Array:
        return self._joined(ids, self.decimals)

    @staticmethod
    def _joined(ids: pa.LargeListArray, table: pa.Array) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets.cast(pa.int32()), table.take(ids.flatten())), " ")


@lru_cache(maxsize=1)
def encoder(path: str) -> BacktrackingEncoder:
    return BacktrackingEncoder(path)


def encode_texts(documents: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds an array column of token ids.  A null text gives an empty array.

    `vocabulary_path` must be readable on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, 6 << 20):
                coded = encoder(vocabulary_path).encode(part.column(text)).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, coded], [*part.schema.names, ids])

    kept = documents.drop(ids)
    return kept.mapInArrow(run, kept.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def _sha256(values: pa.Array) -> list[str]:
    return [hashlib.sha256(v.as_buffer()).hexdigest() for v in values.cast(pa.binary())]


def token_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: token count, digest of its ids and digest of the text decoded from them.

    One row per input row, repeated ids and rows included.  A null text counts as empty:
    no tokens, digests of the empty string.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coder = encoder(vocabulary_path)
            for part in text_slices(batch, "text", 6 << 20):
                ids = coder.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()),
                     pa.array(_sha256(coder.decimal(ids)), pa.string()), pa.array(_sha256(coder.decode(ids)), pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
