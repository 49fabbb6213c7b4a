"""64-bit hashes of words and word runs, computed for whole batches of texts at once."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word (a multiply-xorshift finalizer)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def byte_codes() -> np.ndarray:
    """A fixed random 64-bit code for each byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the process."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        have = np.ones(max(size, 1 << 21), np.uint64)
        have[1:] = np.uint64(base & _MASK)
        have = _powers[base] = np.multiply.accumulate(have)
    return have[:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all UTF-8 bytes end to end, offsets of each text); a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


class Words(NamedTuple):
    data: np.ndarray      #: bytes of all texts
    starts: np.ndarray    #: first byte of each word
    ends: np.ndarray      #: byte after each word
    hashes: np.ndarray    #: hash of each word's bytes
    per_text: np.ndarray  #: words of each text


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_words(texts: pa.Array) -> Words:
    """Words are runs of anything but ASCII white space."""
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = ~_IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < n)]
    starts[bounds] = inside[bounds]
    starts = np.flatnonzero(starts)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[bounds - 1] = inside[bounds - 1]
    ends = np.flatnonzero(ends) + 1
    inverse = pow(_BASE, -1, 1 << 64)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(byte_codes()[data] * powers(_BASE, n), out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[starts]) * powers(inverse, n + 1)[starts] + (ends - starts).astype(np.uint64))
    edges = np.searchsorted(starts, offsets)
    return Words(data, starts, ends, hashes, np.diff(edges))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive words; runs may cross texts, callers mask those."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + words[j: j + n]
    return mix(total)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text index) of every run of `size` words; a shorter text is one shingle, an empty one none."""
    counts = words.per_text
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(words.hashes)) - np.repeat(first, counts)
    full = np.flatnonzero(position <= np.repeat(counts, counts) - size)
    hashes, owners = [run_hashes(words.hashes, size)[full]], [owner[full]]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            hashes.append(run_hashes(words.hashes, length)[first[short]])
            owners.append(short)
    return np.concatenate(hashes), np.concatenate(owners)
