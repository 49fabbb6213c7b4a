"""Runs of overlapping windows that share an anchor: the unit in which repeats are counted.

Every window of `size` tokens has an anchor: the smallest hash among its runs of `seed` tokens.
Equal windows have equal anchors at equal places.  Consecutive windows with the same anchor form a
path, so a text has far fewer paths than windows, and only paths of one anchor can hold equal windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.word_hashes import mix, powers

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Windows whose minima are found at a time; a place within the stretch fits the low bits.
_STRETCH = 1 << 17
_PLACE = np.uint64((1 << 18) - 1)


class Paths(NamedTuple):
    anchors: np.ndarray  #: hash of each path's anchor
    keys: np.ndarray     #: hash of all tokens that its windows cover
    starts: np.ndarray   #: first token, counted through the batch
    windows: np.ndarray  #: number of windows
    seeds: np.ndarray    #: first token of each anchor


def running_hash(tokens: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any token run follows."""
    prefix = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * powers(_BASE, len(tokens)), out=prefix[1:])
    return prefix


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts])


def find_paths(prefix: np.ndarray, per_text: np.ndarray, size: int, seed: int) -> Paths:
    """All paths of texts whose tokens lie end to end, from their running hash."""
    n = len(prefix) - 1
    total = n - size + 1  # windows, with those that cross texts
    if total < 1:
        none = np.empty(0, np.uint64)
        return Paths(none, none, *[none.astype(np.int64)] * 3)
    seeds = mix((prefix[seed:] - prefix[:-seed]) * powers(_INVERSE, n - seed + 1))
    width = size - seed + 1
    place = np.empty(total, np.int64)
    for first in range(0, total, _STRETCH):
        # Sliding minimum by doubling; the place in the low bits makes ties fall to the left.
        least = seeds[first: first + _STRETCH + width - 1] & ~_PLACE
        least |= np.arange(len(least), dtype=np.uint64)
        count, span = len(least) - width + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:count], least[width - span:][:count])
        place[first: first + count] = (least & _PLACE).astype(np.int64) + first
    inside = np.ones(total, bool)
    for end in np.unique(np.cumsum(per_text)[:-1]).tolist():
        inside[max(end - size + 1, 0): end] = False
    turn = place[1:] != place[:-1]
    new, last = inside.copy(), inside.copy()
    new[1:] &= turn | ~inside[:-1]
    last[:-1] &= turn | ~inside[1:]
    starts, stops = np.flatnonzero(new), np.flatnonzero(last)
    return Paths(seeds[place[starts]], span_hash(prefix, starts, stops + size), starts, stops - starts + 1, place[starts])


def in_blocks(documents: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """`documents` with a column _block that deals them out to blocks of about `block_bytes` of text."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    return (documents.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("_block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))))
