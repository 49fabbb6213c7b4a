"""Weighted acyclic automata that map word sequences to their counts.

Words are 64-bit codes; 0 is no word.  States are stored by depth: each arc of a depth has the state it leaves,
its label, and the number of sequences that run through it, which is the count of that prefix.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Depth(NamedTuple):
    parents: np.ndarray  #: uint32, the arc of the depth above that this one follows
    labels: np.ndarray   #: uint64
    counts: np.ndarray   #: int64


Transducer = list[Depth]


def build(grams: np.ndarray, counts: np.ndarray) -> Transducer:
    """From rows of word codes, padded with 0 at the end, and how often each occurs.  Rows may repeat.

    Sorted rows share their arcs up to the first word in which they differ from the row before.
    """
    order = np.lexsort(grams.T[::-1])
    grams, counts = grams[order], counts[order]
    differs = np.ones(len(grams), bool)
    differs[1:] = False
    rows, above, depths = np.arange(len(grams)), np.zeros(len(grams), np.int64), []
    for column in grams.T:
        differs[1:] |= column[1:] != column[:-1]
        rows = rows[column[rows] != 0]
        if not len(rows):
            break
        first = differs[rows]
        starts = np.flatnonzero(first)
        depths.append(Depth(above[rows[starts]].astype(np.uint32), column[rows[starts]], np.add.reduceat(counts[rows], starts)))
        above = above.copy()
        above[rows] = np.cumsum(first) - 1
    return depths


def sequences(transducer: Transducer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows of word codes, count, length) of every prefix in the automaton."""
    width = len(transducer)
    paths, out = np.zeros((1, width), np.uint64), []
    for depth, arcs in enumerate(transducer):
        paths = paths[arcs.parents]
        paths[:, depth] = arcs.labels
        out.append((paths, arcs.counts, np.full(len(paths), depth + 1)))
    if not out:
        return np.zeros((0, 0), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(parts) for parts in zip(*out))


def union(transducers: Sequence[Transducer], width: int) -> Transducer:
    """One automaton with the sums of all counts."""
    grams, counts = [np.zeros((0, width), np.uint64)], [np.zeros(0, np.int64)]
    for transducer in transducers:
        for depth, arcs in enumerate(transducer):
            # Sequences that end at an arc: those through it less those through the arcs that follow it.
            ends = arcs.counts.copy()
            if depth + 1 < len(transducer):
                ends -= np.bincount(transducer[depth + 1].parents, transducer[depth + 1].counts, len(ends)).astype(np.int64)
            at = np.flatnonzero(ends)
            rows = np.zeros((len(at), width), np.uint64)
            for level in range(depth, -1, -1):
                rows[:, level] = transducer[level].labels[at]
                at = transducer[level].parents[at]
            grams.append(rows)
            counts.append(ends[ends != 0])
    return build(np.concatenate(grams), np.concatenate(counts))


def compose(asked: np.ndarray, transducer: Transducer) -> np.ndarray:
    """The count of each asked sequence (rows of word codes, padded with 0); 0 if the automaton lacks it."""
    state, found = np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64)
    alive = np.arange(len(asked))
    for depth in range(asked.shape[1]):
        alive = alive[asked[alive, depth] != 0]
        if not len(alive):
            break
        if depth >= len(transducer):
            found[alive] = 0
            break
        arcs = transducer[depth]
        names, label = np.unique(arcs.labels, return_inverse=True)
        keys = arcs.parents.astype(np.int64) * len(names) + label  # in order: arcs are sorted by path
        wanted = np.minimum(np.searchsorted(names, asked[alive, depth]), len(names) - 1)
        key = state[alive] * len(names) + wanted
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        hit = (keys[at] == key) & (names[wanted] == asked[alive, depth])
        found[alive] = np.where(hit, arcs.counts[at], 0)
        state[alive] = at
        alive = alive[hit]
    return found


def to_bytes(transducer: Transducer) -> bytes:
    sizes = np.array([len(d.labels) for d in transducer], np.int64)
    return b"".join([np.int64(len(sizes)).tobytes(), sizes.tobytes(), *[a.tobytes() for d in transducer for a in d]])


def from_bytes(data: bytes) -> Transducer:
    depths = int(np.frombuffer(data, np.int64, 1)[0])
    at, out = 8 * (depths + 1), []
    for size in np.frombuffer(data, np.int64, depths, 8).tolist():
        arrays = []
        for kind in (np.uint32, np.uint64, np.int64):
            arrays.append(np.frombuffer(data, kind, size, at))
            at += size * np.dtype(kind).itemsize
        out.append(Depth(*arrays))
    return out
