"""Packing documents into training sequences of several permitted lengths.

Pieces of equal length are interchangeable, so the plan is made on the histogram of lengths, which no
corpus can make larger than the longest sequence.  Each step takes the longest piece left, tries every
permitted length that holds it, fills up with the best-fitting pieces, and opens the length with the
least cost per token.  That filling is used as often as the pieces last.  At the end each sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAPACITIES = (1024, 2048, 4096, 8192)
#: Cost of one more sequence, in tokens, beside the tokens it has room for.
PER_SEQUENCE = 16
#: Parts in which the pieces of one length are numbered side by side.
SALTS = 64


class Slots(NamedTuple):
    """Where pieces go: pieces number `first`.. of a length fill `each` places in every sequence from `sequence` on."""
    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    capacity: np.ndarray


def plan_packing(histogram: dict[int, int], capacities: tuple[int, ...] = CAPACITIES) -> Slots:
    """Best-fit filling of variable-length sequences for `histogram` = {piece length: number of pieces}."""
    capacities = sorted(capacities)
    left, lengths = dict(histogram), sorted(histogram)
    used = dict.fromkeys(left, 0)
    rows, sequences = [], 0
    while lengths:
        best = None
        for capacity in capacities:
            if capacity < lengths[-1]:
                continue
            filling, room = {lengths[-1]: 1}, capacity - lengths[-1]
            at = len(lengths)
            while room and (at := min(at, bisect_right(lengths, room))):
                length = lengths[at - 1]
                times = min(room // length, left[length] - filling.get(length, 0))
                if times:
                    filling[length] = filling.get(length, 0) + times
                    room -= times * length
                at -= 1
            total = capacity - room
            final = next(c for c in capacities if c >= total)
            cost = (final + PER_SEQUENCE) / total
            if best is None or cost < best[0]:
                best = cost, filling, final
        _, filling, capacity = best
        repeat = min(left[length] // times for length, times in filling.items())
        offset = 0
        for length, times in filling.items():
            rows.append((length, used[length], times, sequences, offset, capacity))
            offset += length * times
            used[length] += times * repeat
            left[length] -= times * repeat
        sequences += repeat
        lengths = [length for length in lengths if left[length]] if any(not left[x] for x in filling) else lengths
    rows.sort()
    return Slots(*(np.array(x, np.int64) for x in zip(*rows))) if rows else Slots(*[np.empty(0, np.int64)] * 6)


def pack_documents(documents: DataFrame, capacities: tuple[int, ...] = CAPACITIES, n_tokens: str = "n_tokens") -> DataFrame:
    """(sequence_id, capacity, position, doc_id, first_token, n_tokens): one row per packed piece.

    A document longer than the longest sequence is cut into pieces that fill one each, and a rest.  Every token
    is placed once.  A document without tokens, or with a null count, gives one row without a sequence.
    """
    longest = max(capacities)
    size = F.greatest(F.coalesce(F.col(n_tokens).cast("long"), F.lit(0)), F.lit(0))
    pieces = (documents.select(F.col("doc_id").cast("long"), size.alias("size"))
              .withColumn("first_token", F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0L), {longest}L)")))
              .select("doc_id", "first_token", F.least(F.col("size") - F.col("first_token"), F.lit(longest)).alias("n_tokens"))
              .withColumn("salt", F.pmod(F.xxhash64("doc_id", "first_token"), F.lit(SALTS))).checkpoint())
    filled = pieces.where("n_tokens > 0")
    counts = filled.groupBy("n_tokens", "salt").agg(F.count("*").alias("pieces"))
    histogram = {r["n_tokens"]: r["pieces"] for r in counts.groupBy("n_tokens").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = pieces.sparkSession.sparkContext.broadcast(plan_packing(histogram, capacities))
    before = (counts.withColumn("before", F.sum("pieces").over(Window.partitionBy("n_tokens").orderBy("salt")) - F.col("pieces"))
              .drop("pieces"))
    number = F.row_number().over(Window.partitionBy("n_tokens", "salt").orderBy("doc_id", "first_token")) - 1
    numbered = (filled.withColumn("number", number).join(before, ["n_tokens", "salt"])
                .select("doc_id", "first_token", "n_tokens", (F.col("number") + F.col("before")).alias("number")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = slots.value
        keys = plan.length << 48 | plan.first
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("n_tokens", "number"))
            slot = np.searchsorted(keys, length << 48 | number, side="right") - 1
            turn, seat = np.divmod(number - plan.first[slot], plan.each[slot])
            yield pa.RecordBatch.from_arrays(
                [pa.array(plan.sequence[slot] + turn), pa.array(plan.capacity[slot]), pa.array(plan.offset[slot] + seat * length),
                 *(batch.column(c) for c in ("doc_id", "first_token", "n_tokens"))],
                ["sequence_id", "capacity", "position", "doc_id", "first_token", "n_tokens"])

    placed = numbered.mapInArrow(
        place, "sequence_id long, capacity long, position long, doc_id long, first_token long, n_tokens long")
    none = F.lit(None).cast("long")
    return placed.union(pieces.where("n_tokens = 0").select(none, none, none, "doc_id", "first_token", "n_tokens"))
